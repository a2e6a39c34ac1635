import datetime as dt

import pytest

from claimlake.plans import customers, register, revenue
from oracle import assert_same, duck, rows_of_spark

CASES = [
    (register.claim_reserve_by_policy, register.CLAIM_RESERVE_BY_POLICY_SQL),
    (register.claim_cost_projection, register.CLAIM_COST_PROJECTION_SQL),
    (register.claim_register_reconciliation, register.CLAIM_REGISTER_RECONCILIATION_SQL),
    (register.claim_register_run, register.CLAIM_TABLE_SQL),
    (revenue.earned_premium_by_month, revenue.EARNED_PREMIUM_BY_MONTH_SQL),
    (customers.policy_cross_sell, customers.POLICY_CROSS_SELL_SQL),
    (customers.customer_profile_history, customers.CUSTOMER_PROFILE_HISTORY_SQL),
]

MOVEMENTS = (
    "claim_id bigint, movement_no int, booked_on date, status string, sale_id bigint, policy_id string, "
    "loss_date date, claimed_amt int, paid_amt int, reserve_amt int"
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql)


def test_projection_by_hand(spark):
    # Two loss quarters: 100 grew to 150 in a quarter, so the newer 40 is expected to reach 60.
    day = dt.date
    rows = [
        (1, 1, day(2024, 1, 5), "closed", 1, "P", day(2024, 1, 1), 9, 100, 0),
        (1, 2, day(2024, 4, 5), "closed", 1, "P", day(2024, 1, 1), 9, 50, 0),
        (2, 1, day(2024, 5, 5), None, 2, None, day(2024, 5, 1), 9, 40, None),
        (2, 1, day(2024, 5, 5), None, 2, None, day(2024, 5, 1), 9, 40, None),
        (3, 1, day(2023, 12, 5), "closed", 1, "P", day(2024, 1, 1), 9, 7, 0),
    ]
    triangle = register.payment_triangle(spark.createDataFrame(rows, MOVEMENTS))
    got = {tuple(r) for r in register.projected_cost(triangle).collect()}
    assert got == {(2024, 1, 150, 1.0, 150.0), (2024, 2, 40, 1.5, 60.0)}


def test_empty_register(spark):
    none = spark.createDataFrame([], MOVEMENTS)
    assert register.current_claims(none).count() == 0
    assert register.projected_cost(register.payment_triangle(none)).count() == 0


def test_rerun_leaves_the_delivered_tables_as_they_were(spark, data_dir, tmp_path):
    tables = ["claims", "reserve_by_policy", "cost_projection", "payment_triangle", "reconciliation"]
    seen = []
    for _ in range(2):
        register.claim_register_run(spark, f"{data_dir}/odd", str(tmp_path))
        seen.append([rows_of_spark(spark.read.parquet(f"{tmp_path}/{t}")) for t in tables])
    assert seen[0] == seen[1] and all(seen[0])
