import datetime as dt
import re

import pytest

from claimlake.plans import settlement
from oracle import assert_same, duck

DAY = dt.date


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_settlement_curve_matches_reference_sql(spark, root):
    assert_same(settlement.claim_settlement_curve(spark, root), duck(root), settlement.CLAIM_SETTLEMENT_CURVE_SQL)


def test_settlement_curve_by_hand(spark):
    # Made-up claims: 1 settles after 10 days, 2 is open for 20 days, 3 settles after 30 and is reopened, 4 was backdated.
    start = DAY(2024, 1, 1)
    rows = [
        (1, 1, start, "notified", " p1 "), (1, 2, DAY(2024, 1, 11), " CLOSED", "P1"), (1, 2, DAY(2024, 1, 11), " CLOSED", "P1"),
        (2, 1, DAY(2024, 1, 21), None, "P1"),
        (3, 1, start, "notified", "P1"), (3, 2, DAY(2024, 1, 31), "rejected", None), (3, 3, DAY(2024, 2, 10), "reopened", "P1"),
        (4, 1, start, "notified", None), (4, 2, DAY(2023, 12, 1), "closed", None),
    ]
    moves = spark.createDataFrame(rows, "claim_id long, movement_no int, booked_on date, status string, policy_id string")
    plans = spark.createDataFrame([("P1", "motor")], "policy_id string, product_line string")
    got = sorted(tuple(r) for r in settlement.settlement_curve(moves, plans).collect())
    assert got == [("motor", 10, 3, 1, pytest.approx(2 / 3)), ("motor", 30, 1, 1, 0.0), ("unknown", 0, 1, 1, 0.0)]
    assert settlement.settlement_curve(moves.limit(0), plans).count() == 0


def _date(text):
    """A plain reading of the delivered date layouts."""
    time = r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    for pattern, order in ((rf"(\d{{4}})([-/])(\d\d)\2(\d\d){time}", (1, 3, 4)), (rf"(\d\d)-(\d\d)-(\d{{4}}){time}", (3, 2, 1))):
        found = re.fullmatch(pattern, (text or "").strip())
        if found:
            try:
                return DAY(*(int(found[i]) for i in order))
            except ValueError:
                return None
    return None


def test_any_sale_date_can_begin_the_cover(spark):
    # Made-up sales: 1 has two dates, 2 an unreadable one, 3 is not known.
    dates = spark.createDataFrame([(1, DAY(2022, 1, 1)), (1, DAY(2023, 6, 1)), (2, None), (None, DAY(2023, 1, 1))], "sale_id long, sold_on date")
    losses = [(1, 1, DAY(2022, 12, 31)), (2, 1, DAY(2023, 1, 1)), (3, 1, DAY(2021, 12, 31)), (4, 2, DAY(2023, 1, 1)), (5, 3, DAY(2023, 1, 1)),
              (6, None, DAY(2023, 1, 1)), (7, 1, None), (8, 1, DAY(2023, 6, 1))]
    claims = spark.createDataFrame([(*loss, 0) for loss in losses], "claim_id long, sale_id long, loss_date date, paid_amt long")
    got = {r.claim_id: r.reason for r in settlement.uncovered_claims(claims, dates).collect()}
    assert got == {2: "after_cover", 3: "before_cover", 4: "no_date", 5: "no_sale"}
