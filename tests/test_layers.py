import hashlib

import pytest
from pyspark.sql import functions as F

from claimlake.plans import kpis, layers
from claimlake.plans.quality import VALIDATION_RULES, validation_counts
from claimlake.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from golden import golden_sales


@pytest.fixture(scope="module")
def raw(spark):
    return golden_sales(spark)


@pytest.fixture(scope="module")
def bronze(raw):
    return layers.bronze_layer(raw).cache()


def test_bronze_rows_and_columns(bronze):
    assert bronze.columns == BRONZE_COLUMNS
    assert bronze.count() == 10
    assert dict(bronze.dtypes)["claim_amount"] == "int"


def test_keep_empty_adds_one_row_per_empty_sale(raw):
    assert layers.bronze_layer(raw, keep_empty=True).count() == 12


def test_digests(bronze):
    row = bronze.where(F.col("sale_id") == 1).first()
    assert row.pan_number_encrypted == hashlib.sha256(b"abc").hexdigest()
    assert row.aadhaar_number_encrypted == hashlib.sha256(b"").hexdigest()
    nulls = bronze.where(F.col("sale_id") == 2).first()
    assert nulls.pan_number_encrypted is None
    for r in bronze.collect():
        assert "abc" not in [v for v in r if isinstance(v, str)]


def test_silver(bronze):
    silver = layers.silver_layer(bronze, as_of="2024-05-01")
    assert silver.columns == SILVER_COLUMNS
    rows = silver.collect()
    assert len(rows) == 8
    assert {r.age for r in rows} == {"30", "45", " 7", "0"}
    assert {r.etl_date for r in rows} == {"01-05-2024"}
    no_policy = [r for r in rows if r.policy_id == ""]
    assert len(no_policy) == 1 and no_policy[0].pan_number_encrypted == ""


def test_policy_figures_from_bronze(bronze):
    got = {r.policy_id: (r.total_claims, r.total_claim_amount, r.avg_claim_amount)
           for r in layers.policy_claim_figures(bronze).collect()}
    assert got == {"P1": (4, 90, 22.5), "P2": (5, 60, 15.0), None: (1, 40, 40.0)}


def test_policy_figures_from_silver(bronze):
    silver = layers.silver_layer(bronze, as_of="2024-05-01")
    got = {r.policy_id: (r.total_claims, r.total_claim_amount, r.avg_claim_amount)
           for r in layers.policy_claim_figures(silver).collect()}
    assert got == {"P1": (3, 60, 20.0), "P2": (4, 45, 11.25), "": (1, 40, 40.0)}


def test_enriched_rows(bronze):
    gold = layers.attach_policy_figures(bronze)
    rows = gold.collect()
    assert len(rows) == 10
    assert gold.columns[0] == "policy_id" and gold.columns[-3:] == [
        "total_claims", "total_claim_amount", "avg_claim_amount"]
    nopol = [r for r in rows if r.policy_id is None]
    assert len(nopol) == 1 and nopol[0].total_claims is None
    filled = layers.attach_policy_figures(bronze, fill_null_group=True)
    nopol = [r for r in filled.collect() if r.policy_id is None]
    assert nopol[0].total_claims == 1 and nopol[0].total_claim_amount == 40


def test_enriched_rows_shuffle_join_path(bronze):
    # Forcing the shuffle join (no broadcast) must give the same rows.
    from claimlake.operators.joins import attach_by_key
    figures = layers.policy_claim_figures(bronze)
    a = attach_by_key(bronze, figures, ["policy_id"], max_broadcast_rows=0)
    b = attach_by_key(bronze, figures, ["policy_id"])
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_customer_figures(bronze):
    assert kpis.distinct_customer_total(bronze).first().total_customers == 4
    age = {r.age_group: r.customer_count for r in kpis.customer_rows_by(bronze, "age_group").collect()}
    assert age == {"18-24": 2, "25-40": 5, "41-60": 2, None: 0}
    chan = {r.acquisition_channel: r.customer_count
            for r in kpis.customer_rows_by(bronze, "acquisition_channel").collect()}
    assert chan == {"agent": 2, "web": 7, None: 0}
    city = {r.city: r.customer_count for r in kpis.customer_rows_by(bronze, "city").collect()}
    assert city == {"East": 0, "North": 5, "South": 2, None: 2}


def test_monthly_and_retention(bronze):
    monthly = {(r.year, r.month): (r.total_revenue, r.total_customers)
               for r in kpis.monthly_revenue(bronze).collect()}
    assert monthly == {(2023, 2): (600, 4), (2023, 3): (1700, 5), (None, None): (None, 0)}
    ratio = kpis.ratio_retention(kpis.monthly_revenue(bronze), (2023, 2), (2023, 3)).first()
    assert ratio.customer_retention_rate == 125.0
    missing = kpis.ratio_retention(kpis.monthly_revenue(bronze), (2023, 1), (2023, 2)).first()
    assert missing.customer_retention_rate is None and missing.current_customers == 4
    cohort = kpis.cohort_retention(bronze, (2023, 2), (2023, 3)).first()
    assert (cohort.previous_customers, cohort.retained_customers) == (2, 1)
    assert cohort.customer_retention_rate == 50.0


def test_retention_methods_and_period_lookup(bronze):
    assert kpis.retention_rate(bronze, (2023, 2), (2023, 3)).first().customer_retention_rate == 125.0
    assert kpis.retention_rate(bronze, (2023, 2), (2023, 3), method="cohort").first().customer_retention_rate == 50.0
    monthly = kpis.monthly_revenue(bronze)
    assert kpis.period_lookup(monthly, 2023, 3).first().total_revenue == 1700
    assert kpis.period_lookup(monthly, 2023, 4).count() == 0


def test_gold_layer_tables(bronze):
    gold = layers.gold_layer(bronze)
    assert gold["claim_policy"].count() == 10
    assert gold["total_customers"].first().total_customers == 4
    assert gold["retention"].first().customer_retention_rate == 125.0


def test_broadcast_only_within_byte_limit(spark):
    from claimlake.operators.joins import attach_by_key, measured_size

    big = spark.createDataFrame([(i % 3, i) for i in range(30)], "k int, v int")
    small = spark.createDataFrame([(0, "x" * 100), (1, "y"), (2, None)], "k int, label string")
    assert measured_size(small) == (3, 8 * 3 + 101)
    # Only the explicit, measured decision is checked: Spark's own
    # size-based broadcast is switched off for this test.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limit in (10, 10_000):
            out = attach_by_key(big, small, ["k"], max_broadcast_bytes=limit)
            plan = out._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan) == (limit == 10_000)
            assert out.count() == 30
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_validation_of_an_empty_table_lists_every_rule_with_0(spark):
    counts = validation_counts(golden_sales(spark).limit(0)).collect()
    assert {r["rule"] for r in counts} == set(VALIDATION_RULES) and all(r["violations"] == 0 for r in counts)
