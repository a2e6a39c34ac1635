"""Properties of the physical plans: shuffles, joins, Python and scan pruning."""

import pytest

from claimlake.plans import claims, customers, kpis, layers, quality, revenue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_bronze_is_narrow(spark, root):
    plan = _plan(layers.bronze_claims(spark, root))
    assert "Exchange" not in plan


def test_gold_joins_once_and_never_shuffles_bronze(spark, root):
    plan = _plan(layers.gold_claim_policy(spark, root))
    assert plan.count("BroadcastHashJoin") + plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin") == 1
    # The per-policy figures are saved before the join, so what is left of the
    # plan must not shuffle at all.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not exchanges


def test_figures_scan_reads_only_needed_columns(spark, root):
    plan = _plan(layers.policy_claim_kpis(spark, root))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "policy_id" in scan and "claims" in scan and "pii_fields" not in scan


@pytest.mark.parametrize(
    "job",
    [
        layers.gold_claim_policy,
        layers.silver_claims,
        kpis.monthly_revenue_customers,
        kpis.cohort_retention_rate,
        revenue.policy_loss_ratio,
        customers.customer_lifetime_value,
        claims.channel_city_age_rollup_report,
        quality.record_validation_report,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plan(spark, root, job):
    plan = _plan(job(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_aggregations_combine_before_the_shuffle(spark, root):
    plan = _plan(kpis.distinct_customers_by_city(spark, root))
    assert "partial_count" in plan
