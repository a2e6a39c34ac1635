import pytest

from claimlake.plans import kpis, layers
from oracle import assert_same, duck

CASES = [
    (layers.bronze_claims, layers.BRONZE_CLAIMS_SQL),
    (layers.explode_claims_keep_empty, layers.BRONZE_KEEP_EMPTY_SQL),
    (layers.flat_sales_hashed, layers.FLAT_SALES_HASHED_SQL),
    (layers.silver_claims, layers.SILVER_CLAIMS_SQL),
    (layers.gold_claim_policy, layers.GOLD_CLAIM_POLICY_SQL),
    (layers.gold_claim_policy_null_group_filled, layers.GOLD_CLAIM_POLICY_NULL_GROUP_FILLED_SQL),
    (layers.gold_claim_policy_silver, layers.GOLD_CLAIM_POLICY_SILVER_SQL),
    (layers.policy_claim_kpis, layers.POLICY_CLAIM_KPIS_SQL),
    (layers.policy_claim_kpis_silver, layers.POLICY_CLAIM_KPIS_SILVER_SQL),
    (kpis.gold_age_group_distribution, kpis.GOLD_AGE_GROUP_DISTRIBUTION_SQL),
    (kpis.gold_channel_distribution, kpis.GOLD_CHANNEL_DISTRIBUTION_SQL),
    (kpis.gold_city_distribution, kpis.GOLD_CITY_DISTRIBUTION_SQL),
    (kpis.distinct_customers_by_age_group, kpis.DISTINCT_CUSTOMERS_BY_AGE_GROUP_SQL),
    (kpis.distinct_customers_by_channel, kpis.DISTINCT_CUSTOMERS_BY_CHANNEL_SQL),
    (kpis.distinct_customers_by_city, kpis.DISTINCT_CUSTOMERS_BY_CITY_SQL),
    (kpis.total_customers, kpis.TOTAL_CUSTOMERS_SQL),
    (kpis.monthly_revenue_customers, kpis.MONTHLY_REVENUE_CUSTOMERS_SQL),
    (kpis.retention_rate_feb_mar_2023, kpis.RETENTION_RATE_FEB_MAR_2023_SQL),
    (kpis.retention_rate_by_period, kpis.RETENTION_RATE_BY_PERIOD_SQL),
    (kpis.cohort_retention_rate, kpis.COHORT_RETENTION_RATE_SQL),
    (kpis.monthly_cohort_retention_series, kpis.MONTHLY_COHORT_RETENTION_SERIES_SQL),
    (kpis.monthly_policy_claim_kpis, kpis.MONTHLY_POLICY_CLAIM_KPIS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql)
