import pytest

from claimlake.plans import customers, revenue
from oracle import assert_same, duck

CASES = [
    (revenue.monthly_revenue_by_sale, revenue.MONTHLY_REVENUE_BY_SALE_SQL),
    (revenue.running_revenue_by_month, revenue.RUNNING_REVENUE_BY_MONTH_SQL),
    (revenue.revenue_growth_month_over_month, revenue.REVENUE_GROWTH_MONTH_OVER_MONTH_SQL),
    (revenue.policy_loss_ratio, revenue.POLICY_LOSS_RATIO_SQL),
    (revenue.monthly_policy_revenue, revenue.MONTHLY_POLICY_REVENUE_SQL),
    (revenue.channel_monthly_mix, revenue.CHANNEL_MONTHLY_MIX_SQL),
    (revenue.weekday_weekend_revenue, revenue.WEEKDAY_WEEKEND_REVENUE_SQL),
    (revenue.product_line_revenue, revenue.PRODUCT_LINE_REVENUE_SQL),
    (revenue.revenue_premium_mismatch, revenue.REVENUE_PREMIUM_MISMATCH_SQL),
    (revenue.claims_per_sale_distribution, revenue.CLAIMS_PER_SALE_DISTRIBUTION_SQL),
    (revenue.loss_ratio_by_age_group, revenue.LOSS_RATIO_BY_AGE_GROUP_SQL),
    (customers.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    (customers.top_customers_by_revenue, customers.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (customers.repeat_customer_rate_by_channel, customers.REPEAT_CUSTOMER_RATE_BY_CHANNEL_SQL),
    (customers.first_purchase_cohorts, customers.FIRST_PURCHASE_COHORTS_SQL),
    (customers.customer_sale_sequence, customers.CUSTOMER_SALE_SEQUENCE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql)


from claimlake.plans import claims, quality

MORE_CASES = [
    (claims.city_age_group_matrix, claims.CITY_AGE_GROUP_MATRIX_SQL),
    (claims.channel_city_age_rollup_report, claims.CHANNEL_CITY_AGE_ROLLUP_SQL),
    (claims.top_policies_by_claim_amount, claims.TOP_POLICIES_BY_CLAIM_AMOUNT_SQL),
    (claims.claim_amount_bands, claims.CLAIM_AMOUNT_BANDS_SQL),
    (claims.claim_amount_outliers, claims.CLAIM_AMOUNT_OUTLIERS_SQL),
    (quality.record_validation_report, quality.RECORD_VALIDATION_REPORT_SQL),
    (quality.age_group_mismatches, quality.AGE_GROUP_MISMATCHES_SQL),
    (quality.unknown_policy_sales, quality.UNKNOWN_POLICY_SALES_SQL),
    (quality.premium_catalog_deviation, quality.PREMIUM_CATALOG_DEVIATION_SQL),
    (quality.date_field_consistency, quality.DATE_FIELD_CONSISTENCY_SQL),
    (quality.sales_outside_plan_window, quality.SALES_OUTSIDE_PLAN_WINDOW_SQL),
    (quality.sale_date_layouts, quality.SALE_DATE_LAYOUTS_SQL),
    (quality.sale_id_conflicts, quality.SALE_ID_CONFLICTS_SQL),
    (quality.identifier_digests_normalised, quality.IDENTIFIER_DIGESTS_NORMALISED_SQL),
    (quality.city_name_normalisation, quality.CITY_NAME_NORMALISATION_SQL),
]


@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_more_match_reference_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql)


def test_shared_sale_reports_equal_the_jobs(spark, root):
    from oracle import rows_of_spark

    shared = revenue.sale_reports(
        spark.read.parquet(f"{root}/policy_sales.parquet"), spark.read.parquet(f"{root}/policy_plans.parquet")
    )
    for name, df in shared.items():
        assert rows_of_spark(df) == rows_of_spark(getattr(revenue, name)(spark, root)), name
