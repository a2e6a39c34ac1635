"""Claim-row reports: cross tabulations, roll-ups, rankings, bands, outliers
and sketch-based estimates over bronze claim rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.dates import iso_calendar_date
from claimlake.operators.joins import attach_by_key
from claimlake.plans.layers import bronze_claims, policy_claim_figures
from claimlake.sources.tables import policy_sales
from claimlake.sqlparts import BRONZE_CTE

# Age group labels broken out as columns, in label order.
AGE_GROUP_COLUMNS = {
    "18-24": "age_18_24",
    "25-40": "age_25_40",
    "41-60": "age_41_60",
    "61+": "age_61_plus",
}

# Claim amount bands: (label, lowest amount, highest amount), bounds inclusive.
CLAIM_BANDS = [
    ("0-999", 0, 999),
    ("1000-9999", 1000, 9999),
    ("10000-99999", 10000, 99999),
    ("100000-999999", 100000, 999999),
]

# DuckDB reference SQL stating what each job returns.
CITY_AGE_GROUP_MATRIX_SQL = f"""{BRONZE_CTE}
SELECT city,
  count(*) FILTER (WHERE age_group = '18-24') AS age_18_24,
  count(*) FILTER (WHERE age_group = '25-40') AS age_25_40,
  count(*) FILTER (WHERE age_group = '41-60') AS age_41_60,
  count(*) FILTER (WHERE age_group = '61+') AS age_61_plus,
  count(*) FILTER (WHERE age_group IS NULL OR age_group NOT IN ('18-24', '25-40', '41-60', '61+')) AS age_other
FROM bronze GROUP BY city"""

CHANNEL_CITY_AGE_ROLLUP_SQL = f"""{BRONZE_CTE}
SELECT CAST(CASE grouping(acquisition_channel, city, age_group) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  acquisition_channel, city, age_group, count(*) AS claim_rows, CAST(sum(claim_amount) AS BIGINT) AS claim_amount
FROM bronze GROUP BY ROLLUP (acquisition_channel, city, age_group)"""

TOP_POLICIES_BY_CLAIM_AMOUNT_SQL = f"""{BRONZE_CTE},
k AS (SELECT policy_id, count(*) AS total_claims, CAST(sum(claim_amount) AS BIGINT) AS total_claim_amount
      FROM bronze GROUP BY policy_id)
SELECT CAST(row_number() OVER (ORDER BY total_claim_amount DESC, policy_id) AS INTEGER) AS rank,
  policy_id, total_claims, total_claim_amount
FROM k WHERE policy_id IS NOT NULL AND total_claim_amount IS NOT NULL
ORDER BY total_claim_amount DESC, policy_id LIMIT 10"""

CLAIM_AMOUNT_BANDS_SQL = f"""{BRONZE_CTE}
SELECT CASE WHEN claim_amount < 0 THEN 'negative' WHEN claim_amount <= 999 THEN '0-999'
  WHEN claim_amount <= 9999 THEN '1000-9999' WHEN claim_amount <= 99999 THEN '10000-99999'
  WHEN claim_amount <= 999999 THEN '100000-999999' ELSE '1000000+' END AS band,
  count(*) AS claims, CAST(sum(claim_amount) AS BIGINT) AS claim_amount
FROM bronze WHERE claim_amount IS NOT NULL GROUP BY 1"""

CLAIM_AMOUNT_OUTLIERS_SQL = f"""{BRONZE_CTE},
b AS (SELECT * FROM bronze WHERE policy_id IS NOT NULL AND claim_amount IS NOT NULL),
s AS (SELECT policy_id, avg(claim_amount) AS policy_mean, stddev_pop(claim_amount) AS policy_stddev
      FROM b GROUP BY policy_id)
SELECT b.policy_id, b.sale_id, b.claim_amount, s.policy_mean, s.policy_stddev
FROM b JOIN s USING (policy_id) WHERE b.claim_amount > s.policy_mean + 3 * s.policy_stddev"""


def city_age_matrix(claims: DataFrame) -> DataFrame:
    """Claim rows per city, one column per age group label plus one for the rest.

    A conditional aggregation: unlike ``pivot`` it needs no pass to find the
    labels, and every count is 0 rather than NULL when no row exists.
    """
    g = F.col("age_group")
    known = list(AGE_GROUP_COLUMNS)
    counts = [F.count(F.when(g == label, 1)).alias(name) for label, name in AGE_GROUP_COLUMNS.items()]
    other = F.count(F.when(g.isNull() | ~g.isin(known), 1)).alias("age_other")
    return claims.groupBy("city").agg(*counts, other)


def channel_city_age_rollup(claims: DataFrame) -> DataFrame:
    """Claim rows and amounts by channel, city and age group with roll-up subtotals.

    ``level`` 0 groups by all three, 1 by channel and city, 2 by channel and
    3 is the grand total.  Rolled-up columns are NULL; ``grouping_id`` tells
    them apart from real NULL values.
    """
    out = claims.rollup("acquisition_channel", "city", "age_group").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("claim_rows"),
        F.sum("claim_amount").cast("bigint").alias("claim_amount"),
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return out.select(
        level.cast("int").alias("level"),
        "acquisition_channel",
        "city",
        "age_group",
        "claim_rows",
        "claim_amount",
    )


def top_policies(figures: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` policies with the largest claim total (ties by policy id)."""
    order = [F.col("total_claim_amount").desc(), F.col("policy_id").asc()]
    top = (
        figures.where(F.col("policy_id").isNotNull() & F.col("total_claim_amount").isNotNull())
        .orderBy(*order)
        .limit(n)
    )
    # A global window over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "policy_id",
        "total_claims",
        "total_claim_amount",
    )


def claim_bands(claims: DataFrame) -> DataFrame:
    """Histogram of non-NULL claim amounts in fixed bands with count and total."""
    a = F.col("claim_amount")
    band = F.when(a < 0, "negative")
    for label, _low, high in CLAIM_BANDS:
        band = band.when(a <= high, label)
    band = band.otherwise("1000000+")
    return claims.where(a.isNotNull()).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("claims"), F.sum(a).cast("bigint").alias("claim_amount")
    )


def claim_outliers(claims: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Claim rows above their policy's mean by more than ``sigmas`` population
    standard deviations.  Per-policy moments are one partial aggregation,
    attached back with a size-checked join."""
    rows = claims.where(F.col("policy_id").isNotNull() & F.col("claim_amount").isNotNull()).select(
        "policy_id", "sale_id", "claim_amount"
    )
    moments = rows.groupBy("policy_id").agg(
        F.avg("claim_amount").alias("policy_mean"),
        F.stddev_pop("claim_amount").alias("policy_stddev"),
    )
    j = attach_by_key(rows, moments, ["policy_id"], how="inner")
    return j.where(
        F.col("claim_amount") > F.col("policy_mean") + F.lit(sigmas) * F.col("policy_stddev")
    )


def claim_quantiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile claim amount per policy.

    ``percentile_approx`` keeps a mergeable sketch per policy, so a hot
    policy is summarised per task; the rank error is at most 1/accuracy of
    the group size (0.01% at the default).
    """
    rows = claims.where(F.col("claim_amount").isNotNull())
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("policy_id").agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
    return agg.select(
        "policy_id",
        "claims",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def top_cities_by_rows(claims: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with the most claim rows.

    The per-city row count is exact (a partial aggregation, cheap because
    cities are few); the top ``n`` are then taken, ties by city text.
    """
    counts = claims.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("claim_rows_estimate")
    )
    order = [F.col("claim_rows_estimate").desc(), F.col("city").asc()]
    top = counts.orderBy(*order).limit(n)
    # A global window over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "city",
        "claim_rows_estimate",
    )


def approx_customers_by(df: DataFrame, *keys: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer codes per group (HyperLogLog++, relative
    standard deviation ``rsd``).  The sketches merge across tasks, so no
    group is gathered in one place."""
    return (
        df.where(F.col("customer_code").isNotNull())
        .groupBy(*keys)
        .agg(F.approx_count_distinct("customer_code", rsd).alias("customers_estimate"))
    )


# Jobs over a data root holding the policy_sales table.


def city_age_group_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows per city by age group label."""
    return city_age_matrix(bronze_claims(spark, root))


def channel_city_age_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows and amounts with subtotals over channel, city and age group."""
    return channel_city_age_rollup(bronze_claims(spark, root))


def top_policies_by_claim_amount(spark: SparkSession, root: str) -> DataFrame:
    """The ten policies with the largest total claim amount."""
    return top_policies(policy_claim_figures(bronze_claims(spark, root)), 10)


def claim_amount_bands(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of claim amounts in fixed bands."""
    return claim_bands(bronze_claims(spark, root))


def claim_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows more than three standard deviations above their policy's mean."""
    return claim_outliers(bronze_claims(spark, root))


def approx_claim_quantiles_by_policy(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile claim amount per policy."""
    return claim_quantiles(bronze_claims(spark, root))


def approx_top_cities_by_claims(spark: SparkSession, root: str) -> DataFrame:
    """The ten cities with the most claim rows."""
    return top_cities_by_rows(bronze_claims(spark, root))


def approx_distinct_customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per city over all sale records."""
    return approx_customers_by(policy_sales(spark, root).select("city", "customer_code"), "city")


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per sale month over all sale records."""
    d = iso_calendar_date(F.col("sale.sale_date"))
    sales = policy_sales(spark, root).select(
        "customer_code", F.year(d).alias("year"), F.month(d).alias("month")
    )
    return approx_customers_by(sales, "year", "month")
