"""Customer, distribution, monthly and retention figures over claim rows.

All inputs are claim-grain rows (bronze by default), so "customer" counts
here count claim rows unless the name says distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.dates import iso_calendar_date, month_index
from claimlake.operators.transforms import filter_period
from claimlake.plans.layers import bronze_claims
from claimlake.sources.files import checkpoint_table
from claimlake.sqlparts import BRONZE_CTE, iso_date_sql

# DuckDB reference SQL stating what each job returns.
_ROWS_BY_SQL = BRONZE_CTE + " SELECT {d}, count(customer_code) AS customer_count FROM bronze GROUP BY {d}"
_DISTINCT_BY_SQL = (
    BRONZE_CTE + " SELECT {d}, count(DISTINCT customer_code) AS customer_count FROM bronze GROUP BY {d}"
)
GOLD_AGE_GROUP_DISTRIBUTION_SQL = _ROWS_BY_SQL.format(d="age_group")
GOLD_CHANNEL_DISTRIBUTION_SQL = _ROWS_BY_SQL.format(d="acquisition_channel")
GOLD_CITY_DISTRIBUTION_SQL = _ROWS_BY_SQL.format(d="city")
DISTINCT_CUSTOMERS_BY_AGE_GROUP_SQL = _DISTINCT_BY_SQL.format(d="age_group")
DISTINCT_CUSTOMERS_BY_CHANNEL_SQL = _DISTINCT_BY_SQL.format(d="acquisition_channel")
DISTINCT_CUSTOMERS_BY_CITY_SQL = _DISTINCT_BY_SQL.format(d="city")

TOTAL_CUSTOMERS_SQL = (
    BRONZE_CTE
    + " SELECT count(DISTINCT customer_code) + max(CASE WHEN customer_code IS NULL THEN 1 ELSE 0 END)"
    " AS total_customers FROM bronze"
)

MONTHLY_REVENUE_CUSTOMERS_SQL = f"""{BRONZE_CTE}, m AS (SELECT *, {iso_date_sql('sale_date')} AS d FROM bronze)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(sum(revenue_amt) AS BIGINT) AS total_revenue, count(customer_code) AS total_customers
FROM m GROUP BY ALL"""

_RATIO_SQL = """WITH monthly AS ({monthly}),
c AS (SELECT
  (SELECT total_customers FROM monthly WHERE year = {py} AND month = {pm}) AS previous_customers,
  (SELECT total_customers FROM monthly WHERE year = {cy} AND month = {cm}) AS current_customers)
SELECT {echo} previous_customers, current_customers,
  CASE WHEN previous_customers <> 0 THEN current_customers / previous_customers * 100 END
    AS customer_retention_rate
FROM c"""

RETENTION_RATE_FEB_MAR_2023_SQL = _RATIO_SQL.format(
    monthly=MONTHLY_REVENUE_CUSTOMERS_SQL, py=2023, pm=2, cy=2023, cm=3, echo=""
)
RETENTION_RATE_BY_PERIOD_SQL = _RATIO_SQL.format(
    monthly=MONTHLY_REVENUE_CUSTOMERS_SQL, py=2023, pm=2, cy=2023, cm=3,
    echo="2023 AS previous_year, 2 AS previous_month, 2023 AS current_year, 3 AS current_month,",
)

_CUSTOMER_MONTHS_SQL = f"""{BRONZE_CTE}, cm AS (
  SELECT DISTINCT customer_code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM (SELECT customer_code, {iso_date_sql('sale_date')} AS d FROM bronze)
  WHERE customer_code IS NOT NULL AND d IS NOT NULL)"""

COHORT_RETENTION_RATE_SQL = f"""{_CUSTOMER_MONTHS_SQL},
p AS (SELECT customer_code FROM cm WHERE year = 2023 AND month = 2),
c AS (SELECT customer_code FROM cm WHERE year = 2023 AND month = 3),
n AS (SELECT (SELECT count(*) FROM p) AS previous_customers,
             (SELECT count(*) FROM p WHERE customer_code IN (SELECT customer_code FROM c)) AS retained_customers)
SELECT previous_customers, retained_customers,
  CASE WHEN previous_customers <> 0 THEN retained_customers / previous_customers * 100 END
    AS customer_retention_rate
FROM n"""

MONTHLY_POLICY_CLAIM_KPIS_SQL = f"""{BRONZE_CTE}, m AS (SELECT *, {iso_date_sql('sale_date')} AS d FROM bronze)
SELECT policy_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  count(*) AS total_claims, CAST(sum(claim_amount) AS BIGINT) AS total_claim_amount,
  avg(claim_amount) AS avg_claim_amount
FROM m GROUP BY ALL"""

MONTHLY_COHORT_RETENTION_SERIES_SQL = f"""{_CUSTOMER_MONTHS_SQL},
x AS (SELECT a.year, a.month, a.customer_code,
        EXISTS (SELECT 1 FROM cm b WHERE b.customer_code = a.customer_code
                AND b.year * 12 + b.month = a.year * 12 + a.month + 1) AS returned
      FROM cm a)
SELECT year, month, count(*) AS customers, count(*) FILTER (WHERE returned) AS retained,
  count(*) FILTER (WHERE returned) / count(*) * 100 AS retention_rate
FROM x GROUP BY year, month"""


def customer_rows_by(claims: DataFrame, dimension: str, distinct: bool = False) -> DataFrame:
    """Per value of ``dimension`` (exact text, NULL its own group): claim rows
    with a known customer, or distinct customers when ``distinct`` is set."""
    counter = F.count_distinct("customer_code") if distinct else F.count("customer_code")
    return claims.groupBy(dimension).agg(counter.alias("customer_count"))


def distinct_customer_total(claims: DataFrame) -> DataFrame:
    """Distinct customer codes, with NULL counted as one value when present."""
    # A struct wrapping a NULL code is itself not NULL, so it is counted.
    return claims.agg(F.count_distinct(F.struct("customer_code")).alias("total_customers"))


def with_sale_month(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Adds ``year`` and ``month`` of the ISO sale date (NULL when unreadable)."""
    d = iso_calendar_date(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d)})


def monthly_revenue(claims: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Per year and month of the sale date: summed revenue and claim rows with a customer."""
    d = iso_calendar_date(date_col)
    return claims.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum("revenue_amt").cast("bigint").alias("total_revenue"),
        F.count("customer_code").alias("total_customers"),
    )


def _is_month(year: int, month: int) -> Column:
    return (F.col("year") == year) & (F.col("month") == month)


def ratio_retention(
    monthly: DataFrame, previous: tuple[int, int], current: tuple[int, int]
) -> DataFrame:
    """One row: the two months' customer row counts and current / previous * 100.

    A missing month gives a NULL count, and a NULL or zero previous count a
    NULL rate; the lookup never fails.  The (tiny) monthly table is saved, so
    that its two lookups do not compute it twice.
    """
    monthly = checkpoint_table(monthly)
    found = [
        period_lookup(monthly, *month).select(F.col("total_customers").alias(name))
        for name, month in (("previous_customers", previous), ("current_customers", current))
    ]
    counts = found[0].unionByName(found[1], allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("previous_customers", "current_customers")]
    )
    rate = F.when(
        F.col("previous_customers") != 0,
        F.col("current_customers") / F.col("previous_customers") * 100,
    ).cast("double")
    return counts.withColumn("customer_retention_rate", rate)


def retention_rate(
    claims: DataFrame,
    previous: tuple[int, int],
    current: tuple[int, int],
    method: str = "ratio",
) -> DataFrame:
    """Customer retention between two months.

    ``ratio`` compares the months' customer row counts (current / previous
    * 100, can exceed 100); ``cohort`` gives the share of the previous
    month's distinct customers seen again in the current month.
    """
    if method == "ratio":
        return ratio_retention(monthly_revenue(claims), previous, current)
    if method == "cohort":
        return cohort_retention(claims, previous, current)
    raise ValueError(f"unknown retention method: {method}")


def period_lookup(monthly: DataFrame, year: int, month: int) -> DataFrame:
    """The row of one month of a monthly table, or no row; year and month are its key."""
    return filter_period(monthly, year, month).limit(1)


def cohort_retention(
    claims: DataFrame, previous: tuple[int, int], current: tuple[int, int]
) -> DataFrame:
    """Share of the previous month's distinct customers seen again in the current month.

    One aggregation per customer (with a map-side partial step, so a hot
    customer is combined before the shuffle) marks presence in each month;
    a global sum then counts.
    """
    rows = with_sale_month(claims).where(
        F.col("customer_code").isNotNull() & (_is_month(*previous) | _is_month(*current))
    )
    per_customer = rows.groupBy("customer_code").agg(
        F.max(_is_month(*previous).cast("int")).alias("in_prev"),
        F.max(_is_month(*current).cast("int")).alias("in_cur"),
    )
    counts = per_customer.agg(
        F.coalesce(F.sum("in_prev"), F.lit(0)).cast("bigint").alias("previous_customers"),
        F.coalesce(F.sum(F.col("in_prev") * F.col("in_cur")), F.lit(0)).cast("bigint").alias(
            "retained_customers"
        ),
    )
    rate = F.when(
        F.col("previous_customers") != 0,
        F.col("retained_customers") / F.col("previous_customers") * 100,
    ).cast("double")
    return counts.withColumn("customer_retention_rate", rate)


def next_month_retention_series(claims: DataFrame) -> DataFrame:
    """For every month with customers: distinct customers, how many return the
    next calendar month, and that share in percent.

    Customer-months are made distinct first (a partial aggregation), then
    each customer-month looks up its successor month with an equi-join on
    (customer, month index + 1); both sides hold distinct pairs, so no key is
    hot.
    """
    cm = (
        with_sale_month(claims)
        .where(F.col("customer_code").isNotNull() & F.col("month").isNotNull())
        .select("customer_code", month_index("year", "month").alias("mi"))
        .distinct()
    )
    nxt = cm.select("customer_code", (F.col("mi") - 1).alias("mi"), F.lit(1).alias("returned"))
    marked = cm.join(nxt, ["customer_code", "mi"], "left")
    out = marked.groupBy("mi").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("returned").alias("retained"),
    )
    return out.select(
        F.floor(F.col("mi") / 12).cast("int").alias("year"),
        (F.col("mi") % 12 + 1).cast("int").alias("month"),
        "customers",
        "retained",
        (F.col("retained") / F.col("customers") * 100).cast("double").alias("retention_rate"),
    )


def monthly_policy_figures(claims: DataFrame) -> DataFrame:
    """Per policy id and sale month: claim rows, summed and mean amount.

    The gold policy figures as a monthly series; one aggregation with a
    map-side partial step.
    """
    d = iso_calendar_date("sale_date")
    return claims.groupBy("policy_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("claim_amount").cast("bigint").alias("total_claim_amount"),
        F.avg("claim_amount").alias("avg_claim_amount"),
    )


# Jobs over a data root holding the policy_sales table.


def gold_age_group_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows with a known customer per age group label."""
    return customer_rows_by(bronze_claims(spark, root), "age_group")


def gold_channel_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows with a known customer per acquisition channel."""
    return customer_rows_by(bronze_claims(spark, root), "acquisition_channel")


def gold_city_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows with a known customer per city."""
    return customer_rows_by(bronze_claims(spark, root), "city")


def distinct_customers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers with a claim row per age group label."""
    return customer_rows_by(bronze_claims(spark, root), "age_group", distinct=True)


def distinct_customers_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers with a claim row per acquisition channel."""
    return customer_rows_by(bronze_claims(spark, root), "acquisition_channel", distinct=True)


def distinct_customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers with a claim row per city."""
    return customer_rows_by(bronze_claims(spark, root), "city", distinct=True)


def total_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers with at least one claim row (NULL counts once)."""
    return distinct_customer_total(bronze_claims(spark, root))


def monthly_revenue_customers(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and customer rows per sale month at claim grain."""
    return monthly_revenue(bronze_claims(spark, root))


def retention_rate_feb_mar_2023(spark: SparkSession, root: str) -> DataFrame:
    """Ratio retention from February to March 2023."""
    return ratio_retention(monthly_revenue_customers(spark, root), (2023, 2), (2023, 3))


def retention_rate_by_period(
    spark: SparkSession,
    root: str,
    previous: tuple[int, int] = (2023, 2),
    current: tuple[int, int] = (2023, 3),
) -> DataFrame:
    """Ratio retention between any two months, echoing the two periods."""
    out = ratio_retention(monthly_revenue_customers(spark, root), previous, current)
    return out.select(
        F.lit(previous[0]).alias("previous_year"),
        F.lit(previous[1]).alias("previous_month"),
        F.lit(current[0]).alias("current_year"),
        F.lit(current[1]).alias("current_month"),
        "previous_customers",
        "current_customers",
        "customer_retention_rate",
    )


def cohort_retention_rate(
    spark: SparkSession,
    root: str,
    previous: tuple[int, int] = (2023, 2),
    current: tuple[int, int] = (2023, 3),
) -> DataFrame:
    """Share of the previous month's distinct customers seen again in the current month."""
    return cohort_retention(bronze_claims(spark, root), previous, current)


def monthly_cohort_retention_series(spark: SparkSession, root: str) -> DataFrame:
    """Next-month retention of distinct customers for every month."""
    return next_month_retention_series(bronze_claims(spark, root))


def monthly_policy_claim_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Policy claim figures per sale month over bronze claim rows."""
    return monthly_policy_figures(bronze_claims(spark, root))
