"""Sale-grain revenue, premium and claim reports.

These count each sale record once: exact copies of a row collapse, while
rows that differ in any field (restatements) each count.  Duplicate removal
is a hash aggregation over all columns with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.arrays import array_size_or_null, array_sum_non_null
from claimlake.functions.dates import iso_calendar_date, layout_calendar_date, month_index
from claimlake.functions.text import label_or_unknown, strip_ws, upper_ascii
from claimlake.operators.joins import attach_by_key
from claimlake.sources.tables import policy_plans, policy_sales
from claimlake.sqlparts import DISTINCT_SALES_CTE, iso_date_sql, layout_date_sql

_SALE_MONTH = f"{iso_date_sql('sale.sale_date')}"

# DuckDB reference SQL stating what each job returns.
MONTHLY_REVENUE_BY_SALE_SQL = f"""{DISTINCT_SALES_CTE}, m AS (SELECT *, {_SALE_MONTH} AS d FROM sales)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS sales,
  CAST(sum(revenue.revenue_amt) AS BIGINT) AS total_revenue, count(DISTINCT customer_code) AS total_customers
FROM m GROUP BY ALL"""

RUNNING_REVENUE_BY_MONTH_SQL = f"""WITH mr AS ({MONTHLY_REVENUE_BY_SALE_SQL}),
r AS (SELECT year, month, coalesce(total_revenue, 0) AS revenue FROM mr WHERE year IS NOT NULL)
SELECT year, month, revenue,
  CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month) AS BIGINT) AS revenue_ytd
FROM r"""

REVENUE_GROWTH_MONTH_OVER_MONTH_SQL = f"""WITH mr AS ({MONTHLY_REVENUE_BY_SALE_SQL}),
r AS (SELECT year, month, year * 12 + month AS mi, coalesce(total_revenue, 0) AS revenue
      FROM mr WHERE year IS NOT NULL)
SELECT a.year, a.month, a.revenue, b.revenue AS previous_revenue,
  CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue * 100 END AS growth_pct
FROM r a LEFT JOIN r b ON b.mi = a.mi - 1"""

_CLAIM_SUM = "coalesce(list_sum(claims), 0)"

POLICY_LOSS_RATIO_SQL = f"""{DISTINCT_SALES_CTE},
p AS (SELECT policy_id, count(*) AS sales,
        CAST(coalesce(sum(sale.final_premium_amt), 0) AS BIGINT) AS premium,
        CAST(coalesce(sum({_CLAIM_SUM}), 0) AS BIGINT) AS claim_amount
      FROM sales GROUP BY policy_id)
SELECT policy_id, sales, premium, claim_amount,
  CASE WHEN premium <> 0 THEN claim_amount / premium END AS loss_ratio FROM p"""

MONTHLY_POLICY_REVENUE_SQL = f"""{DISTINCT_SALES_CTE}, m AS (SELECT *, {_SALE_MONTH} AS d FROM sales)
SELECT policy_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  count(*) AS sales, CAST(sum(revenue.revenue_amt) AS BIGINT) AS revenue
FROM m GROUP BY ALL"""

_LABEL = "CASE WHEN lower(trim({c})) IS NULL OR lower(trim({c})) = '' THEN 'unknown' ELSE lower(trim({c})) END"

CHANNEL_MONTHLY_MIX_SQL = f"""{DISTINCT_SALES_CTE},
m AS (SELECT *, {_SALE_MONTH} AS d FROM sales),
g AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
        {_LABEL.format(c='acquisition_channel')} AS channel, count(*) AS sales
      FROM m WHERE d IS NOT NULL GROUP BY ALL)
SELECT year, month, channel, sales, sales / sum(sales) OVER (PARTITION BY year, month) AS share FROM g"""

WEEKDAY_WEEKEND_REVENUE_SQL = f"""{DISTINCT_SALES_CTE}
SELECT {_LABEL.format(c='day_type')} AS day_type, count(*) AS sales,
  CAST(sum(revenue.revenue_amt) AS BIGINT) AS revenue, avg(sale.final_premium_amt) AS avg_premium
FROM sales GROUP BY 1"""

PRODUCT_LINE_REVENUE_SQL = f"""{DISTINCT_SALES_CTE}
SELECT coalesce(p.product_line, 'unknown') AS product_line, count(*) AS sales,
  CAST(coalesce(sum(s.sale.final_premium_amt), 0) AS BIGINT) AS premium,
  CAST(coalesce(sum({_CLAIM_SUM.replace('claims', 's.claims')}), 0) AS BIGINT) AS claim_amount
FROM sales s LEFT JOIN policy_plans p ON upper(trim(s.policy_id)) = p.policy_id
GROUP BY 1"""

REVENUE_PREMIUM_MISMATCH_SQL = f"""{DISTINCT_SALES_CTE},
m AS (SELECT *, {_SALE_MONTH} AS d FROM sales
      WHERE revenue.revenue_amt IS NOT NULL AND sale.final_premium_amt IS NOT NULL)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS sales,
  count(*) FILTER (WHERE revenue.revenue_amt <> sale.final_premium_amt) AS mismatched,
  CAST(coalesce(sum(sale.final_premium_amt - revenue.revenue_amt)
       FILTER (WHERE revenue.revenue_amt < sale.final_premium_amt), 0) AS BIGINT) AS shortfall
FROM m GROUP BY ALL"""

LOSS_RATIO_BY_AGE_GROUP_SQL = f"""{DISTINCT_SALES_CTE},
g AS (SELECT age_group, count(*) AS sales,
        CAST(coalesce(sum(sale.final_premium_amt), 0) AS BIGINT) AS premium,
        CAST(coalesce(sum({_CLAIM_SUM}), 0) AS BIGINT) AS claim_amount
      FROM sales GROUP BY age_group)
SELECT age_group, sales, premium, claim_amount,
  CASE WHEN premium <> 0 THEN claim_amount / premium END AS loss_ratio FROM g"""

EARNED_PREMIUM_BY_MONTH_SQL = f"""
WITH s AS (SELECT DISTINCT sale.sale_id AS id, {layout_date_sql('sale.sale_date')} AS d, sale.final_premium_amt AS p FROM policy_sales
           WHERE sale.sale_id IS NOT NULL AND sale.final_premium_amt IS NOT NULL AND {layout_date_sql('sale.sale_date')} IS NOT NULL),
e AS (SELECT last_day(d + CAST(k AS INTEGER)) AS m, sum(p) AS earned FROM s, range(365) r(k) GROUP BY 1),
u AS (SELECT m, earned, (SELECT sum(p) FROM s WHERE d <= e.m) * 365 - sum(earned) OVER (ORDER BY m) AS unearned FROM e)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
  CAST(round(earned / 365) AS BIGINT) AS earned_premium, CAST(round(unearned / 365) AS BIGINT) AS unearned_premium FROM u"""

CLAIMS_PER_SALE_DISTRIBUTION_SQL = f"""{DISTINCT_SALES_CTE}
SELECT CAST(len(claims) AS INTEGER) AS n_claims, count(*) AS sales FROM sales GROUP BY 1"""


def distinct_sales(raw: DataFrame) -> DataFrame:
    """Sale records with exact copies collapsed to one row."""
    return raw.dropDuplicates()


def _with_sale_month(df: DataFrame) -> DataFrame:
    d = iso_calendar_date(F.col("sale.sale_date"))
    return df.withColumns({"year": F.year(d), "month": F.month(d)})


def monthly_sales_revenue(sales: DataFrame) -> DataFrame:
    """Per sale month: records, summed revenue and distinct customers."""
    return _with_sale_month(sales.select("customer_code", "sale", "revenue")).groupBy(
        "year", "month"
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("revenue.revenue_amt").cast("bigint").alias("total_revenue"),
        F.count_distinct("customer_code").alias("total_customers"),
    )


def running_revenue(monthly: DataFrame) -> DataFrame:
    """Monthly revenue (0 when NULL) with its year-to-date running total.

    The window is partitioned by year over a table of one row per month.
    """
    r = monthly.where(F.col("year").isNotNull()).select(
        "year", "month", F.coalesce("total_revenue", F.lit(0)).cast("bigint").alias("revenue")
    )
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return r.withColumn("revenue_ytd", F.sum("revenue").over(w).cast("bigint"))


def revenue_growth(monthly: DataFrame) -> DataFrame:
    """Change of revenue against the previous calendar month, in percent."""
    r = monthly.where(F.col("year").isNotNull()).select(
        "year",
        "month",
        month_index("year", "month").alias("mi"),
        F.coalesce("total_revenue", F.lit(0)).cast("bigint").alias("revenue"),
    )
    prev = r.select((F.col("mi") + 1).alias("mi"), F.col("revenue").alias("previous_revenue"))
    j = r.join(prev, "mi", "left")
    growth = F.when(
        F.col("previous_revenue") != 0,
        (F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue") * 100,
    ).cast("double")
    return j.select("year", "month", "revenue", "previous_revenue", growth.alias("growth_pct"))


def loss_ratio_by(sales: DataFrame, key: str = "policy_id") -> DataFrame:
    """Per value of ``key``: records, premiums written, claims paid and claims / premium."""
    agg = sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("sale.final_premium_amt"), F.lit(0)).cast("bigint").alias("premium"),
        F.coalesce(F.sum(array_sum_non_null("claims")), F.lit(0)).cast("bigint").alias("claim_amount"),
    )
    ratio = F.when(F.col("premium") != 0, F.col("claim_amount") / F.col("premium")).cast("double")
    return agg.withColumn("loss_ratio", ratio)


def revenue_by_policy_month(sales: DataFrame) -> DataFrame:
    """Per policy id and sale month: records and summed revenue."""
    return _with_sale_month(sales.select("policy_id", "sale", "revenue")).groupBy(
        "policy_id", "year", "month"
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("revenue.revenue_amt").cast("bigint").alias("revenue"),
    )


def channel_mix(sales: DataFrame) -> DataFrame:
    """Per sale month and normalised channel: records and their share of the month."""
    g = (
        _with_sale_month(sales.select("acquisition_channel", "sale"))
        .where(F.col("year").isNotNull())
        .groupBy("year", "month", label_or_unknown("acquisition_channel").alias("channel"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    w = Window.partitionBy("year", "month")
    return g.withColumn("share", (F.col("sales") / F.sum("sales").over(w)).cast("double"))


def day_type_revenue(sales: DataFrame) -> DataFrame:
    """Per normalised day type: records, summed revenue and mean final premium."""
    return sales.groupBy(label_or_unknown("day_type").alias("day_type")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("revenue.revenue_amt").cast("bigint").alias("revenue"),
        F.avg("sale.final_premium_amt").alias("avg_premium"),
    )


def product_line_figures(sales: DataFrame, plans: DataFrame) -> DataFrame:
    """Per product line of the matched plan: records, premium and claims.

    Sales are first reduced per normalised policy id (a partial aggregation,
    so the hot plan is combined per task); only that small table meets the
    catalog.
    """
    per_policy = sales.groupBy(upper_ascii(strip_ws("policy_id")).alias("policy_key")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("sale.final_premium_amt").alias("premium"),
        F.sum(array_sum_non_null("claims")).alias("claim_amount"),
    )
    catalog = plans.select(F.col("policy_id").alias("policy_key"), "product_line")
    matched = attach_by_key(per_policy, catalog, ["policy_key"])
    return matched.groupBy(F.coalesce("product_line", F.lit("unknown")).alias("product_line")).agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.coalesce(F.sum("premium"), F.lit(0)).cast("bigint").alias("premium"),
        F.coalesce(F.sum("claim_amount"), F.lit(0)).cast("bigint").alias("claim_amount"),
    )


def premium_shortfall_by_month(sales: DataFrame) -> DataFrame:
    """Per sale month: records, records whose revenue differs from the final
    premium, and the summed shortfall where revenue is lower."""
    rows = _with_sale_month(sales.select("sale", "revenue")).where(
        F.col("revenue.revenue_amt").isNotNull() & F.col("sale.final_premium_amt").isNotNull()
    )
    rev = F.col("revenue.revenue_amt")
    prem = F.col("sale.final_premium_amt")
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(rev != prem, 1)).alias("mismatched"),
        F.coalesce(F.sum(F.when(rev < prem, prem.cast("bigint") - rev)), F.lit(0))
        .cast("bigint")
        .alias("shortfall"),
    )


def claim_count_distribution(sales: DataFrame) -> DataFrame:
    """How many records have each number of claim elements (NULL array its own group)."""
    return sales.groupBy(array_size_or_null("claims").cast("int").alias("n_claims")).agg(
        F.count(F.lit(1)).alias("sales")
    )


def earned_premium(raw: DataFrame, cover: int = 365) -> DataFrame:
    """Per calendar month: premium earned in it, and premium still unearned at its end.

    Each sale earns an equal part of its premium on each of the ``cover`` days
    that begin with its sale date.  Premiums are summed per sale date before
    they are spread over months, so that step has one row per calendar day.
    Sums stay whole numbers, in parts of ``1 / cover``, until the last step.
    """
    sales = raw.select(
        F.col("sale.sale_id").alias("sale_id"),
        layout_calendar_date(F.col("sale.sale_date")).alias("start"),
        F.col("sale.final_premium_amt").alias("premium"),
    )
    per_day = sales.dropna().distinct().groupBy("start").agg(F.sum("premium").alias("premium"))
    end = F.date_add("start", cover - 1)
    months = F.sequence(F.trunc("start", "month"), end, F.expr("INTERVAL 1 MONTH"))
    spread = per_day.select("start", "premium", end.alias("end"), F.explode(months).alias("first"))
    days = F.datediff(F.least("end", F.last_day("first")), F.greatest("start", "first")) + 1
    written = F.when(F.col("start") >= F.col("first"), F.col("premium") * cover).otherwise(0)
    per_month = spread.groupBy("first").agg(F.sum(F.col("premium") * days).alias("earned"), F.sum(written).alias("written"))
    # One row per month, so a window over all of them is small.
    so_far = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    left = per_month.withColumn("unearned", F.sum(F.col("written") - F.col("earned")).over(so_far))

    def rounded(c: str) -> F.Column:
        twice = f"(2 * {c} + {cover})"
        return F.expr(f"({twice} - pmod({twice}, {2 * cover})) div {2 * cover}").cast("bigint")

    return left.select(
        F.year("first").alias("year"),
        F.month("first").alias("month"),
        rounded("earned").alias("earned_premium"),
        rounded("unearned").alias("unearned_premium"),
    )


def sale_reports(raw: DataFrame, plans: DataFrame) -> dict[str, DataFrame]:
    """Every sale-grain report over one shared copy of the distinct sales.

    Removing exact copies is a shuffle of whole rows; a reporting run that
    needs several of these reports pays it once: the distinct sales are
    saved to the shared checkpoint folder and every report reads them.
    """
    from claimlake.sources.files import checkpoint_table

    sales = checkpoint_table(distinct_sales(raw))
    monthly = monthly_sales_revenue(sales)
    return {
        "monthly_revenue_by_sale": monthly,
        "running_revenue_by_month": running_revenue(monthly),
        "revenue_growth_month_over_month": revenue_growth(monthly),
        "policy_loss_ratio": loss_ratio_by(sales, "policy_id"),
        "loss_ratio_by_age_group": loss_ratio_by(sales, "age_group"),
        "monthly_policy_revenue": revenue_by_policy_month(sales),
        "channel_monthly_mix": channel_mix(sales),
        "weekday_weekend_revenue": day_type_revenue(sales),
        "product_line_revenue": product_line_figures(sales, plans),
        "revenue_premium_mismatch": premium_shortfall_by_month(sales),
        "claims_per_sale_distribution": claim_count_distribution(sales),
    }


# Jobs over a data root holding the policy_sales and policy_plans tables.


def monthly_revenue_by_sale(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct customers per sale month, each sale record once."""
    return monthly_sales_revenue(distinct_sales(policy_sales(spark, root)))


def running_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with its year-to-date running total."""
    return running_revenue(monthly_revenue_by_sale(spark, root))


def revenue_growth_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue change in percent."""
    return revenue_growth(monthly_revenue_by_sale(spark, root))


def policy_loss_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Premiums, claims and loss ratio per policy id."""
    return loss_ratio_by(distinct_sales(policy_sales(spark, root)), "policy_id")


def loss_ratio_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Premiums, claims and loss ratio per age group label, each sale record once."""
    return loss_ratio_by(distinct_sales(policy_sales(spark, root)), "age_group")


def monthly_policy_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Records and revenue per policy id and sale month."""
    return revenue_by_policy_month(distinct_sales(policy_sales(spark, root)))


def channel_monthly_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's records and share per sale month."""
    return channel_mix(distinct_sales(policy_sales(spark, root)))


def weekday_weekend_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Records, revenue and mean premium for weekday versus weekend postings."""
    return day_type_revenue(distinct_sales(policy_sales(spark, root)))


def product_line_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Records, premium and claims per product line of the plan catalog."""
    return product_line_figures(distinct_sales(policy_sales(spark, root)), policy_plans(spark, root))


def revenue_premium_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per sale month, records whose revenue differs from the premium, and the shortfall."""
    return premium_shortfall_by_month(distinct_sales(policy_sales(spark, root)))


def claims_per_sale_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many sale records have zero, one, two or more claims."""
    return claim_count_distribution(distinct_sales(policy_sales(spark, root)))


def earned_premium_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Premium earned per calendar month and still unearned at its end, over a year of cover."""
    return earned_premium(policy_sales(spark, root))
