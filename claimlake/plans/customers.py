"""Customer-level reports: lifetime value, ranking, repeat purchase,
purchase cohorts and the order of each customer's sales.

Per-customer work is an aggregation keyed by customer with a map-side
partial step, so a customer with a very large share of the sales is
combined per task before any shuffle.  Ordering a customer's sales uses the
range-partitioned sequence operator instead of a window over the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.arrays import array_sum_non_null
from claimlake.functions.dates import layout_calendar_date, month_index
from claimlake.functions.text import canonical_text, label_or_unknown, strip_ws, upper_ascii
from claimlake.operators.joins import attach_by_key
from claimlake.operators.sequence import sequence_within_groups
from claimlake.plans.revenue import distinct_sales
from claimlake.sources.files import checkpoint_table
from claimlake.sources.tables import policy_plans, policy_sales
from claimlake.sqlparts import CANONICAL_CITY_SQL, DISTINCT_SALES_CTE, layout_date_sql

# DuckDB reference SQL stating what each job returns.
CUSTOMER_LIFETIME_VALUE_SQL = f"""{DISTINCT_SALES_CTE},
c AS (SELECT customer_code, count(*) AS sales,
        CAST(coalesce(sum(revenue.revenue_amt), 0) AS BIGINT) AS total_revenue,
        CAST(coalesce(sum(coalesce(list_sum(claims), 0)), 0) AS BIGINT)
          AS total_claim_amount,
        min({layout_date_sql('sale.sale_date')}) AS first_sale_date,
        max({layout_date_sql('sale.sale_date')}) AS last_sale_date
      FROM sales WHERE customer_code IS NOT NULL GROUP BY customer_code)
SELECT customer_code, sales, total_revenue, total_claim_amount,
  total_revenue - total_claim_amount AS net_value, first_sale_date, last_sale_date FROM c"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""WITH v AS ({CUSTOMER_LIFETIME_VALUE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_code) AS INTEGER) AS rank,
  customer_code, sales, total_revenue
FROM v ORDER BY total_revenue DESC, customer_code LIMIT 100"""

REPEAT_CUSTOMER_RATE_BY_CHANNEL_SQL = """
WITH s AS (SELECT * FROM policy_sales WHERE customer_code IS NOT NULL AND sale.sale_id IS NOT NULL),
r AS (SELECT customer_code, count(DISTINCT sale.sale_id) >= 2 AS is_repeat FROM s GROUP BY 1),
ch AS (SELECT DISTINCT CASE WHEN lower(trim(acquisition_channel)) IS NULL
          OR lower(trim(acquisition_channel)) = '' THEN 'unknown'
          ELSE lower(trim(acquisition_channel)) END AS channel, customer_code FROM s)
SELECT channel, count(*) AS customers, count(*) FILTER (WHERE is_repeat) AS repeat_customers,
  count(*) FILTER (WHERE is_repeat) / count(*) AS repeat_rate
FROM ch JOIN r USING (customer_code) GROUP BY channel"""

FIRST_PURCHASE_COHORTS_SQL = f"""
WITH s AS (SELECT customer_code, {layout_date_sql('sale.sale_date')} AS d FROM policy_sales
           WHERE customer_code IS NOT NULL),
cm AS (SELECT DISTINCT customer_code, year(d) * 12 + month(d) - 1 AS mi FROM s WHERE d IS NOT NULL),
f AS (SELECT customer_code, min(mi) AS ci FROM cm GROUP BY 1),
sz AS (SELECT ci, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(floor(f.ci / 12) AS INTEGER) AS cohort_year, CAST(f.ci % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(cm.mi - f.ci AS INTEGER) AS months_since, count(*) AS active_customers, any_value(sz.cohort_size) AS cohort_size
FROM cm JOIN f USING (customer_code) JOIN sz ON sz.ci = f.ci
GROUP BY f.ci, cm.mi - f.ci"""

CUSTOMER_SALE_SEQUENCE_SQL = f"""
WITH s AS (SELECT DISTINCT customer_code, sale.sale_id AS sale_id,
             {layout_date_sql('sale.sale_date')} AS sale_date_parsed
           FROM policy_sales WHERE customer_code IS NOT NULL AND sale.sale_id IS NOT NULL)
SELECT customer_code, sale_id, sale_date_parsed,
  CAST(row_number() OVER w AS INTEGER) AS sale_seq,
  CAST(sale_date_parsed - lag(sale_date_parsed) OVER w AS INTEGER) AS days_since_previous
FROM s WHERE sale_date_parsed IS NOT NULL
WINDOW w AS (PARTITION BY customer_code ORDER BY sale_date_parsed, sale_id)"""


POLICY_CROSS_SELL_SQL = """
WITH h AS (SELECT DISTINCT s.customer_code, p.policy_id FROM policy_sales s JOIN policy_plans p ON upper(trim(s.policy_id)) = p.policy_id
           WHERE s.customer_code IS NOT NULL),
n AS (SELECT policy_id, count(*) AS holders FROM h GROUP BY 1),
c AS (SELECT a.policy_id, b.policy_id AS other_policy_id, count(*) AS customers
      FROM h a JOIN h b ON a.customer_code = b.customer_code AND a.policy_id <> b.policy_id GROUP BY ALL)
SELECT c.policy_id, other_policy_id, customers, customers / a.holders AS confidence,
  customers / a.holders / (b.holders / (SELECT count(DISTINCT customer_code) FROM h)) AS lift
FROM c JOIN n a ON a.policy_id = c.policy_id JOIN n b ON b.policy_id = other_policy_id"""

CUSTOMER_PROFILE_HISTORY_SQL = f"""
WITH c AS (SELECT customer_code, {layout_date_sql('sale.sale_date')} AS d, sale.sale_id AS id, {CANONICAL_CITY_SQL} AS city, age_group
           FROM policy_sales WHERE customer_code IS NOT NULL AND age_group IS NOT NULL),
p AS (SELECT * FROM c WHERE d IS NOT NULL AND city <> ''
      QUALIFY row_number() OVER (PARTITION BY customer_code, d ORDER BY id DESC NULLS LAST, city DESC, age_group DESC) = 1),
s AS (SELECT * FROM p QUALIFY (city, age_group) IS DISTINCT FROM lag((city, age_group)) OVER (PARTITION BY customer_code ORDER BY d))
SELECT customer_code, city AS canonical_city, age_group, d AS valid_from,
  lead(d) OVER (PARTITION BY customer_code ORDER BY d) - 1 AS valid_to FROM s"""


def lifetime_value(sales: DataFrame) -> DataFrame:
    """Per customer: records, revenue, claims paid, net value, first and last sale date."""
    d = layout_calendar_date(F.col("sale.sale_date"))
    agg = sales.where(F.col("customer_code").isNotNull()).groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("revenue.revenue_amt"), F.lit(0)).cast("bigint").alias("total_revenue"),
        F.coalesce(F.sum(array_sum_non_null("claims")), F.lit(0)).cast("bigint").alias(
            "total_claim_amount"
        ),
        F.min(d).alias("first_sale_date"),
        F.max(d).alias("last_sale_date"),
    )
    return agg.select(
        "customer_code",
        "sales",
        "total_revenue",
        "total_claim_amount",
        (F.col("total_revenue") - F.col("total_claim_amount")).alias("net_value"),
        "first_sale_date",
        "last_sale_date",
    )


def top_by_revenue(values: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest revenue, ties by customer code.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of
    those; the rank is numbered over the ``n`` rows that remain.
    """
    order = [F.col("total_revenue").desc(), F.col("customer_code").asc()]
    top = values.orderBy(*order).limit(n)
    # A global window over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_code",
        "sales",
        "total_revenue",
    )


def repeat_rate_by_channel(raw: DataFrame) -> DataFrame:
    """Per normalised channel: customers, those with two or more distinct sales, and the share."""
    rows = raw.where(F.col("customer_code").isNotNull() & F.col("sale.sale_id").isNotNull())
    repeat = rows.groupBy("customer_code").agg(
        (F.count_distinct("sale.sale_id") >= 2).alias("is_repeat")
    )
    channels = rows.select(
        label_or_unknown("acquisition_channel").alias("channel"), "customer_code"
    ).distinct()
    j = channels.join(repeat, "customer_code")
    out = j.groupBy("channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("is_repeat"), 1)).alias("repeat_customers"),
    )
    return out.withColumn(
        "repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double")
    )


def purchase_cohorts(raw: DataFrame) -> DataFrame:
    """Customers grouped by month of first purchase, with active customers per later month.

    Customer-months are made distinct first; a window per customer then sees
    at most one row per calendar month, however many sales the customer has.
    """
    d = layout_calendar_date(F.col("sale.sale_date"))
    cm = (
        raw.where(F.col("customer_code").isNotNull())
        .select("customer_code", d.alias("d"))
        .where(F.col("d").isNotNull())
        .select("customer_code", month_index(F.year("d"), F.month("d")).alias("mi"))
        .distinct()
    )
    first = cm.withColumn("ci", F.min("mi").over(Window.partitionBy("customer_code")))
    g = first.groupBy("ci", (F.col("mi") - F.col("ci")).alias("ms")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("ms") == 0, F.col("active_customers"))).over(Window.partitionBy("ci"))
    return g.select(
        F.floor(F.col("ci") / 12).cast("int").alias("cohort_year"),
        (F.col("ci") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("ms").cast("int").alias("months_since"),
        "active_customers",
        size.alias("cohort_size"),
    )


def sale_sequence(raw: DataFrame) -> DataFrame:
    """Each customer's distinct sales numbered in date order, with days since the previous one."""
    d = layout_calendar_date(F.col("sale.sale_date"))
    events = (
        raw.where(F.col("customer_code").isNotNull() & F.col("sale.sale_id").isNotNull())
        .select("customer_code", F.col("sale.sale_id").alias("sale_id"), d.alias("sale_date_parsed"))
        .where(F.col("sale_date_parsed").isNotNull())
        .distinct()
    )
    seq = sequence_within_groups(
        events,
        "customer_code",
        ["sale_date_parsed", "sale_id"],
        carry="sale_date_parsed",
        seq_name="sale_seq",
        prev_name="prev_date",
    )
    return seq.select(
        "customer_code",
        "sale_id",
        "sale_date_parsed",
        "sale_seq",
        F.datediff("sale_date_parsed", "prev_date").cast("int").alias("days_since_previous"),
    )


def cross_sell(raw: DataFrame, plans: DataFrame) -> DataFrame:
    """Per ordered pair of policies: customers who hold both, their share of the first one's holders, and the lift.

    A customer's policies form a set no longer than the catalog.  Equal sets
    are counted first, and pairs are made from the different sets only.
    """
    rows = raw.where("customer_code IS NOT NULL").select("customer_code", upper_ascii(strip_ws("policy_id")).alias("policy_id"))
    held = attach_by_key(rows, plans.select("policy_id").distinct(), ["policy_id"], how="left_semi")
    sets = checkpoint_table(
        held.groupBy("customer_code")
        .agg(F.array_sort(F.collect_set("policy_id")).alias("held"))
        .groupBy("held")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    everyone = sets.agg(F.sum("n")).first()[0]
    single = sets.select("held", "n", F.explode("held").alias("policy_id"))
    holders = single.groupBy("policy_id").agg(F.sum("n").alias("holders"))
    pairs = (
        single.select("n", "policy_id", F.explode("held").alias("other_policy_id"))
        .where("policy_id != other_policy_id")
        .groupBy("policy_id", "other_policy_id")
        .agg(F.sum("n").alias("customers"))
    )
    others = holders.toDF("other_policy_id", "_other_holders")
    confidence = F.col("customers") / F.col("holders")
    return (
        pairs.join(holders, "policy_id")
        .join(others, "other_policy_id")
        .select(
            "policy_id",
            "other_policy_id",
            "customers",
            confidence.alias("confidence"),
            (confidence / (F.col("_other_holders") / F.lit(everyone))).alias("lift"),
        )
    )


def profile_history(raw: DataFrame) -> DataFrame:
    """The periods in which a customer kept the same city and age group.

    The newest sale of a date states the profile of that date.  Rows are
    reduced to one per customer and date first, so a window over a customer
    sees no more rows than there are calendar days.
    """
    sales = raw.where("customer_code IS NOT NULL AND age_group IS NOT NULL").select(
        "customer_code",
        "city",
        "age_group",
        F.col("sale.sale_id").alias("sale_id"),
        layout_calendar_date(F.col("sale.sale_date")).alias("valid_from"),
    )
    names = raw.select("city").distinct().select("city", canonical_text("city").alias("canonical_city"))
    known = attach_by_key(sales, names, ["city"]).where("valid_from IS NOT NULL AND canonical_city != ''")
    daily = known.groupBy("customer_code", "valid_from").agg(
        F.max(F.struct("sale_id", "canonical_city", "age_group")).alias("_newest")
    )
    in_order = Window.partitionBy("customer_code").orderBy("valid_from")
    profile = F.struct("canonical_city", "age_group")
    return (
        daily.select("customer_code", "valid_from", "_newest.canonical_city", "_newest.age_group")
        .withColumn("_before", F.lag(profile).over(in_order))
        .where(~F.col("_before").eqNullSafe(profile))
        .select(
            "customer_code",
            "canonical_city",
            "age_group",
            "valid_from",
            F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"),
        )
    )


# Jobs over a data root holding the policy_sales and policy_plans tables.


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: sales, revenue, claims paid, net value and sale date range."""
    return lifetime_value(distinct_sales(policy_sales(spark, root)))


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The hundred customers with the highest total revenue."""
    return top_by_revenue(customer_lifetime_value(spark, root), 100)


def repeat_customer_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Share of each channel's customers who bought more than one policy sale."""
    return repeat_rate_by_channel(policy_sales(spark, root))


def first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """First-purchase cohorts with active customers per later month."""
    return purchase_cohorts(policy_sales(spark, root))


def customer_sale_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Order of each customer's sales with the gap to the previous sale."""
    return sale_sequence(policy_sales(spark, root))


def policy_cross_sell(spark: SparkSession, root: str) -> DataFrame:
    """Policies that the same customers hold together, and how much more often than by chance."""
    return cross_sell(policy_sales(spark, root), policy_plans(spark, root))


def customer_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Which city and age group each customer had from when to when."""
    return profile_history(policy_sales(spark, root))
