"""Sales with the claim figures of their policy as they were known before the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.dates import layout_calendar_date
from claimlake.functions.text import strip_ws
from claimlake.operators.joins import attach_by_key
from claimlake.sources.tables import claim_movements, policy_sales
from claimlake.sqlparts import layout_date_sql

POLICY_FIGURES_AS_OF_SALE_SQL = f"""WITH s AS (
  SELECT DISTINCT sale.sale_id AS sale_id, upper(regexp_replace(policy_id, '^\\s+|\\s+$', '', 'g')) AS policy_id,
    {layout_date_sql('sale.sale_date')} AS sale_date_parsed FROM policy_sales),
c AS (SELECT claim_id, arg_min(booked_on, movement_no) AS booked_on,
    arg_min(struct_pack(v := claimed_amt), movement_no).v AS amount,
    upper(regexp_replace(arg_min(struct_pack(v := policy_id), movement_no).v, '^\\s+|\\s+$', '', 'g')) AS policy_id
  FROM claim_movements GROUP BY claim_id),
d AS (SELECT DISTINCT policy_id, sale_date_parsed FROM s),
f AS (SELECT d.policy_id, d.sale_date_parsed, count(c.claim_id) AS total_claims,
    CAST(sum(c.amount) AS BIGINT) AS total_claim_amount, avg(c.amount) AS avg_claim_amount
  FROM d LEFT JOIN c ON c.policy_id = d.policy_id AND c.booked_on < d.sale_date_parsed GROUP BY ALL)
SELECT sale_id, policy_id, sale_date_parsed, total_claims, total_claim_amount, avg_claim_amount
FROM s JOIN f USING (policy_id, sale_date_parsed) WHERE sale_id IS NOT NULL"""


def claims_before(sales: DataFrame, claims: DataFrame) -> DataFrame:
    """Adds the figures of all earlier ``claims`` of the policy to each of the ``sales``.

    ``sales`` have ``policy_id`` and ``sale_date_parsed``; ``claims`` have
    ``policy_id``, ``booked_on`` and ``claimed_amt``.  Claims are first summed
    for each policy and day, so running totals pass over days and not over
    claims, and a policy with very many rows costs no more than others.
    """
    amount = F.col("claimed_amt")
    booked = claims.where("policy_id IS NOT NULL").groupBy("policy_id", F.col("booked_on").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).cast("bigint").alias("amount"), F.count(amount).alias("amounts")
    )
    asked = sales.select("policy_id", F.col("sale_date_parsed").alias("day")).distinct()
    days = booked.unionByName(asked, allowMissingColumns=True).groupBy("policy_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("n", "amount", "amounts")]
    )
    earlier = Window.partitionBy("policy_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("amount").over(earlier)
    known = days.select(
        "policy_id", F.col("day").alias("sale_date_parsed"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("total_claims"),
        total.alias("total_claim_amount"), (total / F.sum("amounts").over(earlier)).alias("avg_claim_amount"),
    )
    return attach_by_key(sales, known, ["policy_id", "sale_date_parsed"])


# Job over a data root holding the policy_sales and claim_movements tables.


def policy_figures_as_of_sale(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its policy's claims that were booked before its date, policy ids without case and outer spaces."""
    sales = policy_sales(spark, root).select(
        F.col("sale.sale_id").alias("sale_id"), F.upper(strip_ws("policy_id")).alias("policy_id"),
        layout_calendar_date("sale.sale_date").alias("sale_date_parsed"),
    )
    first = claim_movements(spark, root).groupBy("claim_id").agg(
        F.min(F.struct("movement_no", "booked_on", "policy_id", "claimed_amt")).alias("_m")
    )
    claims = first.select(F.upper(strip_ws("_m.policy_id")).alias("policy_id"), "_m.booked_on", "_m.claimed_amt")
    return claims_before(sales.dropna().distinct(), claims)
