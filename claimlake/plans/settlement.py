"""How long claims take to settle, and claims paid for losses that no sale covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.dates import layout_calendar_date
from claimlake.functions.text import strip_ws
from claimlake.operators.joins import attach_by_key
from claimlake.plans.feed import ingest
from claimlake.plans.register import CLOSED, current_claims, distinct_movements
from claimlake.sources.tables import claim_movements, policy_plans, policy_sales, sale_feed

COVER_DAYS = 365

# DuckDB reference SQL stating what the job returns.
CLAIM_SETTLEMENT_CURVE_SQL = """WITH moves AS (SELECT DISTINCT ON (claim_id, movement_no) * FROM claim_movements),
settled AS (SELECT claim_id, arg_min(booked_on, movement_no) AS done FROM moves
            WHERE lower(trim(status)) IN ('closed', 'rejected') GROUP BY claim_id),
claims AS (SELECT coalesce(p.product_line, 'unknown') AS product_line, s.done IS NOT NULL AS is_settled,
             greatest(coalesce(s.done, (SELECT max(booked_on) FROM claim_movements)) - m.booked_on, 0) AS days
           FROM (SELECT * FROM moves QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY movement_no) = 1) m
           LEFT JOIN settled s USING (claim_id) LEFT JOIN policy_plans p ON p.policy_id = upper(trim(m.policy_id))),
steps AS (SELECT product_line, days, count(*) AS settled,
            (SELECT count(*) FROM claims o WHERE o.product_line = c.product_line AND o.days >= c.days) AS at_risk
          FROM claims c WHERE is_settled GROUP BY ALL)
SELECT product_line, CAST(days AS INTEGER) AS days, at_risk, settled,
  product(1 - settled / at_risk) OVER (PARTITION BY product_line ORDER BY days) AS share_open
FROM steps"""


def settlement_curve(movements: DataFrame, plans: DataFrame) -> DataFrame:
    """Kaplan-Meier curve per product line: the share of claims still open after each number of days.

    A claim runs from its first movement to the first that closes or rejects
    it.  One that never settled counts as open up to the last day of the
    register, and no longer.  Claims whose plan is not in the catalog are
    'unknown'.  Days on which no claim settled have no row.
    """
    last_day = movements.agg(F.max("booked_on")).first()[0]
    closing = F.lower(strip_ws("status")).isin(*CLOSED)
    claims = (
        distinct_movements(movements)
        .groupBy("claim_id")
        .agg(
            F.min(F.struct("movement_no", "booked_on", "policy_id")).alias("_first"),
            F.min(F.when(closing, F.struct("movement_no", "booked_on"))).alias("_settled"),
        )
    )
    end = F.coalesce("_settled.booked_on", F.lit(last_day).cast("date"))
    # Counted per plan and day first; what follows does not grow with the claims.
    days = claims.groupBy(
        F.upper(strip_ws("_first.policy_id")).alias("policy_id"),
        F.greatest(F.datediff(end, "_first.booked_on"), F.lit(0)).alias("days"),
    ).agg(F.count(F.lit(1)).alias("claims"), F.count("_settled").alias("settled"))
    steps = (
        attach_by_key(days, plans.select("policy_id", "product_line"), ["policy_id"])
        .groupBy(F.coalesce("product_line", F.lit("unknown")).alias("product_line"), "days")
        .agg(F.sum("claims").alias("claims"), F.sum("settled").alias("settled"))
    )
    by_days = Window.partitionBy("product_line").orderBy("days")
    at_risk = F.sum("claims").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    still_open = F.product(1 - F.col("settled") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    curve = steps.withColumn("at_risk", at_risk).withColumn("share_open", still_open)
    return curve.where("settled > 0").select("product_line", "days", "at_risk", "settled", "share_open")


def uncovered_claims(claims: DataFrame, sale_dates: DataFrame, cover_days: int = COVER_DAYS) -> DataFrame:
    """Claims whose loss lies in no cover of their sale, why, and what was paid on them.

    ``claims`` has one row per claim; those without a sale id or a loss date
    cannot be judged and are left out.  ``sale_dates`` has (``sale_id``,
    ``sold_on``) rows, several where records of a sale disagree; any of them
    can begin a cover.
    """
    # At most one entry per calendar day, however often a sale was delivered.
    sales = sale_dates.where("sale_id IS NOT NULL").groupBy("sale_id").agg(F.collect_set("sold_on").alias("_sold"))
    judged = attach_by_key(claims.where("sale_id IS NOT NULL AND loss_date IS NOT NULL"), sales, ["sale_id"])
    loss = F.col("loss_date")
    covered = F.exists("_sold", lambda day: (loss >= day) & (loss < F.date_add(day, cover_days)))
    reason = (
        F.when(F.col("_sold").isNull(), "no_sale")
        .when(F.size("_sold") == 0, "no_date")
        .when(loss < F.array_min("_sold"), "before_cover")
        .otherwise("after_cover")
    )
    return judged.where(~F.coalesce(covered, F.lit(False))).select("claim_id", "sale_id", "loss_date", reason.alias("reason"), "paid_amt")


def dated_sales(records: DataFrame) -> DataFrame:
    """(``sale_id``, ``sold_on``) of sale records; an unreadable date is NULL."""
    return records.select(F.col("sale.sale_id").alias("sale_id"), layout_calendar_date("sale.sale_date").alias("sold_on"))


def claim_settlement_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of claims still open by days since they were notified, per product line."""
    return settlement_curve(claim_movements(spark, root), policy_plans(spark, root))


def claims_outside_cover(spark: SparkSession, root: str) -> DataFrame:
    """Claims that neither the sales history nor the inbound feed covers."""
    sale_dates = dated_sales(policy_sales(spark, root)).union(dated_sales(ingest(sale_feed(spark, root))))
    return uncovered_claims(current_claims(claim_movements(spark, root)), sale_dates)
