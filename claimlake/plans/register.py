"""The claim register: the current state of each claim, reserves, projected cost
and reconciliation with the sale records.

A claim has a few movements, numbered in the order in which they were entered.
The one with the greatest number holds the claim's current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.text import strip_ws
from claimlake.sources.files import checkpoint_table, replace_table
from claimlake.sources.tables import claim_movements, policy_sales
from claimlake.workdir import new_work_dir

CLOSED = ("closed", "rejected")
#: What the current movement says of its claim.
STATE = ["sale_id", "policy_id", "loss_date", "status", "claimed_amt", "reserve_amt"]
CLAIM_COLUMNS = [
    "claim_id",
    "sale_id",
    "policy_id",
    "loss_date",
    "status",
    "is_open",
    "movements",
    "first_booked_on",
    "last_booked_on",
    "claimed_amt",
    "paid_amt",
    "reserve_amt",
]

# DuckDB reference SQL stating what each job returns.
_CLAIMS_CTE = """WITH moves AS (SELECT DISTINCT ON (claim_id, movement_no) * FROM claim_movements),
now AS (SELECT *, lower(trim(status)) AS state FROM moves
        QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY movement_no DESC) = 1),
sums AS (SELECT claim_id, count(*) AS movements, min(booked_on) AS first_booked_on, max(booked_on) AS last_booked_on,
           CAST(coalesce(sum(paid_amt), 0) AS BIGINT) AS paid_amt FROM moves GROUP BY claim_id),
claims AS (SELECT claim_id, sale_id, policy_id, loss_date, state AS status,
             coalesce(state NOT IN ('closed', 'rejected'), true) AS is_open, movements, first_booked_on, last_booked_on,
             claimed_amt, sums.paid_amt AS paid_amt, reserve_amt FROM now JOIN sums USING (claim_id))"""

CLAIM_TABLE_SQL = f"{_CLAIMS_CTE} SELECT * FROM claims"

CLAIM_RESERVE_BY_POLICY_SQL = f"""{_CLAIMS_CTE}
SELECT policy_id, count(*) AS claims, count(*) FILTER (WHERE is_open) AS open_claims,
  CAST(coalesce(sum(reserve_amt) FILTER (WHERE is_open), 0) AS BIGINT) AS outstanding_amt,
  CAST(sum(paid_amt) AS BIGINT) AS paid_amt
FROM claims GROUP BY policy_id"""

CLAIM_COST_PROJECTION_SQL = """WITH moves AS (SELECT DISTINCT ON (claim_id, movement_no) * FROM claim_movements),
paid AS (SELECT year(loss_date) * 4 + quarter(loss_date) - 1 AS q, year(booked_on) * 4 + quarter(booked_on) - 1 AS b, paid_amt
         FROM moves WHERE loss_date IS NOT NULL AND paid_amt IS NOT NULL AND b >= q),
grid AS (SELECT q, unnest(range((SELECT max(b) FROM paid) - q + 1)) AS age FROM (SELECT DISTINCT q FROM paid)),
c AS (SELECT q, age, (SELECT coalesce(sum(paid_amt), 0) FROM paid p WHERE p.q = g.q AND p.b - p.q <= g.age) AS paid FROM grid g),
f AS (SELECT a.age, CASE WHEN sum(a.paid) = 0 THEN 1 ELSE CAST(sum(b.paid) AS DOUBLE) / sum(a.paid) END AS factor
      FROM c a JOIN c b ON a.q = b.q AND b.age = a.age + 1 GROUP BY a.age),
latest AS (SELECT q, max(age) AS age, arg_max(paid, age) AS paid FROM c GROUP BY q),
final AS (SELECT *, coalesce((SELECT product(factor) FROM f WHERE f.age >= l.age), 1) AS factor FROM latest l)
SELECT CAST(q // 4 AS INTEGER) AS loss_year, CAST(q % 4 + 1 AS INTEGER) AS loss_quarter, CAST(paid AS BIGINT) AS paid_amt,
  factor AS factor_to_final, paid * factor AS projected_amt FROM final"""

CLAIM_REGISTER_RECONCILIATION_SQL = f"""{_CLAIMS_CTE},
r AS (SELECT sale_id, list_sort(list(claimed_amt)) AS amounts FROM claims
      WHERE sale_id IS NOT NULL AND claimed_amt IS NOT NULL GROUP BY sale_id),
s AS (SELECT sale.sale_id AS sale_id, list_sort(list_filter(coalesce(claims, []), lambda x: x IS NOT NULL)) AS amounts
      FROM policy_sales WHERE sale.sale_id IS NOT NULL),
j AS (SELECT coalesce(r.sale_id, s.sale_id) AS sale_id, coalesce(r.amounts, []) AS register, s.amounts AS record
      FROM r FULL JOIN s ON r.sale_id = s.sale_id),
g AS (SELECT sale_id, any_value(register) AS register, coalesce(bool_or(register = record), false) AS equal,
        coalesce(bool_or(len(record) > 0), false) AS recorded FROM j GROUP BY sale_id)
SELECT sale_id, len(register) AS register_claims, CAST(coalesce(list_sum(register), 0) AS BIGINT) AS register_amt,
  CASE WHEN equal THEN 'matched' WHEN len(register) = 0 THEN 'sale_only' WHEN NOT recorded THEN 'register_only'
    ELSE 'different' END AS result
FROM g WHERE len(register) > 0 OR recorded"""


def distinct_movements(movements: DataFrame) -> DataFrame:
    """Each movement once, laid out by claim, so that sums per claim need no further shuffle."""
    return movements.repartition("claim_id").dropDuplicates(["claim_id", "movement_no"])


def current_claims(movements: DataFrame) -> DataFrame:
    """One row per claim: its current state, and its dates and payments over all movements."""
    claims = (
        distinct_movements(movements)
        .groupBy("claim_id")
        .agg(
            F.max(F.struct("movement_no", *STATE)).alias("_now"),
            F.count(F.lit(1)).alias("movements"),
            F.min("booked_on").alias("first_booked_on"),
            F.max("booked_on").alias("last_booked_on"),
            F.coalesce(F.sum("paid_amt"), F.lit(0)).cast("bigint").alias("paid_amt"),
        )
        .select("*", *[F.col("_now").getField(c).alias(c) for c in STATE])
    )
    status = F.lower(strip_ws("status"))
    is_open = F.coalesce(~status.isin(*CLOSED), F.lit(True))
    return claims.withColumns({"status": status, "is_open": is_open}).select(*CLAIM_COLUMNS)


def reserve_by_policy(claims: DataFrame) -> DataFrame:
    """Per policy: claims, open claims, what open ones are still expected to cost, and all payments."""
    outstanding = F.sum(F.when(F.col("is_open"), F.col("reserve_amt")))
    return claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(F.when(F.col("is_open"), 1)).alias("open_claims"),
        F.coalesce(outstanding, F.lit(0)).cast("bigint").alias("outstanding_amt"),
        F.sum("paid_amt").cast("bigint").alias("paid_amt"),
    )


def _quarter(date: str) -> F.Column:
    """Calendar quarters since year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def payment_triangle(movements: DataFrame) -> DataFrame:
    """(``loss_year``, ``loss_quarter``, ``age``, ``paid_amt``): payments on the losses of a quarter
    up to ``age`` quarters later, for every age that the register has reached.

    Payments are summed per loss quarter and age first; what follows has one
    row for each of those.  Payments booked before the loss are left out.
    """
    paid = distinct_movements(movements).where("loss_date IS NOT NULL AND paid_amt IS NOT NULL")
    cells = checkpoint_table(
        paid.select(_quarter("loss_date").alias("q"), (_quarter("booked_on") - _quarter("loss_date")).alias("age"), "paid_amt")
        .where("age >= 0")
        .groupBy("q", "age")
        .agg(F.sum("paid_amt").alias("paid"))
    )
    newest = cells.agg(F.max(F.col("q") + F.col("age"))).first()[0] or 0
    grid = cells.select("q").distinct().select("q", F.explode(F.sequence(F.lit(0), F.lit(newest) - F.col("q"))).alias("age"))
    so_far = Window.partitionBy("q").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(cells, ["q", "age"], "left").select(
        F.floor(F.col("q") / 4).cast("int").alias("loss_year"),
        (F.col("q") % 4 + 1).cast("int").alias("loss_quarter"),
        "age",
        F.coalesce(F.sum("paid").over(so_far), F.lit(0)).cast("bigint").alias("paid_amt"),
    )


def projected_cost(triangle: DataFrame) -> DataFrame:
    """Chain ladder: each loss quarter's payments so far times the growth that older quarters had from its age on."""
    by_age = Window.partitionBy("loss_year", "loss_quarter").orderBy("age")
    steps = triangle.withColumn("_next", F.lead("paid_amt").over(by_age))
    growth = steps.where("_next IS NOT NULL").groupBy("age").agg(F.sum("_next").alias("_to"), F.sum("paid_amt").alias("_from"))
    factor = F.when(F.col("_from") == 0, 1.0).otherwise(F.col("_to") / F.when(F.col("_from") != 0, F.col("_from")))
    # One row per age, so a window over all of them is small.
    onwards = Window.orderBy("age").rowsBetween(0, Window.unboundedFollowing)
    factors = growth.select("age", factor.alias("_factor")).select("age", F.product("_factor").over(onwards).alias("_final"))
    final = F.coalesce("_final", F.lit(1.0))
    return (
        steps.where("_next IS NULL")
        .join(factors, "age", "left")
        .select(
            "loss_year", "loss_quarter", "paid_amt", final.alias("factor_to_final"), (F.col("paid_amt") * final).alias("projected_amt")
        )
    )


def reconcile_register(claims: DataFrame, sales: DataFrame) -> DataFrame:
    """Per sale with a claim amount on either side: whether the register and a row of the sale hold the same amounts.

    Order does not matter, repeats count.  A sale has few claims, so its
    amounts are compared as sorted arrays.
    """
    register = (
        claims.where("sale_id IS NOT NULL AND claimed_amt IS NOT NULL")
        .groupBy("sale_id")
        .agg(F.array_sort(F.collect_list("claimed_amt")).alias("_register"))
    )
    known = F.filter("claims", lambda amount: amount.isNotNull())
    none = F.array().cast("array<int>")
    records = (
        sales.where("sale.sale_id IS NOT NULL")
        .select(F.col("sale.sale_id").alias("sale_id"), F.array_sort(F.coalesce(known, none)).alias("_record"))
        .distinct()
    )
    both = register.join(records, "sale_id", "full").withColumn("_register", F.coalesce("_register", none))
    per_sale = both.groupBy("sale_id").agg(
        F.max("_register").alias("_register"),
        F.coalesce(F.bool_or(F.col("_register") == F.col("_record")), F.lit(False)).alias("_equal"),
        F.coalesce(F.bool_or(F.size("_record") > 0), F.lit(False)).alias("_recorded"),
    )
    n = F.size("_register").cast("bigint")
    total = F.aggregate("_register", F.lit(0).cast("bigint"), lambda a, b: a + b)
    result = (
        F.when(F.col("_equal"), "matched").when(n == 0, "sale_only").when(~F.col("_recorded"), "register_only").otherwise("different")
    )
    return per_sale.where((n > 0) | F.col("_recorded")).select(
        "sale_id", n.alias("register_claims"), total.alias("register_amt"), result.alias("result")
    )


# Jobs over a data root holding the claim_movements and policy_sales tables.


def claim_reserve_by_policy(spark: SparkSession, root: str) -> DataFrame:
    """Open claims, outstanding reserves and payments per policy."""
    return reserve_by_policy(current_claims(claim_movements(spark, root)))


def claim_cost_projection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Projected final cost per loss quarter; the payment triangle is written to ``<out>/payment_triangle``."""
    out = (out or new_work_dir(spark, "projection")).rstrip("/")
    return projected_cost(replace_table(payment_triangle(claim_movements(spark, root)), f"{out}/payment_triangle"))


def claim_register_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Claim amounts of the register against those on the sale records."""
    return reconcile_register(current_claims(claim_movements(spark, root)), policy_sales(spark, root))


def claim_register_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the claim table and its reports under ``out``, each in place of its version before.

    Returns the claim table read back.  Without ``out`` a new folder under the
    shared folder is used.
    """
    out = (out or new_work_dir(spark, "register")).rstrip("/")
    claims = replace_table(current_claims(claim_movements(spark, root)), f"{out}/claims")
    replace_table(reserve_by_policy(claims), f"{out}/reserve_by_policy")
    replace_table(claim_cost_projection(spark, root, out), f"{out}/cost_projection")
    replace_table(reconcile_register(claims, policy_sales(spark, root)), f"{out}/reconciliation")
    return claims
