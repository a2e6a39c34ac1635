"""Customers of any range of months, and those that two months share, from one stored sketch per month.

A theta sketch keeps a sample of the customers' hashes of bounded size.  Sketches
can be united and intersected, so the sale records are read once, and later
questions read a few hundred kilobytes for each month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.dates import layout_calendar_date
from claimlake.sources.files import saved_table
from claimlake.sources.tables import policy_sales

#: Binary logarithm of the hashes kept: with 2 ** 14 the standard error is 0.8%, and up to that many customers are counted exactly.
SKETCH_SIZE = 14


def month_sketches(sales: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(``year``, ``month``, ``customers``): a sketch of the customers with a sale in each month."""
    date = layout_calendar_date("sale.sale_date")
    rows = sales.select("customer_code", F.year(date).alias("year"), F.month(date).alias("month"))
    known = rows.where("customer_code IS NOT NULL AND year IS NOT NULL")
    return known.groupBy("year", "month").agg(F.theta_sketch_agg("customer_code", size).alias("customers"))


def month_overlaps(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """For each two months, the first not after the last: customers of the whole range, and of both months.

    Each range is one month longer than the one before it, so its sketch is
    a running union.  The number of rows depends on the calendar alone.
    """
    place = F.col("year") * 12 + F.col("month")
    months = sketches.withColumn("_at", place)
    first, last = (months.select(*[F.col(c).alias(f"{name}_{c}") for c in months.columns]) for name in ("first", "last"))
    pairs = first.join(last, F.col("first__at") <= F.col("last__at"))
    so_far = Window.partitionBy("first__at").orderBy("last__at").rowsBetween(Window.unboundedPreceding, 0)
    united = F.theta_union_agg("last_customers", size).over(so_far)
    common = F.theta_intersection("first_customers", "last_customers")
    return pairs.select(
        "first_year", "first_month", "last_year", "last_month",
        F.theta_sketch_estimate(united).alias("range_customers"), F.theta_sketch_estimate(common).alias("common_customers"),
    )


# Job over a data root holding the policy_sales table.


def customer_month_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Stores a sketch per month and answers every pair of months from them."""
    return month_overlaps(saved_table(month_sketches(policy_sales(spark, root)), "month-sketches"))
