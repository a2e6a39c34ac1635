"""Gold figures kept current from day to day, without building the layers again.

Every gold figure is a sum over claim rows.  When a day's feed restates a sale,
the sums of its earlier version are taken away and those of the new one added,
also where it has moved to another policy, city or customer.  Two tables hold
what that needs, with one partition for each day:

* ``sales``    the sums and keys of each sale version, from the day it came on
* ``changes``  what the day changed, for each key of each figure

A day is written in place of its earlier result, and reads only the days before
it, so loading a day again changes nothing and a stopped load is run again.
The gold tables are published from the changes after each load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.arrays import array_sum_non_null
from claimlake.functions.dates import iso_calendar_date, utc_date
from claimlake.operators.joins import attach_by_key
from claimlake.plans.daily import checked_lines, good_versions
from claimlake.plans.feed import ARRIVAL_ORDER
from claimlake.sources.feed import spread_for_parsing
from claimlake.sources.files import saved_table
from claimlake.sources.published import Publisher, published_version
from claimlake.sources.tables import policy_sales, sale_feed
from claimlake.workdir import new_work_dir

#: The key of each stored figure.
FIGURES = {
    "policy": ["policy_id"],
    "age_group": ["age_group"],
    "channel": ["acquisition_channel"],
    "city": ["city"],
    "month": ["year", "month"],
    "customer": ["customer_code"],
}
KEYS = [key for keys in FIGURES.values() for key in keys]
#: Sums over claim rows; ``amounts`` and ``revenues`` count the rows with a value, ``known`` those with a customer.
SUMS = ["claims", "amount", "amounts", "known", "revenue", "revenues"]
#: The partition of the sales history, before every day of the feed.
BEFORE_ALL = "0001-01-01"


def sale_sums(records: DataFrame, *keep: str) -> DataFrame:
    """What each sale record adds to the figures, with their keys and the ``keep`` columns."""
    claims = F.when(F.col("claims").isNull(), 0).otherwise(F.size("claims")).cast("bigint")
    amounts = F.coalesce(F.size(F.filter("claims", lambda c: c.isNotNull())), F.lit(0))
    revenue, date = F.col("revenue.revenue_amt"), iso_calendar_date("sale.sale_date")
    sums = {
        "amount": array_sum_non_null("claims"),
        "amounts": F.greatest(amounts, F.lit(0)).cast("bigint"),
        "known": F.when(F.col("customer_code").isNull(), 0).otherwise(claims).cast("bigint"),
        "revenue": claims * F.coalesce(revenue, F.lit(0)),
        "revenues": F.when(revenue.isNull(), 0).otherwise(claims).cast("bigint"),
    }
    keys = [k for k in KEYS if k not in ("year", "month")]
    return records.select(
        *keep, *keys, F.year(date).alias("year"), F.month(date).alias("month"), claims.alias("claims"),
        *[c.alias(name) for name, c in sums.items()],
    )


def summed_by_figure(events: DataFrame) -> DataFrame:
    """The events' sums for every day, figure and key, all figures in one pass."""
    figure = F.explode(F.array(*map(F.lit, FIGURES))).alias("figure")
    own = [
        F.when(F.col("figure").isin([name for name, keys in FIGURES.items() if key in keys]), F.col(key)).alias(key)
        for key in KEYS
    ]
    rows = events.select("*", figure).select("load_date", "figure", *own, *SUMS)
    summed = rows.groupBy("load_date", "figure", *KEYS).agg(*[F.sum(s).alias(s) for s in SUMS])
    return summed.where(reduce(lambda a, b: a | b, [F.col(s) != 0 for s in SUMS]))


def _write_days(rows: DataFrame, path: str) -> None:
    """Writes the days in ``rows`` in place of their earlier versions; other days stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(path)


def start_figures(history: DataFrame, out: str) -> None:
    """Stores the figures of the sales history, on which the days are built."""
    start = F.lit(BEFORE_ALL).cast("date").alias("load_date")
    sales = sale_sums(history.select("*", F.col("sale.sale_id").alias("sale_id"), start), "load_date", "sale_id")
    _write_days(sales, f"{out}/sales")
    _write_days(summed_by_figure(sales), f"{out}/changes")


def add_days(versions: DataFrame, out: str) -> None:
    """Adds the ``good_versions`` of one day or of several, each day given whole.

    Of several versions of a sale in a day the last to arrive counts.
    """
    spark = versions.sparkSession
    dated = sale_sums(versions.withColumn("load_date", utc_date("received_at")), "load_date", "sale_id", *ARRIVAL_ORDER)
    newest = dated.groupBy("sale_id", "load_date").agg(F.max(F.struct(*ARRIVAL_ORDER, *KEYS, *SUMS)).alias("_v"))
    columns = ["load_date", "sale_id", *KEYS, *SUMS]
    newest = saved_table(newest.select("load_date", "sale_id", *[f"_v.{c}" for c in (*KEYS, *SUMS)]), "day-sales")
    first = newest.groupBy("sale_id").agg(F.min("load_date").alias("_first"))
    stored = spark.read.parquet(f"{out}/sales").select(*columns)
    earlier = attach_by_key(stored, first, ["sale_id"], how="inner").where("load_date < _first")
    last = earlier.groupBy("sale_id").agg(F.max("load_date").alias("load_date"), F.max("_first").alias("_until"))
    replaced = attach_by_key(earlier, last, ["sale_id", "load_date"], how="inner")
    until = F.lead("load_date").over(Window.partitionBy("sale_id").orderBy("load_date"))
    ended = newest.withColumn("_until", until).where("_until IS NOT NULL").unionByName(replaced.drop("_first"))
    taken = ended.select(F.col("_until").alias("load_date"), *KEYS, *[(-F.col(s)).alias(s) for s in SUMS])
    changes = saved_table(summed_by_figure(newest.drop("sale_id").unionByName(taken)), "day-changes")
    _write_days(changes, f"{out}/changes")
    _write_days(newest, f"{out}/sales")


def _with_value(total: str, count: str) -> Column:
    """A sum over rows of which at least one has a value, else NULL."""
    return F.when(F.col(count) > 0, F.col(total))


def current_figures(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The gold tables as of the last day: policy figures, distributions, customer total and months."""
    changes = spark.read.parquet(f"{out}/changes")

    def of(name: str) -> DataFrame:
        rows = changes.where(F.col("figure") == name).groupBy(*FIGURES[name])
        return rows.agg(*[F.sum(s).alias(s) for s in SUMS]).where("claims > 0")

    amount = _with_value("amount", "amounts")
    return {
        "policy_claim_kpis": of("policy").select(
            "policy_id", F.col("claims").alias("total_claims"), amount.alias("total_claim_amount"),
            (amount / F.col("amounts")).alias("avg_claim_amount"),
        ),
        **{name: of(name).select(*FIGURES[name], F.col("known").alias("customer_count")) for name in ("age_group", "channel", "city")},
        "monthly": of("month").select(
            "year", "month", _with_value("revenue", "revenues").alias("total_revenue"), F.col("known").alias("total_customers")
        ),
        "total_customers": of("customer").agg(F.count(F.lit(1)).alias("total_customers")),
    }


def publish_figures(publisher: Publisher, out: str) -> None:
    """Writes the gold tables of the last day, which become visible together."""
    folder = publisher.new_folder()
    for name, table in current_figures(publisher.spark, out).items():
        table.write.parquet(f"{folder}/{name}")
    publisher.publish(folder)


def published_figures(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A gold table as last published in ``root``."""
    return spark.read.parquet(f"{published_version(spark, root).folder}/{name}")


def policy_changes(spark: SparkSession, out: str) -> DataFrame:
    """For every day and policy whose figures changed: the figures after it, and by how much they changed."""
    days = spark.read.parquet(f"{out}/changes").where("figure = 'policy'")
    # A policy has one row a day at most.
    so_far = Window.partitionBy("policy_id").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = {s: F.sum(s).over(so_far) for s in ("claims", "amount", "amounts")}
    running = days.select("load_date", "policy_id", *[t.alias(f"_{s}") for s, t in totals.items()], *[F.col(s) for s in totals])
    amount = _with_value("_amount", "_amounts")
    mean = amount / F.col("_amounts")
    before = [F.col(f"_{s}") - F.col(s) for s in totals]
    amount_before = F.when(before[2] > 0, before[1])
    changed = (F.col("claims") != 0) | ~amount.eqNullSafe(amount_before) | ~mean.eqNullSafe(amount_before / before[2])
    return running.where(changed & (F.col("load_date") > F.lit(BEFORE_ALL).cast("date"))).select(
        "load_date", "policy_id", F.col("_claims").alias("total_claims"), amount.alias("total_claim_amount"),
        mean.alias("avg_claim_amount"), F.col("claims").alias("claims_change"), F.col("amount").alias("amount_change"),
    )


# Job over a data root holding the policy_sales and sale_feed tables.


def gold_figures_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Builds the figures of the sales history, adds all days of the feed, publishes the gold
    tables under ``<out>/gold`` and returns how each day changed the policy figures."""
    out = (out or new_work_dir(spark, "figures")).rstrip("/")
    start_figures(policy_sales(spark, root), out)
    add_days(good_versions(checked_lines(spread_for_parsing(sale_feed(spark, root)))), out)
    publish_figures(Publisher(spark, f"{out}/gold"), out)
    return policy_changes(spark, out)
