"""Streaming jobs over the inbound sale feed.

The feed folder is read as a file stream; each micro-batch is handled by a
``foreachBatch`` function that writes its results under a partition named
by the batch id.  Spark's checkpoint records which files each batch read,
so after a stop the stream resumes where it was, and a batch that is
replayed after a crash rewrites exactly its own partition: nothing is lost
or doubled.

A stored line is identified by (file_name, line_no).  Only its first
arrival is processed.  Two modes exist:

* ``exact`` (default): within a batch the earliest copy is kept, and keys
  seen by earlier batches are removed with an anti-join against the
  seen-key table that the earlier batches wrote.  Correct for any layout of
  the source folder; the seen keys are bucketed by file name, so a batch
  reads only the buckets of the files it holds.
* ``state``: Spark's state store drops keys seen before (``dropDuplicates``),
  so each batch costs only its own rows.  The first arrival is then the
  copy of the earliest batch, which is exact when every source file holds
  one delivery and files are read in arrival order one per batch
  (``max_files_per_trigger=1``); copies within one delivery are equal.

Reports that need distinct counts (customers per month, files per day) keep
seen-pair tables the same way, so every figure is exact and the final
answer is a roll-up of per-batch partial results.  Anything a handler
caches is released when its batch ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.functions.dates import iso_calendar_date, utc_date
from claimlake.plans.layers import bronze_layer
from claimlake.schema import RECORD_FIELDS
from claimlake.sources.feed import explode_records, failed_lines, spread_for_parsing, with_line_checks
from claimlake.workdir import new_work_dir

FEED_SCHEMA = "file_name string, line_no int, received_at timestamp, payload string"
LINE_KEY = ["file_name", "line_no"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write_part(df: DataFrame, table: str, batch_id: int) -> None:
    """Writes one batch's rows as its own partition, replacing a replayed one."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


class BatchCache:
    """DataFrames cached while one micro-batch is handled, released at its end."""

    def __init__(self) -> None:
        self._held: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        df = df.persist()
        self._held.append(df)
        return df

    def release(self) -> None:
        for df in self._held:
            df.unpersist()
        self._held.clear()


SEEN_BUCKETS = 256


def _new_keys(
    spark: SparkSession, keys: DataFrame, table: str, batch_id: int, bucket_by: str, buckets: int = SEEN_BUCKETS
) -> DataFrame:
    """Keys of this batch not seen by earlier batches; records them as seen.

    Seen keys are partitioned by a hash bucket of ``bucket_by``, so a batch
    reads only the buckets of its own keys instead of every key seen so far.
    The new keys are read back from the partition just written, so they are
    computed once and a replayed batch sees the same set.
    """
    columns = keys.columns
    keyed = keys.withColumn("bucket", F.pmod(F.xxhash64(bucket_by), F.lit(buckets)).cast("int"))
    fresh = keyed
    if _exists(spark, table):
        # At most ``buckets`` values.
        touched = [r[0] for r in keyed.select("bucket").distinct().collect()]
        # A batch without new keys leaves no data file, so the schema is given.
        seen = (
            spark.read.schema(T.StructType([*keyed.schema.fields, T.StructField("batch_id", T.LongType())]))
            .parquet(table)
            .where((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched))
            .select(*columns, "bucket")
        )
        fresh = keyed.join(seen, [*columns, "bucket"], "left_anti")
    # Dealt out by bucket first, or every task would leave a small file in every bucket.
    dealt = fresh.hint("rebalance", "bucket")
    dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/batch_id={batch_id}")
    return spark.read.schema(keyed.schema).parquet(f"{table}/batch_id={batch_id}").select(*columns)


def first_arrivals(batch: DataFrame, state_root: str, batch_id: int, cache: BatchCache) -> DataFrame:
    """Stored lines of this batch whose (file_name, line_no) arrives for the first time.

    Among copies within the batch the earliest arrival is kept.
    """
    spark = batch.sparkSession
    earliest = batch.groupBy(*LINE_KEY).agg(F.min(F.struct("received_at", "payload")).alias("_v"))
    earliest = cache.keep(earliest.select(*LINE_KEY, "_v.received_at", "_v.payload"))
    fresh = _new_keys(spark, earliest.select(*LINE_KEY), f"{state_root}/seen_lines", batch_id, "file_name")
    return earliest.join(fresh, LINE_KEY, "left_semi")


def run_feed_stream(
    spark: SparkSession,
    feed_path: str,
    out: str,
    handle: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    first_arrival_in_state: bool = False,
) -> None:
    """Processes everything that has arrived in ``feed_path`` and stops.

    Progress is kept in ``<out>/_checkpoint``; calling again with the same
    ``out`` resumes with the files that arrived since.  With
    ``first_arrival_in_state`` repeated lines are dropped by the stream's
    state store before ``handle`` sees the batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(feed_path)
    if first_arrival_in_state:
        stream = stream.dropDuplicates(LINE_KEY)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


# Bronze rows and quarantine.


def _arrivals(batch: DataFrame, out: str, batch_id: int, mode: str, cache: BatchCache) -> DataFrame:
    if mode == "state":
        return spread_for_parsing(batch)
    if mode == "exact":
        return first_arrivals(batch, out, batch_id, cache)
    raise ValueError(f"unknown first-arrival mode: {mode}")


def bronze_handler(out: str, mode: str = "exact") -> Callable[[DataFrame, int], None]:
    """Per batch: bad first-arrival lines to the quarantine table, bronze rows to the bronze table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        cache = BatchCache()
        try:
            lines = cache.keep(_arrivals(batch, out, batch_id, mode, cache))
            bad = failed_lines(with_line_checks(lines), ["file_name", "line_no", "received_at"])
            _write_part(bad, f"{out}/quarantine", batch_id)
            _write_part(bronze_layer(explode_records(lines, keep=[])), f"{out}/bronze", batch_id)
        finally:
            cache.release()

    return handle


def stream_bronze(spark: SparkSession, feed_path: str, out: str, mode: str = "exact", **kw) -> DataFrame:
    """Runs the bronze stream and returns all bronze rows stored so far."""
    run_feed_stream(spark, feed_path, out, bronze_handler(out, mode), first_arrival_in_state=mode == "state", **kw)
    return spark.read.parquet(f"{out}/bronze").drop("batch_id")


# Running per-policy claim figures.


def policy_kpi_handler(out: str, mode: str = "exact") -> Callable[[DataFrame, int], None]:
    """Per batch: partial per-policy sums of the new bronze rows, then the
    current figures rewritten from all partials (one row per policy)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cache = BatchCache()
        try:
            lines = _arrivals(batch, out, batch_id, mode, cache)
            bronze = bronze_layer(explode_records(lines, keep=[]))
            part = bronze.groupBy("policy_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("claim_amount").cast("bigint").alias("amount"),
                F.count("claim_amount").alias("amounts"),
            )
            _write_part(part, f"{out}/partials", batch_id)
        finally:
            cache.release()
        current = policy_kpis_from_partials(spark.read.parquet(f"{out}/partials").drop("batch_id"))
        current.write.mode("overwrite").parquet(f"{out}/current")

    return handle


def policy_kpis_from_partials(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("policy_id").agg(
        F.sum("rows").cast("bigint").alias("total_claims"),
        F.sum("amount").cast("bigint").alias("total_claim_amount"),
        F.sum("amounts").alias("_n"),
    )
    return agg.select(
        "policy_id",
        "total_claims",
        "total_claim_amount",
        F.when(F.col("_n") > 0, F.col("total_claim_amount") / F.col("_n")).cast("double").alias("avg_claim_amount"),
    )


def stream_policy_kpis(spark: SparkSession, feed_path: str, out: str, mode: str = "exact", **kw) -> DataFrame:
    run_feed_stream(spark, feed_path, out, policy_kpi_handler(out, mode), first_arrival_in_state=mode == "state", **kw)
    return policy_kpis_from_partials(spark.read.parquet(f"{out}/partials").drop("batch_id"))


# Running monthly revenue and customers.


def monthly_revenue_handler(out: str) -> Callable[[DataFrame, int], None]:
    """Per batch: partial sums per sale month, then the current figures in
    ``<out>/current``, rewritten from all partials."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cache = BatchCache()
        try:
            recs = explode_records(first_arrivals(batch, out, batch_id, cache), keep=[])
            d = iso_calendar_date(F.col("sale.sale_date"))
            recs = cache.keep(
                recs.select(F.year(d).alias("year"), F.month(d).alias("month"), "customer_code", "revenue")
            )
            part = recs.groupBy("year", "month").agg(
                F.count(F.lit(1)).alias("sales"),
                F.sum("revenue.revenue_amt").cast("bigint").alias("revenue"),
                F.count("revenue.revenue_amt").alias("revenues"),
            )
            pairs = recs.where(F.col("customer_code").isNotNull()).select("year", "month", "customer_code").distinct()
            # NULL months are one group, so they are compared null-safely via a key.
            keyed = pairs.select(
                F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(-1)).alias("ym"), "customer_code"
            )
            fresh = _new_keys(spark, keyed, f"{out}/seen_customers", batch_id, "customer_code")
            new_customers = fresh.groupBy("ym").agg(F.count(F.lit(1)).alias("new_customers"))
            _write_part(part, f"{out}/partials", batch_id)
            _write_part(new_customers, f"{out}/customer_partials", batch_id)
        finally:
            cache.release()
        monthly_revenue_from_partials(spark, out).write.mode("overwrite").parquet(f"{out}/current")

    return handle


def monthly_revenue_from_partials(spark: SparkSession, out: str) -> DataFrame:
    part = _read_table(spark, f"{out}/partials", "year int, month int, sales bigint, revenue bigint, revenues bigint")
    agg = part.groupBy("year", "month").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
    )
    cust = _read_table(spark, f"{out}/customer_partials", "ym int, new_customers bigint").groupBy("ym").agg(
        F.sum("new_customers").cast("bigint").alias("total_customers")
    )
    keyed = agg.withColumn("ym", F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(-1)))
    out_df = keyed.join(cust, "ym", "left")
    return out_df.select(
        "year", "month", "sales", "total_revenue", F.coalesce("total_customers", F.lit(0)).alias("total_customers")
    )


def stream_monthly_revenue(spark: SparkSession, feed_path: str, out: str, **kw) -> DataFrame:
    run_feed_stream(spark, feed_path, out, monthly_revenue_handler(out), **kw)
    return monthly_revenue_from_partials(spark, out)


# Late arrivals per sale month.


def late_arrivals_handler(out: str, late_days: int = 7, mode: str = "exact") -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        cache = BatchCache()
        try:
            lines = _arrivals(batch, out, batch_id, mode, cache)
            recs = explode_records(lines, keep=["received_at"])
            d = iso_calendar_date(F.col("sale.sale_date"))
            lag = F.datediff(utc_date("received_at"), d)
            rows = recs.select(F.year(d).alias("year"), F.month(d).alias("month"), lag.alias("lag")).where(
                F.col("year").isNotNull()
            )
            part = rows.groupBy("year", "month").agg(
                F.count(F.lit(1)).alias("records"),
                F.count(F.when(F.col("lag") > late_days, 1)).alias("late_records"),
                F.max("lag").alias("max_lag_days"),
            )
            _write_part(part, f"{out}/partials", batch_id)
        finally:
            cache.release()

    return handle


def stream_late_arrivals(spark: SparkSession, feed_path: str, out: str, mode: str = "exact", **kw) -> DataFrame:
    run_feed_stream(
        spark, feed_path, out, late_arrivals_handler(out, mode=mode), first_arrival_in_state=mode == "state", **kw
    )
    part = _read_table(spark, f"{out}/partials", "year int, month int, records bigint, late_records bigint, max_lag_days int")
    return part.groupBy("year", "month").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("late_records").cast("bigint").alias("late_records"),
        F.max("max_lag_days").cast("int").alias("max_lag_days"),
    )


# Lines per arrival day (every stored row).


def daily_arrivals_handler(out: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cache = BatchCache()
        try:
            rows = cache.keep(
                with_line_checks(spread_for_parsing(batch)).select(
                    utc_date("received_at").alias("day"), "file_name", "reason"
                )
            )
            part = rows.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), F.count("reason").alias("bad_lines"))
            fresh = _new_keys(
                spark, rows.select("day", "file_name").distinct(), f"{out}/seen_files", batch_id, "file_name"
            )
            _write_part(part, f"{out}/partials", batch_id)
            _write_part(fresh.groupBy("day").agg(F.count(F.lit(1)).alias("files")), f"{out}/file_partials", batch_id)
        finally:
            cache.release()

    return handle


def stream_daily_arrivals(spark: SparkSession, feed_path: str, out: str, **kw) -> DataFrame:
    run_feed_stream(spark, feed_path, out, daily_arrivals_handler(out), **kw)
    part = _read_table(spark, f"{out}/partials", "day date, lines bigint, bad_lines bigint").groupBy("day").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("bad_lines").cast("bigint").alias("bad_lines")
    )
    files = _read_table(spark, f"{out}/file_partials", "day date, files bigint").groupBy("day").agg(
        F.sum("files").cast("bigint").alias("files")
    )
    j = part.join(files, "day", "left")
    start = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400)
    return j.select(start.alias("window_start"), "lines", "bad_lines", F.coalesce("files", F.lit(0)).alias("files"))


# Upsert of the latest version per sale id.


UPSERT_BUCKETS = 64


def upsert_handler(out: str, buckets: int = UPSERT_BUCKETS) -> Callable[[DataFrame, int], None]:
    """Per batch: the newest version per sale id within the batch, merged into
    the target table in place.

    The table is partitioned by a hash bucket of the sale id.  A batch reads
    only the buckets its sale ids fall in, keeps the newest version per sale
    id among those rows and its own, and replaces just those buckets
    (dynamic partition overwrite).  That replacement is not one step, so the
    merged buckets are first saved whole to ``<out>/pending/batch_id=N``.  If
    the batch is replayed after a stop, a complete pending folder is published
    again as it is, and nothing is merged with a half-replaced table.
    """
    order = ["received_at", "file_name", "line_no", "_pos"]
    table_path = f"{out}/table"

    def merge(batch: DataFrame, pending: str) -> None:
        spark = batch.sparkSession
        recs = explode_records(spread_for_parsing(batch), position="_pos").where(F.col("sale.sale_id").isNotNull())
        incoming = recs.select(
            F.col("sale.sale_id").alias("sale_id"), F.struct(*order, *RECORD_FIELDS).alias("_v")
        ).withColumn("bucket", F.pmod(F.xxhash64("sale_id"), F.lit(buckets)).cast("int"))
        cache = BatchCache()
        try:
            if _exists(spark, table_path):
                incoming = cache.keep(incoming)
                # At most ``buckets`` values.
                touched = [r[0] for r in incoming.select("bucket").distinct().collect()]
                current = spark.read.parquet(table_path).where(F.col("bucket").isin(touched))
                incoming = incoming.unionByName(
                    current.select("sale_id", F.struct(*order, *RECORD_FIELDS).alias("_v"), "bucket")
                )
            best = incoming.groupBy("sale_id", "bucket").agg(F.max("_v").alias("_v"))
            best.select(
                "sale_id",
                *[F.col("_v").getField(c).alias(c) for c in order],
                *[F.col("_v").getField(c).alias(c) for c in RECORD_FIELDS],
                "bucket",
            ).write.mode("overwrite").parquet(pending)
        finally:
            cache.release()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending = f"{out}/pending/batch_id={batch_id}"
        if not _exists(spark, f"{pending}/_SUCCESS"):
            merge(batch, pending)
        (
            spark.read.parquet(pending)
            .drop("batch_id")
            # Adaptive execution splits large buckets and puts small ones together.
            .hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(table_path)
        )

    return handle


def stream_upsert(
    spark: SparkSession, feed_path: str, out: str, buckets: int = UPSERT_BUCKETS, **kw
) -> DataFrame:
    """Runs the upsert stream and returns the target table.

    A batch rewrites the buckets that it touches, so a large table wants more
    ``buckets``; their number must stay the same for one ``out``.
    """
    run_feed_stream(spark, feed_path, out, upsert_handler(out, buckets), **kw)
    cols = ["sale_id", "received_at", "file_name", "line_no", *RECORD_FIELDS]
    return spark.read.parquet(f"{out}/table").select(*cols)


# Jobs over a data root holding the sale_feed table.


def _feed_path(root: str) -> str:
    # A file stream watches a folder or a glob; the glob matches the table
    # whether it is stored as one file or as a folder of part files.
    return f"{root.rstrip('/')}/sale_feed.parque[t]"


def feed_stream_bronze(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bronze claim rows of the first arrival of every feed line, via the stream."""
    return stream_bronze(spark, _feed_path(root), out or new_work_dir(spark, "stream-bronze"))


def feed_stream_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Table of the latest version per sale id kept current by the stream."""
    return stream_upsert(spark, _feed_path(root), out or new_work_dir(spark, "stream-upsert"))


def feed_stream_policy_kpis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running per-policy claim figures over the streamed bronze rows."""
    return stream_policy_kpis(spark, _feed_path(root), out or new_work_dir(spark, "stream-kpis"))


def feed_stream_monthly_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running revenue and customers per sale month over streamed sales."""
    return stream_monthly_revenue(spark, _feed_path(root), out or new_work_dir(spark, "stream-monthly"))


def feed_stream_daily_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lines, bad lines and files per UTC arrival day over the stream."""
    return stream_daily_arrivals(spark, _feed_path(root), out or new_work_dir(spark, "stream-daily"))


def feed_stream_late_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records arriving more than seven days after their sale date, per sale month."""
    return stream_late_arrivals(spark, _feed_path(root), out or new_work_dir(spark, "stream-late"))
