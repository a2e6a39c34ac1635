"""Sales per arrival day and policy, from a stream that forgets what it no longer needs.

The feed is read in the order in which it arrived.  After each micro-batch the
stream remembers two things only: the lines that arrived within the last
days, so that their repeats do not count, and the figures of the day that is
still open.  Both are saved whole in one of two folders in turn.  A batch reads
the folder of the batch before it and writes the other one, so it can be
replayed after a stop, and neither folder grows with the age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.dates import utc_date
from claimlake.sources.feed import explode_records, spread_for_parsing
from claimlake.streaming.feed_stream import LINE_KEY, BatchCache, _feed_path, _read_table, _write_part, run_feed_stream
from claimlake.workdir import new_work_dir

SEEN_SCHEMA = "file_name string, line_no int, received_at timestamp"
FIGURES_SCHEMA = "arrival_date date, policy_id string, sales bigint, premium bigint"
#: Microseconds of a day.
DAY = 86_400_000_000


def remembered(spark: SparkSession, out: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The lines and the open day's figures that batch ``batch_id`` left behind."""
    folder = f"{out}/memory-{batch_id % 2}"
    if batch_id < 0:
        return spark.createDataFrame([], SEEN_SCHEMA), spark.createDataFrame([], FIGURES_SCHEMA)
    return spark.read.schema(SEEN_SCHEMA).parquet(f"{folder}/lines"), spark.read.schema(FIGURES_SCHEMA).parquet(f"{folder}/open_day")


def sales_by_arrival(lines: DataFrame) -> DataFrame:
    """Sale records and premium per UTC arrival day and policy."""
    records = explode_records(spread_for_parsing(lines), keep=["received_at"])
    return records.groupBy(utc_date("received_at").alias("arrival_date"), "policy_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("sale.final_premium_amt"), F.lit(0)).cast("bigint").alias("premium"),
    )


def _latest(lines: DataFrame) -> int:
    """The latest arrival in microseconds since 1970, 0 without lines."""
    return lines.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0


def daily_sales_handler(out: str, days: int = 7) -> Callable[[DataFrame, int], None]:
    """Per batch: appends the days that are over to ``<out>/days`` and renews what is remembered.

    A day is over once a line of a later day has arrived.  Figures of lines that
    come after their day was written, or have no arrival time, go to
    ``<out>/late``, since a written day never changes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen, open_day = remembered(batch.sparkSession, out, batch_id - 1)
        memory = f"{out}/memory-{batch_id % 2}"
        cache = BatchCache()
        try:
            at = F.col("received_at")
            first = batch.groupBy(*LINE_KEY).agg(F.min(F.struct(at.isNull().alias("no_time"), at, "payload")).alias("_v"))
            known = seen.select(*[F.col(c).alias(f"seen_{c}") for c in LINE_KEY])
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in LINE_KEY])
            new = cache.keep(first.select(*LINE_KEY, "_v.received_at", "_v.payload").join(known, same, "left_anti"))
            before = _latest(seen)
            latest = max(before, _latest(batch))
            figures = open_day.union(sales_by_arrival(new)).groupBy("arrival_date", "policy_id")
            figures = cache.keep(figures.agg(F.sum("sales").alias("sales"), F.sum("premium").alias("premium")))
            day = F.unix_date("arrival_date")
            late = F.coalesce(day < before // DAY, F.lit(True))
            _write_part(figures.where(late), f"{out}/late", batch_id)
            _write_part(figures.where(~late & (day < latest // DAY)), f"{out}/days", batch_id)
            figures.where(~late & (day == latest // DAY)).write.mode("overwrite").parquet(f"{memory}/open_day")
            recent = seen.union(new.select(*LINE_KEY, "received_at")).where(F.unix_micros(at) >= latest - days * DAY)
            recent.write.mode("overwrite").parquet(f"{memory}/lines")
        finally:
            cache.release()

    return handle


def _last_batch(spark: SparkSession, out: str) -> int:
    """The number of the last batch that was handled, -1 without any."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/days/batch_id=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((int(f.getPath().getName().split("=")[1]) for f in found), default=-1)


def stream_daily_sales(
    spark: SparkSession, feed_path: str, out: str, days: int = 7, feed_ended: bool = False, **kw
) -> DataFrame:
    """Runs the stream over what has arrived and returns the days that are over.

    A line counts at its first arrival; repeats up to ``days`` days later do
    not.  With ``feed_ended`` nothing more will arrive, so the last day is over
    too and is returned with the others.
    """
    run_feed_stream(spark, feed_path, out, daily_sales_handler(out, days), **kw)
    written = _read_table(spark, f"{out}/days", FIGURES_SCHEMA)
    return written.union(remembered(spark, out, _last_batch(spark, out))[1]) if feed_ended else written


def feed_stream_daily_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New sales and premium per arrival day and policy over the whole feed, via the stream."""
    return stream_daily_sales(spark, _feed_path(root), out or new_work_dir(spark, "stream-daily-sales"), feed_ended=True)
