"""Ordering rows within groups when one group may be very large.

A window partitioned by the group key sends a whole group to one task, so a
key holding a third of all rows would run on a single core.  The largest
group is measured first (a cheap partial aggregation).  When every group is
small, one window over the key is used.  Otherwise the rows are
range-partitioned on (key, order columns), so a hot key is spread over many
partitions in order; each partition numbers its piece of a group locally, a
small per-(partition, key) summary gives each piece its offset and the last
value of the piece before it, and one join applies them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.sources.files import checkpoint_table


def sequence_within_groups(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: str,
    seq_name: str = "seq",
    prev_name: str = "prev",
    num_partitions: int | None = None,
    max_window_rows: int = 1_000_000,
) -> DataFrame:
    """Adds the 1-based position of each row in its key group, ordered by
    ``order`` (ties must not occur), and the previous row's ``carry`` value
    (NULL for a group's first row).

    Groups of up to ``max_window_rows`` rows are numbered by a plain window.
    """
    order = list(order)
    largest = df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_window_rows:
        w = Window.partitionBy(key).orderBy(*order)
        return df.select(
            *df.columns,
            F.row_number().over(w).cast("int").alias(seq_name),
            F.lag(carry).over(w).alias(prev_name),
        )
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The partition id must be identical for both uses below, so the ranged
    # rows are saved once to the shared checkpoint folder.
    ranged = checkpoint_table(
        df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id())
    )
    w = Window.partitionBy("_part", key).orderBy(*order)
    local = ranged.withColumns(
        {"_local_seq": F.row_number().over(w), "_local_prev": F.lag(carry).over(w)}
    )
    pieces = ranged.groupBy("_part", key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(*order, F.col(carry).alias("_carry"))).getField("_carry").alias("_last"),
    )
    wk = Window.partitionBy(key).orderBy("_part")
    pieces = pieces.select(
        "_part",
        key,
        F.coalesce(
            F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(wk).alias("_piece_prev"),
    )
    joined = local.join(pieces, ["_part", key])
    return joined.select(
        *df.columns,
        (F.col("_local_seq") + F.col("_offset")).cast("int").alias(seq_name),
        F.when(F.col("_local_seq") == 1, F.col("_piece_prev"))
        .otherwise(F.col("_local_prev"))
        .alias(prev_name),
    )
