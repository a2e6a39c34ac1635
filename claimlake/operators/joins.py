"""Joining a small per-key table onto a large table.

A per-key aggregate (one row per key) is usually small, but its size grows
with the number of distinct keys, so it is saved first and its row count and
byte size are measured.  Within the limits it is broadcast.  Beyond them the
join is a shuffle join over the saved table: because neither side is then
already partitioned by an aggregation, adaptive execution can split the
partitions of hot keys on the large side, so a key holding a large share of
the rows does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.sources.files import checkpoint_table

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes of ``df``: text and binary by their length,
    every other column counted as 8 bytes (nested values by their JSON text)."""
    sizes = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    row_bytes = sizes[0]
    for s in sizes[1:]:
        row_bytes = row_bytes + s
    got = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes.cast("bigint")).alias("b")).first()
    return int(got["n"]), int(got["b"] or 0)


def attach_by_key(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Joins ``small`` (unique per key) onto every row of ``big``.

    Output: the columns of ``big`` followed by the non-key columns of
    ``small``.  With ``null_safe`` a NULL key matches the NULL key row of
    ``small``; otherwise NULL keys never match.
    """
    keys = list(keys)
    saved = checkpoint_table(small)
    n_rows, n_bytes = measured_size(saved)
    # Names that occur on neither side keep the join free of ambiguity, even
    # when both sides come from the same table.
    names = {c: f"__right_{i}" for i, c in enumerate(small.columns)}
    right = saved.toDF(*names.values())
    if n_rows <= max_broadcast_rows and n_bytes <= max_broadcast_bytes:
        right = F.broadcast(right)
    own = {c: F.col(f"`{c}`") for c in big.columns}
    matches = [own[k].eqNullSafe(F.col(names[k])) if null_safe else own[k] == F.col(names[k]) for k in keys]
    joined = big.join(right, reduce(and_, matches), how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(*own.values(), *[F.col(names[c]).alias(c) for c in small.columns if c not in keys])
