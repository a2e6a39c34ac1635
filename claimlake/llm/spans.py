"""Places of regular-expression matches, from DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_totals(values: Column) -> Column:
    """Running totals of an array of BIGINT.

    Appending to an array copies it, so the totals are made in blocks of about
    the square root of the array's length and shifted by the blocks before.
    """
    size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values))).cast("int"))
    empty = F.array().cast("array<bigint>")

    def totals(array: Column) -> Column:
        return F.aggregate(
            array, empty, lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x))
        )

    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), size)).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda at: totals(F.slice(values, at, size)))
    ends = totals(F.transform(blocks, lambda b: F.element_at(b, -1)))
    shifted = F.transform(
        blocks, lambda b, k: F.transform(b, lambda x: x + F.when(k > 0, F.get(ends, k - 1)).otherwise(F.lit(0)))
    )
    return F.flatten(shifted)


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of (``start``, ``end``, ``found``).

    Positions count code points, ``end`` is exclusive, and ``found`` is the
    text of the wanted group.  Texts without a match, which one search finds
    out, get an empty array.  The pattern must not match the empty string.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)),
        whole,
        lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"),
    )
    spans = F.transform(
        F.arrays_zip(
            running_totals(steps).alias("end"),
            whole.alias("whole"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("found"),
        ),
        lambda m: F.struct(
            (m["end"] - F.length(m["whole"])).alias("start"), m["end"].alias("end"), m["found"].alias("found")
        ),
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")
    return F.when(text.rlike(pattern), spans).otherwise(none)
