"""Parsing inbound JSON sale lines under the declared nested schema.

A stored feed line holds one JSON object or an array of objects.  Every
line is parsed as an array of sale records (a single object reads as a
one-element array), so one parse gives the records and tells JSON from
non-JSON.  A value that does not fit its declared type becomes NULL on its
own, keeping its siblings; a claims array with any non-integer element is
NULL as a whole.

To name a type mismatch, a line with some NULL field is also parsed with every field read as
raw JSON text: a field that is present and non-null as text but NULL when
typed did not fit its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.schema import SALE_RECORD

RECORDS = T.ArrayType(SALE_RECORD)

# Every top-level field as raw JSON text.
_RAW_TOP = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in SALE_RECORD.fields]))

# Struct fields with their leaves as raw JSON text.
_STRUCT_FIELDS = [f for f in SALE_RECORD.fields if isinstance(f.dataType, T.StructType)]
_RAW_LEAVES = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                f.name, T.StructType([T.StructField(leaf.name, T.StringType()) for leaf in f.dataType.fields])
            )
            for f in _STRUCT_FIELDS
        ]
    )
)

# Quarantine reasons, from the most basic failure to the most specific.
REASON_BLANK = "blank"
REASON_NOT_JSON = "not_json"
REASON_TYPE_MISMATCH = "type_mismatch"


def spread_for_parsing(feed: DataFrame) -> DataFrame:
    """Spreads feed lines over all cores before the CPU-heavy JSON parsing.

    Large inputs arrive in many splits and are left as they are; an input
    read as fewer splits than the cluster has cores (one big file, a small
    micro-batch) is redistributed round-robin so parsing is not limited to
    a few tasks.
    """
    cores = feed.sparkSession.sparkContext.defaultParallelism
    if feed.rdd.getNumPartitions() < cores:
        return feed.repartition(cores)
    return feed


def is_complete_json(payload: Column) -> Column:
    """Whether the whole text is one JSON object or array.

    The record parser stops at the end of the first value and keeps the fields
    it read before a cut-off.  Wrapped in an array and in an object, the line
    must be exactly one element, which any text after the value prevents.
    """
    return (
        payload.rlike(r"^\s*[\[{]")
        & F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1, F.lit(False))
        & F.coalesce(F.size(F.json_object_keys(F.concat(F.lit('{"p":'), payload, F.lit("}")))) == 1, F.lit(False))
    )


def parse_records(payload: Column) -> Column:
    """The sale records of a line; NULL when the line is not complete JSON
    objects (a single object reads as a one-element array)."""
    return F.when(is_complete_json(payload), F.from_json(payload, RECORDS, {"allowSingleQuotes": "false"}))


def _mismatch(typed: Column, top: Column, leaves: Column) -> Column:
    checks = []
    for f in SALE_RECORD.fields:
        checks.append(typed[f.name].isNull() & top[f.name].isNotNull())
        if isinstance(f.dataType, T.StructType):
            for leaf in f.dataType.fields:
                checks.append(typed[f.name][leaf.name].isNull() & leaves[f.name][leaf.name].isNotNull())
    return _any(checks)


def _any_null(t: Column) -> Column:
    checks = []
    for f in SALE_RECORD.fields:
        checks.append(t[f.name].isNull())
        if isinstance(f.dataType, T.StructType):
            checks.extend(t[f.name][leaf.name].isNull() for leaf in f.dataType.fields)
    return _any(checks)


def _any(checks: list[Column]) -> Column:
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def is_blank(payload: Column) -> Column:
    return F.regexp_replace(payload, r"(?U)\s", "") == ""


def with_line_checks(feed: DataFrame, reason: str = "reason", records: str | None = None) -> DataFrame:
    """Adds why each stored line fails (NULL when it passes) and, optionally,
    its parsed records under ``records``.

    ``blank``: empty or only white space; ``not_json``: not a JSON object or
    an array of objects; ``type_mismatch``: some record has a declared field
    present with a non-null value that does not fit the field's type.

    Each parse runs once per line as its own column.  A mismatch always
    leaves a NULL behind, so the two raw-text parses run only for lines
    with some NULL field; most lines are complete and skip them.
    """
    payload = F.col("payload")
    step = feed.withColumn("_records", parse_records(payload))
    step = step.withColumn("_check", F.exists("_records", _any_null))
    step = step.withColumns(
        {
            "_top": F.when(F.col("_check"), F.from_json(payload, _RAW_TOP)),
            "_leaves": F.when(F.col("_check"), F.from_json(payload, _RAW_LEAVES)),
        }
    )
    zipped = F.arrays_zip(
        F.col("_records").alias("t"), F.col("_top").alias("r"), F.col("_leaves").alias("l")
    )
    bad_value = F.col("_check") & F.exists(zipped, lambda z: _mismatch(z["t"], z["r"], z["l"]))
    why = (
        F.when(payload.isNull() | is_blank(payload), F.lit(REASON_BLANK))
        .when(F.col("_records").isNull(), F.lit(REASON_NOT_JSON))
        .when(bad_value, F.lit(REASON_TYPE_MISMATCH))
    )
    out = step.withColumn(reason, why).drop("_check", "_top", "_leaves")
    return out.withColumnRenamed("_records", records) if records else out.drop("_records")


def failed_lines(checked: DataFrame, keep: list[str], reason: str = "reason") -> DataFrame:
    """The lines of ``with_line_checks`` output that fail, with ``keep`` columns.

    A filter on the reason would be pushed below the parsing and evaluate
    every parse again inside the filter; emitting the reason through a
    generator keeps the parses computed once.
    """
    emit = F.explode(F.when(F.col(reason).isNotNull(), F.array(F.col(reason))))
    return checked.select(*keep, emit.alias(reason))


def explode_records(feed: DataFrame, keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """One row per parsed sale record of each stored line, keeping ``keep`` columns.

    Blank and non-JSON lines give no row.  ``position`` names an optional
    column with the record's index within its line.
    """
    keep = keep if keep is not None else ["file_name", "line_no", "received_at"]
    recs = parse_records(F.col("payload"))
    if position:
        exploded = feed.select(*keep, F.posexplode(recs).alias(position, "_rec"))
        cols = [*keep, position]
    else:
        exploded = feed.select(*keep, F.explode(recs).alias("_rec"))
        cols = list(keep)
    return exploded.select(*cols, *[F.col("_rec").getField(f.name).alias(f.name) for f in SALE_RECORD.fields])
