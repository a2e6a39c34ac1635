"""Feed line checks against a plain-Python reading of every stored line."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from claimlake.schema import SALE_RECORD
from claimlake.sources.feed import with_line_checks

INT_RANGE = {T.IntegerType: (-(2**31), 2**31 - 1), T.LongType: (-(2**63), 2**63 - 1)}


def _fits(value, dtype) -> bool:
    if value is None or isinstance(dtype, T.StringType):
        return True
    if type(dtype) in INT_RANGE:
        lo, hi = INT_RANGE[type(dtype)]
        return isinstance(value, int) and not isinstance(value, bool) and lo <= value <= hi
    if isinstance(dtype, T.StructType):
        return isinstance(value, dict) and all(_fits(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(_fits(v, dtype.elementType) for v in value)
    raise AssertionError(dtype)


def _classify(payload):
    if payload is None or payload.strip() == "":
        return "blank", 0
    try:
        value = json.loads(payload)
    except ValueError:
        return "not_json", 0
    records = [value] if isinstance(value, dict) else value
    if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
        return "not_json", 0
    bad = any(not _fits(r.get(f.name), f.dataType) for r in records for f in SALE_RECORD.fields)
    return ("type_mismatch" if bad else None), len(records)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_line_checks_match_python_reading(spark, data_dir, sf):
    rows = spark.read.parquet(f"{data_dir}/{sf}/sale_feed.parquet")
    checked = with_line_checks(rows, records="recs").select(
        "payload", "reason", F.coalesce(F.size("recs"), F.lit(0)).alias("n")
    )
    mismatches = []
    for r in checked.collect():
        want = _classify(r.payload)
        if (r.reason, r.n) != want:
            mismatches.append((r.payload[:120], (r.reason, r.n), want))
    assert not mismatches, mismatches[:5]
