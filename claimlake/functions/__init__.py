"""Column expressions shared by the jobs.  All but ``nfc`` are built from
Spark built-ins, so they run inside whole-stage code generation; ``nfc`` is
an Arrow-batched pandas UDF because Spark has no Unicode normaliser."""
from claimlake.functions.dates import (
    iso_calendar_date,
    layout_calendar_date,
    month_index,
    utc_date,
)
from claimlake.functions.hashing import sha256_hex
from claimlake.functions.text import (
    canonical_text,
    nfc,
    strip_ws,
    upper_ascii,
    label_or_unknown,
    normalised_aadhaar,
    normalised_pan,
)

__all__ = [
    "iso_calendar_date",
    "layout_calendar_date",
    "month_index",
    "utc_date",
    "sha256_hex",
    "canonical_text",
    "nfc",
    "strip_ws",
    "upper_ascii",
    "label_or_unknown",
    "normalised_aadhaar",
    "normalised_pan",
]
