"""Pseudonymisation of personal identifiers.

The digest is the lowercase hexadecimal SHA-256 of the UTF-8 text.  It is an
unsalted hash: it hides identifiers from casual readers of the outputs but can
be brute-forced for short identifiers, so treat the outputs as pseudonymised,
not anonymised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(c: Column | str) -> Column:
    """SHA-256 hex digest of the text form of ``c``; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sha2(col.cast("string"), 256)
