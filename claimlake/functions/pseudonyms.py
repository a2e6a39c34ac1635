"""Keyed pseudonyms of personal identifiers.

Short identifiers can be guessed from a plain digest by trying them all.  A
keyed digest (HMAC-SHA-256) needs the key for that.  The key goes to the tasks
with their Python code, so it stands in no query plan, log or table.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_digest(key: bytes) -> Callable[[Column | str], Column]:
    """A function from a text column to the hexadecimal HMAC-SHA-256 of its UTF-8 text; NULL stays NULL."""

    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hmac.digest(key, t.encode(), "sha256").hex(), na_action="ignore")

    return F.pandas_udf(digests, "string")
