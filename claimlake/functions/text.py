"""Text normalisation for labels, city names and personal identifiers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column | str) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal.

    Spark has no built-in Unicode normaliser, so this is an Arrow-batched
    pandas UDF.  Apply it to distinct values where possible.
    """
    return _nfc(_as_column(c))


# Characters treated as white space when trimming: ASCII space and controls
# \t \n \v \f \r, then the Unicode space separators and line separators.
WHITE_SPACE = (
    " \t\n\u000b\f\r\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column | str) -> Column:
    """Text with surrounding white space (any Unicode white space) removed."""
    return F.btrim(_as_column(c), F.lit(WHITE_SPACE))


def upper_ascii(c: Column | str) -> Column:
    """Upper-cases the ASCII letters a-z only; other characters are kept."""
    return F.translate(_as_column(c), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def label_or_unknown(c: Column | str, unknown: str = "unknown") -> Column:
    """Label with surrounding white space removed and letters lower-cased.

    NULL and empty labels become ``unknown``.
    """
    t = F.lower(strip_ws(c))
    return F.when(t.isNull() | (t == ""), F.lit(unknown)).otherwise(t)


def canonical_text(c: Column | str) -> Column:
    """Unicode NFC form, trimmed, inner white-space runs collapsed, lower-cased."""
    t = F.regexp_replace(strip_ws(nfc(c)), r"(?U)\s+", " ")
    return F.lower(t)


def normalised_pan(c: Column | str) -> Column:
    """Tax id without any white space and with ASCII letters upper-cased; '' is NULL."""
    t = upper_ascii(F.regexp_replace(_as_column(c), r"(?U)\s+", ""))
    return F.when(t != "", t)


def normalised_aadhaar(c: Column | str) -> Column:
    """National id without any white space; '' is NULL."""
    t = F.regexp_replace(_as_column(c), r"(?U)\s+", "")
    return F.when(t != "", t)
