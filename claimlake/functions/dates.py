"""Reading delivered date text into calendar dates.

Two readers exist because the reports read dates in two ways:

* ``iso_calendar_date``: the ISO form ``yyyy-[m]m-[d]d``, optionally followed
  by a space or ``T`` and a time.  This is what an implicit string-to-date
  cast accepts for a full date, without the cast's looser forms (``2023``,
  ``2023-02``) and without ever failing on bad text.
* ``layout_calendar_date``: the three layouts the sale sources deliver,
  ``yyyy-MM-dd``, ``yyyy/MM/dd`` and ``dd-MM-yyyy``, each optionally followed by
  one space and ``HH:mm:ss``.

Both trim surrounding white space first and give NULL for impossible days
(``2023-02-30``), other layouts, empty text and NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.text import strip_ws

# ISO date, optionally followed by a space or T and a time; group 1 is the date.
_ISO = r"^(\d{4}-\d{1,2}-\d{1,2})(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})?)?$"

# Delivered layouts, each optionally followed by one space and HH:mm:ss.
_TIME = r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_YMD_DASH = r"^(\d{4}-\d{2}-\d{2})" + _TIME + "$"
_YMD_SLASH = r"^(\d{4})/(\d{2})/(\d{2})" + _TIME + "$"
_DMY_DASH = r"^(\d{2})-(\d{2})-(\d{4})" + _TIME + "$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_calendar_date(c: Column | str) -> Column:
    """Calendar date of ISO text ``yyyy-[m]m-[d]d[( |T)time]``; NULL otherwise.

    One regular expression picks the date part (empty when the text does not
    match); casting it never fails and rejects impossible days.
    """
    return F.regexp_extract(strip_ws(c), _ISO, 1).try_cast("date")


def layout_calendar_date(c: Column | str) -> Column:
    """Calendar date of text in one of the delivered layouts; NULL otherwise.

    The slash and day-first layouts are rewritten to ``yyyy-MM-dd`` first, so
    one strict pattern then picks the date part.
    """
    t = strip_ws(c)
    t = F.regexp_replace(t, _YMD_SLASH, "$1-$2-$3")
    t = F.regexp_replace(t, _DMY_DASH, "$3-$2-$1")
    return F.regexp_extract(t, _YMD_DASH, 1).try_cast("date")


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return _as_column(year) * 12 + (_as_column(month) - 1)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_as_column(ts)) / micros_per_day).cast("int"))
