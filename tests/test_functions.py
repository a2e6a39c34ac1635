import datetime as dt

import pytest

from claimlake.functions import (
    canonical_text,
    iso_calendar_date,
    label_or_unknown,
    layout_calendar_date,
    normalised_aadhaar,
    normalised_pan,
    utc_date,
)

D = dt.date

ISO_CASES = [
    ("2023-02-10", D(2023, 2, 10)),
    ("2023-2-1", D(2023, 2, 1)),
    ("2023-02-10 08:00:00", D(2023, 2, 10)),
    ("2023-02-10T08:00", D(2023, 2, 10)),
    ("  2023-02-10 ", D(2023, 2, 10)),
    ("10-02-2023", None),
    ("2023/02/10", None),
    ("2023-02-30", None),
    ("2023-02", None),
    ("2023", None),
    ("", None),
    (None, None),
]

LAYOUT_CASES = [
    ("2023-02-10", D(2023, 2, 10)),
    ("2023/02/10", D(2023, 2, 10)),
    ("10-02-2023", D(2023, 2, 10)),
    ("2023-02-10 16:57:00", D(2023, 2, 10)),
    ("10-02-2023 23:59:59", D(2023, 2, 10)),
    (" 2023/02/10 ", D(2023, 2, 10)),
    ("2023-2-1", None),
    ("2023-02-30", None),
    ("2023-04-31", None),
    ("31-04-2023", None),
    ("2023-02-10 25:00:00", None),
    ("2023-02-10T08:00:00", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("reader,cases", [(iso_calendar_date, ISO_CASES), (layout_calendar_date, LAYOUT_CASES)])
def test_date_readers(spark, reader, cases):
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.d for r in df.select(reader("t").alias("d")).collect()]
    assert got == [want for _, want in cases]


def test_readers_never_fail_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([("2023-02-30",), ("junk",)], "t string")
    assert df.select(iso_calendar_date("t"), layout_calendar_date("t")).collect()[0][0] is None


def test_text_normalisation(spark):
    # Made-up identifiers and spellings for the test.
    rows = [(" agent ", "Café  Town ", "abcde1234f", "1234 5678 9012"),
            ("AGENT", "cafe\u0301 town", " ABCDE1234F ", "123456789012"),
            ("", " ", "", "  ")]
    df = spark.createDataFrame(rows, "c string, city string, pan string, aad string")
    got = df.select(label_or_unknown("c").alias("l"), canonical_text("city").alias("k"),
                    normalised_pan("pan").alias("p"), normalised_aadhaar("aad").alias("a")).collect()
    assert [r.l for r in got] == ["agent", "agent", "unknown"]
    assert got[0].k == got[1].k == "café town" and got[2].k == ""
    assert got[0].p == got[1].p == "ABCDE1234F" and got[2].p is None
    assert got[0].a == got[1].a == "123456789012" and got[2].a is None


def test_utc_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_date("ts")).first()[0] == D(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
