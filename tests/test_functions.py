"""Scalar expressions on small hand-made rows, odd values included."""

import datetime as dt


from tickweave.functions import (cell_text, coerce_numeric, extract_number,
                                 parse_date, to_trading_date)


def test_trading_date_uses_exchange_wall_clock(spark):
    rows = [(dt.datetime(2026, 3, 3, 13, 0), "Australia/Sydney", dt.date(2026, 3, 4)),
            (dt.datetime(2026, 6, 10, 4, 0), "America/New_York", dt.date(2026, 6, 10)),
            (dt.datetime(2026, 6, 9, 15, 0), "Asia/Tokyo", dt.date(2026, 6, 10)),
            (dt.datetime(2026, 3, 29, 23, 0), "Europe/London", dt.date(2026, 3, 30))]
    df = spark.createDataFrame(rows, "ts timestamp, tz string, expected date")
    got = df.select(to_trading_date("ts", "tz").alias("d"), "expected").collect()
    assert all(r.d == r.expected for r in got)


def test_parse_date_tries_every_format_on_every_row(spark):
    texts = ["6 May 2026", "4 Feb 2026", "30/06/1969", "31/02/2026", " 6 SEPTEMBER 2024 ", "6-May-2024",
             "2024-05-06", "n/a", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [dt.date(2026, 5, 6), dt.date(2026, 2, 4), dt.date(1969, 6, 30), None, dt.date(2024, 9, 6),
                   dt.date(2024, 5, 6), dt.date(2024, 5, 6), None, None]


def test_extract_number_keeps_the_reference_quirks(spark):
    texts = ["17.00 to 17.50", "-0.25", "n/a", "1.2.3", "4.35*", "", None, "."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(extract_number("t").alias("x")).collect()]
    assert got == [17.0, 0.25, None, None, 4.35, None, None, None]
    signed = [r.x for r in df.select(extract_number("t", signed=True).alias("x")).collect()]
    assert signed[1] == -0.25


def test_coerce_numeric_turns_junk_and_nan_into_null(spark):
    df = spark.createDataFrame([("4.5",), ("n.a.",), ("",), ("NaN",), (None,)], "t string")
    assert [r.x for r in df.select(coerce_numeric("t").alias("x")).collect()] == [4.5, None, None, None, None]


def test_cell_text_strips_tags_and_decodes_entities(spark):
    # Made-up cell contents for the test.
    df = spark.createDataFrame([("<strong>&nbsp;8.00</strong>*&nbsp;",), ("A&amp;lt;B &#38; &#x41;",)], "t string")
    got = [r.t for r in df.select(cell_text("t").alias("t")).collect()]
    assert got == ["8.00*", "A&lt;B & A"]
