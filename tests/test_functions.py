"""Cleansers, date parsing and money rounding on small hand-made rows, odd cases included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tierflow import functions as fn
from tierflow.operators.cleanse import drop_missing_names


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def apply(spark, f, values, typ="string"):
    return [r[0] for r in one_col(spark, values, typ).select(f("v")).collect()]


def test_clean_email_removes_only_line_feeds(spark):
    got = apply(spark, fn.clean_email, ["a1@example.com", "b\n@example.com", "c\r\n@x.org ", None])
    assert got == ["a1@example.com", "b@example.com", "c\r@x.org ", None]


def test_clean_address_collapses_line_feed_runs(spark):
    got = apply(spark, fn.clean_address, ["123 Main \n\nSt", "456 Elm \nSt", "1 Oak\r\nLane", None])
    assert got == ["123 Main  St", "456 Elm  St", "1 Oak\r Lane", None]


def test_clean_name_five_steps(spark):
    cases = {
        "John Doe": "John Doe",
        "Ja33ne S%66mith": "Jane Smith",
        "  'Ann  Lee ": "Ann Lee",
        "Ma 12ry O'Neil": "Mary O'Neil",
        "Mary-Jane": "MaryJane",
        "José": "Jos",
        "Jan van Dyk": "Janvan Dyk",
        "Ann Lee": "AnnLee",
        "123": "",
        "N4aN": "NaN",
        "a\tb\x0bc": "abc",
    }
    assert apply(spark, fn.clean_name, list(cases)) == list(cases.values())
    assert apply(spark, fn.clean_name, [None]) == [None]


def test_drop_missing_names(spark):
    df = spark.createDataFrame([(1, None), (2, "NaN"), (3, "N4aN"), (4, "123"), (5, "Nan")], "id int, customer_name string")
    cleaned = df.withColumn("customer_name", fn.clean_name("customer_name"))
    assert sorted(r.id for r in drop_missing_names(cleaned).collect()) == [4, 5]


def test_clean_phone_by_digit_count(spark):
    # The phone numbers are made up for the test.
    cases = {
        "123-456-7890": "123-456-7890",
        "(123) 456-7890": "123-456-7890",
        "123456-7890x6453": "123-456-7890x6453",
        "+1 212 555 0100": "121-255-5010x0",
        "2125550143.0": "212-555-0143x0",
        "555-0100": "Invalid phone",
        "1" * 40: "111-111-1111x" + "1" * 20,
    }
    assert apply(spark, fn.clean_phone, list(cases)) == list(cases.values())
    assert apply(spark, fn.clean_phone, [None]) == ["Invalid phone"]


def test_parse_day_first(spark):
    cases = {
        "01/1/2025": dt.date(2025, 1, 1),
        "9/11/2024": dt.date(2024, 11, 9),
        "19/11/2014": dt.date(2014, 11, 19),
        "29/2/2024": dt.date(2024, 2, 29),
        "12/25/2020": None,
        "31/2/2020": None,
        "2020-04-03": None,
        " 3/4/2020": None,
        "3/4/20": None,
        "3/4/2020\n": None,
        "003/4/2020": None,
    }
    assert apply(spark, fn.parse_day_first, list(cases) + [None]) == list(cases.values()) + [None]


def test_round_cents_half_away_from_zero(spark):
    vals = [100.6007778, 200.08899, 0.125, -0.125, 2.005, 1e21, None]
    want = [Decimal("100.60"), Decimal("200.09"), Decimal("0.13"), Decimal("-0.13"), Decimal("2.01"), None, None]
    assert apply(spark, fn.round_cents, vals, "double") == want
    assert apply(spark, fn.round_cents, ["100.6007778", "300.24567800"]) == [Decimal("100.60"), Decimal("300.25")]


def test_plain_price(spark):
    vals = ["7.94", "16", "+3.5", "-2", "", "N/A", "12,99", "$7.94", "1.2.3", " 7.94", "1e5", "12.", None]
    got = apply(spark, fn.parse_plain_price, vals)
    assert got[:4] == [F_round(7.94), 16.0, 3.5, -2.0]
    assert got[4:] == [None] * 9


def F_round(x):
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(fn.utc_date("t")).first()[0] == dt.date(2024, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
