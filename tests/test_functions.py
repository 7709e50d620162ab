"""Column expressions: numbers, period ids, ledger times, report keys and labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spendgauge.functions import (is_report_key, labels_text, number, parse_period_id, period_label,
                                  report_key_period_id, sorted_labels, usable_ledger_time)


def test_number_reads_plain_and_e_notation_and_rejects_junk(spark):
    values = [
        ("1.25", Decimal("1.2500000000")),
        (" 0.5 ", Decimal("0.5000000000")),
        ("1.5E-7", Decimal("0.0000001500")),
        ("-3.2e-05", Decimal("-0.0000320000")),
        ("1.81571e-10", Decimal("0.0000000002")),      # rounded half up at ten places
        ("0.00000000005", Decimal("0.0000000001")),
        ("-0.00000000005", Decimal("-0.0000000001")),
        ("0.000000E+00", Decimal("0E-10")),
        ("7", Decimal("7.0000000000")),
        ("", None), ("abc", None), ("NaN", None), ("Infinity", None), ("1,5", None),
        ("0x10", None), ("-", None), ("1.2.3", None), ("n/a", None), (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "x string")
    got = [r[0] for r in df.select(number("x")).collect()]
    assert got == [e for _, e in values]


def test_period_label_is_null_when_either_side_is_null(spark):
    df = spark.createDataFrame([("S", "E"), (None, "E"), ("S", None), ("", "")], "s string, e string")
    assert [r[0] for r in df.select(period_label("s", "e")).collect()] == ["S-E", None, None, "-"]


def test_period_parse_classifies_ids(spark):
    ids = ["20240205093020-20240205104351", "notes", "a-b-c", "20240101-20240201",
           "20240101000000-20241301000000", "x-20240201000000", "-20261015000000", ""]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    rows = df.select(parse_period_id("id").alias("p")).collect()
    status = [r["p"]["status"] for r in rows]
    assert status == ["ok", "bad_shape", "bad_shape", "bad_shape", "bad_date", "ok", "ok", "bad_shape"]
    ok = rows[0]["p"]
    assert ok["period_end"].astimezone(dt.timezone.utc) == dt.datetime(2024, 2, 5, 10, 43, 51, tzinfo=dt.timezone.utc)
    assert ok["period_start"].astimezone(dt.timezone.utc) == dt.datetime(2024, 2, 5, 9, 30, 20, tzinfo=dt.timezone.utc)
    assert rows[5]["p"]["period_start"] is None


def test_ledger_times_keep_microseconds_and_drop_zero_time(spark):
    values = ["2026-09-01T02:05:11.0503706Z", "0001-01-01T00:00:00Z", None, "garbage", "2026-09-01T02:05:11Z"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(usable_ledger_time("t")).collect()]
    assert got[0].astimezone(dt.timezone.utc) == dt.datetime(2026, 9, 1, 2, 5, 11, 50370, tzinfo=dt.timezone.utc)
    assert got[1:4] == [None, None, None]
    assert got[4] is not None


def test_report_keys(spark):
    keys = ["20240101000000-20240102000000.csv", "archive/p.csv", "x.csv.gz", "x.CSV", "x.json", ".csv", "tmp/"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    rows = df.select(is_report_key("key").alias("r"), report_key_period_id("key").alias("p")).collect()
    assert [r["r"] for r in rows] == [True, True, False, False, False, True, False]
    assert [r["p"] for r in rows if r["r"]] == ["20240101000000-20240102000000", "p", ""]


def test_labels_are_sorted_and_escaped(spark):
    # A label value holding a quote, a backslash and a newline, made up for the test.
    df = spark.createDataFrame([("a\"b\\c\nd", "x")], "team string, region string")
    out = df.select(labels_text(F.lit("m"), sorted_labels({"team": "team", "region": "region"}))).collect()[0][0]
    assert out == 'm{region="x",team="a\\"b\\\\c\\nd"}'
    empty = df.select(labels_text(F.lit("m"), sorted_labels({}))).collect()[0][0]
    assert empty == "m"
