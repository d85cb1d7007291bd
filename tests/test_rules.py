"""Column rules on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillstream.functions import labels, payload, text, times
from quillstream.operators import validate


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_company_lookup(spark):
    got = one_column(spark, ["115852", "115854", "17919972", "115873", "999999", " 115852", "0115852", None],
                     labels.company_by_account)
    assert got == ["Amazon", "Apple", "Uber", "Microsoft", "Other", "Other", "Other", "Other"]


def test_company_modulo(spark):
    got = one_column(spark, ["8", "9", "10", "11", "-3", " 12 ", "007", "care_4", "5.0", "", None,
                             "99999999999999999999"], labels.company_by_modulo)
    assert got == ["Apple", "Google", "Microsoft", "Amazon", "Amazon", "Apple", "Amazon", None, None, None, None, None]


def test_priority_keywords(spark):
    got = one_column(spark, ["BROKEN", "new badge", "help, an issue", "app crash", "Support", "fine",
                             "Helpful", None], labels.priority_keyword)
    assert got == ["HIGH", "HIGH", "HIGH", "HIGH", "MEDIUM", "NORMAL", "MEDIUM", None]


def test_priority_like(spark):
    got = one_column(spark, ["BROKEN", "new badge", "help, an issue", "app crash", "Support", "fine", None],
                     labels.priority_like)
    assert got == ["NORMAL", "HIGH", "HIGH", "NORMAL", "NORMAL", "NORMAL", "NORMAL"]


def test_priority_length(spark):
    got = one_column(spark, ["a" * 100, "a" * 101, "a" * 200, "a" * 201, None], labels.priority_by_length)
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW"]


def test_text_length_counts_code_points(spark):
    family = "\U0001F468‍\U0001F469‍\U0001F467"
    got = one_column(spark, ["\U0001F60A", family, "&amp;", "é", " \t", None], text.code_points)
    assert got == [1, 5, 5, 2, 2, None]


def test_text_reason(spark):
    smile = "\U0001F60A"
    values = ["", "   ", "\t\n", " ", "\u001c", "x", smile * 280, smile * 281, None, " ok "]
    got = one_column(spark, values, validate.text_reason)
    assert got == ["empty", "empty", "empty", "empty", "empty", None, None, "too_long", "empty", None]


UTC = dt.timezone.utc


def naive(*args):
    return dt.datetime(*args)


@pytest.mark.parametrize("value, expected", [
    ("Tue Jan 02 03:04:05 +0200 2024", naive(2024, 1, 2, 1, 4, 5)),
    ("Fri Oct 02 03:19:49 -0500 2026", naive(2026, 10, 2, 8, 19, 49)),
    ("2024-01-02 03:04:05", naive(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02T03:04:05", naive(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02 03:04:05.5", naive(2024, 1, 2, 3, 4, 5, 500000)),
    ("2024-01-02 03:04:05.123456", naive(2024, 1, 2, 3, 4, 5, 123456)),
    ("2024-01-02T03:04:05.5", None),
    ("2024-01-02T03:04:05Z", None),
    ("2024-01-02", None),
    ("2024-02-30 00:00:00", None),
    ("2024", None),
    ("03:04:05", None),
    ("Xyz Oct 02 00:00:00 +0000 2026", None),
    (" 2024-01-02 03:04:05", None),
    ("yesterday", None),
    ("", None),
])
def test_parse_source_time(spark, value, expected):
    assert one_column(spark, [value], times.parse_source_time) == [expected]


@pytest.mark.parametrize("value, expected", [
    ("2024-01-02", naive(2024, 1, 2)),
    ("2024-01-02T03:04", naive(2024, 1, 2, 3, 4)),
    ("2024-01-02 03:04:05", naive(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02T03:04:05.123+02:00", naive(2024, 1, 2, 1, 4, 5, 123000)),
    ("2024-01-02T03:04:05.123456Z", naive(2024, 1, 2, 3, 4, 5, 123456)),
    ("2024-01-02T03:04:05.5", None),
    ("Tue Jan 02 03:04:05 +0200 2024", None),
    ("2024", None),
    ("03:04:05", None),
    ("2024-02-30", None),
    ("10/03/2026 11:22", None),
])
def test_parse_iso_time(spark, value, expected):
    assert one_column(spark, [value], times.parse_iso_time) == [expected]


def test_a_date_alone_is_no_date_time(spark):
    values = ["2024-01-02", "2024-01-02Z", "2024-01-02+02:00", "2024-01-02T03:04", "2024-01-02 03:04:05Z"]
    assert one_column(spark, values, times.parse_iso_date_time) == [
        None, None, None, naive(2024, 1, 2, 3, 4), naive(2024, 1, 2, 3, 4, 5)]


def test_event_and_typed_times(spark):
    assert one_column(spark, ["2024-01-02 03:04:05", "2024-01-02T03:04:05", "2024-01-02 03:04:05.1"],
                      times.parse_event_time) == [naive(2024, 1, 2, 3, 4, 5), None, None]
    assert one_column(spark, ["2024-01-02 03:04:05.123456789", "2024-01-02 03:04:05", "2024-01-02T03:04:05"],
                      times.parse_typed_time) == [naive(2024, 1, 2, 3, 4, 5, 123000), naive(2024, 1, 2, 3, 4, 5), None]


def test_time_formats(spark):
    values = [dt.datetime(2026, 10, 1, 0, 0, 5), dt.datetime(2026, 10, 1, 0, 0, 5, 12000), None]
    assert one_column(spark, values, times.iso_text, "timestamp") == [
        "2026-10-01T00:00:05+00:00", "2026-10-01T00:00:05.012000+00:00", None]
    assert one_column(spark, values[:1], times.minute_key, "timestamp") == ["01_10_2026_00_00"]


def test_decode_payload_skips_undecodable(spark):
    # Made-up payloads covering every decoding case.
    rows = [(1, '{"author_id": "a", "text": 150131}'), (2, "{oops"), (3, "[1]"), (4, '"str"'), (5, "null"),
            (6, None), (7, ""), (8, "{}"), (9, '{"author_id": 42, "created_at": null}')]
    df = spark.createDataFrame(rows, "record_id long, payload string")
    out = {r["record_id"]: r for r in payload.decode_payload(df, payload.RAW_FIELDS, typed=("author_id",)).collect()}
    assert sorted(out) == [1, 8, 9]
    assert out[1]["text"] == "150131" and out[1]["author_id_type"] == "STRING"
    assert out[9]["author_id"] == "42" and out[9]["author_id_type"] == "BIGINT"
    assert out[8]["author_id"] is None and out[9]["created_at"] is None


def test_strict_payload_fails_on_malformed(spark):
    df = spark.createDataFrame([(1, '{"text": "a"}'), (2, None), (3, "{oops")], "record_id long, payload string")
    with pytest.raises(Exception, match="malformed payload"):
        payload.strict_payload(df, payload.RAW_FIELDS).collect()
    ok = payload.strict_payload(df.where("record_id < 3"), payload.RAW_FIELDS).collect()
    assert [r["record_id"] for r in ok] == [1]


def test_labels_valid(spark):
    df = spark.createDataFrame([("Google", "HIGH"), ("Apple", "LOW"), ("apple", None), ("", ""), (None, "NORMAL"),
                                ("GOOGLE ", "MEDIUM")], "company string, priority string")
    got = [r[0] for r in df.select(validate.labels_valid(F.col("company"), F.col("priority"))).collect()]
    assert got == [False, False, False, True, True, False]
