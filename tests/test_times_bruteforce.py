"""Time parsers against instants computed in Python for random inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quillstream.functions import times

UTC = dt.timezone.utc


def random_instants(n: int, seed: int):
    rng = random.Random(seed)
    start = dt.datetime(1990, 1, 1, tzinfo=UTC).timestamp()
    end = dt.datetime(2035, 12, 31, tzinfo=UTC).timestamp()
    for _ in range(n):
        yield (dt.datetime.fromtimestamp(rng.uniform(start, end), UTC).replace(microsecond=rng.randrange(10**6)),
               rng.randrange(-12 * 60, 14 * 60 + 1, 15), rng.randrange(1, 7), rng)


def naive_utc(value: dt.datetime) -> dt.datetime:
    return value.astimezone(UTC).replace(tzinfo=None)


def offset_text(minutes: int, colon: bool) -> str:
    sign = "+" if minutes >= 0 else "-"
    h, m = divmod(abs(minutes), 60)
    return f"{sign}{h:02d}:{m:02d}" if colon else f"{sign}{h:02d}{m:02d}"


def source_cases():
    cases = []
    for instant, offset, digits, rng in random_instants(300, 1):
        local = instant.astimezone(dt.timezone(dt.timedelta(minutes=offset)))
        whole = instant.replace(microsecond=0)
        cases.append((local.strftime("%a %b %d %H:%M:%S ") + offset_text(offset, False) + local.strftime(" %Y"),
                      naive_utc(whole)))
        cases.append((whole.strftime("%Y-%m-%d %H:%M:%S"), naive_utc(whole)))
        cases.append((whole.strftime("%Y-%m-%dT%H:%M:%S"), naive_utc(whole)))
        fraction = f"{instant.microsecond:06d}"[:digits]
        cases.append((whole.strftime("%Y-%m-%d %H:%M:%S.") + fraction,
                      naive_utc(whole.replace(microsecond=int(fraction.ljust(6, "0"))))))
        bad = rng.choice([" ", "Z", "+00:00", ".1234567"])
        cases.append((whole.strftime("%Y-%m-%d %H:%M:%S") + bad, None))
        cases.append((whole.strftime("%Y-%m-%dT%H:%M:%S.") + fraction, None))
    return cases


def iso_cases():
    cases = []
    for instant, offset, digits, rng in random_instants(300, 2):
        zone = dt.timezone(dt.timedelta(minutes=offset))
        local = instant.astimezone(zone)
        sep = rng.choice("T ")
        millis = local.replace(microsecond=local.microsecond // 1000 * 1000)
        forms = [
            (local.strftime("%Y-%m-%d"), naive_utc(local.replace(hour=0, minute=0, second=0, microsecond=0, tzinfo=UTC))),
            (local.strftime(f"%Y-%m-%d{sep}%H:%M"), naive_utc(local.replace(second=0, microsecond=0, tzinfo=UTC))),
            (local.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + "Z", naive_utc(local.replace(microsecond=0, tzinfo=UTC))),
            (local.strftime(f"%Y-%m-%d{sep}%H:%M:%S.%f") + offset_text(offset, True), naive_utc(local)),
            (millis.strftime(f"%Y-%m-%d{sep}%H:%M:%S.") + f"{millis.microsecond // 1000:03d}" + offset_text(offset, True),
             naive_utc(millis)),
            (local.strftime(f"%Y-%m-%d{sep}%H:%M:%S.") + f"{local.microsecond:06d}"[:rng.choice([1, 2, 4, 5])], None),
            (local.strftime("%a %b %d %H:%M:%S +0000 %Y"), None),
        ]
        cases += forms
    return cases


def parse_all(spark, cases, parser):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parser(F.col("t")).alias("v")).collect()}
    return [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases)) if got[i] != cases[i][1]]


def test_source_time_matches_python(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert parse_all(spark, source_cases(), times.parse_source_time) == []


def test_iso_time_matches_python(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert parse_all(spark, iso_cases(), times.parse_iso_time) == []


def test_texts_stay_in_utc_through_a_clock_change(spark):
    # 02:30 UTC on 4 October 2026 is a wall time that Sydney's clocks skip.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        ts = F.timestamp_micros(F.lit(1_791_081_000_000_000))
        row = spark.range(1).select(times.minute_key(ts).alias("minute"), times.iso_text(ts).alias("iso")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.minute, row.iso) == ("04_10_2026_02_30", "2026-10-04T02:30:00+00:00")


def test_a_final_line_end_is_not_part_of_a_time(spark):
    text = F.lit("2026-10-01 12:00:00\n")
    row = spark.range(1).select(times.parse_source_time(text), times.parse_event_time(text), times.parse_typed_time(text)).first()
    assert tuple(row) == (None, None, None)
