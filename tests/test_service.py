"""Customer-service reports against plain Python versions of them."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from quillstream.operators.store import STORED_SCHEMA
from quillstream.plans import service
from quillstream.sources import tables

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 10, 20, 12, tzinfo=UTC)


def message(i, author, at, text, priority="HIGH", company="Apple", processed=None):
    return (i, author, at, text, None, company, priority, processed)


@pytest.fixture(scope="module")
def stored(spark, small_tables):
    """The small stored table and a few invented rows with replies, odd mentions and a surge."""
    minute = dt.timedelta(minutes=1)
    talk = [message(1, "Ann", NOON, "@Help @help where? mail me@home.example"),
            message(2, "help", NOON + minute, "@ANN soon", None),
            message(3, "help", NOON + 3 * minute, "@ann done", None),
            message(4, "ann", NOON + 2 * minute, "@help still waiting", "LOW"),
            message(5, "help", NOON, "@help @ann note to self"),
            message(6, "bob", NOON, "@@Help été ÉTÉ été", processed=NOON - minute)]
    talk.append(message(7, "bob", NOON, "@\u0130stanbul is no account, nor is @\u212aim"))
    surge = [message(10 + i, f"s{i}", NOON + i * dt.timedelta(seconds=1), "parcel Parcel lost",
                     company=None, processed=NOON + dt.timedelta(seconds=3 * i, microseconds=i)) for i in range(9)]
    given = tables.stored_messages(spark, small_tables)
    return given.unionByName(spark.createDataFrame(talk + surge, STORED_SCHEMA)).persist()


@pytest.fixture(scope="module")
def rows(stored):
    return [r.asDict() | {"created_at": r["created_at"].astimezone(UTC),
                          "processed_at": r["processed_at"] and r["processed_at"].astimezone(UTC)} for r in stored.collect()]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_replies_are_the_earliest_later_mention_back(stored, rows):
    sent = [(fold(r["author_id"]), account, r) for r in rows
            for account in {fold(a) for a in re.findall("(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", r["text"])}
            if account != fold(r["author_id"])]
    times_of = defaultdict(list)
    for sender, account, r in sent:
        times_of[sender, account].append(r["created_at"])
    expected = {}
    for account in {a for _, a, _ in sent}:
        received = [(s, r) for s, a, r in sent if a == account]
        waits = [min(later) - r["created_at"] for s, r in received
                 if (later := [t for t in times_of[account, s] if t > r["created_at"]])]
        mean = sum(waits, dt.timedelta()).total_seconds() / 60 / len(waits) if waits else None
        expected[account] = (len(received), len({s for s, _ in received}),
                             sum(r["priority"] == "HIGH" for _, r in received), len(waits), mean and pytest.approx(mean))
    got = {r[0]: tuple(r[1:]) for r in service.response_report(stored).collect()}
    assert got == expected
    assert got["help"][3] == 2 and got["ann"][0] == 3 and not {"i", "k", "kim"} & got.keys()


def test_latency_percentiles_are_exact(stored, rows):
    delays = defaultdict(list)
    for r in rows:
        if r["processed_at"]:
            hour = r["processed_at"].replace(minute=0, second=0, microsecond=0)
            delays[hour].append((r["processed_at"] - r["created_at"]).total_seconds())
    expected = {}
    for hour, d in delays.items():
        d.sort()
        expected[hour] = (len(d), *[d[-(-len(d) * p // 100) - 1] for p in (50, 95)], d[-1])
    assert {r[0].astimezone(UTC): tuple(r[1:]) for r in service.latency_by_hour(stored).collect()} == expected


def test_surges_compare_with_the_same_hour_of_the_week_before(stored, rows):
    def hour(t):
        return t.replace(minute=0, second=0, microsecond=0)
    counts = Counter((r["company"], hour(r["created_at"])) for r in rows if r["priority"] == "HIGH")
    start = min(hour(r["created_at"]) for r in rows)
    expected = {}
    for (company, at), n in counts.items():
        usual = sum(counts[company, at - dt.timedelta(days=d)] for d in range(1, 8)) / 7
        known = at - dt.timedelta(days=7) >= start
        expected[company, at] = (n, *((usual, n >= 5 and n - usual > 3 * math.sqrt(usual)) if known else (None, None)))
    got = {(r[0], r[1].astimezone(UTC)): tuple(r[2:]) for r in service.surges_by_hour(stored).collect()}
    assert got == expected
    assert got[None, NOON][2] is True


def test_rising_words(stored, rows):
    def words(text):
        letters = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in text)
        return {w.lower() for w in letters.split(" ") if len(w) >= 3}
    urgent = [(r["created_at"].date(), words(r["text"])) for r in rows if r["priority"] == "HIGH"]
    counts = Counter((day, w) for day, found in urgent for w in found)
    start, expected = min(day for day, _ in urgent), []
    for day, group in groupby(sorted(counts), key=lambda k: k[0]):
        if (day - start).days < 7:
            continue
        risen = []
        for _, w in group:
            earlier = sum(counts[day - dt.timedelta(days=d), w] for d in range(1, 8))
            if 7 * counts[day, w] > earlier:
                risen.append((earlier - 7 * counts[day, w], w, counts[day, w], earlier))
        expected += [(day, i, w, n, e) for i, (_, w, n, e) in enumerate(sorted(risen)[:10], 1)]
    assert sorted(map(tuple, service.rising_words(stored).collect())) == expected


def test_lost_messages_tell_taken_keys_from_missing_ones(spark):
    kept = spark.createDataFrame([message(1, "a", NOON, "kept"), message(2, "b", NOON, "first")], STORED_SCHEMA)
    payload = '{"author_id":"%s","created_at":"%s","text":"%s"}'
    payloads = [payload % ("a", "2026-10-20T12:00:00Z", "kept"), payload % ("b", "2026-10-20 12:00", "second"),
                payload % ("b", "Tue Oct 20 14:00:00 +0200 2026", "second"), payload % ("c", "2026-10-20", ""),
                payload % ("", "2026-10-20", "x"), payload % ("d", "soon", "x"), "{oops", None]
    records = spark.createDataFrame([(i, 0, i, NOON + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)],
                                    "record_id long, feed_partition int, partition_offset long, broker_time timestamp, payload string")
    got = {(r["author_id"], r["text"], r["records"], r["first_arrival"].astimezone(UTC).second, r["reason"])
           for r in service.lost_messages(records, kept).collect()}
    assert got == {("b", "second", 2, 1, "key_taken"), ("c", "", 1, 3, "missing")}
