"""Stream monitoring against plain Python, over topics that arrive in several parts."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from quillstream.functions.payload import decode_payload, payload_fields
from quillstream.plans import streams
from quillstream.sources import tables
from quillstream.sources.topics import TOPIC_SCHEMA, file_topic_stream
from quillstream.streaming import monitoring
from quillstream.streaming.runner import run_available

NOON = dt.datetime(2026, 10, 20, 12, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


def land(spark, path, *parts):
    """Made-up topic records, given as (minute, fields), one file for each part."""
    number = 0
    for part in parts:
        rows = [(number + i, 0, number + i, NOON + minute * MINUTE, fields if fields is None else json.dumps(fields))
                for i, (minute, fields) in enumerate(part)]
        number += len(rows)
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def message(author, text="t", at="now"):
    return {"author_id": author, "created_at": at, "text": text}


def test_messages_that_were_lost_or_late_are_reported_once(spark, tmp_path):
    raw, enriched = f"{tmp_path}/raw", f"{tmp_path}/enriched"
    end = [(3000, None)]        # a heartbeat
    land(spark, raw, [(0, message("in time")), (0, message("late")), (1, message("lost")), (1, message("lost")), (1, message(None))],
         [(2, message("no text", "")), (2, message("null time", at=None)), (5, message("at the limit")), (6, message("too early"))], end)
    land(spark, enriched, [(3, message("in time")), (4, message("in time")), (5, message("too early"))],
         [(12, message("null time", at=None)), (15, message("at the limit"))], [(11, message("late")), (11, message("other"))], end)
    streamed = [file_topic_stream(spark, path) for path in (raw, enriched)]
    for _ in range(2):      # a restart reports nothing twice
        found = streams.watch_enrichment(*streamed, f"{tmp_path}/watch")
        assert sorted((r.record_id, r.author_id) for r in found.collect()) == [(1, "late"), (2, "lost"), (3, "lost"), (8, "too early")]


def test_bursts_equal_runs_of_sorted_times(spark, tmp_path):
    times = {"a": [0, 30, 60, 91, 92, 93, 94], "b": [0, 1], "c": [5, 5, 5, 36], " a": [7, 8, 9], "d": [0, 31, 62]}
    records = [(m, message(author, f"t{m % 2}" if m != 93 else None)) for author, minutes in times.items() for m in minutes]
    land(spark, f"{tmp_path}/topic", sorted(records[::2], key=lambda r: r[0]) + records[1::2] + [(1, message(None)), (2, None)], [(3000, None)])
    found = streams.watch_bursts(file_topic_stream(spark, f"{tmp_path}/topic"), f"{tmp_path}/watch")
    got = {(r.author_id, *((t.astimezone(dt.timezone.utc) - NOON) // MINUTE for t in (r.burst_start, r.burst_end)), r.messages, r.texts)
           for r in found.collect()}
    assert got == {("a", 0, 60, 3, 1), ("a", 91, 94, 4, 2), ("c", 5, 5, 3, 1), (" a", 7, 9, 3, 2)}


def test_open_bursts_are_joined_over_restarts_and_authors_share_groups(spark, tmp_path, monkeypatch):
    """Made-up records of more authors than there are groups, in parts that overlap, against sorted times."""
    monkeypatch.setattr(monitoring, "GROUPS", 10)
    draw = random.Random(7)
    records = [(draw.randrange(600), message(f"author {draw.randrange(500)}", f"t{draw.randrange(9)}")) for _ in range(4000)]
    records += [(minute, message("endless", f"text {minute}")) for minute in range(0, 600, 2)]
    parts = [sorted((r for r in records if low <= r[0] < low + 200), key=lambda r: draw.random()) for low in (0, 200, 400)]
    for part in (*parts, [(3000, None)]):
        land(spark, f"{tmp_path}/topic", part)
        found = streams.watch_bursts(file_topic_stream(spark, f"{tmp_path}/topic"), f"{tmp_path}/watch")
    by_author, expected = defaultdict(list), []
    for minute, fields in sorted(records, key=lambda r: r[0]):
        runs = by_author[fields["author_id"]]
        if not runs or minute - runs[-1][-1][0] > 30:
            runs.append([])
        runs[-1].append((minute, fields["text"]))
    for author, runs in by_author.items():
        expected += [(author, r[0][0], r[-1][0], len(r), len({text for _, text in r})) for r in runs if len(r) >= 3]
    got = [(r.author_id, *((t.astimezone(dt.timezone.utc) - NOON) // MINUTE for t in (r.burst_start, r.burst_end)), r.messages, r.texts)
           for r in found.collect()]
    assert sorted(got) == sorted(expected) and ("endless", 0, 598, 300, 300) in got


def test_watchers_keep_one_state_for_many_authors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monitoring, "GROUPS", 10)
    land(spark, f"{tmp_path}/topic", [(0, message(f"author {i}")) for i in range(50)])
    kept = monitoring.bursts(file_topic_stream(spark, f"{tmp_path}/topic")).writeStream.format("noop")
    progress = run_available(kept, f"{tmp_path}/checkpoint").recentProgress
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in progress if p["stateOperators"]) <= monitoring.GROUPS


def test_urgent_messages_without_a_reply_are_reported_when_due(spark, tmp_path):
    """Made-up conversations in three parts, with a restart after each, against a comparison of all pairs."""
    schema = "id long, author_id string, created_at timestamp, priority string, is_reply boolean"
    draw, day = random.Random(5), 24 * 60
    rows = [(i, draw.choice("abcdef"), NOON + draw.randrange(i * 20, i * 20 + 60) * MINUTE, draw.choice(["HIGH", "LOW", None]), draw.random() < 0.1)
            for i in range(600)]
    rows += [(600 + i, "edge", NOON + minute * MINUTE, "HIGH", reply) for i, (minute, reply) in enumerate(
        [(0, False), (0, True), (0, False), (day, False), (2 * day, True), (2 * day + 1, False), (3 * day + 1, False), (3 * day + 1, False)])]
    end = NOON + 13000 * MINUTE
    parts = [[r for r in rows if low <= (r[2] - NOON) // MINUTE < high] for low, high in ((0, 4000), (4000, 4001), (4001, 20000))]
    reported = []
    for part in (*parts, [(None, None, end + MINUTE, None, None)], []):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/messages")
        found = streams.watch_unanswered(spark.readStream.schema(schema).parquet(f"{tmp_path}/messages"), f"{tmp_path}/watch").collect()
        reported.append(len(found))
    expected = set()
    for number, author, at, priority, reply in rows:
        due = at + day * MINUTE
        after = [r for r in rows if r[1] == author and at < r[2] <= due]
        if priority == "HIGH" and not reply and due <= end and not any(r[4] for r in after):
            expected.add((number, author, at, due, len(after)))
    got = [(r.id, r.author_id, *(t.astimezone(dt.timezone.utc) for t in (r.created_at, r.due)), r.follow_ups) for r in found]
    assert set(got) == expected and len(got) == len(expected)
    assert 0 < reported[0] < reported[2] and reported[3] == reported[4]


def test_repeated_wordings_over_several_batches(spark, small_tables, tmp_path):
    records = tables.topic_records(spark, small_tables)
    records.repartition(3).write.parquet(f"{tmp_path}/topic")
    topic = file_topic_stream(spark, f"{tmp_path}/topic", max_files_per_trigger=1)
    run_available(monitoring.repeated_writer(topic, f"{tmp_path}/summary"), f"{tmp_path}/checkpoint")
    batches = spark.read.parquet(f"{tmp_path}/summary")
    assert batches.count() == 3
    got = {tuple(r) for r in monitoring.most_repeated(batches.where("batch = 2")).collect()}
    counts = Counter()
    for (text,) in decode_payload(records, ["text"], keep=()).where("text is not null").collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        if re.search("broken|bad|error|issue|bug|crash|terrible", lower):
            counts[words_only(lower)] += 1
    total = sum(counts.values())
    assert got == {(w, n, total) for w, n in counts.items() if n >= monitoring.LISTED_SHARE * total}


def words_only(text):
    text = re.sub("@[a-z0-9_]*", "", text)
    return " ".join("".join(c if unicodedata.category(c)[0] in "LM" else " " for c in text).split())


@pytest.mark.parametrize("payload, expected", [
    ('{"a":1,"b":"x","c":null,"d":[1],"e":{"f":2},"g":true,"h":1.5,"i":-2e300}',
     {("a", "number"), ("b", "string"), ("c", "null"), ("d", "array"), ("e", "object"), ("g", "boolean"), ("h", "number"), ("i", "number")}),
    ('{"a":1,"a":1,"A":""}', {("a", "number"), ("A", "string")}), ("{}", set()), (None, {(None, "tombstone")}),
    ("[1]", {(None, "unreadable")}), ("{oops", {(None, "unreadable")}), ("null", {(None, "unreadable")})])
def test_payload_fields(spark, payload, expected):
    found = payload_fields(spark.createDataFrame([(payload, 7)], "payload string, keep int"), ["keep"]).collect()
    assert {(r.field, r.json_type) for r in found} == expected and len(found) == len(expected) and all(r["keep"] == 7 for r in found)
