"""Account reports against plain Python; the rows are the small stored table and made-up ones."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from quillstream.functions import labels
from quillstream.functions.payload import TYPED_FIELDS, decode_payload
from quillstream.operators import reports
from quillstream.operators.store import STORED_SCHEMA
from quillstream.plans import accounts
from quillstream.sources import tables
from quillstream.sources.tables import ARRIVAL_ORDER
from quillstream.sources.topics import TOPIC_SCHEMA

NOON = dt.datetime(2026, 10, 20, 12, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def stored_rows(spark, rows):
    """Made-up stored messages from (author, text, company, priority, hour)."""
    return spark.createDataFrame([(i, author, NOON + hour * HOUR, text, len(text), company, priority, NOON + hour * HOUR)
                                  for i, (author, text, company, priority, hour) in enumerate(rows)], STORED_SCHEMA)


def test_messages_see_the_post_of_their_time(spark, small_tables):
    stored = tables.stored_messages(spark, small_tables)
    given = tables.topic_records(spark, small_tables)
    minute = dt.timedelta(minutes=1)
    # Made-up posts of one author: a revision, one at the very time of a message, and one without a text.
    posts = [(-9, "p1", "old"), (-3, "p1", "revised"), (0, "p2", "now"), (0, "p3", "now too"), (1, "p4", None), (2, "p5", "later")]
    payloads = [(10 ** 6 + i, 0, i, NOON + m * 30 * minute, json.dumps({"tweet_id": p, "author_id": "ann", "text": t})) for i, (m, p, t) in enumerate(posts)]
    records = given.unionByName(spark.createDataFrame(payloads, TOPIC_SCHEMA))
    stored = stored.unionByName(stored_rows(spark, [("ann", "", None, None, h) for h in (-9, -1, 0, 50)]).withColumn("id", F.col("id") + 10 ** 9))
    by_author = defaultdict(list)
    for r in decode_payload(records, TYPED_FIELDS, keep=ARRIVAL_ORDER).dropna(subset=["tweet_id", "author_id", "text"]).collect():
        by_author[r.author_id].append(((r.broker_time, r.feed_partition, r.partition_offset), r.tweet_id, r.text, r.broker_time))
    expected = {}
    for r in stored.collect():
        earlier = [p for p in by_author[r.author_id] if r.processed_at and p[3] <= r.processed_at]
        expected[r.id] = max(earlier)[1:] if earlier else (None, None, None)
    got = {r.id: (r.tweet_id, r.post_text, r.post_arrival) for r in accounts.post_context(stored, records).collect()}
    assert got == expected
    assert [got[10 ** 9 + i][0] for i in range(4)] == [None, "p1", "p3", "p5"]


def test_active_authors_are_close_and_earlier_days_never_change(spark, monkeypatch):
    monkeypatch.setattr(accounts, "SUMMARY_SIZE", 10)       # few enough hashes for estimates
    rng = np.random.default_rng(2)
    rows = [(f"a{rng.zipf(1.3) % 5000}", "", None, None, int(h)) for h in rng.integers(0, 24 * 40, 20000) if not 120 < h < 200]
    stored = stored_rows(spark, rows)
    days = defaultdict(set)
    for author, *_, hour in rows:
        days[(NOON + hour * HOUR).date()].add(author)
    summaries = accounts.summarise_authors(stored).persist()
    got = {r.day: tuple(r[1:]) for r in accounts.authors_by_span(summaries).collect()}
    assert got.keys() == days.keys()
    for day, found in got.items():
        exact = [len(set().union(*(days.get(day - dt.timedelta(days=d), set()) for d in range(span)))) for span in (1, 7, 28)]
        assert all(abs(f - e) <= max(1, 0.15 * e) for f, e in zip(found, exact))
    last = max(days)
    earlier = accounts.authors_by_span(summaries.where(F.col("day") < F.lit(last)))
    assert {r.day: tuple(r[1:]) for r in earlier.collect()} == {d: v for d, v in got.items() if d < last}


def test_influence_solves_its_equation(spark):
    texts = [("ann", "@bob @bob @Cid"), ("ann", "@bob hi"), ("bob", "@cid"), ("cid", "nobody"), ("Dan", "@dan @ann"), ("eve", "mail@eve"), ("fay", "@gus")]
    links = accounts.mention_links(stored_rows(spark, [(a, t, None, None, i) for i, (a, t) in enumerate(texts)]))
    weights = {(r.source, r.target): r.weight for r in links.collect()}
    assert weights == {("ann", "bob"): 2, ("ann", "cid"): 1, ("bob", "cid"): 1, ("dan", "ann"): 1, ("fay", "gus"): 1}
    names = sorted({n for link in weights for n in link})
    got = {r.account: (r.influence, r.mentioned_by) for r in accounts.influence(links).collect()}
    flow = np.zeros((len(names), len(names)))
    for (source, target), n in weights.items():
        flow[names.index(target), names.index(source)] = n
    silent = flow.sum(axis=0) == 0
    flow = np.where(silent, 1 / len(names), flow / np.where(silent, 1, flow.sum(axis=0)))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))
    assert list(got) and [got[n][0] for n in names] == pytest.approx(exact.tolist(), rel=1e-8)
    assert {n: got[n][1] for n in names} == Counter(t for _, t in weights) | {n: 0 for n in names if n not in {t for _, t in weights}}
    assert accounts.influence(links.limit(0)).count() == 0


def test_influence_broadcasts_no_accounts(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "c", 2)], "source string, target string, weight long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")     # any broadcast fails
    try:
        assert accounts.influence(links).count() == 3
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")



def test_erasure_removes_people_and_mentions_only(spark, tmp_path):
    rows = [("Ann", "gone"), ("bob", "hi @ANN, @ann_2 and x@ann  @annie\n@Ann"), ("cid", "no one"), ("ann2", "@@ann!"), ("dan", "@deleted")]
    stored = stored_rows(spark, [(a, t, None, None, i) for i, (a, t) in enumerate(rows)]).withColumn(
        "text_length", F.when(F.col("author_id") == "cid", 99).otherwise(F.col("text_length")))
    requests = spark.createDataFrame([("aNN",), ("unknown",), ("ann",)], "account string")
    cleaned = accounts.erase(stored, requests, f"{tmp_path}/once")
    assert {r.author_id: (r.text, r.text_length) for r in cleaned.collect()} == {
        "bob": ("hi @deleted, @ann_2 and x@ann  @annie\n@deleted", 46), "cid": ("no one", 99), "ann2": ("@@deleted!", 10), "dan": ("@deleted", 8)}
    assert tuple(accounts.erasure_counts(stored, cleaned).first()) == (1, 2)
    again = accounts.erase(cleaned, requests, f"{tmp_path}/twice")
    assert sorted(again.collect()) == sorted(cleaned.collect()) and again.columns == stored.columns


def test_subtotals_count_authors_anew(spark, small_tables):
    stored = tables.stored_messages(spark, small_tables).select("company", "priority", F.to_date("created_at").alias("day"), "author_id")
    groups = defaultdict(list)
    for company, priority, day, author in stored.collect():
        for kept in range(8):
            key = tuple(v if kept >> i & 1 else None for i, v in enumerate((company, priority, day)))
            groups[(*key, *(not kept >> i & 1 for i in range(3)))].append(author)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in reports.with_subtotals(stored).collect()}
    assert got == {key: (len(authors), len(set(authors))) for key, authors in groups.items()}
