"""Keyed writes: first write wins, last write wins, replays change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quillstream.operators import keyed
from quillstream.operators.store import MessageStore, write_upserted
from quillstream.session import fresh_location

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def candidates(spark, rows):
    schema = "author_id string, created_at timestamp, text string, company string, priority string, seq long"
    return spark.createDataFrame(rows, schema)


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([("a", 1, "A"), ("a", 2, "B"), ("b", 5, "C"), ("a", 0, "Z")], "k string, seq int, v string")
    first = {r["k"]: r["v"] for r in keyed.first_per_key(df, ["k"], ["seq"]).collect()}
    last = {r["k"]: r["v"] for r in keyed.last_per_key(df, ["k"], ["seq"]).collect()}
    assert first == {"a": "Z", "b": "C"} and last == {"a": "B", "b": "C"}


def test_insert_if_absent_first_wins_and_replay_adds_nothing(spark):
    store = MessageStore(spark, fresh_location(spark, "test_store"))
    batch = candidates(spark, [("a", T0, "first", None, None, 1), ("a", T0, "second", None, None, 2),
                               ("b", T0, "other", "Apple", "HIGH", 3)])
    inserted = store.insert_new(batch, ["seq"])
    assert inserted.count() == 2
    rows = {r["author_id"]: r for r in store.read().collect()}
    assert rows["a"]["text"] == "first" and rows["a"]["text_length"] == 5
    assert len({r["id"] for r in rows.values()}) == 2
    assert store.insert_new(batch, ["seq"]).count() == 0
    later = candidates(spark, [("a", T0, "third", None, None, 9), ("c", T0, "new", None, None, 10)])
    store.insert_new(later, ["seq"])
    final = store.read()
    assert final.count() == 3
    assert final.where("author_id = 'a'").first()["text"] == "first"
    ids = [r["id"] for r in final.collect()]
    assert len(set(ids)) == 3


def test_store_with_base_never_changes_existing_rows(spark):
    base = spark.createDataFrame([(7, "a", T0, "kept", 4, None, None, T0)],
                                 "id long, author_id string, created_at timestamp, text string, text_length int, "
                                 "company string, priority string, processed_at timestamp")
    store = MessageStore(spark, fresh_location(spark, "test_store"), base=base)
    store.insert_new(candidates(spark, [("a", T0, "replaced?", None, None, 1), ("a", T0 + dt.timedelta(seconds=1),
                                                                              "new", None, None, 2)]), ["seq"])
    rows = sorted(store.read().collect(), key=lambda r: r["created_at"])
    assert [r["text"] for r in rows] == ["kept", "new"]
    assert rows[1]["id"] > 7


POST = "tweet_id string, text string, author_id string, created_at timestamp"
ARRIVED = POST + ", broker_time timestamp, feed_partition int, partition_offset long"
POST_COLUMNS = ("tweet_id", "text", "author_id", "created_at")
ARRIVAL = ("broker_time", "feed_partition", "partition_offset")


def by_id(df):
    return {r["tweet_id"]: tuple(r) for r in df.collect()}


def test_upsert_last_wins_and_is_repeatable(spark):
    existing = spark.createDataFrame([("1", "old", "a", T0), ("2", "keep", "b", None)], POST)
    incoming = spark.createDataFrame(
        [("1", "mid", "a", None, T0, 0, 1), ("1", "new", "", T0, T0, 0, 2), ("3", "x", " ", None, T0, 1, 0)], ARRIVED)

    def upsert(table):
        return write_upserted(incoming, ["tweet_id"], ARRIVAL, POST_COLUMNS, fresh_location(spark, "upserts"), table)
    once = upsert(existing)
    rows = by_id(once)
    assert rows["1"][1:3] == ("new", "") and rows["2"][1] == "keep" and rows["3"][2] == " "
    assert by_id(upsert(once)) == rows and once.columns == list(POST_COLUMNS)
    assert by_id(upsert(None)).keys() == {"1", "3"}


def test_ids_grow_by_the_rows_added(spark):
    store = MessageStore(spark, fresh_location(spark, "dense_ids"))
    for step in range(2):
        rows = [(f"a{step}-{i}", T0, "t", None, None, i) for i in range(50)]
        store.insert_new(candidates(spark, rows).repartition(4), ["seq"])
    assert sorted(r["id"] for r in store.read().select("id").collect()) == list(range(1, 101))


def test_assign_ids_unique_across_partitions(spark):
    df = keyed.assign_ids(spark.range(0, 1000, numPartitions=7), 100)
    ids = [r["id"] for r in df.collect()]
    assert len(set(ids)) == 1000 and min(ids) >= 100
    assert df.select(F.min("id")).first()[0] == 100
