"""Streaming jobs: stream equals batch, restarts resume, replays add nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from quillstream.operators.store import MessageStore
from quillstream.plans import streams
from quillstream.session import fresh_location
from quillstream.sources.topics import TOPIC_SCHEMA, file_topic_stream
from quillstream.streaming import jobs
from quillstream.streaming.runner import run_available

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def topic(spark, payloads, start=0):
    """Landed-topic records for made-up payloads, arriving one second apart."""
    rows = [(start + i, i % 3, start + i, T0 + dt.timedelta(seconds=start + i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def msg(**fields):
    return json.dumps(fields)


RAW = [msg(author_id="115852", created_at="2026-10-01 11:59:58", text="app is broken"),
       msg(author_id="42", created_at="2026-10-01 10:00:00", text="x" * 150),
       "{oops", None, "[1, 2]",
       msg(author_id="-7", text="please help"),
       msg(author_id=30378017, created_at="2026-10-01 12:00:01", text="load test", user_name="bot"),
       msg(author_id="care_4", created_at="2026-09-01 00:00:00", text=""),
       msg(author_id="115852", created_at="2026-10-01 11:59:58", text="app is broken")]


def land_in_parts(spark, payloads, path, parts=3):
    size = (len(payloads) + parts - 1) // parts
    for i in range(parts):
        chunk = payloads[i * size:(i + 1) * size]
        if chunk:
            topic(spark, chunk, start=i * size).write.mode("append").parquet(path)


def stream_to_rows(spark, stream_df, name):
    root = fresh_location(spark, name)
    run_available(stream_df.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/ck")
    return spark.read.parquet(f"{root}/out")


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_stream_equals_batch_over_micro_batches(spark):
    path = fresh_location(spark, "raw_topic")
    land_in_parts(spark, RAW, path)
    stream = file_topic_stream(spark, path, max_files_per_trigger=1)
    cols = ["record_id", "author_id", "created_at", "text"]
    streamed = stream_to_rows(spark, jobs.decoded_raw(stream), "decoded")
    assert rows(streamed, cols) == rows(jobs.decoded_raw(spark.read.parquet(path)), cols)
    assert streamed.count() == 6


def test_enrich_by_length_stream_equals_batch(spark):
    path = fresh_location(spark, "raw_topic")
    land_in_parts(spark, RAW, path)
    cols = ["record_id", "author_id", "text", "text_length", "company", "priority"]
    streamed = stream_to_rows(spark, jobs.enrich_by_length(file_topic_stream(spark, path, max_files_per_trigger=1)),
                              "enriched")
    batch = jobs.enrich_by_length(spark.read.parquet(path))
    assert rows(streamed, cols) == rows(batch, cols)
    by_author = {r["author_id"]: r for r in batch.collect()}
    assert by_author["42"]["company"] == "Microsoft" and by_author["42"]["priority"] == "MEDIUM"
    assert by_author["-7"]["company"] == "Amazon" and "care_4" not in by_author


def test_watermark_keeps_rows_far_behind(spark):
    path = fresh_location(spark, "raw_topic")
    late = [msg(author_id="a", created_at="2026-10-01 12:00:00", text="t"),
            msg(author_id="b", created_at="2026-10-01 11:00:00", text="an hour behind")]
    topic(spark, late[:1]).write.parquet(path)
    topic(spark, late[1:], start=1).write.mode("append").parquet(path)
    out = stream_to_rows(spark, jobs.watermarked(file_topic_stream(spark, path, max_files_per_trigger=1)), "wm")
    assert out.count() == 2


def test_restart_continues_after_committed_input(spark):
    root = fresh_location(spark, "resume")
    payloads = [msg(text=str(i)) for i in range(9)] + [None]
    first, second = topic(spark, payloads[:4]), topic(spark, payloads[4:], start=4)
    first.write.parquet(f"{root}/topic")
    streams.consume_payloads(spark, file_topic_stream(spark, f"{root}/topic"), f"{root}/out", f"{root}/ck")
    second.write.mode("append").parquet(f"{root}/topic")
    streams.consume_payloads(spark, file_topic_stream(spark, f"{root}/topic"), f"{root}/out", f"{root}/ck")
    streams.consume_payloads(spark, file_topic_stream(spark, f"{root}/topic"), f"{root}/out", f"{root}/ck")
    got = sorted(r["record_id"] for r in spark.read.parquet(f"{root}/out").collect())
    assert got == list(range(9))


ENRICHED = [msg(author_id="a", created_at="2026-10-01 12:00:00", text="first", company="Apple", priority="HIGH"),
            msg(author_id="a", created_at="2026-10-01T12:00:00Z", text="same instant", company=None, priority=""),
            msg(author_id="b", created_at="2026-10-01 12:00:01", text="b text", company="Other", priority="LOW"),
            msg(author_id="c", created_at="Tue Jan 02 03:04:05 +0200 2024", text="weekday form"),
            msg(author_id=12, created_at="2026-10-01 12:00:02", text="number author")]


def test_redelivery_adds_no_row(spark):
    root = fresh_location(spark, "replay")
    store = MessageStore(spark, f"{root}/store")
    records = topic(spark, ENRICHED)
    for _ in range(2):
        records.write.mode("append").parquet(f"{root}/topic")
        streams.deliver_enriched(spark, file_topic_stream(spark, f"{root}/topic"), store, f"{root}/ck")
    stored = {(r["author_id"], r["text"]) for r in store.read().collect()}
    assert stored == {("a", "first"), ("b", "b text"), ("12", "number author")}


def test_uniqueness_estimate_close_to_exact(spark):
    payloads = [msg(text=f"t{i % 700}") for i in range(2000)]
    est = jobs.uniqueness_estimate(topic(spark, payloads)).first()
    assert est["records"] == 2000
    assert abs(est["distinct_texts"] - 700) <= 0.05 * 700
    assert est["passed"] is False


def test_strict_stream_fails(spark):
    path = fresh_location(spark, "strict")
    topic(spark, RAW).write.parquet(path)
    with pytest.raises(Exception, match="malformed payload"):
        stream_to_rows(spark, jobs.strict_raw(file_topic_stream(spark, path)), "strict_out")


def test_latest_on_stream_equals_batch_top(spark):
    from quillstream.plans.reporting import LATEST_COLUMNS
    from quillstream.operators import ordering
    from quillstream.functions.payload import decode_payload
    root = fresh_location(spark, "latest")
    payloads = [msg(author_id=str(i), created_at="2026-10-01 12:00:00", text=f"t{i}", company="Other") for i in range(40)]
    payloads[5] = "{oops"
    land_in_parts(spark, payloads, f"{root}/topic", parts=4)
    streams.latest_on_stream(spark, file_topic_stream(spark, f"{root}/topic", max_files_per_trigger=1),
                             f"{root}/out", f"{root}/ck")
    batches = spark.read.parquet(f"{root}/out")
    got = batches.where(F.col("batch") == batches.agg(F.max("batch")).first()[0])
    order = [F.col(c).desc() for c in ("broker_time", "feed_partition", "partition_offset")]
    batch = ordering.top_rows(decode_payload(spark.read.parquet(f"{root}/topic"), LATEST_COLUMNS,
                                             keep=("record_id", "broker_time", "feed_partition", "partition_offset")),
                              order, 15)
    assert rows(got, ["rank", "record_id"]) == rows(batch, ["rank", "record_id"])
    assert got.count() == 15


def test_continuous_query_processes_new_files(spark):
    from quillstream.streaming.runner import start_continuous
    root = fresh_location(spark, "continuous")
    topic(spark, RAW[:4]).write.parquet(f"{root}/topic")
    writer = jobs.decoded_raw(file_topic_stream(spark, f"{root}/topic")).writeStream.format("parquet").option(
        "path", f"{root}/out")
    query = start_continuous(writer, f"{root}/ck", every="1 second")
    try:
        query.processAllAvailable()
        topic(spark, RAW[4:], start=4).write.mode("append").parquet(f"{root}/topic")
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{root}/out").count() == 6


def test_progress_summary_counts_input_rows(spark):
    from quillstream.streaming.runner import progress_summary
    root = fresh_location(spark, "progress")
    land_in_parts(spark, RAW, f"{root}/topic", parts=3)
    query = run_available(jobs.decoded_raw(file_topic_stream(spark, f"{root}/topic", max_files_per_trigger=1))
                          .writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/ck")
    summary = progress_summary(query)
    # The null payload is dropped by the filter pushed into the Parquet scan,
    # so the source reports only the non-null records as input.
    assert summary["input_rows"] == sum(p is not None for p in RAW) and summary["batches"] >= 3
