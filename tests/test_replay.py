"""Replaying the export in steps, and the end-to-end chain against its rules."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from quillstream.functions import labels
from quillstream.functions.text import code_points, is_blank
from quillstream.operators import keyed, reports
from quillstream.plans import replay, reporting
from quillstream.session import fresh_location
from quillstream.sources import tables
from quillstream.sources.tables import FILE_ORDER


def test_stopped_replay_continues_after_finished_steps(spark, monkeypatch):
    # Made-up export rows.
    rows = [(f"a{i}", None, f"text {i}", "f.csv", i) for i in range(95)]
    export = spark.createDataFrame(rows, "author_id string, created_at string, text string, source_file string, line_no long")
    root = fresh_location(spark, "stopped_replay")
    write, steps = replay.delivery.append_once, []

    def stop_at_second(df, path, step):
        steps.append(step)
        if step == 1:
            raise InterruptedError
        write(df, path, step)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with monkeypatch.context() as patch, pytest.raises(Exception, match="InterruptedError"):
            patch.setattr(replay.delivery, "append_once", stop_at_second)
            replay.replay_export(export, root, cap=10, files_per_step=1)
        finished = {r["record_id"]: r["broker_time"] for r in spark.read.parquet(f"{root}/topic").collect()}
        topic = replay.replay_export(export, root, cap=10, files_per_step=1).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert steps == [0, 1] and 0 < len(finished) < 95
    assert sorted((r["record_id"], r["batch_id"]) for r in topic) == [(i + 1, i // 10) for i in range(95)]
    assert finished.items() <= {r["record_id"]: r["broker_time"] for r in topic}.items()


def test_main_chain_equals_one_batch_pass(spark, small_tables):
    stored = tables.stored_messages(spark, small_tables)
    author, text = F.col("author_id"), F.col("text")
    accepted = (tables.post_export(spark, small_tables)
                .withColumn("created_at", replay.any_message_time(F.col("created_at")))
                .where((author != "") & (code_points(author) <= 100) & F.col("created_at").isNotNull()
                       & ~is_blank(text) & (code_points(text) <= 280)))
    firsts = keyed.insert_if_absent(stored, accepted, ["author_id", "created_at"], FILE_ORDER)
    added = firsts.select(labels.company_by_modulo(author).alias("company"),
                          labels.priority_by_length(text).alias("priority"), code_points(text).alias("text_length"))
    expected = reports.company_stats(stored.select("company", "priority", "text_length").unionByName(added))
    got = replay.main_dag_end_to_end(spark, small_tables)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_run_metrics_logs_counts_and_rate(spark, small_tables, caplog):
    with caplog.at_level(logging.INFO, logger="quillstream.streaming.delivery"):
        total = sum(r["records"] for r in reporting.run_metrics(spark, small_tables).collect())
    assert any(f"{total} records processed" in m and "records a second" in m for m in caplog.messages)
