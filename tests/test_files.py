"""CSV reading, archives and quality checks on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import threading

import pytest

from quillstream.operators import archive, quality, store
from quillstream.session import fresh_location

# Made-up messages with the awkward shapes CSV must carry unchanged.
AWKWARD = [("007", "Tue Jan 02 03:04:05 +0000 2024", 'line one\nline two, "quoted" \U0001F60A'),
           (" padded ", "  ", "\ttab and trailing space "),
           ("", None, ""),
           (None, "2024-01-02", None),
           ("-12", "2024-01-02 03:04:05.123456", "naïve &amp; 日本語")]


STORED = ("id long, author_id string, created_at timestamp, text string, text_length int, company string, priority string, "
          "processed_at timestamp")


def test_many_minute_folders_are_listed_in_few_tasks(spark):
    path, minutes, context = fresh_location(spark, "many"), 50, spark.sparkContext
    df = spark.range(minutes).selectExpr("concat('01_10_2026_09_', lpad(id, 2, '0')) as minute_key", "'a' as author_id", "'t' as text")
    archive.write_partitioned_csv(df, path, "minute_key")
    context.setJobGroup("listing", "list an archive")
    assert archive.partition_names(spark, path, "minute_key").count() == minutes
    context.setJobGroup("", "")
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) < minutes


def test_quality_checks_pass_on_clean_rows_and_fail_on_dirty(spark):
    clean = spark.createDataFrame([("a", "t", "hello"), ("b", "t", "world")], "author_id string, created_at string, text string")
    dirty = spark.createDataFrame([("a", None, "x"), (" ", "t", "x"), (None, "t", None), ("c", "t", "")],
                                  "author_id string, created_at string, text string")
    passed = {(r["check_name"], r["column_name"]): r["passed"] for r in quality.run_checks(clean, quality.raw_checks()).collect()}
    assert all(passed.values()) and len(passed) == 6
    got = {(r["check_name"], r["column_name"]): r for r in quality.run_checks(dirty, quality.raw_checks()).collect()}
    assert got[("completeness", "author_id")]["observed"] == 1.0
    assert got[("blank_author", "author_id")]["observed"] == 1.0
    assert got[("short_text", "text")]["observed"] == 3.0
    assert got[("text_uniqueness", "text")]["observed"] == 0.5 and not got[("text_uniqueness", "text")]["passed"]


EVENT_ROW = "file_partition string, author_id string, created_at string, tweet_text string, company string, priority string"


def _event_rows(spark, minutes=50):
    """Made-up messages, one a minute."""
    return spark.createDataFrame([(f"01_10_2026_09_{m:02}", "a", "c", "t", "Other", "NORMAL") for m in range(minutes)], EVENT_ROW)


def test_spark_writes_small_minutes_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(archive, "markers_supported", lambda path: False)
    path = fresh_location(spark, "spread")
    for _ in range(2):
        archive.write_partitioned_csv(_event_rows(spark), path, "file_partition", batch_id=0)
        files = [r["path"].rsplit("/", 1)[1] for r in archive.data_files(spark, path, "file_partition").collect()]
        assert len(files) == 50
        assert len({name.split("-")[1] for name in files}) > 1      # part-<task>-...


def test_markers_from_the_driver_are_created_at_once(spark, monkeypatch):
    together = threading.Barrier(4, timeout=20)
    monkeypatch.setattr(store, "touch", lambda spark, path: together.wait())
    store.touch_many(spark, [f"/marker{i}" for i in range(4)])
