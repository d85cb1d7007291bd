"""Named Parquet tables in one folder, read with explicit column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path

EXPORT_COLUMNS = ("author_id", "created_at", "text", "source_file", "line_no")
TOPIC_COLUMNS = ("record_id", "feed_partition", "partition_offset", "broker_time", "payload")
STORED_COLUMNS = ("id", "author_id", "created_at", "text", "text_length", "company", "priority", "processed_at")
BY_ID_COLUMNS = ("tweet_id", "text", "author_id", "created_at")

MESSAGE_TABLES = ("post_export", "topic_records", "enriched_records", "stored_messages", "posts_by_id")

# Arrival order on a topic: broker time, then partition, then offset.
ARRIVAL_ORDER = ("broker_time", "feed_partition", "partition_offset")
# File order of an export: file path (code-point order), then line.
FILE_ORDER = ("source_file", "line_no")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def post_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV history export, one row per CSV record."""
    return read_table(spark, tables_dir, "post_export").select(*EXPORT_COLUMNS)


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw message topic as landed, one row per delivered record."""
    return read_table(spark, tables_dir, "topic_records").select(*TOPIC_COLUMNS)


def enriched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched message topic as landed."""
    return read_table(spark, tables_dir, "enriched_records").select(*TOPIC_COLUMNS)


def stored_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed message table, unique on (author_id, created_at)."""
    return read_table(spark, tables_dir, "stored_messages").select(*STORED_COLUMNS)


def posts_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table keyed by post id."""
    return read_table(spark, tables_dir, "posts_by_id").select(*BY_ID_COLUMNS)
