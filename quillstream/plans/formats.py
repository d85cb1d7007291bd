"""Time parsing and formatting jobs, and sink projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import times
from ..functions.payload import decode_payload
from ..sources import tables
from .common import raw_messages


def normalize_source_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC instant of each distinct export time text, null if not accepted."""
    texts = tables.post_export(spark, tables_dir).select("created_at").where(F.col("created_at").isNotNull()).distinct()
    return texts.select("created_at", times.parse_source_time(F.col("created_at")).alias("instant"))


def normalize_iso_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC instant of each distinct enriched-topic time text in ISO form."""
    df = decode_payload(tables.enriched_records(spark, tables_dir), ("created_at",))
    texts = df.select("created_at").where(F.col("created_at").isNotNull()).distinct()
    return texts.select("created_at", times.parse_iso_time(F.col("created_at")).alias("instant"))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each raw message, from ``yyyy-MM-dd HH:mm:ss`` only."""
    df = raw_messages(spark, tables_dir)
    return df.select("record_id", "created_at", times.parse_event_time(F.col("created_at")).alias("event_time"))


def minute_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-first minute key of each stored message's time."""
    df = tables.stored_messages(spark, tables_dir)
    return df.select("id", times.minute_key(F.col("created_at")).alias("minute_key"))


def format_iso_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored message times as ISO text, fraction only when present."""
    df = tables.stored_messages(spark, tables_dir)
    return df.select("id", times.iso_text(F.col("created_at")).alias("created_at_text"),
                     times.iso_text(F.col("processed_at")).alias("processed_at_text"))


def null_to_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and lengths as CSV text, null becoming the empty string."""
    df = tables.stored_messages(spark, tables_dir)
    return df.select("id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                             for c in ("company", "priority", "text_length")])


PROTOTYPE_TABLE_COLUMNS = ("author_id", "created_at", "tweet_text", "text_length", "company", "priority", "processed_at")


def for_prototype_table(df: DataFrame) -> DataFrame:
    """Columns of the keyed prototype table, ``text`` renamed ``tweet_text``."""
    return df.select("author_id", "created_at", F.col("text").alias("tweet_text"),
                     "text_length", "company", "priority", "processed_at")


def project_for_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages shaped for the keyed prototype table."""
    return for_prototype_table(tables.stored_messages(spark, tables_dir))
