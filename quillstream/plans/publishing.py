"""Publishing the export to message topics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import labels, times
from ..functions.text import code_points
from ..operators import publish
from ..session import fresh_location
from ..sources import tables
from .reporting import checked_export, validated_export

RAW_MESSAGE = ("author_id", "created_at", "text")
VALIDATED_MESSAGE = ("author_id", "created_at", "text", "company", "priority", "text_length")


def publish_raw_rows(export: DataFrame, topic_path: str) -> None:
    """One unkeyed three-field JSON message per export row, unvalidated."""
    messages = export.select(publish.json_message(RAW_MESSAGE).alias("payload"))
    publish.write_topic(messages, topic_path)


def read_topic_messages(spark: SparkSession, topic_path: str, fields, keep=()) -> DataFrame:
    return publish.decode_messages(spark.read.parquet(topic_path), fields, keep)


def publish_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row published to the raw topic, decoded back."""
    topic = fresh_location(spark, "raw_topic")
    publish_raw_rows(tables.post_export(spark, tables_dir), topic)
    return read_topic_messages(spark, topic, RAW_MESSAGE)


def validated_messages(valid: DataFrame, profile: str | None = None) -> DataFrame:
    """Valid export rows with their instant as six-field messages; keyword labels if asked."""
    priority = labels.priority_keyword(F.col("text")) if profile == "keyword" else F.lit(None).cast("string")
    return valid.select(
        "author_id", times.iso_text(F.col("instant")).alias("created_at"), "text",
        labels.company_by_account(F.col("author_id")).alias("company"), priority.alias("priority"),
        code_points(F.col("text")).alias("text_length"))


def publish_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated export messages published with explicit null labels, decoded back."""
    topic = fresh_location(spark, "validated_topic")
    messages = validated_messages(validated_export(tables.post_export(spark, tables_dir)))
    publish.write_topic(messages.select(publish.json_message(VALIDATED_MESSAGE, True).alias("payload")), topic)
    return read_topic_messages(spark, topic, VALIDATED_MESSAGE).withColumn("text_length", F.col("text_length").cast("int"))


@dataclass
class PublishStatus:
    """Outcome of a load-and-publish run."""

    success: bool
    published: int = 0
    skipped: dict[str, int] = field(default_factory=dict)
    profile: str | None = None
    error: str | None = None


def load_and_publish(spark: SparkSession, export: DataFrame | Callable[[], DataFrame], topic_path: str,
                     profile: str | None = "keyword") -> PublishStatus:
    """Validate, label and publish the export in one pass; report a status.

    Published and skipped counts (per first failed rule) are gathered with an
    ``Observation`` on the same pass that writes the messages.  A read error
    gives an error status instead of a successful run with zero rows; pass a
    function that opens the export to have a missing input reported so too.
    """
    try:
        export = export() if callable(export) else export
        checked = checked_export(export)
        reasons = ("author_missing", "bad_time", "text_empty", "text_too_long")
        obs = Observation("load_and_publish")
        counted = checked.observe(obs, F.count_if(F.col("reject_reason").isNull()).alias("published"),
                                  *[F.count_if(F.col("reject_reason") == r).alias(r) for r in reasons])
        valid = counted.where(F.col("reject_reason").isNull()).drop("reject_reason")
        messages = validated_messages(valid, profile)
        publish.write_topic(messages.select(publish.json_message(VALIDATED_MESSAGE, True).alias("payload")),
                            topic_path)
        metrics = obs.get
        return PublishStatus(True, int(metrics["published"]), {r: int(metrics[r]) for r in reasons}, profile)
    except Exception as exc:
        return PublishStatus(False, profile=profile, error=str(exc).splitlines()[0])


def load_and_publish_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export validated, keyword-labelled and published, decoded back."""
    topic = fresh_location(spark, "loaded_topic")
    status = load_and_publish(spark, lambda: tables.post_export(spark, tables_dir), topic)
    if not status.success:
        raise RuntimeError(f"load and publish failed: {status.error}")
    return read_topic_messages(spark, topic, VALIDATED_MESSAGE).withColumn("text_length", F.col("text_length").cast("int"))
