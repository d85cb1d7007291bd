"""Validation jobs: filters, row checks and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels, times
from ..functions.payload import TYPED_FIELDS, decode_payload
from ..functions.text import nonempty
from ..operators import validate
from ..session import fresh_location
from ..sources import tables
from .common import raw_messages, typed_messages


def filter_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages with an author and a non-empty text (blank text passes)."""
    df = raw_messages(spark, tables_dir)
    return df.where(F.col("author_id").isNotNull() & nonempty(F.col("text")))


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw records whose post id, author and text are all present."""
    df = typed_messages(spark, tables_dir).select("record_id", "tweet_id", "author_id", "text")
    return df.dropna(subset=["tweet_id", "author_id", "text"])


def filter_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each enriched record carries author, time and text."""
    fields = ("author_id", "created_at", "text")
    df = decode_payload(tables.enriched_records(spark, tables_dir), fields, typed=fields)
    missing = validate.first_failure(validate.required_rules(fields))
    return df.select("record_id", missing.isNull().alias("passed"), missing.alias("missing_field"))


def validate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each export text would be rejected: ``empty``, ``too_long`` or null."""
    df = tables.post_export(spark, tables_dir)
    return df.select("text", validate.text_reason(F.col("text")).alias("reason"))


def validate_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each enriched record's author id is a non-empty JSON string."""
    df = decode_payload(tables.enriched_records(spark, tables_dir), ("author_id",), typed=("author_id",))
    valid = F.coalesce((F.col("author_id_type") == "STRING") & (F.length("author_id") > 0), F.lit(False))
    return df.select("record_id", F.when(F.col("author_id_type") != "VOID", F.col("author_id")).alias("author_id"),
                     valid.alias("valid"))


def validate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company and priority labels checked against the allowed values."""
    df = decode_payload(tables.enriched_records(spark, tables_dir), ("company", "priority"))
    company, priority = F.nullif(F.col("company"), F.lit("")), F.nullif(F.col("priority"), F.lit(""))
    return df.select("record_id", company.alias("company"), priority.alias("priority"),
                     validate.labels_valid(company, priority).alias("valid"))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records ready for a keyed write: rows without a post id dropped."""
    df = decode_payload(tables.topic_records(spark, tables_dir), TYPED_FIELDS)
    typed = df.select("record_id", "tweet_id", "text", "author_id",
                      times.parse_typed_time(F.col("created_at")).alias("created_at"))
    return typed.dropna(subset=["tweet_id"])


def quarantine_split(df: DataFrame, out_path: str) -> DataFrame:
    """Check export rows; write valid and rejected rows to separate outputs.

    One pass: the checked rows are written once, partitioned by outcome, so
    valid rows land in ``outcome=valid`` and rejected rows (with their reason)
    in ``outcome=rejected``.  Returns both read back, without the outcome.
    """
    checked = validate.quarantine(df, validate.export_rules())
    outcome = F.when(F.col("reject_reason").isNull(), "valid").otherwise("rejected")
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out_path)
    return df.sparkSession.read.parquet(out_path).drop("outcome")


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with the first rule it fails (null for valid rows)."""
    return quarantine_split(tables.post_export(spark, tables_dir), fresh_location(spark, "quarantine"))


def table_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First stored-table constraint each enriched record breaks."""
    fields = ("author_id", "created_at", "text", "company", "priority")
    df = decode_payload(tables.enriched_records(spark, tables_dir), fields)
    violation = validate.constraint_violation(
        F.col("author_id"), times.parse_iso_date_time(F.col("created_at")), F.col("text"),
        F.col("company"), F.col("priority"))
    return df.select("record_id", violation.alias("violation"))


def csv_load_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows as validated messages with a UTC time and a company."""
    df = tables.post_export(spark, tables_dir)
    valid, _ = validate.split_valid(validate.quarantine(df, validate.export_rules()))
    return valid.select(
        "author_id", times.parse_source_time(F.col("created_at")).alias("created_at"), "text",
        labels.company_by_account(F.col("author_id")).alias("company"),
        F.lit(None).cast("string").alias("priority"))
