"""Per-message labelling jobs: length, company and priority rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profiles
from ..functions import labels
from ..functions.payload import decode_payload
from ..functions.text import code_points
from ..operators import reports
from ..operators.enrich import enrich as enrich_rows
from ..operators.enrich import tag
from ..operators.keyed import stamp
from ..sources import tables
from .common import raw_messages


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points of every export text, untouched."""
    df = tables.post_export(spark, tables_dir)
    return df.select("text", code_points(F.col("text")).alias("text_length"))


def company_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company of each distinct export author by the account list."""
    authors = tables.post_export(spark, tables_dir).select("author_id").distinct()
    return authors.select("author_id", labels.company_by_account(F.col("author_id")).alias("company"))


def company_modulo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company of each distinct export author by numeric id modulo 4."""
    authors = tables.post_export(spark, tables_dir).select("author_id").distinct()
    return authors.select("author_id", labels.company_by_modulo(F.col("author_id")).alias("company"))


def _priorities(spark: SparkSession, tables_dir: str, rule: Column) -> DataFrame:
    return tables.post_export(spark, tables_dir).select("text", rule.alias("priority"))


def priority_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword priority of every export text, ignoring ASCII case."""
    return _priorities(spark, tables_dir, labels.priority_keyword(F.col("text")))


def priority_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive keyword priority of every export text."""
    return _priorities(spark, tables_dir, labels.priority_like(F.col("text")))


def priority_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length priority of every export text."""
    return _priorities(spark, tables_dir, labels.priority_by_length(F.col("text")))


def profile_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the three profiles label the same export messages, counted."""
    df = tables.post_export(spark, tables_dir).where(F.col("text").isNotNull())
    text, author = F.col("text"), F.col("author_id")
    labelled = df.select(
        labels.priority_keyword(text).alias("keyword_priority"),
        labels.priority_like(text).alias("like_priority"),
        labels.priority_by_length(text).alias("length_priority"),
        labels.company_by_account(author).alias("lookup_company"),
        labels.company_by_modulo(author).alias("modulo_company"),
    )
    return reports.label_combinations(labelled, labelled.columns)


def enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabel enriched-topic messages with the keyword profile."""
    fields = ("author_id", "created_at", "text")
    df = decode_payload(tables.enriched_records(spark, tables_dir), fields)
    return enrich_rows(df, "keyword").select("record_id", *fields, "company", "priority")


def stamp_processed_at(spark: SparkSession, tables_dir: str, clock: Column | None = None) -> DataFrame:
    """Processing time of each decoded raw message (one value per batch)."""
    return stamp(raw_messages(spark, tables_dir), clock=clock).select("record_id", "processed_at")


def tag_constant(spark: SparkSession, tables_dir: str, value: str = profiles.DEFAULT_TAG) -> DataFrame:
    """Constant provenance tag on each decoded raw message."""
    return tag(raw_messages(spark, tables_dir), value).select("record_id", "author_id", "text", "enrichment_info")

