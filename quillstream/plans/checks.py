"""Data-quality checks of the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..sources import tables


def dq_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of each raw export column; each passes only at zero."""
    checks = [quality.completeness(c) for c in ("author_id", "created_at", "text")]
    return quality.run_checks(tables.post_export(spark, tables_dir), checks)


def dq_blank_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export author ids that are empty or white space; passes at zero."""
    return quality.run_checks(tables.post_export(spark, tables_dir), [quality.blank_author()])


def dq_text_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct texts over all export rows; passes strictly above 0.5."""
    return quality.run_checks(tables.post_export(spark, tables_dir), [quality.text_uniqueness()])


def dq_short_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export texts under two code points; passes at zero."""
    return quality.run_checks(tables.post_export(spark, tables_dir), [quality.short_text()])


def dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw-data checks in one pass over the export."""
    return quality.run_checks(tables.post_export(spark, tables_dir), quality.raw_checks())
