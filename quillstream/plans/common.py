"""Decoded views of the message tables shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.payload import RAW_FIELDS, TYPED_FIELDS, decode_payload
from ..sources import tables


def raw_messages(spark: SparkSession, tables_dir: str, keep=("record_id",)) -> DataFrame:
    """Decoded raw-topic records: ``author_id, created_at, text`` as text."""
    return decode_payload(tables.topic_records(spark, tables_dir), RAW_FIELDS, keep=keep)


def typed_messages(spark: SparkSession, tables_dir: str, keep=("record_id",)) -> DataFrame:
    """Decoded raw-topic records with a post id."""
    return decode_payload(tables.topic_records(spark, tables_dir), TYPED_FIELDS, keep=keep)
