"""Grouped reports over message tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REPORT_COLUMNS = ("company", "total_tweets", "avg_length", "high_priority_count")


def company_stats(df: DataFrame, length: Column | None = None) -> DataFrame:
    """Per company: messages, mean text length and HIGH-priority messages.

    A null company is its own group; null lengths are left out of the mean.
    Partial aggregation runs before the shuffle, so a company holding most
    rows costs one partial row per task.
    """
    length = F.col("text_length") if length is None else length
    return df.groupBy("company").agg(
        F.count(F.lit(1)).alias("total_tweets"),
        F.avg(length).cast("double").alias("avg_length"),
        F.count_if(F.col("priority") == "HIGH").cast("long").alias("high_priority_count"),
    )


def company_priority_counts(df: DataFrame) -> DataFrame:
    """Messages and mean text length per (company, priority) pair."""
    return df.groupBy("company", "priority").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("text_length").cast("double").alias("avg_length"),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (a union of global counts)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payload_repeats(tables: Mapping[str, DataFrame], payload: str = "payload") -> DataFrame:
    """Per topic table: records, null payloads, distinct payloads, repeats."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col(payload).isNull()).cast("long").alias("null_payloads"),
            F.count_distinct(F.col(payload)).alias("distinct_payloads"),
        ).select(F.lit(name).alias("table_name"), "records", "null_payloads", "distinct_payloads",
                 (F.col("records") - F.col("null_payloads") - F.col("distinct_payloads")).alias("repeated")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_combinations(df: DataFrame, labels: Sequence[str], count_col: str = "records") -> DataFrame:
    """Rows per distinct combination of label columns (null is a value)."""
    return df.groupBy(*labels).agg(F.count(F.lit(1)).alias(count_col))


def lateness_profile(df: DataFrame, event_time: str = "event_time", arrival: str = "broker_time",
                     allowed_seconds: float = 5.0) -> DataFrame:
    """Records per lateness bucket and the largest lateness in each.

    Lateness is arrival time minus event time: ``unparsed`` without an event
    time, ``ahead`` below zero, ``on_time`` up to the allowed delay, ``late``
    beyond it.
    """
    lateness = (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event_time))) / F.lit(1_000_000.0)
    bucket = (F.when(F.col(event_time).isNull(), "unparsed")
               .when(lateness < 0, "ahead")
               .when(lateness <= allowed_seconds, "on_time")
               .otherwise("late"))
    return (df.select(bucket.alias("bucket"), lateness.alias("lateness"))
              .groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("records"), F.max("lateness").alias("max_lateness_seconds")))


def with_subtotals(messages: DataFrame, by: Sequence[str] = ("company", "priority", "day")) -> DataFrame:
    """Messages and distinct authors for every combination of ``by`` columns, each kept or summed over.

    Each author's messages are counted per full group first, so that the eight
    combinations are made from those few rows and not from every message.
    """
    per_author = messages.groupBy(*by, "author_id").agg(F.count(F.lit(1)).alias("n"))
    whole = {"company": "all_companies", "priority": "all_priorities", "day": "all_days"}
    return per_author.cube(*by).agg(
        *[(F.grouping(c) == 1).alias(whole.get(c, f"all_{c}")) for c in by],
        F.sum("n").alias("messages"), F.count_distinct("author_id").alias("authors"))
