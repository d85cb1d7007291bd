"""Reports over the message tables and topics."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels, times
from ..functions.payload import decode_payload, payload_fields
from ..functions.text import code_points
from ..operators import keyed, ordering, reports, validate
from ..session import fresh_location
from ..sources import tables
from ..sources.tables import ARRIVAL_ORDER, FILE_ORDER
from ..sources.topics import table_topic_stream
from ..streaming import delivery
from ..streaming.runner import run_available


def company_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: stored messages, mean text length, HIGH-priority count."""
    return reports.company_stats(tables.stored_messages(spark, tables_dir))


def company_priority_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages per (company, priority) with their mean length."""
    return reports.company_priority_counts(tables.stored_messages(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each message table."""
    return reports.row_counts({name: tables.read_table(spark, tables_dir, name)
                               for name in tables.MESSAGE_TABLES})


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (redelivered) payloads on both topics."""
    return reports.payload_repeats({"topic_records": tables.topic_records(spark, tables_dir),
                                    "enriched_records": tables.enriched_records(spark, tables_dir)})


def event_instant(created_at):
    """Event time of a raw message: export forms first, then ISO forms."""
    return F.coalesce(times.parse_source_time(created_at), times.parse_iso_date_time(created_at))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw messages arrive later than a 5-second watermark allows."""
    df = decode_payload(tables.topic_records(spark, tables_dir), ("created_at",), keep=("broker_time",))
    return reports.lateness_profile(df.withColumn("event_time", event_instant(F.col("created_at"))))


LATEST_COLUMNS = ("author_id", "created_at", "text", "company", "priority")


def latest_messages(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` most recently arrived decodable enriched messages, newest first."""
    df = decode_payload(tables.enriched_records(spark, tables_dir), LATEST_COLUMNS,
                        keep=("record_id", *ARRIVAL_ORDER))
    top = ordering.top_rows(df, [F.col(c).desc() for c in ARRIVAL_ORDER], n)
    return top.select(F.col("rank").cast("int").alias("rank"), "record_id", *LATEST_COLUMNS)


def head_rows(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` export records in file order, numbered from 1."""
    df = tables.post_export(spark, tables_dir)
    top = ordering.top_rows(df, [F.col(c) for c in FILE_ORDER], n, rank_col="position")
    return top.select(F.col("position").cast("long"), *tables.EXPORT_COLUMNS)


def checked_export(df: DataFrame, max_author: int | None = None) -> DataFrame:
    """Export rows with the parsed ``instant`` and the first rule they fail as ``reject_reason``."""
    parsed = df.withColumn("instant", times.parse_source_time(F.col("created_at")))
    return validate.quarantine(parsed, validate.export_rules(max_author=max_author, instant="instant"))


def validated_export(df: DataFrame, max_author: int | None = None) -> DataFrame:
    """Export rows that pass the export rules, with the parsed ``instant``."""
    valid, _ = validate.split_valid(checked_export(df, max_author))
    return valid


def first_export_rows(df: DataFrame, max_author: int | None = None) -> DataFrame:
    """Per (author, instant) the first valid export row in file order."""
    valid = validated_export(df, max_author).select(
        "author_id", "instant", "text", "source_file", "line_no")
    return keyed.first_per_key(valid, ["author_id", "instant"], FILE_ORDER)


def dedupe_export_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validated export row per author and instant, first in file order."""
    firsts = first_export_rows(tables.post_export(spark, tables_dir))
    return firsts.select("author_id", F.col("instant").alias("created_at"), "text", "source_file", "line_no")


def export_company_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company report of the validated, keyword-labelled, de-duplicated export.

    Labels and lengths are worked out before the first row of each key is
    chosen, so that no text goes through the shuffle.
    """
    valid = validated_export(tables.post_export(spark, tables_dir))
    measured = valid.select("author_id", "instant", labels.priority_keyword(F.col("text")).alias("priority"),
                            code_points(F.col("text")).alias("text_length"), *FILE_ORDER)
    firsts = keyed.first_per_key(measured, ["author_id", "instant"], FILE_ORDER)
    return reports.company_stats(firsts.withColumn("company", labels.company_by_account(F.col("author_id"))))


def outcome_counts(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Records per consumer outcome, without numbering single records.

    ``checked`` holds ``reject_reason, author_id, instant`` of each record.  One aggregation groups rejected records by reason and accepted records by
    (author, instant), so repeats collapse before any join.  A left join with
    the stored keys (each key once on both sides; rejected groups have no key
    and match nothing) then tells per accepted key whether its first record
    is ``stored`` or a ``duplicate``, like the rest of that key's records.
    """
    accepted = F.col("reject_reason").isNull()
    grouped = (checked.select(
        "reject_reason",
        F.when(accepted, F.col("author_id")).alias("author_id"),
        F.when(accepted, F.col("instant")).alias("instant"))
        .groupBy("reject_reason", "author_id", "instant").agg(F.count(F.lit(1)).alias("n")))
    in_store = stored.select("author_id", F.col("created_at").alias("instant"), F.lit(1).alias("present"))
    joined = grouped.join(in_store, ["author_id", "instant"], "left")
    new = F.when(F.col("present").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
    parts = (F.when(F.col("reject_reason").isNotNull(),
                    F.array(F.struct(F.col("reject_reason").alias("outcome"), F.col("n").alias("n"))))
              .otherwise(F.array(F.struct(F.lit("stored").alias("outcome"), new.alias("n")),
                                 F.struct(F.lit("duplicate").alias("outcome"), (F.col("n") - new).alias("n")))))
    return (joined.select(F.explode(parts).alias("o")).select("o.*")
                  .groupBy("outcome").agg(F.sum("n").cast("long").alias("records"))
                  .where(F.col("records") > 0))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of consuming the enriched topic into the stored table.

    The topic is checked as a stream, which logs the counts and the rate of
    each micro-batch while it runs.
    """
    root = fresh_location(spark, "run_metrics")
    stream = table_topic_stream(spark, tables_dir, "enriched_records")
    run_available(stream.writeStream.foreachBatch(partial(delivery.check_batch, f"{root}/checked")), f"{root}/checkpoint")
    return outcome_counts(spark.read.parquet(f"{root}/checked"), tables.stored_messages(spark, tables_dir))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: stored messages, first and last instant, HIGH-priority count.

    Shows which authors carry a large share of the traffic; partial
    aggregation keeps a hot author to one partial row per task.
    """
    df = tables.stored_messages(spark, tables_dir)
    return df.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count_if(F.col("priority") == "HIGH").cast("long").alias("high_priority_count"))


def hourly_company_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages per company and UTC hour of their time, with HIGH counts."""
    df = tables.stored_messages(spark, tables_dir)
    # The start of the UTC hour, from epoch seconds, whatever the session zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("created_at")) / 3600) * 3600)
    return (df.withColumn("hour", hour)
              .groupBy("company", "hour").agg(
                  F.count(F.lit(1)).alias("messages"),
                  F.count_if(F.col("priority") == "HIGH").cast("long").alias("high_priority_count")))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export rows per first failed rule and source file."""
    checked = validate.quarantine(tables.post_export(spark, tables_dir), validate.export_rules())
    return (checked.where(F.col("reject_reason").isNotNull())
                   .groupBy("reject_reason", "source_file").agg(F.count(F.lit(1)).alias("rows")))


def late_rows_by_source(spark: SparkSession, tables_dir: str, allowed_seconds: float = 5.0) -> DataFrame:
    """Raw-topic records later than the watermark allows, per topic partition and arrival hour.

    Shows whether lateness comes from one partition or is spread over all of
    them; the hour is the start of the UTC hour of the broker time.
    """
    df = decode_payload(tables.topic_records(spark, tables_dir), ("created_at",), keep=("feed_partition", "broker_time"))
    event = event_instant(F.col("created_at"))
    lateness = (F.unix_micros(F.col("broker_time")) - F.unix_micros(event)) / F.lit(1_000_000.0)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("broker_time")) / 3600) * 3600)
    return (df.where(lateness > allowed_seconds)
              .groupBy("feed_partition", hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("late_records"), F.max(lateness).alias("max_lateness_seconds")))


def volume_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct authors by company, priority and UTC day, with all subtotals."""
    return reports.with_subtotals(tables.stored_messages(spark, tables_dir).withColumn(
        "day", times.utc_day(F.col("created_at")).cast("date")))


def topic_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields and value types the messages of both topics carry, and since when."""
    topics = {"raw": tables.topic_records(spark, tables_dir), "enriched": tables.enriched_records(spark, tables_dir)}
    records = reduce(DataFrame.union, [df.select(F.lit(name).alias("topic"), "broker_time", "payload") for name, df in topics.items()])
    return payload_fields(records, ("topic", "broker_time")).groupBy("topic", "field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("broker_time").alias("first_arrival"), F.max("broker_time").alias("last_arrival"))
