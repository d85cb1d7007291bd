"""Streaming operators: stateless topic transforms and foreachBatch writers.

Each function takes a streaming DataFrame of landed-topic records (or the
batch of one micro-batch) and either returns a streaming DataFrame or writes
idempotently for one batch id.  The same functions run on a static
DataFrame, which is how batch and stream results are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import profiles
from ..functions import labels, times
from ..functions.payload import ENRICHED_FIELDS, PARSED, RAW_FIELDS, TYPED_FIELDS, decode_payload, parse_payload, strict_payload
from ..functions.text import code_points, nonempty
from ..operators import publish, validate
from ..operators.enrich import tag
from ..operators.keyed import stamp
from ..sources.tables import ARRIVAL_ORDER

TOPIC_KEEP = ("record_id", "feed_partition", "partition_offset", "broker_time")


def decoded_raw(records: DataFrame, keep=("record_id",)) -> DataFrame:
    """Decoded raw-topic messages; bad payloads skipped."""
    return decode_payload(records, RAW_FIELDS, keep=keep)


def decoded_typed(records: DataFrame, keep=("record_id",)) -> DataFrame:
    """Typed raw-topic records with a millisecond ``created_at``."""
    return (decode_payload(records, TYPED_FIELDS, keep=keep)
            .withColumn("created_at", times.parse_typed_time(F.col("created_at"))))


def with_source_time(records: DataFrame) -> DataFrame:
    """Decoded raw messages with the broker time as ``event_time`` (ms)."""
    df = decoded_raw(records, keep=("record_id", "broker_time"))
    return df.select("record_id", *RAW_FIELDS, times.cut_to_millis(F.col("broker_time")).alias("event_time"))


def watermarked(records: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Decoded raw messages with an event-time watermark that drops nothing.

    The watermark is declared for downstream stateful operators; with no
    such operator every row, however late, passes through.
    """
    df = decoded_raw(records).withColumn("event_time", times.parse_event_time(F.col("created_at")))
    return df.withWatermark("event_time", delay).select("record_id", "created_at", "event_time")


def strict_raw(records: DataFrame) -> DataFrame:
    """Raw messages that fail the query on the first malformed payload."""
    return strict_payload(records, RAW_FIELDS)


def tagged_preview(records: DataFrame, value: str = profiles.DEFAULT_TAG, clock: Column | None = None) -> DataFrame:
    """Strictly decoded raw messages with a processing time and a tag."""
    df = strict_payload(records, ("author_id", "text"), keep=())
    return tag(stamp(df, clock=clock), value).select("author_id", "text", "processed_at", "enrichment_info")


ENRICHED_OUT = ("author_id", "created_at", "text", "text_length", "processed_at", "company", "priority")


def enrich_by_length(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """Raw messages labelled by the length profile, as enriched-topic rows.

    Keeps rows with an author and a non-empty text (blank text is kept); the
    processing time is text; company from the numeric author id modulo 4.
    """
    df = decoded_raw(records, keep=TOPIC_KEEP)
    df = df.where(F.col("author_id").isNotNull() & nonempty(F.col("text")))
    now = clock if clock is not None else F.current_timestamp()
    return df.select(
        *TOPIC_KEEP, "author_id", "created_at", "text", code_points(F.col("text")).alias("text_length"),
        times.processing_text(now).alias("processed_at"),
        labels.company_by_modulo(F.col("author_id")).alias("company"),
        labels.priority_by_length(F.col("text")).alias("priority"))


def republished(records: DataFrame) -> DataFrame:
    """Decodable enriched records re-encoded as seven-field messages."""
    df = parse_payload(records, ENRICHED_FIELDS, typed=("text_length",)).where("decodable")
    fields = {f: F.col(f"{PARSED}.{f}") for f in ENRICHED_FIELDS}
    tl = fields["text_length"]
    out = df.select(*TOPIC_KEEP, *[
        (F.when(F.schema_of_variant(tl) == "BIGINT", tl.cast("string").try_cast("int")) if f == "text_length" else c).alias(f)
        for f, c in fields.items()])
    return out


def fan_out_rows(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """Raw messages labelled by the case-sensitive profile for the fan-out sinks."""
    df = decoded_raw(records, keep=TOPIC_KEEP)
    now = clock if clock is not None else F.current_timestamp()
    return df.select(
        *TOPIC_KEEP, "author_id", "created_at", "text", code_points(F.col("text")).alias("text_length"),
        labels.company_by_account(F.col("author_id")).alias("company"),
        labels.priority_like(F.col("text")).alias("priority"),
        now.alias("processed_at"),
        times.minute_key(times.parse_event_time(F.col("created_at"))).alias("file_partition"))


def as_topic(rows: DataFrame, fields, explicit_nulls: bool = True) -> DataFrame:
    """Rows as landed-topic records keyed by their source record."""
    return rows.select("record_id", "feed_partition", "partition_offset",
                       F.current_timestamp().alias("broker_time"),
                       publish.json_message(fields, explicit_nulls).alias("payload"))


def uniqueness_estimate(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Running record count and estimated distinct texts, as one row.

    HyperLogLog++ with a 1% relative standard deviation keeps the estimate
    well inside a 5% error band; its state is a fixed-size sketch.
    """
    df = decoded_raw(records)
    agg = df.agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("text", rsd).alias("distinct_texts"))
    observed = F.try_divide(F.col("distinct_texts").cast("double"), F.col("records").cast("double"))
    return agg.select("records", "distinct_texts", observed.alias("observed"),
                      F.coalesce(observed > 0.5, F.lit(False)).alias("passed"))


def consumer_records(records: DataFrame) -> DataFrame:
    """Enriched records with the consumer's typed fields, all rows kept."""
    typed = ("author_id", "created_at", "text")
    fields = ("author_id", "created_at", "text", "company", "priority")
    parsed = parse_payload(records, fields, typed)
    cols = [F.col(c) for c in ("record_id", *ARRIVAL_ORDER, "decodable")]
    for f in fields:
        v = F.col(f"{PARSED}.{f}")
        if f in typed:
            cols += [v.cast("string").alias(f), F.schema_of_variant(v).alias(f"{f}_type")]
        else:
            cols.append(v.alias(f))
    return parsed.select(*cols)


def consumer_checked(records: DataFrame, time_parser=times.parse_iso_time,
                     companies=profiles.ALLOWED_COMPANIES, priorities=profiles.ALLOWED_PRIORITIES,
                     require_string_author: bool = True, max_author: int | None = profiles.MAX_AUTHOR_LEN) -> DataFrame:
    """Enriched records with ``reject_reason`` (first failed consumer rule)
    and the parsed ``instant``; empty labels become null."""
    rules = [("undecodable", ~F.col("decodable"))] + validate.consumer_rules(
        require_string_author, max_author, time_parser, companies, priorities, instant="instant")
    flat = consumer_records(records).withColumn("instant", time_parser(F.col("created_at")))
    return (validate.quarantine(flat, rules)
            .withColumn("company", F.nullif(F.col("company"), F.lit("")))
            .withColumn("priority", F.nullif(F.col("priority"), F.lit(""))))
