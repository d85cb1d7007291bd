"""Streaming jobs over the landed topics.

Each job streams a topic table from its first record with
``trigger(availableNow=True)``, keeps a checkpoint in a fresh folder under
the shared root, and returns what its sinks hold afterwards, read back.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import decode_payload
from ..operators import ordering, publish
from ..operators.store import MessageStore
from ..session import fresh_location
from ..sources import tables
from ..sources.tables import ARRIVAL_ORDER
from ..sources.topics import table_topic_stream
from ..streaming import delivery, jobs, monitoring
from ..streaming.runner import run_available
from .archives import event_minute_rows, read_event_archive, write_event_archive
from .reporting import LATEST_COLUMNS
from .stores import complete_typed, write_posts, write_prototype_table


def _parquet_sink(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    root = fresh_location(spark, name)
    run_available(stream.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def _raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_topic_stream(spark, tables_dir, "topic_records")


def _enriched_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_topic_stream(spark, tables_dir, "enriched_records")


def json_stream_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic streamed as three-field messages, bad records skipped."""
    return _parquet_sink(spark, jobs.decoded_raw(_raw_stream(spark, tables_dir)), "tolerant")


def json_stream_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic streamed strictly: the job fails on a malformed payload."""
    return _parquet_sink(spark, jobs.strict_raw(_raw_stream(spark, tables_dir)), "strict")


def json_stream_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic streamed as typed records with a millisecond time."""
    stream = jobs.decoded_typed(_raw_stream(spark, tables_dir))
    return _parquet_sink(spark, stream.select("record_id", "tweet_id", "text", "author_id", "created_at"), "typed")


def source_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages with their broker arrival time as event time."""
    return _parquet_sink(spark, jobs.with_source_time(_raw_stream(spark, tables_dir)), "source_time")


def watermark_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages under a 5-second watermark, none dropped."""
    return _parquet_sink(spark, jobs.watermarked(_raw_stream(spark, tables_dir)), "watermark")


def _print_and_keep(out_path: str, batch: DataFrame, batch_id: int) -> None:
    batch = batch.persist()
    delivery.print_rows(batch)
    delivery.append_once(batch, out_path, batch_id)
    batch.unpersist()


def console_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print decoded raw messages as they arrive; return what was printed."""
    root = fresh_location(spark, "console")
    stream = jobs.decoded_raw(_raw_stream(spark, tables_dir), keep=()).select("author_id", "created_at", "text")
    run_available(stream.writeStream.foreachBatch(partial(_print_and_keep, f"{root}/out")), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").drop("batch")


def tag_preview_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print tagged raw messages; the job fails on the first malformed payload."""
    root = fresh_location(spark, "tag_preview")
    stream = jobs.tagged_preview(_raw_stream(spark, tables_dir))
    run_available(stream.writeStream.foreachBatch(partial(_print_and_keep, f"{root}/out")), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").drop("batch")


def _topic_read_back(spark: SparkSession, path: str, fields, int_fields=("text_length",)) -> DataFrame:
    out = publish.decode_messages(spark.read.parquet(path), fields, keep=("record_id",))
    for f in int_fields:
        if f in fields:
            out = out.withColumn(f, F.col(f).cast("int"))
    return out


def publish_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched topic republished as fixed seven-field messages."""
    root = fresh_location(spark, "republished")
    rows = jobs.republished(_enriched_stream(spark, tables_dir))
    topic = jobs.as_topic(rows, jobs.ENRICHED_OUT)
    run_available(publish.topic_stream_writer(topic, f"{root}/topic"), f"{root}/checkpoint")
    return _topic_read_back(spark, f"{root}/topic", jobs.ENRICHED_OUT)


def run_enrichment(spark: SparkSession, raw_topic: DataFrame, topic_path: str | None, checkpoint: str,
                   kafka: dict[str, str] | None = None) -> None:
    """Stream a raw topic into an enriched topic with the length profile.

    The enriched topic is a landed-file folder, or Kafka when ``kafka``
    options (servers and topic) are given.
    """
    rows = jobs.enrich_by_length(raw_topic)
    run_available(publish.topic_stream_writer(jobs.as_topic(rows, jobs.ENRICHED_OUT), topic_path, kafka), checkpoint)


def enrich_raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic enriched by length into the enriched topic, read back."""
    root = fresh_location(spark, "enriched_topic")
    run_enrichment(spark, _raw_stream(spark, tables_dir), f"{root}/topic", f"{root}/checkpoint")
    return _topic_read_back(spark, f"{root}/topic", jobs.ENRICHED_OUT).drop("record_id")


def _keep_typed(path: str, batch: DataFrame, batch_id: int) -> None:
    delivery.append_once(complete_typed(batch), path, batch_id)


def clean_upsert_typed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The by-id table after streaming the raw topic's complete typed records.

    Micro-batches only add their records; one upsert at the end of the run makes the table.
    """
    root = fresh_location(spark, "by_id_stream")
    run_available(_raw_stream(spark, tables_dir).writeStream.foreachBatch(partial(_keep_typed, f"{root}/arrived")),
                  f"{root}/checkpoint")
    return write_posts(tables.posts_by_id(spark, tables_dir), spark.read.parquet(f"{root}/arrived"), f"{root}/table")


FEED_FIELDS = ("author_id", "created_at", "text", "text_length", "company", "priority")
FAN_OUT_COLUMNS = ("author_id", "created_at", "text", "text_length", "company", "priority",
                   "processed_at", "file_partition", "broker_time")


def _keyed_rows(rows: DataFrame) -> DataFrame:
    keyed_rows = rows.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
    return keyed_rows.select(*[F.col(c).alias("tweet_text" if c == "text" else c) for c in (
        "author_id", "created_at", "text", "text_length", "company", "priority", "processed_at",
        *ARRIVAL_ORDER)])


def fan_out_batch(root: str, batch: DataFrame, batch_id: int) -> None:
    """Feed the keyed table, the event-minute archive and the feed topic from one read.

    The labelled rows are written once under ``labelled``, from where every
    sink takes them: the archive and the topic batch by batch, the keyed table
    when the run ends.
    """
    delivery.append_once(jobs.fan_out_rows(batch, clock=delivery.batch_clock()), f"{root}/labelled", batch_id)
    rows = batch.sparkSession.read.parquet(f"{root}/labelled/batch={batch_id}")
    write_event_archive(event_minute_rows(rows), f"{root}/archive", batch_id)
    delivery.append_once(jobs.as_topic(rows, FEED_FIELDS, explicit_nulls=True), f"{root}/topic", batch_id)


def run_fan_out(spark: SparkSession, raw_topic: DataFrame, root: str) -> DataFrame:
    """Stream a raw topic into the three prototype sinks under ``root``; returns the keyed table."""
    run_available(raw_topic.writeStream.foreachBatch(partial(fan_out_batch, root)), f"{root}/checkpoint")
    return fan_out_table(spark, root)


def fan_out_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the keyed table of all rows that the micro-batches under ``root`` labelled."""
    return write_prototype_table(_keyed_rows(spark.read.parquet(f"{root}/labelled")), fresh_location(spark, "prototype_table"))


def fan_out_three_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three-sink job; return the labelled rows it delivered."""
    root = fresh_location(spark, "fan_out")
    run_fan_out(spark, _raw_stream(spark, tables_dir), root)
    return spark.read.parquet(f"{root}/labelled").select(*FAN_OUT_COLUMNS)


def fan_out_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each of the three sinks holds after one streaming read."""
    root = fresh_location(spark, "fan_out")
    table = run_fan_out(spark, _raw_stream(spark, tables_dir), root)
    counts = [("table", table), ("archive", read_event_archive(spark, f"{root}/archive")),
              ("topic", spark.read.parquet(f"{root}/topic"))]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("sink"), "rows") for name, df in counts]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _estimate_batch(out_path: str, batch: DataFrame, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(out_path)


def dq_text_uniqueness_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running estimate of the raw stream's text uniqueness ratio."""
    root = fresh_location(spark, "uniqueness")
    stream = jobs.uniqueness_estimate(_raw_stream(spark, tables_dir))
    run_available(stream.writeStream.outputMode("complete").foreachBatch(partial(_estimate_batch, f"{root}/out")),
                  f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def deliver_enriched(spark: SparkSession, enriched_topic: DataFrame, store: MessageStore, checkpoint: str) -> None:
    """Stream enriched records into the store; replays add nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        delivery.insert_enriched(store, batch)
    run_available(enriched_topic.writeStream.foreachBatch(write), checkpoint)


def live_company_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company report kept current while the enriched topic is stored."""
    root = fresh_location(spark, "live_stats")
    base = tables.stored_messages(spark, tables_dir)
    store = MessageStore(spark, f"{root}/stored_messages", base=base)
    delivery.begin_report(base, f"{root}/report")
    write = partial(delivery.live_report_batch, store=store, report_path=f"{root}/report")
    run_available(_enriched_stream(spark, tables_dir).writeStream.foreachBatch(write), f"{root}/checkpoint")
    return delivery.current_report(spark, f"{root}/report")


def consume_into_store(spark: SparkSession, enriched_topic: DataFrame, root: str, store: MessageStore,
                       **rules) -> list[dict]:
    """Consume an enriched topic into the store, archive and quarantine."""
    stats: list[dict] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        stats.append(delivery.consume_batch(batch, batch_id, store, f"{root}/archive", f"{root}/quarantine", **rules))
    run_available(enriched_topic.writeStream.foreachBatch(write), f"{root}/checkpoint")
    return stats


def consume_store_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after consuming the enriched topic (archive written too)."""
    root = fresh_location(spark, "consumer")
    store = MessageStore(spark, f"{root}/stored_messages", base=tables.stored_messages(spark, tables_dir))
    consume_into_store(spark, _enriched_stream(spark, tables_dir), root, store)
    return store.read()


def store_then_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per considered enriched record: whether it was stored and archived."""
    root = fresh_location(spark, "store_then_archive")
    store = MessageStore(spark, f"{root}/stored_messages", base=tables.stored_messages(spark, tables_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        delivery.store_then_archive_batch(batch, batch_id, store, f"{root}/archive", f"{root}/outcomes")
    run_available(_enriched_stream(spark, tables_dir).writeStream.foreachBatch(write), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/outcomes").drop("batch")


def consume_payloads(spark: SparkSession, topic: DataFrame, out_path: str, checkpoint: str) -> None:
    """Commit every non-null payload of a topic, resuming where the last run stopped."""
    rows = topic.where(F.col("payload").isNotNull()).select("record_id", "payload")
    run_available(rows.writeStream.format("parquet").option("path", out_path), checkpoint)



def _archive_batch(path: str, batch: DataFrame, batch_id: int) -> None:
    write_event_archive(event_minute_rows(jobs.decoded_raw(batch)), path, batch_id)


def archive_by_event_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic streamed into CSV folders by event minute, read back."""
    root = fresh_location(spark, "event_archive_stream")
    run_available(_raw_stream(spark, tables_dir).writeStream.foreachBatch(partial(_archive_batch, f"{root}/archive")),
                  f"{root}/checkpoint")
    return read_event_archive(spark, f"{root}/archive")


def latest_on_stream(spark: SparkSession, enriched_topic: DataFrame, out_path: str, checkpoint: str,
                     n: int = 15) -> None:
    """Keep the ``n`` newest decodable enriched messages current on a stream.

    Each micro-batch's own top ``n`` is merged with that of the batch before
    (at most ``2n`` rows) and written to the batch's own folder under
    ``out_path``; the newest batch there holds the current list.
    """
    keep = ("record_id", *ARRIVAL_ORDER)
    order = [F.col(c).desc() for c in ARRIVAL_ORDER]

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_payload(batch, LATEST_COLUMNS, keep=keep).orderBy(*order).limit(n)
        if batch_id:
            decoded = decoded.unionByName(spark.read.parquet(f"{out_path}/batch={batch_id - 1}").drop("rank"))
        latest = ordering.top_rows(decoded, order, n).withColumn("rank", F.col("rank").cast("int"))
        delivery.append_once(latest, out_path, batch_id)
    run_available(enriched_topic.writeStream.foreachBatch(write), checkpoint)


def repeated_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complaint texts repeated most on the raw topic, from a summary of fixed size."""
    root = fresh_location(spark, "repeated_complaints")
    run_available(monitoring.repeated_writer(_raw_stream(spark, tables_dir), f"{root}/summary"), f"{root}/checkpoint")
    batches = spark.read.parquet(f"{root}/summary")
    return monitoring.most_repeated(batches.where(F.col("batch") == batches.agg(F.max("batch")).first()[0]))


def watch_enrichment(raw_topic: DataFrame, enriched_topic: DataFrame, root: str) -> DataFrame:
    """Write every raw message that the enrichment lost or delayed under ``root``; returns them."""
    return _drained(monitoring.never_enriched(raw_topic, enriched_topic), root)


def watch_bursts(topic: DataFrame, root: str) -> DataFrame:
    """Write every burst of messages of one author under ``root``; returns them."""
    return _drained(monitoring.bursts(topic), root)


def watch_unanswered(messages: DataFrame, root: str) -> DataFrame:
    """Write every urgent message that got no reply within a day under ``root``; returns them."""
    return _drained(monitoring.unanswered(messages), root)


def _drained(stream: DataFrame, root: str) -> DataFrame:
    run_available(stream.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/checkpoint")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/out")
