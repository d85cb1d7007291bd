"""Replaying the export into the raw topic, and the scheduled end-to-end chain."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profiles
from ..functions import times
from ..operators import ordering, publish, reports
from ..operators.store import MessageStore, list_names, path_exists
from ..session import fresh_location
from ..sources import tables
from ..sources.tables import FILE_ORDER
from ..sources.topics import file_topic_stream
from ..streaming import delivery
from ..streaming.runner import run_available
from .publishing import RAW_MESSAGE, publish_raw_rows
from .streams import consume_into_store, run_enrichment


def plan_batches(export: DataFrame, cap: int = 1000) -> DataFrame:
    """Number the export's rows in file order into batches of at most ``cap``."""
    positioned = ordering.with_position(export, list(FILE_ORDER))
    return positioned.withColumn("batch_id", F.floor((F.col("position") - 1) / F.lit(cap)).cast("long"))


def _publish_step(topic_path: str, batch: DataFrame, step: int) -> None:
    records = batch.select(
        F.col("position").alias("record_id"), F.lit(0).alias("feed_partition"),
        F.col("position").alias("partition_offset"), F.current_timestamp().alias("broker_time"),
        publish.json_message(RAW_MESSAGE).alias("payload"), "batch_id")
    delivery.append_once(records, topic_path, step)


def replay_export(export: DataFrame, root: str, cap: int = 1000, files_per_step: int = 1000) -> DataFrame:
    """Publish the export unvalidated to the topic ``<root>/topic`` in numbered batches.

    The numbered rows are written once, many whole batches to a file, and a
    stream publishes some of these files at a step.  Its checkpoint records
    the finished steps, so a restart with the same ``root`` continues after the
    last one.  Returns the published records with their ``batch_id``.
    """
    spark = export.sparkSession
    plans = [f"{root}/planned/{name}" for name in sorted(list_names(spark, f"{root}/planned"))]
    planned = next((path for path in plans if path_exists(spark, f"{path}/_SUCCESS")), None)
    if planned is None:
        planned = f"{root}/planned/{uuid.uuid4().hex}"
        plan_batches(export, cap).repartitionByRange("batch_id").sortWithinPartitions("position").write.parquet(planned)
    stream = (spark.readStream.schema(spark.read.parquet(planned).schema)
                   .option("maxFilesPerTrigger", files_per_step).parquet(planned))
    run_available(stream.writeStream.foreachBatch(partial(_publish_step, f"{root}/topic")), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/topic")


def bounded_ingest(spark: SparkSession, tables_dir: str, cap: int = 1000) -> DataFrame:
    """The export replayed into the raw topic in batches of at most ``cap`` rows."""
    topic = replay_export(tables.post_export(spark, tables_dir), fresh_location(spark, "replay"), cap)
    return publish.decode_messages(topic, RAW_MESSAGE, keep=("batch_id",)).select(*RAW_MESSAGE, "batch_id")


def any_message_time(text):
    """Instant of a message time in any form the topics carry (ISO or export)."""
    return F.coalesce(times.parse_iso_time(text), times.parse_source_time(text))


def main_dag_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export → raw topic → length enrichment → stored table and archive → report.

    The consumer accepts the labels the length profile produces and every
    time form the earlier steps emit, so messages flow end to end.
    """
    root = fresh_location(spark, "main_chain")
    publish_raw_rows(tables.post_export(spark, tables_dir).orderBy(*FILE_ORDER), f"{root}/raw_topic")
    run_enrichment(spark, file_topic_stream(spark, f"{root}/raw_topic"), f"{root}/enriched_topic",
                   f"{root}/enrich_checkpoint")
    store = MessageStore(spark, f"{root}/stored_messages", base=tables.stored_messages(spark, tables_dir))
    consume_into_store(spark, file_topic_stream(spark, f"{root}/enriched_topic"), f"{root}/consumer", store,
                       time_parser=any_message_time,
                       companies=(*profiles.MODULO_COMPANIES, *profiles.ALLOWED_COMPANIES),
                       priorities=("HIGH", "MEDIUM", "LOW", "NORMAL"))
    return reports.company_stats(store.read())
