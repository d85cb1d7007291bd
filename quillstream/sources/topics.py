"""Message topics as streams.

A topic is either a Kafka topic or a folder of landed Parquet files with the
columns ``record_id, feed_partition, partition_offset, broker_time, payload``.
Both are exposed with those columns, so every streaming job works the same on
either transport.  A file-landed topic is replayed from its first file; the
checkpoint of the consuming query records which files it has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

TOPIC_SCHEMA = StructType([
    StructField("record_id", LongType()),
    StructField("feed_partition", IntegerType()),
    StructField("partition_offset", LongType()),
    StructField("broker_time", TimestampType()),
    StructField("payload", StringType()),
])


def file_topic_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic landed as Parquet files under ``path``.

    ``max_files_per_trigger`` caps how much one micro-batch reads.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_topic_stream(spark: SparkSession, tables_dir: str, name: str, **kw) -> DataFrame:
    """Stream the landed topic table ``<tables_dir>/<name>.parquet``, a file or a folder of part files.

    The last letter is written as a pattern: a stream lists what a pattern
    matches, file or folder, where a plain path has to be a folder.
    """
    return file_topic_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", **kw)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Stream a Kafka topic with the landed-topic columns.

    ``record_id`` is partition * 2**43 + offset, unique per record of the
    topic.  Needs the
    Spark Kafka connector on the class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 43) + F.col("offset")).alias("record_id"),
        F.col("partition").alias("feed_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("payload"),
    )
