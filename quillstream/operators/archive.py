"""CSV archives partitioned by minute, and audits of them.

Archives are plain CSV folders: one folder per minute key, a header in every
file, text written unchanged (no white-space trimming; quotes, commas and
newlines quoted).  A minute folder gets one file per write, and a minute that
holds many rows several, written by different tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..sources.csv import READ_OPTIONS, WRITE_OPTIONS
from .store import arrow_location, markers_supported, path_exists, touch

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Nulls are written as empty unquoted fields and empty strings as "", so a
# reader can tell them apart (see sources.csv).
CSV_WRITE_OPTIONS = WRITE_OPTIONS
CSV_READ_OPTIONS = READ_OPTIONS


def _line_writer(root: str, header: str):
    """A function for ``mapInArrow`` that writes lines to the files named beside them, under hidden names.

    Takes ``folder, file, line`` in order of the first two and returns each
    file's hidden and final path.  Attempts of a task never share a hidden name.
    """
    def write(batches):
        arrow_fs, base = arrow_location(root)
        attempt, written = TaskContext.get().taskAttemptId(), []
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (folder, file), lines in groupby(rows, itemgetter(0, 1)):
            arrow_fs.create_dir(f"{base}/{folder}", recursive=True)
            hidden = f"{base}/{folder}/.{file}.{attempt}"
            with arrow_fs.open_output_stream(hidden, buffer_size=1 << 16) as out:
                out.write(f"{header}\n".encode())
                for _, _, line in lines:
                    out.write(f"{line}\n".encode())
            written.append({"hidden": hidden, "final": f"{base}/{folder}/{file}"})
        yield pa.RecordBatch.from_pylist(written, pa.schema([("hidden", pa.string()), ("final", pa.string())]))
    return write


def _revealer(root: str):
    """A partition function that gives written files their final names, in place of any that had them before."""
    def reveal(files):
        arrow_fs, _ = arrow_location(root)
        for hidden, final in files:
            arrow_fs.move(hidden, final)
    return reveal


def file_tasks(spark: SparkSession) -> int:
    """In how many tasks to create files.

    Given to ``repartition`` it holds, however few bytes there are: many small
    files take long, and by their size Spark would leave them all to one task.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_partitioned_csv(df: DataFrame, path: str, partition_col: str, batch_id: int | None = None,
                          rows_per_file: int = 100_000) -> None:
    """Write CSV folders partitioned by the minute keys in ``partition_col``, one header per file.

    An archive has very many small files, so the tasks write them through
    Arrow's file systems, which takes a fraction of the time of a partitioned
    Spark write; that is used only where Arrow has no file system for ``path``.
    A minute's rows are dealt over one file per started ``rows_per_file``, so
    one that holds a large share of all rows is written by several tasks.
    Files appear once all of them are written.

    Rows are appended.  A micro-batch's rows lie in folders ``batch=<id>``
    below the partitions instead, which writing the same batch again replaces.
    """
    spark, fields = df.sparkSession, [c for c in df.columns if c != partition_col]
    rows = df.withColumns({"_minute": F.coalesce(partition_col, F.lit(DEFAULT_PARTITION)), "_place": F.monotonically_increasing_id()})
    large = rows.groupBy("_minute").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files")).where("_files > 1")
    number = F.pmod("_place", F.coalesce("_files", F.lit(1)))
    dealt = rows.join(F.broadcast(large), "_minute", "left").withColumn("_file", number)
    if not markers_supported(path):
        spread = dealt.repartition(file_tasks(spark), "_minute", "_file").select(*df.columns)
        _write_through_spark(spread, path, partition_col, batch_id)
        return
    name, below = (uuid.uuid4().hex, "") if batch_id is None else ("part", f"/batch={batch_id}")
    lines = dealt.select(F.concat(F.lit(f"{partition_col}="), "_minute", F.lit(below)).alias("folder"),
                         F.concat(F.lit(f"{name}-"), "_file", F.lit(".csv")).alias("file"),
                         F.to_csv(F.struct(*fields), CSV_WRITE_OPTIONS).alias("line"))
    written = lines.repartition(file_tasks(spark), "folder", "file").sortWithinPartitions("folder", "file").mapInArrow(
        _line_writer(path, ",".join(fields)), "hidden string, final string").persist()
    written.count()
    written.foreachPartition(_revealer(path))
    written.unpersist()
    touch(spark, f"{path}/_SUCCESS")


def _write_through_spark(rows: DataFrame, path: str, partition_col: str, batch_id: int | None) -> None:
    """Write rows with Spark's own writer.

    Replacing a micro-batch's folders moves them one after the other on the
    driver, so only a batch that was begun before does that; at the first
    attempt each task puts its own files in place.
    """
    if batch_id is None:
        rows.write.mode("append").options(**CSV_WRITE_OPTIONS).partitionBy(partition_col).csv(path)
        return
    spark, begun = rows.sparkSession, f"{path}/_attempts/{batch_id}"
    writer = rows.withColumn("batch", F.lit(batch_id)).write.options(**CSV_WRITE_OPTIONS).partitionBy(partition_col, "batch")
    if path_exists(spark, begun):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").csv(path)
    else:
        touch(spark, begun)
        writer.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").csv(path)


@contextmanager
def _quick_listing(spark: SparkSession):
    """List folders in a few tasks a core; by default each of thousands of small folders gets a task of its own."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_partitioned_csv(spark: SparkSession, path: str, columns: Sequence[str], partition_col: str,
                         empty_as: str | None = "", only: Sequence[str] | None = None) -> DataFrame:
    """Read a partitioned CSV archive back as text columns.

    Null fields read as ``empty_as`` when it is given (the empty string by
    default); the partition column stays text.  With ``only`` given, just the
    folders of those minute keys are listed and read.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    reader = spark.read.options(**CSV_READ_OPTIONS).option("basePath", path).schema(
        StructType(schema.fields + [StructField(partition_col, StringType())]))
    folders = [path] if only is None else [f for key in only if path_exists(spark, f := f"{path}/{partition_col}={key}")]
    if folders:
        with _quick_listing(spark):
            df = reader.csv(folders)
    else:
        df = spark.createDataFrame([], StructType([*schema.fields, StructField(partition_col, StringType())]))
    if empty_as is not None:
        df = df.fillna(empty_as, subset=list(columns))
    return df


def data_files(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """The archive's ``*.csv`` data files with their partition value (listed, not read)."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("basePath", path)
    with _quick_listing(spark):
        files = reader.load(path)
    return files.select(F.col(partition_col).cast("string").alias(partition_col), F.col("path"))


def partition_names(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Distinct partition values that hold at least one data file."""
    return data_files(spark, path, partition_col).select(partition_col).distinct()


def partition_audit(spark: SparkSession, path: str, partition_col: str, columns: Sequence[str]) -> DataFrame:
    """Per partition folder: data files, data rows, and whether it has rows.

    Data files are listed from storage (only ``*.csv`` names, so commit and
    success markers are excluded) and joined with per-file row counts of the
    parsed archive; a header-only file counts as a file with no rows.  The
    default partition (rows whose key was null) reports a null name.
    """
    files = data_files(spark, path, partition_col).select(
        F.col(partition_col).alias("file_partition"), F.col("path").alias("f"))
    rows = (read_partitioned_csv(spark, path, columns, partition_col, empty_as=None)
            .select(F.col("_metadata.file_path").alias("f"))
            .groupBy("f").agg(F.count(F.lit(1)).alias("n")))
    audit = (files.join(rows, "f", "left")
                  .groupBy("file_partition")
                  .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows")))
    return audit.select(
        F.when(F.col("file_partition") == DEFAULT_PARTITION, F.lit(None)).otherwise(F.col("file_partition"))
         .alias("file_partition"),
        "files", "rows", (F.col("rows") > 0).alias("has_output"))


def minute_of_key(key: str = "file_partition"):
    """The instant a ``dd_MM_yyyy_HH_mm`` key denotes (UTC), for ordering."""
    return F.try_to_timestamp(F.concat(F.col(key), F.lit("+0000")), F.lit("dd_MM_yyyy_HH_mmZ"))
