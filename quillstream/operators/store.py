"""Keyed tables on plain Parquet.

``MessageStore`` is the stored-message table: a read-only base table plus
Parquet files appended by inserts.  Rows never change once written, so an
insert only has to append the rows whose key is absent; a replayed insert
finds every key present and appends nothing, which makes it idempotent.

``write_upserted`` applies an upsert (last write wins) by writing the whole
table anew; the old one stays as it was.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ..functions.text import code_points
from ..functions.times import utc_day
from ..session import checkpoint_root, fresh_location
from . import keyed, ordering

STORED_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("author_id", StringType()),
    StructField("created_at", TimestampType()),
    StructField("text", StringType()),
    StructField("text_length", IntegerType()),
    StructField("company", StringType()),
    StructField("priority", StringType()),
    StructField("processed_at", TimestampType()),
])
STORED_KEY = ("author_id", "created_at")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (parents included)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def _arrow_fs(path: str):
    from pyarrow import fs as pafs
    uri = path if "://" in path else "file://" + path.replace("file:", "", 1)
    arrow_fs, inner = pafs.FileSystem.from_uri(uri)
    return arrow_fs, inner, len(path) - len(inner) if "://" in path else None


def arrow_location(path: str):
    """Arrow's file system for ``path``, and the path within it."""
    return _arrow_fs(path)[:2]


def markers_supported(path: str) -> bool:
    """True when Arrow's file systems can create files under ``path``."""
    try:
        _arrow_fs(path)
        return True
    except (ImportError, ValueError, OSError):
        return False


def create_markers(paths: list[str]) -> None:
    """Create empty marker files in existing folders through Arrow's file systems (any process)."""
    if not paths:
        return
    arrow_fs, _, cut = _arrow_fs(paths[0])
    for p in paths:
        arrow_fs.open_output_stream(p[cut:] if cut is not None else p.replace("file:", "", 1)).close()


def touch_many(spark: SparkSession, paths: Iterable[str], at_once: int = 32) -> None:
    """Create empty marker files from the driver with the session's Hadoop file system, ``at_once`` at a time.

    For storage that Arrow's file systems don't reach, so that the executors'
    Python can't create them.
    """
    with ThreadPoolExecutor(at_once) as pool:
        for some in batched(paths, 1000 * at_once):
            for _ in pool.map(partial(touch, spark), some):
                pass


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class MessageStore:
    """The stored-message table: ``base`` rows plus appended Parquet files.

    Appended rows are partitioned by the UTC date of their ``created_at``
    (``created_date=yyyy-MM-dd`` folders), so an insert reads back only the
    dates its own batch spans.
    """

    DATE = "created_date"

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None,
                 schema: StructType = STORED_SCHEMA):
        self.spark, self.path, self.base, self.schema = spark, path, base, schema
        self._next_id: int | None = None
        checkpoint_root(spark)
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def appended(self, with_date: bool = False) -> DataFrame:
        full = StructType(self.schema.fields + [StructField(self.DATE, StringType())])
        df = self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        return df if with_date else df.drop(self.DATE)

    def read(self) -> DataFrame:
        """All rows: the base table and every appended file."""
        added = self.appended()
        if self.base is None:
            return added
        return self.base.select(*self.schema.fieldNames()).unionByName(added)

    def _near(self, rows: DataFrame) -> DataFrame:
        """Stored rows that may share a key with ``rows``: those of the same UTC dates.

        The dates come to the driver as text and the span as microseconds, so
        the driver's own time zone plays no part.
        """
        span = rows.agg(F.min(F.unix_micros("created_at")).alias("lo"), F.max(F.unix_micros("created_at")).alias("hi"),
                        F.collect_set(utc_day(F.col("created_at"))).alias("days")).first()
        if span["lo"] is None:
            return self.read().where(F.lit(False))
        added = self.appended(with_date=True).where(F.col(self.DATE).isin(span["days"])).drop(self.DATE)
        if self.base is None:
            return added
        in_span = F.col("created_at").between(F.timestamp_micros(F.lit(span["lo"])), F.timestamp_micros(F.lit(span["hi"])))
        return self.base.select(*self.schema.fieldNames()).where(in_span).unionByName(added)

    def insert_new(self, candidates: DataFrame, order: Sequence[str], clock: Column | None = None,
                   key: Sequence[str] = STORED_KEY, materialized: bool = False,
                   replayed: bool = False) -> DataFrame:
        """Append candidates whose key is not stored; earliest per key wins.

        ``candidates`` carry ``author_id, created_at, text, company, priority``
        and the ``order`` columns.  New rows get their text's code point count,
        the next free ids and one insert time.

        Only stored rows of the batch's own dates can share a key with it, so
        the anti-join reads just those date folders of the appended files,
        however far apart they lie, and the base table's time span.  The
        new rows are checkpointed to the shared checkpoint folder before they
        are appended, so a lost executor cannot recompute them against the
        already-updated table.  Returns the appended rows (with the order
        columns), from that checkpoint.  ``materialized`` says the candidates
        are already checkpointed, so they are not written again.

        ``replayed`` says that an earlier attempt with the same ``clock`` may
        have stored some of the rows.  Those are recognised by that time: they
        are returned as well, but not appended again.
        """
        extra = [c for c in order if c not in key]
        rows = candidates.select(*key, "text", "company", "priority", *extra)
        if not materialized:
            rows = rows.checkpoint(eager=True)
        near = self._near(rows)
        own = F.coalesce(F.col("processed_at") == clock, F.lit(False)) if replayed else F.lit(False)
        new = keyed.insert_if_absent(near.where(~own), rows, key, order)
        if replayed:
            mine = near.where(own).select(*key, F.lit(True).alias("_held"))
            new = new.join(mine, list(key), "left")
        # The id high-water mark is read from the table once; later inserts
        # advance it from their own new rows instead of rescanning the table.
        base_id = self._next_id if self._next_id is not None else keyed.next_id_base(self.read())
        new = keyed.stamp(new, clock=clock).withColumn("text_length", code_points(F.col("text")))
        out = ordering.numbered(new, base_id, "id")
        missing = out.where(F.col("_held").isNull()) if replayed else out
        (missing.select(*self.schema.fieldNames()).withColumn(self.DATE, utc_day(F.col("created_at")))
            .hint("rebalance", self.DATE).sortWithinPartitions(self.DATE, "created_at")
            .write.mode("append").partitionBy(self.DATE).parquet(self.path))
        top = out.agg(F.max("id")).first()[0]
        self._next_id = base_id if top is None else max(base_id, top + 1)
        return out.drop("_held")


def write_upserted(incoming: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], path: str,
                   existing: DataFrame | None = None) -> DataFrame:
    """Write ``existing`` to ``path`` with the latest incoming row (by ``order``) put in place of each key's old one.

    The latest rows are written first: they are worked out once, and where
    they are few, Spark sees their size and keeps the old table out of a shuffle.
    """
    spark = incoming.sparkSession
    latest = keyed.last_per_key(incoming, keys, order).select(*columns)
    if existing is None:
        latest.write.parquet(path)
    else:
        changes = fresh_location(spark, "changed_rows")
        latest.write.parquet(changes)
        latest = spark.read.schema(latest.schema).parquet(changes)
        keyed.absent_rows(existing.select(*columns), latest, keys).unionByName(latest).write.parquet(path)
    return spark.read.schema(latest.schema).parquet(path)
