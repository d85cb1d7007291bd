"""Shuffle a document table globally and write it as equal shards.

A two-pass external shuffle: the first pass scatters the rows into buckets
small enough for one task's memory by a seeded hash, the second
shuffles each bucket by Fisher-Yates and writes it.  Buckets laid end to end
are one random order of all rows; cut into equal parts, it gives shards whose
row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from .materialize import written

#: Buckets whose row counts are added up in one step.
BUCKETS_SUMMED = 4096


def row_bytes(text_col: str):
    """Size of a row: the UTF-8 bytes of its text (null: none) and 8 for its id."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8


def _bucket_starts(rows: DataFrame) -> DataFrame:
    """``bucket, start``: how many rows lie in the buckets before each one."""
    counts = written(rows.groupBy("bucket").agg(F.count("*").alias("n")), "bucket_counts").withColumn(
        "some", F.floor(F.col("bucket") / BUCKETS_SUMMED))
    before = Window.orderBy("some").rowsBetween(Window.unboundedPreceding, -1)      # one row per BUCKETS_SUMMED buckets
    whole = counts.groupBy("some").agg(F.sum("n").alias("n")).select("some", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("some").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(whole, "some").select(
        "bucket", (F.col("base") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("start"))


def write_shuffled_shards(docs: DataFrame, path: str, shards: int, *, id_col: str = "doc_id", text_col: str = "text",
                          seed: int = 11, bucket_bytes: int = 8 << 20) -> DataFrame:
    """Write all rows to ``path`` as ``shard=<n>`` folders in random order.

    Returns the written table: the input's columns, ``slot`` (the row's place
    in its shard, from 0 without gaps) and ``shard``.  Input columns with those
    two names are replaced.  The same rows and seed give the same order.  A
    row's bucket depends on all its columns that can be hashed, so null and
    repeated ids are spread too; only rows that are equal throughout share a
    bucket.  An empty table writes no shard.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    schema = StructType([*docs.schema.fields, StructField("slot", LongType()), StructField("shard", IntegerType())])
    rows, size = docs.agg(F.count("*"), F.sum(row_bytes(text_col))).first()
    if not rows:
        return spark.createDataFrame([], schema)
    inner = [f"column_{i}" for i in range(len(docs.columns))]       # none that is added below
    hashed = [name for name, (_, kind) in zip(inner, docs.dtypes) if "map<" not in kind and "variant" not in kind]
    keyed = docs.toDF(*inner).withColumn("order", F.xxhash64(F.lit(seed), *hashed)).withColumn(
        "bucket", F.pmod(F.xxhash64("order"), F.lit(-(-size // bucket_bytes))))

    def shuffle(table: pa.Table) -> pa.Table:
        bucket, start = table.column("bucket")[0].as_py(), table.column("start")[0].as_py()
        arrived = pc.sort_indices(table.column("order")).to_numpy()
        order = np.arange(len(arrived))
        np.random.default_rng([seed, bucket]).shuffle(order)    # Fisher-Yates
        place = start + np.arange(len(order))
        shard = place * shards // rows
        slot = place - -(-shard * rows // shards)
        taken = table.select(inner).take(pa.array(arrived[order])).append_column("slot", pa.array(slot))
        return taken.append_column("shard", pa.array(shard.astype(np.int32))).rename_columns(schema.names)

    shuffled = keyed.join(_bucket_starts(keyed), "bucket").groupBy("bucket").applyInArrow(shuffle, schema)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)
