"""Order-dependent operators: top-k, head and global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_LOW_BITS = 33   # monotonically_increasing_id keeps the row index in its lower 33 bits


def top_rows(df: DataFrame, order: Sequence, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of at most ``n`` rows per partition, never a full sort; only those
    ``n`` rows are then numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def numbered(df: DataFrame, first: int = 1, col: str = "position") -> DataFrame:
    """Number the rows from ``first`` on without gaps, in their present order.

    Each partition's row count is computed, and the running offsets of the
    partitions (one number per partition) are joined back as a small broadcast
    table.  The rows are checkpointed first so both passes see the same
    partitions, also after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    placed = (df.withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), _LOW_BITS))
                .checkpoint(eager=True))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_pid")
                  .withColumn(col, F.col("_offset") + F.col("_local") + F.lit(first))
                  .drop("_pid", "_local", "_offset"))


def with_position(df: DataFrame, order: Sequence[str], col: str = "position") -> DataFrame:
    """Number every row 1..N along ``order`` without one-task windows.

    The rows are range-partitioned and sorted, a balanced shuffle even when
    one file holds most rows, and then numbered partition by partition.
    """
    return numbered(df.orderBy(*order), 1, col)
