"""Keyed writes: first write wins, last write wins, and new-row defaults.

Per-key reduction uses ``min_by``/``max_by`` over an explicit arrival order
inside ``groupBy``, which Spark aggregates partially before the shuffle: a key
repeated many times (a hot author, a redelivered record) is collapsed on the
map side, so no task ever receives all copies of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.select(*keys).distinct()
    chosen = pick(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(chosen.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the earliest by ``order`` (first write wins)."""
    return _pick_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the latest by ``order`` (last write wins)."""
    return _pick_per_key(df, keys, order, F.max_by)


def absent_rows(incoming: DataFrame, existing_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not among the existing keys."""
    return incoming.join(existing_keys.select(*keys), list(keys), "left_anti")


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """The rows to insert: per key the earliest incoming row, if not stored yet.

    Existing rows never change.  Replaying the same input against the table
    after the insert yields no row, which makes the write idempotent.
    """
    return absent_rows(first_per_key(incoming, keys, order), existing, keys)


def next_id_base(existing: DataFrame, id_col: str = "id") -> int:
    """One past the largest existing id (1 for an empty table).

    A single scalar comes back to the driver; the ids themselves are made on
    the executors.
    """
    top = existing.agg(F.max(id_col).alias("m")).first()["m"]
    return (top or 0) + 1


def assign_ids(df: DataFrame, base: int, id_col: str = "id") -> DataFrame:
    """Unique 64-bit ids at or above ``base``, made without a shuffle.

    ``monotonically_increasing_id`` puts the partition index in the upper bits
    and the position in the lower ones, so ids are unique across partitions
    (gaps are allowed) and a retried task reproduces its own range.
    """
    return df.withColumn(id_col, F.lit(base) + F.monotonically_increasing_id())


def stamp(df: DataFrame, col: str = "processed_at", clock: Column | None = None) -> DataFrame:
    """Add a processing time: one value for the whole query (or micro-batch)."""
    return df.withColumn(col, clock if clock is not None else F.current_timestamp())
