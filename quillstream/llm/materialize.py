"""Intermediate tables in the shared folder, and seeded ranks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_location

_BLOOM = "spark.sql.optimizer.runtime.bloomFilter."
#: Sizes of the filtered table from which, and of the filtering table up to which, Spark adds a Bloom filter to a join.
PREFILTER_SIZES = {_BLOOM + "applicationSideScanSizeThreshold": "0", _BLOOM + "creationSideThreshold": "1g"}


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    Cuts the lineage so that later steps see one fixed table even when
    executors are lost, and gives the optimizer its real size.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def prefiltered_joins(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop rows without a partner before it shuffles them for a join.

    It does so with a Bloom filter of the other side's keys, whose size Spark
    bounds (8 MB by default), but by itself only for very large tables.  Applies to
    what is executed inside the block.
    """
    before = {name: spark.conf.get(name) for name in PREFILTER_SIZES}
    try:
        for name, size in PREFILTER_SIZES.items():
            spark.conf.set(name, size)
        yield
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
