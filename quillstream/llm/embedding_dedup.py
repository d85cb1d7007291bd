"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by the ordered list of its nearest reference points
(pivots).  Vectors that are close share most of that list, so each pivot keeps
an inverted list of the vectors that name it, and two vectors are compared
only when they share enough pivots.  Every such pair is verified by its cosine
in double precision.

Pivots are chosen and named by directions from the vectors' mean.  Embeddings
often have a strong direction in common; seen from the origin they would all
name the same few pivots.

Equal vectors are folded into one weighted row first.  An inverted list longer
than a block is cut into blocks that are compared two by two in separate
tasks; what leaves a task is a link count per vector and enough links to
connect it, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, smallest_reachable
from .materialize import written

#: Pivots named by each vector, and how many of them two vectors must share to be compared.
NAMED_PIVOTS, SHARED_PIVOTS = 10, 2
#: Rows of an inverted list that are compared at once with as many others.
BLOCK = 512
MOST_PIVOTS = 1 << 15


def directions(points: np.ndarray, centre: np.ndarray | float = 0.0) -> np.ndarray:
    """Unit vectors from the centre to each point's own unit vector; a point in the centre keeps the zero vector."""
    apart = points / np.linalg.norm(points, axis=1, keepdims=True) - centre
    return apart / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-12)


def choose_pivots(vectors: DataFrame, count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of a seeded sample, and up to ``count`` directions from it, no two of them close to each other."""
    sample = vectors.orderBy(F.xxhash64(F.lit(seed), "rep")).limit(2 * count).select("vector").toPandas()
    points = np.stack(sample.vector.to_numpy()).astype(np.float64)
    centre = directions(points).mean(axis=0)
    points = directions(points, centre)
    kept = np.zeros((0, points.shape[1]))
    for at in range(0, len(points), 256):
        fresh = points[at:at + 256]
        if len(kept):
            fresh = fresh[(fresh @ kept.T).max(axis=1) < 0.8]
        near = np.tril(fresh @ fresh.T, -1) >= 0.8
        kept = np.concatenate([kept, fresh[~near.any(axis=1)]])
    return centre, kept[:count]


def _inverted(vectors: DataFrame, centre: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """``rep, weight, vector, named`` where ``named`` lists the nearest pivots, nearest first."""
    def rows(batches):
        for batch in batches:
            lists = batch.column(2)
            points = np.asarray(lists.flatten()).reshape(len(lists), -1)
            points = directions(points)
            count = min(NAMED_PIVOTS, len(pivots))
            near = np.zeros((0, count), np.int32)
            for at in range(0, len(points), 1024):
                cosine = directions(points[at:at + 1024], centre) @ pivots.T
                some = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
                order = np.argsort(-np.take_along_axis(cosine, some, 1), axis=1, kind="stable")
                near = np.concatenate([near, np.take_along_axis(some, order, 1).astype(np.int32)])
            named = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * count, near.ravel())
            unit = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * points.shape[1], points.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), unit, named],
                                             ["rep", "weight", "vector", "named"])
    return vectors.select("rep", "weight", "vector").mapInArrow(
        rows, "rep long, weight long, vector array<double>, named array<int>")


def _compare(min_cosine: float):
    """Verify the pairs of one block, or of two blocks, of a pivot's list.

    Where there are too few pivots to share several, one is enough.  A pair is counted only in the list of the first pivot, by number, that both
    name; so each link counts once however many pivots are shared.
    """
    def rows(group: pd.DataFrame) -> pd.DataFrame:
        pivot, low, high = (int(group[c].iloc[0]) for c in ("pivot", "low", "high"))
        vectors, named = np.stack(group.vector.to_numpy()), np.stack(group.named.to_numpy())
        left = np.flatnonzero(group.block.to_numpy() == low)
        right = np.flatnonzero(group.block.to_numpy() == high)
        known, column = np.unique(named, return_inverse=True)
        names = np.zeros((len(group), len(known)), np.float32)
        names[np.arange(len(group))[:, None], column.reshape(named.shape)] = 1
        earlier = names[:, known < pivot]
        linked = ((vectors[left] @ vectors[right].T >= min_cosine)
                  & (names[left] @ names[right].T >= min(SHARED_PIVOTS, named.shape[1])) & (earlier[left] @ earlier[right].T == 0))
        if low == high:
            np.fill_diagonal(linked, False)
        weight, rep = group.weight.to_numpy(), group.rep.to_numpy()
        links = np.zeros(len(group), np.int64)
        links[left] += linked @ weight[right]
        if low != high:
            links[right] += linked.T @ weight[left]
        root = smallest_reachable(linked, left, right, rep)
        found = links > 0
        return pd.DataFrame({"rep": rep[found], "links": links[found], "root": root[found]})
    return rows


def near_vectors(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95,
                 exact: bool = False, seed: int = 5) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group them.

    Returns one row per vector: ``vec_id, n_links, component_id, kept``; the
    smallest id of a component is kept.  Null or zero vectors and those with
    null or non-finite components link with nothing; so do vectors whose
    length differs from most.  Ids are unique integers.  The index finds pairs
    that share pivots, which nearly all pairs of that cosine do; ``exact``
    compares all pairs instead, which takes quadratic time.
    """
    vector = F.col("vector")
    table = table.select(F.col(id_col).cast("long").alias("vec_id"),
                         F.transform(vector_col, lambda x: x.cast("double")).alias("vector"))
    # A null comes out of the fold as null, an infinite or undefined component as such; both fail the test.
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    usable = F.coalesce((square > 0) & (square < float("inf")), F.lit(False))
    table = table.withColumn("usable", usable & F.col("vec_id").isNotNull())
    table = table.withColumn("digest", F.when(F.col("usable"), F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    usual = table.filter("usable").groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    alone = table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                         F.lit(True).alias("kept"))
    if not usual:
        return alone
    classes = written(table.filter(F.col("usable") & (F.size("vector") == usual.width)).groupBy("digest")
                      .agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight"), F.first("vector").alias("vector")),
                      "vector_classes")
    count = classes.count()
    centre, pivots = choose_pivots(classes, 1 if exact else min(MOST_PIVOTS, max(32, 4 * math.isqrt(count))), seed)
    listed = written(_inverted(classes, centre, pivots), "pivot_lists")
    entries = listed.select("*", F.explode("named").alias("pivot"))
    blocks = listed.select(F.explode("named").alias("pivot")).groupBy("pivot").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"))
    entries = (entries.join(F.broadcast(blocks), "pivot")      # at most MOST_PIVOTS rows
                      .withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
                      .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
                      .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    found = written(entries.groupBy("pivot", "low", "high").applyInPandas(
        _compare(min_cosine), "rep long, links long, root long"), "vector_links")
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = written(classes.select("digest", "rep", "weight").join(counts, "rep", "left")
                    .join(components.withColumnRenamed("node", "rep"), "rep", "left"), "vector_components")
    component = F.coalesce("component", "rep", "vec_id")
    return table.select("vec_id", "digest").join(named, "digest", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
