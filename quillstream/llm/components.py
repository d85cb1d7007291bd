"""Connected components of a link table, labelled by their smallest node."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .materialize import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of ``links`` with the smallest node it can reach.

    Links point from the larger to the smaller node and are rewired until each
    component is a star around its smallest node.  A node between others hands
    its larger neighbours on to its smallest one; where no such node is left,
    a node with several smaller neighbours links those with the smallest of
    them.  Only the nodes that still have something to pass on are joined with
    the links, so a node with very many links is not gathered anywhere.
    Returns ``node, component``; nodes without links to others are absent.
    """
    stars = written(links.filter(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "component_links")
    while True:
        ends = stars.select(F.col("u").alias("node"), F.col("v").alias("smaller")).union(
            stars.select("v", F.lit(None).cast("long")))
        ends = ends.groupBy("node").agg(F.min("smaller").alias("least"), F.count("smaller").alias("below"),
                                        F.count("*").alias("links"))
        busy = written(ends.filter("below > 1 or (below = 1 and links > 1)"), "component_joints")
        between = busy.filter("links > below and below > 0").select(F.col("node").alias("v"), "least")
        if not between.isEmpty():
            moved = stars.join(between, "v", "left").select("u", F.coalesce("least", "v").alias("v"))
        else:
            forks = busy.select(F.col("node").alias("u"), "least")
            if forks.isEmpty():
                return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            aside = F.col("least").isNotNull() & (F.col("v") != F.col("least"))
            moved = stars.join(forks, "u", "left").select(
                F.when(aside, F.col("v")).otherwise(F.col("u")).alias("u"),
                F.when(aside, F.col("least")).otherwise(F.col("v")).alias("v"))
        stars = written(moved.distinct(), "component_links")


def smallest_reachable(linked: np.ndarray, left: np.ndarray, right: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each name, the smallest one it reaches over a matrix of links between two sets of rows.

    One link to that name can stand for all links of a row.
    """
    root, far = names.copy(), np.iinfo(np.int64).max
    while linked.any():
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(linked, root[right][None, :], far).min(axis=1))
        root[right] = np.minimum(root[right], np.where(linked, root[left][:, None], far).min(axis=0))
        if (root == before).all():
            break
    return root
