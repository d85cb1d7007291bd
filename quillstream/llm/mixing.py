"""Mix document sources to target weights, measured in words.

Each source gets a share of a word budget by weight, never more than a given
number of passes over itself.  Whole passes are taken as they are; the rest of
a source's target is a subset-sum problem over its documents' exact lengths.
It is solved on the histogram of lengths: most of the budget is taken in
proportion to the histogram, and a bounded-knapsack dynamic programme fits
what remains, usually to the word.  The chosen count of each length is then
filled with the documents that come first by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_position
from .materialize import written

WORD = r"[^\x20\x09-\x0D]+"
#: Budgets up to this many words are fitted exactly; larger ones are first brought down to it.
FITTED_WORDS = 1 << 16


def source_targets(sizes: dict, weights: Sequence[float], share: float, max_passes: float) -> dict:
    """Words to take from each source.

    ``weights`` repeat over the sources in code-point order, null last.  What a
    source cannot take within ``max_passes`` goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = share * sum(sizes.values()), order, {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        offered = {s: left * weight[s] / total for s in open_sources}
        full = [s for s in open_sources if offered[s] > max_passes * sizes[s]]
        if not full:
            return targets | offered
        for s in full:
            targets[s] = float(max_passes * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as can be without passing it."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    rng = np.random.default_rng(seed)
    expected = counts * (budget / total)
    taken = np.floor(expected).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    # Lengths that few documents have get one more at random, as often as their share says.
    likely = rng.random(len(lengths)) < expected - taken
    order = rng.permutation(len(lengths))
    for i in np.concatenate([order[likely[order]], order]):
        if left <= FITTED_WORDS:
            break
        if 0 < lengths[i] <= left and taken[i] < counts[i]:
            taken[i] += 1
            left -= int(lengths[i])
    for i in np.argsort(-lengths, kind="stable"):
        if left <= FITTED_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - FITTED_WORDS) // max(int(lengths[i]), 1))
        taken[i] += more
        left -= more * int(lengths[i])
    return taken + _knapsack(lengths, counts - taken, left)


def _knapsack(lengths: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: the largest reachable sum up to ``budget``, each length used at most ``free`` times."""
    via = np.full(budget + 1, -1, np.int64)    # the item that first reached each sum
    via[0] = 0
    items = [(0, 0)]
    for i in np.flatnonzero((lengths > 0) & (lengths <= budget) & (free > 0)):
        left, some = min(int(free[i]), budget // int(lengths[i])), 1
        while left and via[budget] < 0:
            some = min(some, left)
            step = some * int(lengths[i])
            items.append((i, some))
            fresh = (via[step:] < 0) & (via[:budget + 1 - step] >= 0)
            via[step:][fresh] = len(items) - 1
            left, some = left - some, 2 * some
        if via[budget] >= 0:
            break
    used = np.zeros(len(lengths), np.int64)
    at = int(np.flatnonzero(via >= 0)[-1])
    while at:
        i, some = items[via[at]]
        used[i] += some
        at -= some * int(lengths[i])
    return used


def mix_to_weights(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_passes: int = 2,
                   seed: int = 7) -> DataFrame:
    """Choose how often each document enters a mix of all sources.

    Returns one row per document: ``doc_id, source, size`` (words; null text:
    0), ``source_size``, ``target`` (its source's) and ``copies``, at most
    ``max_passes``.  The same rows and seed give the same choice.  Null is a
    source of its own, a source without words has target 0, an empty table
    gives an empty result, and other columns are ignored.  One row per source
    goes to the driver.
    """
    sized = written(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), source_col), F.lit("")).alias("source_key")), "sized_documents")
    lengths = written(sized.groupBy("source_key", "size").agg(F.count("*").alias("n")), "length_counts")
    sizes = {r[0][1:] if r[0] else None: int(r[1]) for r in
             lengths.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    targets = source_targets(sizes, weights, share, max_passes)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size").reset_index(drop=True)
        key = rows.source_key[0]
        source = key[1:] if key else None
        words, target = sizes[source], targets[source]
        passes = int(target // words) if words else 0
        extra = fit_budget(rows["size"].to_numpy(), rows.n.to_numpy(), round(target - passes * words),
                           seed + crc32(key.encode())) if words else 0
        return rows.assign(source_size=words, target=float(target), passes=passes, extra=extra).drop(columns="n")

    plan = lengths.groupBy("source_key").applyInPandas(
        choose, "source_key string, size long, source_size long, target double, passes long, extra long")
    ranked = with_position(sized.withColumn("order_key", F.xxhash64(F.lit(seed), "doc_id")),
                           ["source_key", "size", "order_key", "doc_id"])
    starts = ranked.groupBy("source_key", "size").agg(F.min("position").alias("start"))
    plan = written(plan.join(starts, ["source_key", "size"]), "length_plan")
    chosen = F.col("passes") + (F.col("position") - F.col("start") < F.col("extra")).cast("long")
    return ranked.join(plan, ["source_key", "size"]).select(
        "doc_id", "source", "size", "source_size", "target", chosen.alias("copies"))
