"""Ranked lexical search with per-term geometric blocks.

Documents are searched in pieces of a few thousand.  Each term of the queries
has a posting list there, and each list is cut into blocks of documents that
resemble each other: some of the list's documents serve as centres, and every
other one joins the centre whose sketch is most like its own.  A block keeps
the largest impact that any of its documents has on each term (its summary).
What a query could gain from a block is bounded by the product of the query
with the summary, so a block is skipped exactly when that bound is below the
query's tenth-best score so far; the documents of the others are scored.

Lists are taken from the term that could add most to the term that could add
least.  A document that holds an earlier term was met in that term's list, so
only the later terms count in a bound.

Texts are read once, and what is kept of them is how often each document holds
each query term.  Documents are never shuffled: every piece returns its best
for each query, and Spark ranks those.  Scores are whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import FOLDED_CODES, text_slices, word_hashes
from .materialize import written

#: Queries answered in one pass over the texts; their terms make up the index.
QUERIES_AT_ONCE = 1000
#: Documents of a block on average, numbers in a sketch, and cells of a piece's table of impacts.
BLOCK, SKETCH, CELLS = 64, 16, 1 << 24

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BREAK = np.ones(256, bool)
BREAK[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
TERM_CODES = np.where(BREAK, np.uint64(0), FOLDED_CODES)


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of a text column: its first row, the hashes of all terms, and each row's range of them."""
    for first, data, offsets in text_slices(texts):
        hashes, _, bounds = word_hashes(data, offsets, TERM_CODES, BREAK)
        yield first, hashes, bounds


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: how often each document holds which terms of a sorted vocabulary."""
    def rows(batches):
        for batch in batches:
            for first, hashes, bounds in term_hashes(batch.column(1)):
                n = np.diff(bounds)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pairs, counts = np.unique((np.repeat(np.arange(len(n)), n) * len(vocabulary) + at)[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), pa.array(n),
                     pa.ListArray.from_arrays(ends, (pairs % len(vocabulary)).astype(np.int32)),
                     pa.ListArray.from_arrays(ends, counts.astype(np.int32))], ["doc_id", "n_terms", "terms", "counts"])
    return docs.mapInArrow(rows, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Piece:
    """Blocked posting lists of some documents, given their impacts on every query term."""

    def __init__(self, doc_ids: np.ndarray, impacts: np.ndarray, partners: list[np.ndarray]):
        self.doc_ids, self.impacts, self.partners = doc_ids, impacts, partners
        self.largest = impacts.max(axis=0)
        signs = np.random.default_rng(3).choice(np.float32([-1, 1]), (impacts.shape[1], SKETCH))
        sketches = np.concatenate([impacts[at:at + 256].astype(np.float32) @ signs for at in range(0, len(impacts), 256)])
        self.sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents ordered by block, the start of each block, and the summaries.

        Summaries cover the terms that occur in a query together with this one.
        """
        if term not in self.lists:
            docs = np.flatnonzero(self.impacts[:, term])
            centres = self.sketches[docs[::BLOCK]]
            nearest = (self.sketches[docs] @ centres.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, starts = docs[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))
            summaries = np.maximum.reduceat(self.impacts[docs[:, None], self.partners[term]], starts, axis=0)
            self.lists[term] = docs, starts, summaries
        return self.lists[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` documents for a query, ties in favour of the smaller id."""
        gain = weights * self.largest[terms]
        order = np.argsort(-gain, kind="stable")
        order = order[gain[order] > 0]
        left = np.cumsum(gain[order][::-1])[::-1]
        seen = np.zeros(len(self.doc_ids), bool)
        ids, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for i, at in enumerate(order):
            if left[i] < least:
                break       # no block of this or a later list can reach the tenth-best score
            docs, starts, summaries = self.blocks(terms[at])
            later = order[i:]
            bounds = summaries[:, np.searchsorted(self.partners[terms[at]], terms[later])] @ weights[later]
            docs = docs[np.repeat(bounds >= least, np.diff(starts, append=len(docs)))]
            docs = docs[~seen[docs]]
            if not len(docs):
                continue
            seen[docs] = True
            ids = np.concatenate([ids, self.doc_ids[docs]])
            scores = np.concatenate([scores, self.impacts[docs[:, None], terms] @ weights])
            first = np.lexsort((ids, -scores))[:top]
            ids, scores = ids[first], scores[first]
            if len(ids) == top:
                least = scores[-1]
        return ids[scores > 0], scores[scores > 0]


def _search(counted: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], names: list, n_docs: int, n_terms: int,
            width: int, top: int) -> DataFrame:
    """Each piece's best documents for every query, given as terms and their weights."""
    partners = [np.zeros(0, np.int64)] * width
    for terms, _ in queries:
        for term in terms:
            partners[term] = np.union1d(partners[term], terms)

    def rows(batches):
        size = max(64, CELLS // width)
        for batch in batches:
            for at in range(0, len(batch), size):
                some = batch.slice(at, size)
                lists, lengths = some.column("terms"), some.column("n_terms").to_pylist()
                row = np.repeat(np.arange(len(some)), lists.value_lengths().to_numpy())
                norm = np.array([100 - 75 + 75 * n * n_docs // n_terms for n in lengths])[row]
                count = np.asarray(some.column("counts").flatten()).astype(np.int64)
                impacts = np.zeros((len(some), width), np.int32)
                impacts[row, np.asarray(lists.flatten())] = 1_000_000_000 * count // (1000 * count + 8 * norm)
                piece = Piece(some.column("doc_id").to_numpy(), impacts, partners)
                found = [piece.best(terms, weights, top) for terms, weights in queries]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])),
                     pa.array(np.concatenate([ids for ids, _ in found])), pa.array(np.concatenate([s for _, s in found]))],
                    ["query", "doc_id", "score"])

    best = counted.mapInArrow(rows, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    items = counted.sparkSession.createDataFrame(list(enumerate(names)), "query long, item_id long")
    return ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", top: int = 10) -> DataFrame:
    """The ``top`` documents for each query: ``item_id, rank, doc_id, score``.

    The score grows with the number of a query's terms that a document holds,
    with how rare they are and how often they occur, and falls with the
    document's length.  Documents that share no term with a query are not
    returned, so a query or a document without terms (null or empty texts) has
    no rows.  Equal scores rank by ascending id; documents without an id are
    not searched.  Queries that repeat with the same id and text count once.
    Queries go through the driver ``QUERIES_AT_ONCE`` at a time, and each such
    block reads the documents anew.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    queries = written(queries.select(F.col(query_id_col).cast("long").alias("item_id"), F.col(query_text_col).alias("text"))
                             .filter("text is not null").distinct(), "search_queries")
    blocks = math.ceil(queries.count() / QUERIES_AT_ONCE)
    results = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for block in range(blocks):
        asked = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        asked = asked.sort_values(["item_id", "text"])
        held = [hashes[bounds[i]:bounds[i + 1]] for _, hashes, bounds in term_hashes(pa.array(asked.text, pa.string()))
                for i in range(len(bounds) - 1)]
        vocabulary = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]))
        if not len(vocabulary):
            continue
        counted = written(term_counts(docs, vocabulary), "term_counts").filter("n_terms > 0")
        total = counted.agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        df = np.zeros(len(vocabulary), np.int64)
        df[holding.term] = holding["count"]
        rarity = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in df.tolist()])
        weighted = []
        for terms in held:
            found, times = np.unique(np.searchsorted(vocabulary, terms), return_counts=True)
            weighted.append((found, times * rarity[found]))
        results.append(written(_search(counted.filter("doc_id is not null and size(terms) > 0"), weighted,
                                       [None if pd.isna(i) else int(i) for i in asked.item_id], total.docs, total.terms,
                                       len(vocabulary), top), "search_results"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
