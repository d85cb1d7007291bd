"""Near-duplicate documents by word-shingle similarity.

A document's set holds its distinct runs of five words (ASCII letters folded);
two documents are linked when their sets' Jaccard similarity reaches a
percentage.  Links are found with a multi-index Hamming join: each set has a
signature of 16-bit minima, cut into chunks, and every way of leaving out the
allowed number of wrong symbols from a chunk becomes a join key.  With ``c``
chunks and ``e`` errors allowed in each, two signatures that differ in at most
``c * (e + 1) - 1`` symbols always share a key, because their errors cannot
overrun every chunk.

Sharing a key is not enough: a second part of the signature, with one 8-bit
code for each of many ranges of hash values, is compared as a whole, and only
documents whose distance there fits the wanted similarity are linked.  Texts
that merely have a template in common are parted at that point.  All links are
confirmed on the full sets.

Documents with equal sets are folded into one class first, so exact copies
cost one row each.  Classes whose signatures are close, directly or over
others, form a candidate group.  Its sets are compared block by block in separate tasks, and
what leaves a task is one link per class to the smallest one it reaches there,
never all pairs: a group of thousands of near copies is compared whole, and no
link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, smallest_reachable
from .hashing import run_hashes, text_slices, word_hashes
from .materialize import prefiltered_joins, written

CHUNKS, CHUNK_SYMBOLS, CHUNK_ERRORS = 6, 4, 1
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Ranges of hash values with a code each, and standard deviations by which the codes of two similar sets may fall short.
CODES, SPREAD = 128, 5
#: Classes of a candidate group that are compared at once with as many others, and cells of a table of their shingles.
BLOCK, TABLE_CELLS = 256, 1 << 22
#: Classes with one key whose signatures are compared at once with as many others, and those that are compared pair by pair.
KEY_BLOCK, FEW = 4096, 8

_rng = np.random.default_rng(24)
_FLIPS = _rng.integers(0, 1 << 63, (SYMBOLS, 1), dtype=np.uint64)
_FACTORS = _rng.integers(0, 1 << 62, (SYMBOLS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_slices(texts):
        words, _, bounds = word_hashes(data, offsets)
        runs, bounds = run_hashes(words, bounds, width)
        for i in range(len(bounds) - 1):
            yield np.unique(runs[bounds[i]:bounds[i + 1]])


def signature(shingles: np.ndarray) -> bytes:
    """The low 16 bits of the smallest value of each of ``SYMBOLS`` hash functions."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        values = (shingles[None, at:at + (1 << 14)] ^ _FLIPS) * _FACTORS
        least = np.minimum(least, (values ^ (values >> np.uint64(29))).min(axis=1))
    return ((least ^ (least >> np.uint64(31))) & np.uint64(0xFFFF)).astype("<u2").tobytes()


_RANGES = np.arange(CODES, dtype=np.uint64)
_SHIFT = np.uint64(64 - (CODES - 1).bit_length())


def range_codes(shingles: np.ndarray) -> np.ndarray:
    """For each range of hash values a code of the set's smallest value in it, 0 where it has none."""
    at = np.searchsorted(shingles, _RANGES << _SHIFT)
    least = shingles[np.minimum(at, len(shingles) - 1)]
    held = (at < len(shingles)) & (least >> _SHIFT == _RANGES)
    return np.where(held, least % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8)


def close(left: np.ndarray, right: np.ndarray, min_percent: int) -> np.ndarray:
    """Whether the codes of two sets (last axis) allow for the wanted similarity.

    The share of equal codes estimates the similarity.  For sets that reach
    it, the share lies more than ``SPREAD`` deviations too low once in millions.
    """
    share = min_percent / 100
    used = np.count_nonzero(left | right, axis=-1)
    same = np.count_nonzero((left == right) & (left != 0), axis=-1)
    return same >= share * used - SPREAD * np.sqrt(share * (1 - share) * used)


def sign(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, signature, codes`` of ``doc_id, text`` rows; the last three are null for empty sets."""
    def rows(batches):
        for batch in batches:
            sizes, ids, signatures, codes = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                ids.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                signatures.append(signature(s) if len(s) else None)
                codes.append(range_codes(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *[pa.array(v, pa.binary()) for v in (ids, signatures, codes)]],
                ["doc_id", "n_shingles", "set_id", "signature", "codes"])
    return docs.mapInArrow(rows, "doc_id long, n_shingles long, set_id binary, signature binary, codes binary")


def chunk_keys(signature_col: str) -> list:
    """One key for each chunk and each way to leave out ``CHUNK_ERRORS`` of its symbols."""
    keys = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(CHUNK_SYMBOLS), CHUNK_SYMBOLS - CHUNK_ERRORS):
            symbols = [F.substring(signature_col, 1 + 2 * (chunk * CHUNK_SYMBOLS + s), 2) for s in kept]
            keys.append(F.xxhash64(F.lit(len(keys)), F.concat(*symbols)))
    return keys


def _linked_few(rep: np.ndarray, codes: np.ndarray, start: np.ndarray, end: np.ndarray, min_percent: int) -> list:
    """All links inside runs of up to ``FEW`` rows, for many runs at once."""
    links = []
    row = np.concatenate([np.arange(s, e) for s, e in zip(start, end)]) if len(start) else np.zeros(0, int)
    last = np.repeat(end, end - start)
    for step in range(1, FEW):
        row, last = row[row + step < last], last[row + step < last]
        found = row[close(codes[row], codes[row + step], min_percent)]
        links.append((rep[found], rep[found + step]))
    return links


def _linked_many(rep: np.ndarray, codes: np.ndarray, min_percent: int) -> list:
    """Links that connect what is close within one run.

    Each row reached is compared with those not reached yet, so a run of near
    copies takes few comparisons of many rows.
    """
    links, apart, reached = [], np.arange(len(rep)), []
    while len(apart):
        if not reached:
            reached, apart = [apart[0]], apart[1:]
        at = reached.pop()
        near = close(codes[at], codes[apart], min_percent)
        links.append((np.full(near.sum(), rep[at]), rep[apart[near]]))
        reached.extend(apart[near])
        apart = apart[~near]
    return links


def close_classes(placed: DataFrame, min_percent: int) -> DataFrame:
    """Links ``a, b`` between classes with close codes among the rows of each ``run``; rows come sorted by it."""
    def rows(batches):
        held = None
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks()
            if not len(table):
                continue
            run, rep = table.column("run").to_numpy(), table.column("rep").to_numpy()
            codes = np.stack([np.frombuffer(c.as_buffer(), np.uint8) for c in table.column("codes").chunk(0)])
            bounds = np.concatenate([[0], np.flatnonzero(np.diff(run)) + 1, [len(run)]])
            if batch is not None:       # the last run may go on
                held, bounds = table.slice(bounds[-2]).to_batches()[0], bounds[:-1]
            start, end = bounds[:-1], bounds[1:]
            few = end - start <= FEW
            links = _linked_few(rep, codes, start[few], end[few], min_percent)
            for s, e in zip(start[~few], end[~few]):
                links += _linked_many(rep[s:e], codes[s:e], min_percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*links)], ["a", "b"])
    return placed.mapInArrow(rows, "a long, b long")


def candidate_groups(classes: DataFrame, min_percent: int) -> DataFrame:
    """``rep, group`` of the classes that share keys and are close, directly or over others."""
    keyed = classes.select("rep", F.explode(F.array(*chunk_keys("signature"))).alias("key"))
    shared = written(keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
                          .select("key", F.ceil(F.col("n") / KEY_BLOCK).cast("int").alias("blocks")), "shared_keys")
    hits = written(keyed.join(shared, "key"), "classes_with_shared_keys")
    block = F.pmod(F.xxhash64("rep"), "blocks").cast("int")
    runs = (hits.join(classes.select("rep", "codes"), "rep").withColumn("block", block)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("rep", "codes", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("run")))
    links = written(close_classes(runs.repartition("run").sortWithinPartitions("run"), min_percent), "close_classes")
    groups = connected_components(links)
    return groups.union(groups.select("component", "component").distinct()).toDF("rep", "group")


def _compare(min_percent: int):
    """Compare the full sets of one block of a candidate group, or of two blocks."""
    def rows(group: pa.Table) -> pa.Table:
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        block, rep = group.column("block").to_numpy(), group.column("rep").to_numpy()
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in group.column("shingles")]
        codes = np.stack([range_codes(s) for s in sets])
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        near = np.stack([close(codes[i], codes[right], min_percent) for i in left]) if len(left) else np.zeros((0, len(right)), bool)
        if low == high:
            np.fill_diagonal(near, False)
        # Only sets that are close to another one are compared in full.
        some = np.union1d(left[near.any(axis=1)], right[near.any(axis=0)])
        if not len(some):
            return pa.table({"a": rep[:0], "b": rep[:0]})
        block, rep, sets = block[some], rep[some], [sets[i] for i in some]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        sizes = np.array([len(s) for s in sets])
        _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = holders > 1       # the others can't be common to two sets
        owner, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(left), len(right)), np.float32)
        width = max(1, min(TABLE_CELLS // len(sets), int(shared.sum())))
        for first in range(0, int(shared.sum()), width):
            part = slice(*np.searchsorted(column, [first, first + width]))
            table = np.zeros((len(sets), width), np.float32)
            table[owner[part], column[part] - first] = 1
            common += table[left] @ table[right].T
        linked = 100 * common >= min_percent * (sizes[left][:, None] + sizes[right][None, :] - common)
        root = smallest_reachable(linked, left, right, rep)
        return pa.table({"a": rep[root != rep], "b": root[root != rep]})
    return rows


def class_links(classes: DataFrame, docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """``node, component`` of the classes that are linked with a smaller one."""
    groups = candidate_groups(classes, min_percent)
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = written(groups.join(blocks, "group"), "candidate_groups")

    def pack(batches):
        for batch in batches:
            packed = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed, batch.column(2), batch.column(3)],
                                             ["rep", "shingles", "group", "blocks"])

    # Spark builds a Bloom filter only from a side that has a filter of its own.
    sets = (docs.join(members.filter("blocks > 0"), F.col("doc_id") == F.col("rep")).select("doc_id", "text", "group", "blocks")
                .mapInArrow(pack, "rep long, shingles binary, group long, blocks int"))
    placed = (sets.withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("rep", "shingles", "group", "block", F.least("block", "other").alias("low"),
                          F.greatest("block", "other").alias("high")))
    links = placed.groupBy("group", "low", "high").applyInArrow(_compare(min_percent), "a long, b long")
    with prefiltered_joins(docs.sparkSession):
        links = written(links, "class_links")
    return connected_components(links)


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``min_percent`` percent similar.

    Returns one row per document: ``doc_id, n_shingles, component_id, kept``,
    where the component is named by its smallest document and that one is
    kept.  Ids are unique integers.  A text of fewer words than a shingle is
    one shingle; a null text or one without words has an empty set and stands
    alone, as does a row with a null id, whose component is null and which is
    kept.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = written(sign(docs, shingle_words), "signed_documents")
    classes = written(signed.filter("set_id is not null and doc_id is not null").groupBy("set_id")
                      .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"),
                           F.first("signature").alias("signature"), F.first("codes").alias("codes")), "shingle_classes")
    components = class_links(classes, docs, shingle_words, min_percent)
    named = signed.select("doc_id", "n_shingles", "set_id").join(classes.select("set_id", "rep"), "set_id", "left")
    named = named.join(components.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
