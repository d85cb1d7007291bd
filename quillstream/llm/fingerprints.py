"""Document fingerprints from closed syncmers, matched by position.

A k-mer of code points is an anchor when the smallest hash among its inner
s-mers lies at one of its ends.  Whether it is depends on the k-mer alone, so
an edit only disturbs the anchors it touches.  A fingerprint keeps the anchors
with the smallest hashes, each with its place in the text; two fingerprints
are alike as far as they share anchors that lie the same distance apart.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_position
from .hashing import mix
from .materialize import written

K, S = 12, 5
ANCHORS = 64
#: Code points by which a shared anchor may be off the common displacement.
DRIFT = 64
#: Ids in one group of neighbours.
GROUP_IDS = 512

_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.zeros((0, 2), "<u4")


def _whole(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All code points of a text as one anchor; none of an empty one."""
    n = len(codes)
    total = np.uint64(n)
    for c in codes:
        total = np.multiply(total, _STEP, dtype=np.uint64) + c
    return mix(np.array([total] if n else [], np.uint64)), np.zeros(min(n, 1), np.int64)


def syncmers(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the closed syncmers of a text's code points.

    A text shorter than ``K``, or without any, is one anchor of its own.
    """
    codes = codes.astype(np.uint64)
    n = len(codes)
    if n < K:
        return _whole(codes)
    inner = codes[:n - S + 1]
    for j in range(1, S):
        inner = inner * _STEP + codes[j:n - S + 1 + j]
    inner = mix(inner)
    least, width = inner, 1
    while width < K - S + 1:
        step = min(width, K - S + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.flatnonzero((least == inner[:len(least)]) | (least == inner[K - S:]))
    if not len(at):
        return _whole(codes)
    whole = (inner[at] * _STEP + inner[at + S]) * _STEP + inner[at + K - S]
    return mix(whole), at


def fingerprint(text: str, anchors: int | None = ANCHORS) -> np.ndarray:
    """Up to ``anchors`` rows (None: all) of hash and position, the smallest hashes first."""
    hashes, at = syncmers(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"))
    hashes, first = np.unique(hashes >> np.uint64(32), return_index=True)
    return np.stack([hashes[:anchors], at[first[:anchors]]], axis=1).astype("<u4") if len(at) else _EMPTY


def likeness(a: np.ndarray, b: np.ndarray, anchors: int | None = ANCHORS) -> float:
    """Share of the smallest anchors of both that match in hash and place, 0 to 1."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both, in_a, in_b = np.intersect1d(a[:, 0], b[:, 0], assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    size = len(a) + len(b) - len(both)
    if anchors and size > anchors:
        size = anchors
        near = both <= np.union1d(a[:, 0], b[:, 0])[anchors - 1]
        in_a, in_b = in_a[near], in_b[near]
        if not len(in_a):
            return 0.0
    shift = a[in_a, 1].astype(np.int64) - b[in_b, 1]
    return float((np.abs(shift - np.median(shift)) <= DRIFT).sum() / size)


def spliced(text: str, other: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def _with_next(docs: DataFrame) -> DataFrame:
    """Deal documents into id ranges, each with the first document of the range below.

    Every range is sorted by descending id and ends with that borrowed row, so
    a document's next one always follows it; the last range borrows the very
    first document.
    """
    docs = docs.withColumn("range", F.floor(F.col("doc_id") / GROUP_IDS))
    heads = with_position(docs.groupBy((-F.col("range")).alias("order"), "range").agg(F.max("doc_id").alias("doc_id"))
                          .filter("doc_id is not null"), ["order"])
    heads = written(heads, "range_heads")
    n = heads.count()
    lent = written(heads.select("doc_id", F.pmod(F.col("position") - 2, F.lit(max(n, 1))).alias("at")).join(
        heads.select((F.col("position") - 1).alias("at"), F.col("range").alias("lent_to")), "at").drop("at"), "lent_heads")
    places = F.filter(F.array(F.struct(F.lit(False).alias("borrowed"), F.col("range").alias("in_range")),
                              F.struct(F.lit(True).alias("borrowed"), F.col("lent_to").alias("in_range"))),
                      lambda p: ~p.borrowed | p.in_range.isNotNull())
    return (docs.join(lent, "doc_id", "left").select("doc_id", "text", F.explode(places).alias("place"))
                .select("doc_id", "text", "place.*").repartition("in_range")
                .sortWithinPartitions("in_range", "borrowed", F.desc_nulls_last("doc_id")))


def fingerprint_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          anchors: int | None = ANCHORS) -> DataFrame:
    """Fingerprint every document, and compare it with an edited copy and with its neighbour.

    The edited copy ends in the beginning of the next document by descending
    id (after the last: the first).  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``; fingerprints are
    hexadecimal.  Fingerprints hold up to ``anchors`` anchors, a fair sample
    of all of a long text's, or every one for None.  Ids are unique integers; a row with a null id has another
    such row or an empty text as its next.  A null text is empty, an empty
    text has an empty fingerprint, and two empty ones are alike.  Other columns
    are ignored.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(held, text, mark):
        doc_id, _, own, own_mark = held
        edited = spliced(own, text)
        edited_mark = fingerprint(edited, anchors)
        return (doc_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), own_mark.tobytes().hex(),
                edited_mark.tobytes().hex(), likeness(own_mark, edited_mark, anchors), likeness(own_mark, mark, anchors))

    def rows(batches):
        held = None
        for batch in batches:
            done = []
            for doc_id, text, borrowed, group in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                mark = fingerprint(text, anchors)
                if held:
                    same = held[1] == group
                    done.append(compare(held, text if same else "", mark if same else _EMPTY))
                held = None if borrowed else (doc_id, group, text, mark)
            yield made(done)
        if held:
            yield made([compare(held, "", _EMPTY)])

    names = [f.split()[0] for f in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def made(done):
        columns = zip(*done) if done else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _with_next(docs).select("doc_id", "text", "borrowed", "in_range").mapInArrow(rows, schema)
