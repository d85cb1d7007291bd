"""Quality scores learned from overlapping rules of thumb instead of labels.

Several heuristic labellers vote on each document: good, bad or no opinion.
Expectation-maximisation over the counts of all vote patterns estimates how
far each labeller can be trusted, and with that how likely each pattern's
documents are to be good.  These posteriors then train a linear scorer over
hashed three-byte patterns, which judges documents by their form where the
rules have no opinion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import SEPARATOR, mix, text_slices, word_hashes
from .materialize import written

#: Name, share from which a document is bad, share below which it is good (0: the labeller never says so).
LABELLERS = (("words that are not plain", 0.35, 0.10), ("words beyond 50 a sentence", 0.50, 0.05),
             ("symbols among characters", 0.05, 0), ("capitals among letters", 0.35, 0),
             ("words without a letter", 0.15, 0), ("exclamations among words", 0.25, 0),
             ("words that repeat the one before", 0.15, 0))
#: Belief in a labeller before any votes: as if it had been right and wrong on so many documents.  More votes than these outweigh it.
RIGHT, WRONG = 900, 100
#: Share of good documents before any votes.  It is not learned: a common class would swallow the rare one.
GOOD_SHARE = 0.7
#: Bytes of neutral text that every document is thought to have besides its own, so that short ones aren't judged by a few signs.
NEUTRAL_BYTES = 100
BUCKETS = 2048
#: Documents the scorer is fitted on.
SAMPLE_DOCS = 4000

_BYTES = np.arange(256)
_UPPER, _LOWER, _DIGIT = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | _LOWER | (_BYTES >= 128)
_MARK = np.isin(_BYTES, list(b".,;:!?"))
_SYMBOL = ~(_LETTER | _DIGIT | SEPARATOR | _MARK | np.isin(_BYTES, list(b"'\"()-")))
#: What a byte looks like: letters count by case only, other signs for themselves.
_FORM = np.where(_UPPER, 65, np.where(_LETTER, 97, np.where(_DIGIT, 48, np.where(SEPARATOR, 32, _BYTES)))).astype(np.int64)


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Marks words that equal the word before them in the same text."""
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    return again


def votes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Votes on each text of a slice: 1 good, 0 none, -1 bad, one column per labeller."""
    hashes, starts, bounds = word_hashes(data, offsets)
    words = np.diff(bounds)
    row = np.repeat(np.arange(len(words)), words)
    lettered = np.add.reduceat(_LETTER[data], starts) > 0 if len(starts) else np.zeros(0, bool)
    again = _repeats(hashes, row)
    # A plain word has letters, digits, inner marks, at most one sign of punctuation at its end, and differs from the one before.
    odd = _SYMBOL[data] | _MARK[data] & _MARK[np.append(data[1:], 32)]
    plain = (np.add.reduceat(odd, starts) == 0) & lettered & ~again if len(starts) else lettered
    ends = _per_text(np.isin(data, list(b".!?\n")), offsets)
    letters = np.maximum(_per_text(_LETTER[data], offsets), 1)
    some = np.maximum(words, 1)
    shares = np.stack([
        np.bincount(row[~plain], minlength=len(words)) / some,
        np.maximum(words - 50 * (ends + 1), 0) / some,
        _per_text(_SYMBOL[data], offsets) / np.maximum(np.diff(offsets), 1),
        _per_text(_UPPER[data], offsets) / letters,
        np.bincount(row[~lettered], minlength=len(words)) / some,
        _per_text(data == ord("!"), offsets) / some,
        np.bincount(row[again], minlength=len(words)) / some], axis=1)
    bad, good = (np.array([rule[i] for rule in LABELLERS]) for i in (1, 2))
    given = np.where(shares >= bad, -1, np.where(shares < good, 1, 0))
    given[words < 5] = 0      # too little text to judge
    return given.astype(np.int8)


def pattern_number(given: np.ndarray) -> np.ndarray:
    return (given.astype(np.int64) + 1) @ (3 ** np.arange(given.shape[1]))


def pattern_posteriors(counts: np.ndarray, labellers: int, rounds: int = 200) -> np.ndarray:
    """Probability of being good for each vote pattern, given how often each occurs.

    Expectation-maximisation: from the labellers' accuracies follow the
    patterns' posteriors, and from those the accuracies.  Labellers err
    independently, and a missing vote says nothing.
    """
    patterns = np.arange(3 ** labellers)
    given = patterns[:, None] // 3 ** np.arange(labellers) % 3 - 1
    accuracy = np.full(labellers, RIGHT / (RIGHT + WRONG))
    good = np.zeros(len(patterns))
    for _ in range(rounds):
        log_odds = np.log(GOOD_SHARE / (1 - GOOD_SHARE)) + given @ np.log(accuracy / (1 - accuracy))
        before, good = good, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(good - before).max() < 1e-6:
            break
        right = (counts * good) @ (given > 0) + (counts * (1 - good)) @ (given < 0)
        accuracy = (right + RIGHT) / (counts @ (given != 0) + RIGHT + WRONG)
    return good


def form_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that end at each place, by what they look like.

    Bucket 0 stands for the beginning of a word that repeats the one before.
    """
    form = np.concatenate([[32, 32], _FORM[data]])
    found = mix((form[:-2] << 16 | form[1:-1] << 8 | form[2:]).astype(np.uint64)) % np.uint64(BUCKETS - 1) + np.uint64(1)
    hashes, starts, bounds = word_hashes(data, offsets)
    found[starts[_repeats(hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)))]] = 0
    return found.astype(np.int64)


@dataclass
class QualityModel:
    posteriors: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        margin = _per_text(self.weights[form_hashes(data, offsets)], offsets) / (np.diff(offsets) + NEUTRAL_BYTES) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _fit_scorer(shares: np.ndarray, good: np.ndarray, steps: int = 400, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, both classes weighing the same."""
    weights, bias = np.zeros(shares.shape[1], np.float32), 0.0
    importance = good / max(good.sum(), 1) + (1 - good) / max((1 - good).sum(), 1)
    importance = (importance / importance.sum()).astype(np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = importance * (1 / (1 + np.exp(-np.clip(shares @ weights + bias, -30, 30))) - good)
        slope = shares.T @ error + 1e-6 * weights
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        bias -= rate * float(error.sum())
    return weights.astype(np.float64), bias


def train_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = SAMPLE_DOCS,
                  seed: int = 17) -> QualityModel:
    """Weigh the labellers on all documents, then fit the scorer on a seeded sample of them."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    def count(batches):
        total = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                total += np.bincount(pattern_number(votes(data, offsets)), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pattern", "n"])

    counts = np.zeros(3 ** len(LABELLERS))
    for pattern, n in (docs.select("text").mapInArrow(count, "pattern long, n long")
                           .groupBy("pattern").agg(F.sum("n")).collect()):
        counts[pattern] = n
    posteriors = pattern_posteriors(counts, len(LABELLERS))

    def features(batches):
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                shares = np.bincount(row * BUCKETS + form_hashes(data, offsets), minlength=BUCKETS * (len(offsets) - 1))
                shares = (shares.reshape(-1, BUCKETS) / (np.diff(offsets) + NEUTRAL_BYTES)[:, None]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array(pattern_number(votes(data, offsets))),
                                                  pa.array([r.tobytes() for r in shares], pa.binary())], ["pattern", "shares"])

    chosen = (docs.filter(F.length("text") > 0).select(F.col("doc_id").alias("_id"))
                  .orderBy(F.xxhash64(F.lit(seed), "_id"), "_id").limit(sample_docs))
    sample = written(docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text")     # sample_docs rows
                         .mapInArrow(features, "pattern long, shares binary"), "quality_sample").toPandas()
    if not len(sample):
        return QualityModel(posteriors, np.zeros(BUCKETS), 0.0)
    shares = np.frombuffer(b"".join(sample.shares), np.float32).reshape(-1, BUCKETS)
    weights, bias = _fit_scorer(shares, posteriors[sample.pattern.to_numpy()].astype(np.float32))
    # The fit weighs both classes the same; texts too short to tell get the share of good ones back.
    return QualityModel(posteriors, weights, bias + float(np.log(GOOD_SHARE / (1 - GOOD_SHARE))))


def score_quality(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every whole text: ``doc_id, score, vote_posterior, kept``.

    ``score`` (0 to 1) is the linear scorer's, ``vote_posterior`` what the
    labellers' votes alone say, and documents from 0.5 on are kept.  Null and
    empty texts have nothing to keep and score 0.  Other columns are ignored.
    """
    def rows(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                scores = np.where(np.diff(offsets) > 0, model.scores(data, offsets), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:first + len(scores)], pa.array(scores),
                     pa.array(model.posteriors[pattern_number(votes(data, offsets))]), pa.array(scores >= 0.5)],
                    ["doc_id", "score", "vote_posterior", "kept"])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        rows, "doc_id long, score double, vote_posterior double, kept boolean")
