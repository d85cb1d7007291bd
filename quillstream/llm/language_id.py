"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and gives every byte
a probability for each language; a document's probabilities are the means over
all its bytes.  It is trained in numpy by backpropagation through time on
windows of a bounded sample of labelled documents, and small enough to read
whole corpora on CPUs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .hashing import text_slices

UNKNOWN = "und"
HIDDEN = 8
#: Bytes read in one stretch; the state starts anew after each.
WINDOW = 128
TRAINING_WINDOW = 48
#: Documents of each language that the network is fitted on, and characters taken from a random place of each.
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 600


def _soft(x: np.ndarray) -> np.ndarray:
    """A cheap squashing function from -1 to 1."""
    return x / (1 + np.abs(x))


def _slope(y: np.ndarray) -> np.ndarray:
    """The slope of ``_soft`` where its value is ``y``."""
    return (1 - np.abs(y)) ** 2


@dataclass
class ByteTagger:
    """Weights of both directions, which are stacked along the first axis.

    ``inputs[d, byte]`` and ``states[d]`` feed the update gate, the reset gate
    and the candidate state, ``outputs[d]`` and ``bias`` the labels.
    """

    labels: list[str]
    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, labels: list[str], rng: np.random.Generator) -> ByteTagger:
        def draw(*shape, scale):
            return rng.normal(0, scale, shape).astype(np.float32)
        return cls(labels, draw(2, 256, 3 * HIDDEN, scale=0.3), draw(2, HIDDEN, 3 * HIDDEN, scale=0.3),
                   draw(2, HIDDEN, len(labels), scale=0.3), np.zeros(len(labels), np.float32))

    def step(self, code: np.ndarray, h: np.ndarray) -> tuple:
        """One byte further in both directions: the new state and what its gradient needs."""
        x = np.stack([self.inputs[0].take(code[0], 0), self.inputs[1].take(code[1], 0)])
        u = h @ self.states
        gates = _soft(x[..., :2 * HIDDEN] + u[..., :2 * HIDDEN]) * np.float32(0.5) + np.float32(0.5)
        keep, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        fresh = _soft(x[..., 2 * HIDDEN:] + reset * u[..., 2 * HIDDEN:])
        return fresh + keep * (h - fresh), (h, gates, fresh, u[..., 2 * HIDDEN:])

    def read(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Label probabilities of every byte of windows of equal length: rows, places, labels."""
        n, length = windows.shape
        codes = np.stack([windows.T, windows.T[::-1]], axis=1)
        h = np.zeros((2, n, HIDDEN), np.float32)
        scores = np.zeros((length, n, len(self.labels)), np.float32) + self.bias
        for t in range(length):
            h, kept = self.step(codes[t], h)
            if trace is not None:
                trace.append((codes[t], *kept, h))
            part = h @ self.outputs
            scores[t] += part[0]
            scores[length - 1 - t] += part[1]
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores.transpose(1, 0, 2)

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all bytes."""
        trace: list = []
        error = self.read(windows, trace).copy()
        n, length = windows.shape
        error[np.arange(n), :, truth] -= 1
        error /= n * length
        inputs, states, outputs = (np.zeros_like(w) for w in (self.inputs, self.states, self.outputs))
        back = np.zeros((2, n, HIDDEN), np.float32)
        for t in range(length - 1, -1, -1):
            code, h, gates, fresh, u, after = trace[t]
            part = np.stack([error[:, t], error[:, length - 1 - t]])
            outputs += after.transpose(0, 2, 1) @ part
            back = back + part @ self.outputs.transpose(0, 2, 1)
            keep, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            to_fresh = back * (1 - keep) * _slope(fresh)
            to_gates = np.concatenate([back * (h - fresh), to_fresh * u], axis=2) * _slope(2 * gates - 1) / 2
            to_states = np.concatenate([to_gates, to_fresh * reset], axis=2)
            to_inputs = np.concatenate([to_gates, to_fresh], axis=2)
            for d in (0, 1):
                np.add.at(inputs[d], code[d], to_inputs[d])
            states += h.transpose(0, 2, 1) @ to_states
            back = back * keep + to_states @ self.states.transpose(0, 2, 1)
        return [inputs, states, outputs, error.sum(axis=(0, 1))]


def fit_tagger(texts: list[bytes], langs: list[str], *, steps: int = 300, batch: int = 128, rate: float = 0.02,
               seed: int = 3) -> ByteTagger:
    """Train on random windows, each language equally often, with Adam."""
    rng = np.random.default_rng(seed)
    labels = sorted(set(langs))
    model = ByteTagger.fresh(labels, rng)
    by_label = [[np.frombuffer(t, np.uint8) for t, lang in zip(texts, langs) if lang == label] for label in labels]
    weights = [model.inputs, model.states, model.outputs, model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        truth = rng.integers(0, len(labels), batch)
        windows = np.full((batch, TRAINING_WINDOW), 32, np.uint8)
        for row, label in enumerate(truth):
            text = by_label[label][rng.integers(len(by_label[label]))]
            at = rng.integers(0, max(len(text) - TRAINING_WINDOW, 0) + 1)
            part = text[at:at + TRAINING_WINDOW]
            windows[row, :len(part)] = part
        speed = rate * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, model.gradients(windows, truth), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def train_tagger(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 sample_docs: int = SAMPLE_DOCS, seed: int = 3) -> ByteTagger | None:
    """Fit the network on a seeded sample of at most ``sample_docs`` documents of each language.

    Rare languages are learned as well as common ones.  Of each document, ``SAMPLE_CHARS`` characters from a random place go to the driver.
    Rows without a language or text are left out; with none left there is no model.

    The sample holds the smallest hashes of each language.  Its documents are
    counted first, and only hashes small enough to be among twice the wanted
    number are sorted, so that what is shuffled does not grow with the table.
    """
    order = F.xxhash64(F.lit(seed), id_col)
    # From -2**63 on, the part of all hashes that leaves about twice the sample of a language.
    limit = F.when(F.col("held") > 2 * sample_docs, (4.0 * sample_docs / F.col("held") - 1) * 2.0 ** 63).otherwise(2.0 ** 63)
    counts = labelled.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("held")).select("lang", limit.alias("limit"))
    place = F.pmod(order, F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0)) + 1).cast("int")
    rows = (labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
                    .select(order.alias("order"), F.substring(F.col(text_col), place + 1, F.lit(SAMPLE_CHARS)).alias("text"),
                            F.col(lang_col).alias("lang"))
                    .join(F.broadcast(counts), "lang").filter(F.col("order") <= F.col("limit"))      # one row per language
                    .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order", "text")))
                    .filter(F.col("place") <= sample_docs).orderBy("order", "text").collect())
    return fit_tagger([r.text.encode() for r in rows], [r.lang for r in rows], seed=seed) if rows else None


def document_probabilities(model: ByteTagger, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean label probabilities over all bytes of each text of a slice."""
    sizes = np.diff(offsets)
    windows = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), windows)
    at = offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows))
    lengths = np.minimum(offsets[row + 1] - at, WINDOW)
    data = np.append(data, np.full(WINDOW, 32, np.uint8))
    sums = np.zeros((len(sizes), len(model.labels)))
    for first in range(0, len(row), 1024):
        part = slice(first, first + 1024)
        inside = np.arange(WINDOW) < lengths[part, None]
        found = model.read(np.where(inside, data[at[part, None] + np.arange(WINDOW)], 32))
        np.add.at(sums, row[part], np.einsum("ntl,nt->nl", found, inside.astype(np.float32)))
    return sums / np.maximum(sizes, 1)[:, None]


def has_letters(text_col: str) -> Column:
    """Whether a text holds a letter of any script; a null text holds none."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: ByteTagger | None, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``doc_id, lang_pred, score``.

    ``score`` is the pooled probability of the predicted language.  A null
    text, one without a letter, and every text when there is no model get
    ``und`` and 0.  Other columns are ignored.
    """
    def rows(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                found = document_probabilities(model, data, offsets)
                best = found.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:first + len(best)], batch.column(2)[first:first + len(best)],
                     pa.array([model.labels[b] for b in best], pa.string()),
                     pa.array(np.clip(found.max(axis=1), 0, 1).astype(np.float64))],
                    ["doc_id", "lettered", "lang", "score"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       has_letters(text_col).alias("lettered"))
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    tagged = docs.mapInArrow(rows, "doc_id long, lettered boolean, lang string, score double")
    return tagged.select("doc_id", F.when(F.col("lettered"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
