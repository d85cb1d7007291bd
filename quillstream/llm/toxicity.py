"""Toxicity scores that see through disguised words.

Words written with look-alike signs, separators, spaces between the letters or
drawn-out letters are read as the output of a noisy channel.  Each such word
becomes a lattice of the letters every sign may stand for, and a Viterbi search
finds the most likely reading under a character model of the corpus.  Texts
are then scored, disguised words replaced, by a linear model over hashed words
and word beginnings that toxic documents use and others do not.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import FOLDED_CODES, SEPARATOR, mix, position_powers, text_slices, word_hashes
from .materialize import written
from .minhash_dedup import SYMBOLS, sign

#: Letters that signs and digits stand for in disguised words.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Signs that only keep the letters of a word apart.
SPACERS = ".-_*~'"
#: Single letters in a row that are read as one word, and copies of a letter that count as drawn out.
SPACED_LETTERS, DRAWN_OUT = 4, 3

#: Documents of each label, toxic and harmless, that the scorer is fitted on.
SAMPLE_DOCS = 8000
#: Word beginnings, in bytes, that count as features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Sampled documents that agree on this many signature symbols in a row count as copies.
SAME_SYMBOLS = 4
#: A feature needs this share of its documents toxic, and so many of them that chance alone would give
#: at most this number of such features among all that are as common.
MIN_SHARE, BY_CHANCE = 0.95, 1.0
#: Log-odds of a text without any feature.  One that few toxic documents back up doesn't outweigh it alone.
HARMLESS = -3.0
MOST_FEATURES = 1 << 16

LETTER = np.zeros(256, np.int64)          # 1-26 for letters of either case, 0 for all else
LETTER[97:123] = LETTER[65:91] = np.arange(1, 27)
_SIGNS = np.isin(np.arange(256), list("".join([*LOOK_ALIKES, SPACERS]).encode()))
_LOOKS = np.isin(np.arange(256), list("".join(LOOK_ALIKES).encode()))
_PLAIN = (LETTER > 0) | (np.arange(256) >= 128)      # bytes of letters, in any script
_RUNS = re.compile(r"((.)\2*)", re.S)
_CORE = re.compile(r"[^\W\d_](?:.*[^\W\d_])?|[@$!|+\d].*[^\W\d_]", re.S)
_TAIL = re.compile(f"[{re.escape(''.join([*LOOK_ALIKES, SPACERS]))}]*[{re.escape(''.join(LOOK_ALIKES))}]")


def letter_triples(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each letter follows two others in all texts; 0 stands for anything but an ASCII letter."""
    def count(batches):
        total = np.zeros(27 ** 3, np.int64)
        for batch in batches:
            for _, data, _ in text_slices(batch.column(0)):
                code = LETTER[data]
                if len(code) > 2:
                    total += np.bincount((code[:-2] * 27 + code[1:-1]) * 27 + code[2:], minlength=27 ** 3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["triple", "n"])
    counts = np.zeros(27 ** 3)
    for triple, n in (docs.select(text_col).mapInArrow(count, "triple long, n long")
                          .groupBy("triple").agg(F.sum("n")).collect()):
        counts[triple] = n
    return counts.reshape(27, 27, 27)


class Channel:
    """Reads disguised words back with the letter statistics of a corpus."""

    def __init__(self, triples: np.ndarray):
        smooth = triples + 0.1
        self.cost = -np.log(smooth / smooth.sum(axis=2, keepdims=True))
        self.known: dict[str, str] = {}

    def read(self, word: str) -> str:
        """The likeliest plain word behind ``word``; signs around it stay.

        Signs at its end may be letters or not, so both readings are given, with
        a space between them; exclamation marks at the very end make a third.
        """
        if word not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            core = _CORE.search(word)
            if not core:
                self.known[word] = word
                return word
            readings = [word[:core.start()] + self._search(core[0]) + word[core.end():]]
            if tail := _TAIL.match(word, core.end()):
                whole = word[core.start():tail.end()]
                ends = {whole.rstrip("!" + SPACERS), whole} - {core[0]}
                readings += [self._search(end) for end in sorted(ends, key=len)]
            self.known[word] = " ".join(readings)
        return self.known[word]

    def _search(self, word: str) -> str:
        """Viterbi search: the cheapest path into each pair of last letters, sign by sign."""
        paths = {(0, 0): (0.0, None)}
        for run, sign in _RUNS.findall(word):
            if sign in SPACERS:
                continue
            letters = LOOK_ALIKES.get(sign, sign)
            copies = (1, 2) if len(run) >= DRAWN_OUT else (len(run),)
            ahead: dict = {}
            for (a, b), (cost, path) in paths.items():
                for letter in letters:
                    code = int(LETTER[ord(letter)]) if ord(letter) < 128 else 0
                    x, y, paid, made = a, b, cost, path
                    for n in range(1, copies[-1] + 1):
                        paid, made, x, y = paid + self.cost[x, y, code], (letter, made), y, code
                        if n in copies and ((x, y) not in ahead or ahead[x, y][0] > paid):
                            ahead[x, y] = paid, made
            paths = ahead
        _, path = min(((cost + self.cost[a, b, 0], path) for (a, b), (cost, path) in paths.items()), key=lambda p: p[0])
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))

    def restore(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A slice of texts with its disguised words read back."""
        _, starts, bounds = word_hashes(data, offsets)
        if not len(starts):
            return data, offsets
        code, last = LETTER[data], len(data) - 1
        after = np.minimum(np.arange(len(data)) + 1, last)
        signs = _SIGNS[data] & (code[after] > 0)
        ending = _LOOKS[data] & np.append(False, code[:-1] > 0)
        ending[starts] = False      # the letter before belongs to another text
        signs |= ending
        drawn = np.zeros(len(data), bool)
        drawn[:-2] = (code[:-2] > 0) & (code[:-2] == code[1:-1]) & (code[1:-1] == code[2:])
        odd = np.logical_or.reduceat(signs | drawn, starts)
        length = np.add.reduceat(~SEPARATOR[data], starts)
        single = np.append((length == 1) & ((code[starts] > 0) | _SIGNS[data[starts]]), False)
        parts, lengths, done = [], np.diff(offsets), 0
        row = np.searchsorted(bounds, np.arange(len(starts)), "right") - 1
        word = 0
        marked = np.flatnonzero(odd | single[:-1])
        for word_at in marked.tolist():
            if word_at < word:
                continue
            word = word_at + 1
            if single[word_at]:
                while word < len(starts) and single[word] and row[word] == row[word_at]:
                    word += 1
                if word - word_at < SPACED_LETTERS:
                    if not odd[word_at]:
                        continue
                    word = word_at + 1
            begin = int(starts[word_at])
            end = int(starts[word - 1] + length[word - 1])
            found = "".join(data[begin:end].tobytes().decode("utf-8", "replace").split())
            plain = self.read(found).encode()
            parts += [data[done:begin], np.frombuffer(plain, np.uint8)]
            lengths[row[word_at]] += len(plain) - (end - begin)
            done = end
        return np.concatenate([*parts, data[done:]]), np.concatenate([[0], np.cumsum(lengths)])


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without their last signs and of their beginnings, with the text each belongs to."""
    _, starts, bounds = word_hashes(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    codes = np.where(_PLAIN[data], FOLDED_CODES[data], np.uint64(0))
    power, inverse = position_powers(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[:len(data)], dtype=np.uint64)])
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    ends = np.minimum(ends, offsets[row + 1])
    found = [mix((total[np.minimum(starts + size, ends)] - total[starts]) * inverse[starts] + np.uint64(size))
             for size in BEGINNINGS]
    found.append(mix((total[ends] - total[starts]) * inverse[starts]))
    return np.concatenate(found), np.tile(row, len(found))


def without_copies(sample: DataFrame) -> list[int]:
    """Ids of a bounded sample of ``doc_id, text`` rows, one of each group of near copies.

    Otherwise every word of a text that was copied often would look telling.
    """
    signed = sign(sample, 5).filter("signature is not null").select("doc_id", "signature").toPandas()
    group = dict(zip(signed.doc_id, signed.doc_id))

    def find(i):
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for at in range(0, 2 * SYMBOLS, 2 * SAME_SYMBOLS):
        for same in signed.groupby(signed.signature.map(lambda s: s[at:at + 2 * SAME_SYMBOLS])).doc_id:
            ids = [find(i) for i in same[1]]
            for i in ids:
                group[find(i)] = min(ids)
    return sorted({int(find(i)) for i in group})


@dataclass
class ToxicityModel:
    """The letter statistics, and sorted feature hashes with their weights."""

    triples: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, channel: Channel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each text of a slice to be toxic."""
        found, row = word_features(*channel.restore(data, offsets))
        margin = np.full(len(offsets) - 1, self.bias)
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            hit = self.features[at] == found
            pairs = np.unique(np.stack([row[hit], at[hit]]), axis=1)
            np.add.at(margin, pairs[0], self.weights[pairs[1]])
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS, most_features: int = MOST_FEATURES,
                   seed: int = 13) -> ToxicityModel:
    """Fit the letter statistics on all texts and the scorer on a seeded sample of the labelled ones.

    ``labels`` holds ids with a label of 0 or 1; rows without either are left
    out.  Up to ``sample_docs`` of each label are drawn, so that rare toxic
    texts are not missed, and count for as many as they were drawn from.
    Without toxic examples every text gets the same low score.  Of the telling
    features, the ``most_features`` that the most toxic texts hold are used.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    triples = letter_triples(docs, "text")
    labels = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                    .select(F.col(id_col).alias("_id"), (F.col(label_col).cast("int") > 0).cast("int").alias("_label")))
    total = dict(labels.groupBy("_label").count().collect())
    drawn_from = [max(total.get(label, 0) / sample_docs, 1.0) for label in (0, 1)]
    harmless, toxic = (labels.filter(F.col("_label") == label).orderBy(F.xxhash64(F.lit(seed), "_id"), "_id").limit(sample_docs)
                       for label in (0, 1))
    rows = written(docs.join(F.broadcast(harmless.union(toxic)), F.col("doc_id") == F.col("_id"))      # at most 2 * sample_docs rows
                       .select("doc_id", "text", "_label"),
                   "labelled_sample")
    kept = docs.sparkSession.createDataFrame([(i,) for i in without_copies(rows.select("doc_id", "text"))], "doc_id long")
    rows = rows.join(F.broadcast(kept), "doc_id").select("text", "_label")
    share = rows.agg(F.avg("_label")).first()[0] or 0.0

    def features(batches):
        channel = Channel(triples)
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column(0)):
                found, row = word_features(*channel.restore(data, offsets))
                order = np.lexsort((row, found))
                found, row = found[order], row[order]
                once = np.ones(len(found), bool)
                once[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
                found, toxic = found[once], label[first + row[once]] > 0
                new = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
                if len(new):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[new].view(np.int64)), pa.array(np.add.reduceat(toxic.astype(np.int64), new)),
                         pa.array(np.diff(np.append(new, len(found))))], ["feature", "toxic", "n"])

    counted = written(rows.mapInArrow(features, "feature long, toxic long, n long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).filter("n > 1"), "counted_features")
    as_common = counted.groupBy("n").agg(F.count("*").alias("as_common"))      # at most 2 * sample_docs rows
    # Chernoff's bound on the chance that so many of a feature's documents are toxic, if it has nothing to do with that.
    part = F.col("toxic") / F.col("n")
    surprise = F.col("toxic") * F.log(part / share) + F.when(part < 1, (F.col("n") - F.col("toxic")) * F.log(
        (1 - part) / (1 - share))).otherwise(0.0) if 0 < share < 1 else F.lit(0.0)
    weighed = counted.join(F.broadcast(as_common), "n").filter((part > share) & (surprise >= F.log(F.col("as_common") / BY_CHANCE))).select(
        "feature", (F.col("toxic") * drawn_from[1]).alias("toxic"), ((F.col("n") - F.col("toxic")) * drawn_from[0]).alias("harmless"))
    chosen = written(weighed.filter(F.col("toxic") >= MIN_SHARE * (F.col("toxic") + F.col("harmless")))
                     .orderBy(F.desc("toxic"), "feature").limit(most_features), "toxic_features").toPandas()
    hashes = chosen.feature.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    weights = np.log((chosen.toxic + 0.5) / (chosen.harmless + 0.5)).to_numpy(np.float64)[order]
    return ToxicityModel(triples, hashes[order], weights, HARMLESS)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id, score`` from 0 to 1.

    Null and empty texts have no toxic word and get the score of a harmless
    one.  Other columns are ignored.
    """
    def rows(batches):
        channel = Channel(model.triples)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                scores = model.scores(channel, data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:first + len(scores)], pa.array(scores)],
                                                 ["doc_id", "score"])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(rows, "doc_id long, score double")
