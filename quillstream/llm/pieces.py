"""Encode texts with a SentencePiece BPE model, keeping each piece's place in the original text.

A model file holds a compiled character map (a double-array trie of source
strings with their replacements), normalisation switches and scored pieces.
Texts are normalised by the longest match in that map while every normalised
byte remembers the source byte it came from; pieces are then merged by score,
and their ends are projected back onto the original bytes.  Ids equal those
of the SentencePiece library.  Models need a piece for every byte, so that no
character is unknown.
"""

from __future__ import annotations

import codecs
import heapq
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"       # stands for a space inside pieces
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Words a task remembers before it starts over.
REMEMBERED_WORDS = 200_000
#: Runs of more characters are merged one by one, with a heap.
SHORT_RUN = 40

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class CharacterMap:
    """The compiled map: finds the longest source string at a position and its replacement."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.replacements = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``text[at:]`` and what replaces it."""
        if not self.units:
            return None
        found, node = None, self._offset(self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if not found:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(0, found[1])]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class PieceCodec:
    """Encoder and decoder of one BPE model, built from the model file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE:
            raise ValueError("the model is not a BPE model")
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.plain = not (self.rules.precompiled_charsmap or self.rules.remove_extra_whitespaces) and (
            self.rules.escape_whitespaces)
        self.begin, self.end = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
        if any(kind in (USER_DEFINED, UNUSED) for _, _, kind in pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
        self.scores = {p: score for p, score, kind in pieces if kind == NORMAL}
        self.ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == BYTE}
        if len(self.bytes) < 256:
            raise ValueError("models without pieces for all bytes are not supported")
        self.surfaces = [b"" if kind == CONTROL else proto.trainer_spec.unk_surface.encode() if kind == UNKNOWN else
                         bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(SPACE, " ").encode()
                         for p, _, kind in pieces]
        self.widths = np.array([1 if kind == BYTE else len(p.encode()) for p, _, kind in pieces], np.int64)
        # No piece has a space after another character, so runs between spaces are encoded on their own; so are
        # line ends when no longer piece holds one.
        split = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        alone = "" if any("\n" in p and len(p) > 1 for p in self.ids) else "\n"
        self.run = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|\n" if split else "(?s).+")
        self.names = [p for p, _, _ in pieces]
        self._pair_table()
        self.words = _Remembered(self._encode_run)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte it starts from."""
        space = SPACE.encode() if self.rules.escape_whitespaces else b" "
        if not text:
            return b"", np.zeros(1, np.int64)
        if self.plain:
            widths = np.where(np.frombuffer(text, np.uint8) == 0x20, len(space), 1)
            widths = np.append(widths, 1)
            if self.rules.add_dummy_prefix:
                widths[0] += len(space)
            return space * self.rules.add_dummy_prefix + text.replace(b" ", space), np.repeat(np.arange(len(widths)), widths)
        out, source, at, trim = [], [], 0, self.rules.remove_extra_whitespaces
        while at < len(text):
            found = self.map.longest(text, at)
            if not found:
                lead = text[at]
                width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = width, text[at:at + width]
            out.append(found[1])
            source.append((at, found[0]))
            at += found[0]
        if trim:
            while out and not out[0].strip(b" "):
                out.pop(0), source.pop(0)
            if not out:
                return b"", np.zeros(1, np.int64)
        made, came = [], []
        if self.rules.add_dummy_prefix:
            made.append(space)
            came += [source[0][0]] * len(space)
        spaced = trim
        for part, (start, _) in zip(out, source):
            if trim and spaced:
                part = part.lstrip(b" ")
            if part:
                spaced = part.endswith(b" ")
                part = part.replace(b" ", space)
                made.append(part)
                came += [start] * len(part)
        text = b"".join(made)
        end = source[-1][0] + source[-1][1]
        while trim and text.endswith(space):
            text = text[:-len(space)]
            end = came[len(text)]
        return text, np.array([*came[:len(text)], end], np.int64)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids with begin and end, and each one's ``[start, end)`` bytes in ``text``."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """``encode`` for several texts; their new words are encoded together."""
        normal = [self.normalise(text) for text in texts]
        runs = [self.run.findall(text.decode("utf-8", "replace")) for text, _ in normal]
        new = list(set().union(*runs).difference(self.words))
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words.clear()
            new = list(set().union(*runs))
        if new:
            self.learn(new)
        return [self._placed(text, source, found) for text, (_, source), found in zip(texts, normal, runs)]

    def _placed(self, text: bytes, source: np.ndarray, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        inner = np.frombuffer(b"".join(map(self.words.__getitem__, runs)), "<u4")
        ends = source[np.cumsum(self.widths[inner])] if len(inner) else np.zeros(0, np.int64)
        ids = np.concatenate([[self.begin], inner, [self.end]]).astype("<u4")
        last = len(text) if not len(ends) else ends[-1]
        edges = np.concatenate([[0, 0], ends, [last]])
        return ids, np.stack([edges[:-1], edges[1:]], axis=1).astype("<u4")

    def decode(self, ids) -> str:
        """The text of a list of ids; bytes that form no character become U+FFFD each."""
        parts = [self.surfaces[i] for i in ids]
        text = b"".join(parts)
        first = next((i for i, part in zip(ids, parts) if part), None)
        if (text.startswith(b" ") and first not in (self.unknown, self.bytes.get(0x20))
                and (self.rules.add_dummy_prefix or self.rules.remove_extra_whitespaces)):
            text = text[1:]
        return text.decode("utf-8", "each_byte")

    def _encode_run(self, run: str) -> bytes:
        ids = []
        for symbol in self._merge(list(run)):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += [self.bytes[b] for b in symbol.encode()]
        return np.array(ids, "<u4").tobytes()

    def _pair_table(self) -> None:
        """Every way to put a piece together from two others, sorted by the pair of their ids."""
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = np.array(sorted(pairs) or [-1], np.int64)
        self.joined = np.array([pairs[k] for k in self.pairs.tolist()] if pairs else [0], np.int64)
        self.costs = np.array([-self.scores[p] if p in self.scores else np.inf for p in self.names])[self.joined]
        self.letters = np.full(0x110000, -1, np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What joining each pair costs (infinite if no piece results), and the piece."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.costs[at], np.inf), self.joined[at]

    def learn(self, runs: list[str]) -> None:
        """Encode short runs of known characters all at once and remember them.

        Runs of one length form a matrix of ids.  Each pass joins one pair in
        every row, the cheapest and then leftmost, so all rows stay as long as
        each other; rows without a pair to join are done.
        """
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        letters = self.letters[np.frombuffer("".join(runs).encode("utf-32-le"), "<u4")]
        starts = np.cumsum(lengths) - lengths
        known = np.minimum.reduceat(letters, starts) >= 0
        for length in np.unique(lengths[known & (lengths <= SHORT_RUN)]):
            which = np.flatnonzero(known & (lengths == length))
            ids = letters[starts[which][:, None] + np.arange(length)]
            costs, _ = self._pair(ids[:, :-1], ids[:, 1:])
            while len(ids):
                open_rows = (costs < np.inf).any(axis=1)
                width, packed = 4 * ids.shape[1], ids[~open_rows].astype("<u4").tobytes()
                for n, i in enumerate(which[~open_rows].tolist()):
                    self.words[runs[i]] = packed[n * width:(n + 1) * width]
                which, ids, costs = which[open_rows], ids[open_rows], costs[open_rows]
                if not len(ids):
                    break
                row, at = np.arange(len(ids)), costs.argmin(axis=1)
                ids[row, at] = self._pair(ids[row, at], ids[row, at + 1])[1]
                stay = np.ones(ids.shape, bool)
                stay[row, at + 1] = False
                ids = ids[stay].reshape(len(ids), -1)
                stay = np.ones(costs.shape, bool)
                stay[row, at] = False
                costs = costs[stay].reshape(len(ids), -1)
                left, right = at > 0, at < costs.shape[1]
                costs[row[left], at[left] - 1] = self._pair(ids[row[left], at[left] - 1], ids[row[left], at[left]])[0]
                costs[row[right], at[right]] = self._pair(ids[row[right], at[right]], ids[row[right], at[right] + 1])[0]

    def _merge(self, symbols: list) -> list[str]:
        """Join the neighbours that make the best-scored piece, leftmost first, until none does."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        heap: list = []

        def offer(i, j):
            if i >= 0 and j < len(symbols) and (joined := symbols[i] + symbols[j]) in self.scores:
                heapq.heappush(heap, (-self.scores[joined], i, j, joined))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while heap:
            _, i, j, joined = heapq.heappop(heap)
            if symbols[i] is None or symbols[j] is None or after[i] != j or symbols[i] + symbols[j] != joined:
                continue
            symbols[i], symbols[j] = joined, None
            after[i] = after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [s for s in symbols if s is not None]


class _Remembered(dict):
    """Results of a function by argument."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self[key] = self.function(key)
        return value


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file's bytes, from any path that Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id, ids, spans, decoded``: the ids as packed little-endian
    32-bit integers, begin and end included; for each id the start and end of
    its bytes in the original text, packed likewise; and the text that the ids
    stand for.  A null text counts as empty and gives the begin and end ids
    alone.  Other columns are ignored.
    """
    def rows(batches):
        codec = PieceCodec(model)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for at in range(0, len(texts), 256):
                ids, spans, decoded = [], [], []
                for found, places in codec.encode_all([text or b"" for text in texts[at:at + 256].to_pylist()]):
                    ids.append(found.tobytes())
                    spans.append(places.tobytes())
                    decoded.append(codec.decode(found.tolist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + 256], pa.array(ids, pa.binary()), pa.array(spans, pa.binary()),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "spans", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, "doc_id long, ids binary, spans binary, decoded string")
