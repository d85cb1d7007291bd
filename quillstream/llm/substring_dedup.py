"""Remove passages that repeat across or within documents.

Texts are cut into segments: sentences, and the parts of long ones.  From every
segment on and up to every segment, the shortest run of them with a minimum of
words is hashed.  Runs are matched over the whole table, and every segment that
lies in a run which occurred before is removed; the first occurrence, by
document id and then place, stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .hashing import BYTE_CODES, SEPARATOR, mix, position_powers, text_slices, word_hashes
from .materialize import written

_ENDS = np.isin(np.arange(256), list(b".!?"))


#: A sentence of more words is cut into segments of at most so many.
SEGMENT_WORDS = 12


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest, by ``pick``, of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class Segments:
    """Segments of a slice of texts, and the runs of them that are matched.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or at a
    line end.  Inside longer ones a segment ends with each word whose hash is
    the smallest of any ``SEGMENT_WORDS`` in a row.  That depends on the words
    nearby alone, so a passage is cut alike wherever it stands.

    ``starts`` holds the segments' first bytes and ``sentence`` the number of
    the sentence that each is part of; row ``r`` owns segments ``bounds[r]`` to
    ``bounds[r + 1]``.  Runs go from segment ``begins[i]`` to before
    ``ends[i]``, in the order of their places.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words: int):
        hashes, word_at, word_bounds = word_hashes(data, offsets, BYTE_CODES)
        first = np.zeros(len(word_at) + 1, bool)
        first[word_bounds] = True
        if len(word_at):
            last_byte = np.flatnonzero(~SEPARATOR[data] & np.append(SEPARATOR[data[1:]], True) | _last(data, offsets))
            last_byte = last_byte[np.searchsorted(last_byte, word_at)]
            lines = np.cumsum(data == 10)
            first[1:-1] |= _ENDS[data[last_byte[:-1]]] | (lines[word_at[1:]] > lines[last_byte[:-1]])
        sentence = np.cumsum(first[:-1])
        if len(word_at) >= SEGMENT_WORDS:
            rank = np.where(first[1:], np.uint64(0), hashes | np.uint64(1))
            least = np.pad(_sliding(rank, SEGMENT_WORDS, np.minimum), SEGMENT_WORDS - 1)
            first[1:] |= rank == _sliding(least, SEGMENT_WORDS, np.maximum)
        at = np.flatnonzero(first[:-1])
        self.starts, self.bounds, self.sentence = word_at[at], np.searchsorted(at, word_bounds), sentence[at]
        edge = np.append(at, len(word_at))
        row_start, row_end = (np.repeat(b, np.diff(self.bounds)) for b in (self.bounds[:-1], self.bounds[1:]))
        number = np.arange(len(at))
        to = np.searchsorted(edge, at + words)
        since = np.searchsorted(edge, edge[1:] - words, "right") - 1
        onward = to <= row_end
        # Most runs up to a segment are also the shortest from their own beginning on.
        back = (since >= row_start) & (to[since] != number + 1)
        begins, ends = np.concatenate([number[onward], since[back]]), np.concatenate([to[onward], number[back] + 1])
        order = np.lexsort((ends, begins))
        self.begins, self.ends = begins[order], ends[order]
        power, inverse = position_powers(len(hashes) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:len(hashes)], dtype=np.uint64)])
        begin = edge[self.begins]
        self.hashes = mix((total[edge[self.ends]] - total[begin]) * inverse[begin])


def _last(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the last byte of every text, unless it is a separator."""
    marks = np.zeros(len(data), bool)
    marks[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    return marks & ~SEPARATOR[data]


def without_runs(text: str, runs: list[int], words: int) -> tuple[str, int]:
    """``text`` without the segments of the given runs, and how many sentences that shortens or removes."""
    data = np.frombuffer(text.encode(), np.uint8)
    found = Segments(data, np.array([0, len(data)]), words)
    gone = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(gone, found.begins[runs], 1)
    np.add.at(gone, found.ends[runs], -1)
    gone = np.cumsum(gone)[:-1] > 0
    edges = np.append(found.starts, len(data))
    edges[0] = 0
    kept = b"".join(data[a:b].tobytes() for a, b, drop in zip(edges[:-1], edges[1:], gone) if not drop)
    return kept.decode(), len(np.unique(found.sentence[gone]))


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 15) -> DataFrame:
    """Cut every repeated run of segments but its first occurrence out of the texts.

    Finds every repeated passage of at least ``min_words`` words and twice
    ``SEGMENT_WORDS`` more; where one begins or ends inside a sentence, fewer
    than ``SEGMENT_WORDS`` words may stay there.  Returns the table with
    shortened texts and ``removed_sentences``, the number of sentences that
    lost words, which replaces a column of that name.  A whole copy of an
    earlier document ends up empty.  Texts too short for a run, empty and null
    texts, and rows with a null id stay as they are.  Ids are unique integers.
    """
    docs = docs.drop("removed_sentences")
    names = docs.columns
    docs = docs.toDF(*[f"column_{i}" for i in range(len(names))])       # none that is added below
    id_col, text_col = docs.columns[names.index(id_col)], docs.columns[names.index(text_col)]

    def hashed(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                found = Segments(data, offsets, min_words)
                before = np.searchsorted(found.begins, found.bounds)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.hashes.view(np.int64)), batch.column(0).take(pa.array(first + row)),
                     pa.array((np.arange(len(row)) - before[row]).astype(np.int32))], ["run", "_doc", "at"])

    runs = (docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_doc"), text_col)
                .mapInArrow(hashed, "run long, _doc long, at int"))
    repeated = written(runs.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1").select("run"), "repeated_runs")
    hits = written(runs.join(repeated, "run"), "repeated_run_places")
    firsts = written(hits.groupBy("run").agg(F.min(F.struct("_doc", "at")).alias("first")), "first_run_places")
    again = hits.join(firsts, "run").filter(F.struct("_doc", "at") != F.col("first"))
    cuts = written(again.groupBy("_doc").agg(F.collect_list("at").alias("_runs")), "passage_cuts")

    schema = StructType([*docs.schema.fields, StructField("removed_sentences", IntegerType())])

    def cut(batches):
        for batch in batches:
            table = pa.table(batch.columns[:-1], batch.schema.names[:-1])
            listed = batch.column(batch.num_columns - 1)
            mask = pc.is_valid(listed)
            counts = np.zeros(len(batch), np.int32)
            texts = table.column(text_col).combine_chunks()
            at = np.flatnonzero(mask.to_numpy(zero_copy_only=False))
            done = [without_runs(texts[i].as_py(), listed[i].as_py(), min_words) for i in at.tolist()]
            counts[at] = [n for _, n in done]
            texts = pc.replace_with_mask(texts, mask, pa.array([t for t, _ in done], texts.type))
            table = table.set_column(table.schema.get_field_index(text_col), text_col, texts)
            yield from table.append_column("removed_sentences", pa.array(counts)).to_batches()

    marked = docs.join(cuts, F.col(id_col).cast("long") == F.col("_doc"), "left").select(*docs.columns, "_runs")
    return marked.mapInArrow(cut, schema).toDF(*names, "removed_sentences")
