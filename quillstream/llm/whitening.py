"""Whitening of embeddings by an incremental eigendecomposition.

Every partition keeps the eigenvalues and eigenvectors of the scatter of the
vectors it has seen and changes them by centred rank-one updates: the new
eigenvalues are the roots of a secular equation, and directions that the update
does not touch, or that share an eigenvalue, are deflated out of it.  A block
of vectors is first condensed to as many rows as there are dimensions, which
keeps its scatter, so the number of updates does not grow with the block.

The partitions' spectra are combined in the same way, each eigenvector of one
being an update of the other.  A last pass over all vectors takes the basis
found as a Rayleigh-Ritz basis: the small covariance in that basis is summed
exactly centred, and its eigenvectors turn the basis into the components.

What a partition hands on is one square table of the vectors' width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .materialize import written

#: Vectors that are condensed before they update a spectrum, and partial results that one task merges.
BLOCK, MERGED_AT_ONCE = 4096, 32
EPS = np.finfo(np.float64).eps

SPECTRUM = "part long, n long, sums array<long>, values array<double>, basis array<double>"
TABLE = "part long, total array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[i] - root[j]`` for the roots of ``1 + sum(weights / (poles - x)) = 0``.

    Poles ascend and differ, weights are positive, and root ``j`` lies above
    pole ``j`` and below the next.  Each root is found as its distance from the
    nearer pole, so that the differences keep their relative precision.
    """
    k = len(poles)
    gaps = np.append(np.diff(poles), weights.sum())
    # The sign of the equation in the middle of an interval tells which pole is nearer.
    upper = 1 + (weights[:, None] / (poles[:, None] - (poles + gaps / 2))).sum(axis=0) < 0
    upper[-1] = False
    away = poles[:, None] - poles[np.arange(k) + upper]
    left = np.where(upper, -gaps, 0.0)
    right = left + gaps
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    below = np.triu(np.ones((k, k)))
    at = (low + high) / 2
    for _ in range(200):
        apart = away - at
        terms = weights[:, None] / apart
        value, slopes = 1 + terms.sum(axis=0), terms / apart
        if (np.abs(value) <= 4 * EPS * (1 + np.abs(terms).sum(axis=0))).all():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # Next guess: the root of a function with the same value, slopes and two nearest poles.
        slope_below = (slopes * below).sum(axis=0)
        slope_above = slopes.sum(axis=0) - slope_below
        to_left, to_right = left - at, right - at
        a = (to_left + to_right) * value - to_left * to_right * (slope_below + slope_above)
        b, c = to_left * to_right * value, value - to_left * slope_below - to_right * slope_above
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            guess = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        usable = (guess >= low) & (guess <= high) & (guess != 0)      # 0 is the pole itself
        at, last = np.where(usable, guess, (low + high) / 2), at
        if (np.abs(at - last) <= EPS * np.abs(at)).all():
            break
    return away - at


def rank_one_update(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding ``vector`` times its transpose."""
    part = basis.T @ vector
    size = part @ part
    if not size > 0:
        return values, basis
    small = 8 * EPS * max(values[-1], size)
    # Deflation: within equal eigenvalues one direction takes the whole update, and the others none.
    runs = np.flatnonzero(np.diff(np.concatenate([[-np.inf], values, [np.inf]])) > small)
    for start, end in zip(runs[:-1], runs[1:]):
        if end - start > 1 and (length := np.linalg.norm(part[start:end])) > 0:
            mirror = part[start:end].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            basis = basis.copy()
            basis[:, start:end] -= 2 * np.outer(basis[:, start:end] @ mirror, mirror)
            part[end - 1] = -np.copysign(length, part[end - 1])
            part[start:end - 1] = 0
    active = np.flatnonzero(np.abs(part) * np.sqrt(size) > small)
    if not len(active):
        return values, basis
    poles = values[active]
    apart = secular_roots(poles, part[active] ** 2)
    k = len(active)
    # The weights for which the roots are exact; they keep the new vectors at right angles.
    pairs = np.append(poles[None, 1:] - poles[:, None], np.ones((k, 1)), axis=1)      # root j over pole j + 1, from pole j on,
    before = np.tril(np.ones((k, k), bool), -1)
    pairs[before] = (poles[None, :] - poles[:, None])[before]                         # and over pole j before it
    weights = np.copysign(np.sqrt(np.abs((apart / pairs).prod(axis=1))), part[active])
    turned = weights[:, None] / apart
    turned /= np.linalg.norm(turned, axis=0)
    values, changed = values.copy(), basis.copy()
    values[active] = poles - np.diagonal(apart)
    changed[:, active] = basis[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], changed[:, order]


class Spectrum:
    """Count, sums, and the eigenvalues and eigenvectors of the scatter of some vectors of whole numbers."""

    def __init__(self, width: int):
        self.n, self.sums = 0, np.zeros(width, np.int64)
        self.values, self.basis = np.zeros(width), np.eye(width)

    def absorb(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with these sums; the products of ``rows`` add up to their scatter around their own mean."""
        if self.n:
            between = sums / n - self.sums / self.n
            rows = np.vstack([rows, between * np.sqrt(self.n / (self.n + n) * n)])
        for row in rows:
            self.values, self.basis = rank_one_update(self.values, self.basis, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_vectors(self, vectors: np.ndarray) -> None:
        n, sums = len(vectors), vectors.sum(axis=0)
        self.absorb(n, sums, np.linalg.qr((n * vectors - sums) / n, mode="r"))

    def row(self, part: int) -> pa.RecordBatch:
        arrays = [[part], [self.n], [self.sums], [self.values], [self.basis.ravel()]]
        return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["part", "n", "sums", "values", "basis"])


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """``floor(1024 * c) + 100000`` of every component: vectors on a fixed grid have exact sums."""
    return np.floor(1024 * np.asarray(column.flatten(), np.float64)).astype(np.int64).reshape(-1, width) + 100_000


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            some = batch.slice(at, BLOCK)
            yield some, whole_numbers(some.column("vector"), width)


def _merge_spectra(group: pa.Table) -> Spectrum:
    merged = None
    for row in group.sort_by("part").to_pylist():
        width = len(row["sums"])
        merged = merged or Spectrum(width)
        values, basis = np.maximum(row["values"], 0), np.reshape(row["basis"], (width, width))
        merged.absorb(row["n"], np.array(row["sums"]), (basis * np.sqrt(values)).T[values > 0])
    return merged


def _merged_spectra(group: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_merge_spectra(group).row(group.column("bundle")[0].as_py())])


def _merged_tables(group: pa.Table) -> pa.Table:
    total = np.sum([np.asarray(row) for row in group.sort_by("part").column("total").to_pylist()], axis=0)
    return pa.table({"part": pa.array([group.column("bundle")[0].as_py()], pa.int64()), "total": [total]})


def gathered(partials: DataFrame, merge: Callable[[pa.Table], pa.Table]) -> dict:
    """Merge one row per partition into a single one, in rounds, and return it."""
    while True:
        partials = written(partials, "partial_results")
        if not partials.agg(F.max("part")).first()[0]:
            return partials.first().asDict()
        schema = partials.schema
        partials = (partials.withColumn("bundle", F.expr(f"(part div {MERGED_AT_ONCE})")).groupBy("bundle")
                            .applyInArrow(merge, schema))


def _products(frame: DataFrame, rows_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """The sum of each row's product with itself, for the rows that ``rows_of`` makes of all batches."""
    def partial(batches):
        total = sum(rows.T @ rows for batch in batches for rows in rows_of(batch) if len(rows))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([total.ravel()])],
                                             ["part", "total"])
    total = np.array(gathered(frame.mapInArrow(partial, TABLE), _merged_tables)["total"])
    return total.reshape(2 * [round(len(total) ** 0.5)])


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``vec_id, vector`` of all vectors of finite numbers and of the commonest length, and that length (0: none)."""
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    vectors = table.select(F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda c: c.cast("double")).alias("vector"),
                           finite.alias("finite")).filter("finite and size(vector) > 0").drop("finite")
    usual = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return (vectors.filter(F.size("vector") == usual.width), usual.width) if usual else (vectors, 0)


def whiten(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """Whiten all vectors along their main components.

    Returns one row per vector: ``vec_id, n, deviation, whitened, explained,
    identity_error``.  ``whitened`` and ``explained`` hold one number for each
    component, largest variance first, and ``identity_error`` tells how far the
    covariance of the whitened vectors is from the identity.  ``deviation`` is
    the exact squared distance to the mean, times ``n`` squared.

    Vectors that are null or empty, hold null or non-finite numbers or are not
    as long as most are left out.  Components in which the vectors do not
    differ are left out too, so a table of equal vectors gives empty lists and
    an empty table gives no rows.  Components may be as large as ``2**40``.
    """
    vectors, width = usable_vectors(table, id_col, vector_col)
    schema = f"vec_id {table.schema[id_col].dataType.simpleString()}, n long, deviation decimal(38,0), whitened array<double>"
    if not width:
        return table.sparkSession.createDataFrame([], f"{schema}, explained array<double>, identity_error double")

    def spectra(batches):
        seen = Spectrum(width)
        for _, some in _blocks(batches, width):
            seen.add_vectors(some)
        if seen.n:
            yield seen.row(TaskContext.get().partitionId())

    found = gathered(vectors.select("vector").mapInArrow(spectra, SPECTRUM), _merged_spectra)
    n, sums = found["n"], np.array(found["sums"])
    basis = np.linalg.qr(np.reshape(found["basis"], (width, width))[:, ::-1])[0]
    in_basis = _products(vectors.select("vector"), lambda batch: (
        (n * some - sums) / n @ basis for _, some in _blocks([batch], width))) / n
    variances, turns = np.linalg.eigh((in_basis + in_basis.T) / 2)
    variances, axes = variances[::-1], (basis @ turns)[:, ::-1]
    kept = int((variances[:components] > width * EPS * max(variances[0], 1)).sum())
    scale = axes[:, :kept] / np.sqrt(variances[:kept])

    def project(batches):
        for batch, some in _blocks(batches, width):
            apart = n * some - sums
            if np.abs(apart).max() < (2 ** 63 / width) ** 0.5:
                deviation = pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(sum(c * c for c in row)) for row in apart.tolist()], pa.decimal128(38, 0))
            ends = np.arange(len(some) + 1, dtype=np.int32) * kept
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.full(len(some), n)), deviation,
                 pa.ListArray.from_arrays(ends, (apart / n @ scale).ravel())], ["vec_id", "n", "deviation", "whitened"])

    result = written(vectors.mapInArrow(project, schema), "whitened_vectors")
    error = 0.0
    if kept:
        covariance = _products(result.select("whitened"), lambda batch: [
            np.asarray(batch.column(0).flatten()).reshape(-1, kept)]) / n
        error = float(np.abs(covariance - np.eye(kept)).max())
    explained = F.array(*[F.lit(float(v)) for v in variances[:kept] / variances.sum()]).cast("array<double>")
    return result.select("*", explained.alias("explained"), F.lit(error).alias("identity_error"))
