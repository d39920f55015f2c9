"""Whitened principal components of embeddings.

Spark sums the vectors and then the products of their centred entries; what reaches one machine is
the scatter matrix, whose size depends on the number of dimensions alone. It is factored by Cholesky
with pivots, and one-sided Jacobi rotations turn the columns of that triangular factor until they are
at right angles. The squared lengths of the columns are then the eigenvalues, and the columns at unit
length the components. Working on the factor keeps small eigenvalues exact to many digits.

Entries are taken as whole numbers, ``floor(1024 * c) + 100000``, so sums are exact and do not depend
on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramatis.session import materialize

SCALE, SHIFT = 1024.0, 100_000
# Entries from here on have no exact whole number; vectors that hold one count as not finite.
TOO_LARGE = 2.0 ** 40
# Parts of the scatter that are smaller than this share of its trace are rounding errors.
NOISE = 1e-13


def whole_numbers(column: pa.Array, dim: int | None = None) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Usable rows of a list column by the length of their vectors, as whole numbers.

    Returns the positions and the matrix of the rows for each length, or for ``dim`` alone.
    """
    column = column.cast(pa.large_list(pa.float64()))
    offsets, values = column.offsets.to_numpy(), column.values
    given = np.concatenate([[0], np.cumsum(~np.asarray(values.is_valid()))]) if values.null_count else None
    lengths = np.diff(offsets)
    usable = np.asarray(column.is_valid()) & (lengths > 0)
    if given is not None:
        usable &= given[offsets[1:]] == given[offsets[:-1]]
    numbers = values.to_numpy(zero_copy_only=False)
    found = {}
    for length in np.unique(lengths[usable]) if dim is None else [dim]:
        at = np.flatnonzero(usable & (lengths == length))
        rows = numbers[offsets[at][:, None] + np.arange(length)]
        small = (np.abs(rows) < TOO_LARGE).all(axis=1)
        if small.any():
            found[int(length)] = at[small], np.floor(SCALE * rows[small]).astype(np.int64) + SHIFT
    return found


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are of the most frequent length, and their exact sums by dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, (_, x) in whole_numbers(batch.column(0)).items():
                part = np.concatenate([[len(x)], x.sum(axis=0)])
                totals[length] = totals.get(length, 0) + part
        if totals:
            yield pa.record_batch([pa.array(totals, pa.int32()), pa.array(totals.values(), pa.list_(pa.int64()))],
                                  ["length", "part"])

    parts = vectors.mapInArrow(run, "length int, part array<bigint>")
    totals = (parts.select("length", F.posexplode("part").alias("i", "v"))
              .groupBy("length", "i").agg(F.sum("v").alias("v")))
    best = totals.filter("i = 0").orderBy(F.desc("v"), "length").first()
    if best is None:
        return 0, np.zeros(0, np.int64)
    sums = totals.filter((F.col("length") == best.length) & (F.col("i") > 0)).orderBy("i").collect()
    return best.v, np.array([r.v for r in sums], np.int64)


def _scatter(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sums of the products of centred entries, for every two dimensions."""
    dim = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            for _, x in whole_numbers(batch.column(0), dim).values():
                centred = x - mean
                total += centred.T @ centred
        yield pa.record_batch([pa.array(np.arange(dim), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                              ["i", "row"])

    cells = (vectors.mapInArrow(run, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
             .filter("i <= j").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    scatter = np.zeros((dim, dim))
    scatter[cells.i, cells.j] = scatter[cells.j, cells.i] = cells.v
    return scatter


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``g`` with ``g @ g.T`` equal to the matrix; triangular once its rows are in pivot order."""
    rest, columns = matrix.copy(), []
    least = NOISE * np.trace(matrix)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def jacobi_components(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, largest first, and their unit eigenvectors as columns."""
    g = np.ascontiguousarray(factor.T)
    for _ in range(sweeps):
        turned = False
        for i in range(len(g) - 1):
            for j in range(i + 1, len(g)):
                a, b, both = g[i] @ g[i], g[j] @ g[j], g[i] @ g[j]
                if abs(both) <= 1e-15 * np.sqrt(a * b):
                    continue
                turned = True
                slope = (b - a) / (2 * both)
                t = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.sqrt(1 + slope * slope))
                c = 1 / np.sqrt(1 + t * t)
                g[i], g[j] = c * (g[i] - t * g[j]), c * (t * g[i] + g[j])
        if not turned:
            break
    values = (g * g).sum(axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], (g[order] / np.sqrt(values[order])[:, None]).T


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the first components of all, each scaled to variance 1.

    Returns ``vec_id``, ``n`` (how many vectors the components are fitted on: all that are returned),
    ``deviation`` (the exact sum over dimensions of ``(n * x - sum of x) ** 2``) and, in order of falling
    eigenvalue, the arrays ``whitened`` and ``explained`` (the component's share of the variance).

    Vectors that are NULL, empty or hold NULL, non-finite or huge numbers are dropped, and so are those of
    another length than most. Repeated rows count and are returned as often as they occur. Directions
    without variance are no components, so there may be fewer than asked for. An empty table gives an
    empty result; other columns are ignored.
    """
    chosen = vectors.select(F.col(vector_col))
    n, sums = _sums(chosen)
    dim, mean = len(sums), sums / max(1, n)
    values, directions = jacobi_components(pivoted_cholesky(_scatter(chosen, mean))) if n else (np.zeros(0), np.zeros((0, 0)))
    explained = (values / max(values.sum(), 1e-300))[:components].tolist()
    project = directions[:, :components] / np.sqrt(values[:components] / max(1, n))
    # Squares of large differences do not fit 64 bits; Python's own numbers do not overflow.
    limit = int((2 ** 62 // max(1, dim)) ** 0.5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in whole_numbers(batch.column(1), dim).values() if n else ():
                # The difference from n times the mean, in parts that cannot overflow.
                near = sums // n
                off = x - near
                wide = off.astype(object) if np.abs(off).max() >= limit // n - 1 else off
                far = wide * n - (sums - near * n)
                deviation = pa.array([int(d) for d in (far * far).sum(axis=1)], pa.decimal128(38, 0))
                yield pa.record_batch([batch.column(0).take(pa.array(at)), deviation,
                                       pa.array(list((x - mean) @ project), pa.list_(pa.float64()))],
                                      ["vec_id", "deviation", "whitened"])

    return (vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), vector_col)
            .mapInArrow(run, "vec_id bigint, deviation decimal(38,0), whitened array<double>")
            .select("vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.lit(explained).cast("array<double>").alias("explained")))


def identity_error(whitened: DataFrame) -> float:
    """The largest entry, in absolute value, of the covariance of ``whitened`` minus the identity matrix."""
    size = whitened.agg(F.max(F.size("whitened"))).first()[0] or 0
    if not size:
        return 0.0
    entry = [F.element_at("whitened", i + 1) for i in range(size)]
    means = whitened.agg(*[F.avg(e) for e in entry]).first()
    products = whitened.agg(*[F.avg((entry[i] - means[i]) * (entry[j] - means[j]))
                              for i in range(size) for j in range(i, size)]).first()
    same = [i == j for i in range(size) for j in range(i, size)]
    return max(abs(p - s) for p, s in zip(products, same))


def whitened_components(vectors: DataFrame, components: int = 8, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """:func:`whiten` with one row for each vector and component, and the error that was measured.

    Returns ``vec_id, component`` (from 1)``, n, deviation, whitened, explained, identity_error``. A table
    without variance has no component and so no rows.
    """
    rows = materialize(whiten(vectors, components, id_col, vector_col), "whitened_vectors")
    error = identity_error(rows)
    return (rows.select("vec_id", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "c"))
            .select("vec_id", (F.col("i") + 1).cast("int").alias("component"), "n", "deviation", "c.whitened",
                    "c.explained", F.lit(error).alias("identity_error")))
