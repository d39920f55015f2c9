"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own; the pairs of codes form a grid of cells, far
finer than one codebook of the same size. A vector lives in the cell of its nearest codes and
searches the cells nearest to it, in order of distance summed over both halves. How many cells
it must visit is measured: sampled vectors are moved to exactly the similarity sought, and the
number is the one that finds the target share of them. Candidates are then compared in full.

Within a cell, vectors meet in blocks of bounded size. A block reports, for each vector, how many
others it links to, and a spanning forest of its links -- never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramatis.functions.joins import spread_join
from dramatis.llm.spread import connected_components
from dramatis.session import materialize

# Fewest codes for each half, vectors that fit them (more where there are more codes), and the
# share of links at the threshold to find.
CODES = 32
SAMPLE_ROWS = 20_000
SAMPLE_PER_CODE = 100
TARGET_RECALL = 0.98
# Vectors of one cell that are compared at a time.
BLOCK_ROWS = 2048


def _units(values: pa.Array) -> list[np.ndarray | None]:
    """Unit vectors in double precision; None for those that can link with nothing."""
    out = []
    for value in values:
        v = None if not value.is_valid or value.values.null_count else np.asarray(value.values, np.float64)
        length = 0.0 if v is None else float(np.linalg.norm(v))
        out.append(v / length if np.isfinite(length) and length > 0 else None)
    return out


def prepare(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(vec_id, label, key, unit)``; ``key`` tells different vectors apart, NULL if unusable.

    ``label`` starts with the vector's length, so only vectors of one length ever meet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pc.and_(pc.is_valid(batch.column(0)), pc.is_valid(batch.column(1))).to_pylist()
            units = [u if known else None for u, known in zip(_units(batch.column(2)), named)]
            keys = [None if u is None else hashlib.blake2b(u.tobytes(), digest_size=16).digest() for u in units]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(keys, pa.binary()),
                                   pa.array(units, pa.list_(pa.float64()))], ["vec_id", "label", "key", "unit"])

    chosen = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"),
                            F.concat(F.size(vector_col).cast("string"), F.lit(":"),
                                     F.col(label_col).cast("string")).alias("label"),
                            F.col(vector_col).alias("unit"))
    return chosen.mapInArrow(run, "vec_id bigint, label string, key binary, unit array<double>")


def grid_codes(vectors: int, fewest: int = CODES) -> int:
    """Codes for each half, growing with the square root of the table.

    The grid then has cells in proportion to the vectors. More codes mean fewer comparisons but more
    cells to visit, and each visit sends a vector over the network; an eighth of the root balances them.
    """
    return max(fewest, math.isqrt(vectors) // 8)


def fit_codebooks(units: DataFrame, dim: int, codes: int = CODES, sample_rows: int = SAMPLE_ROWS,
                  seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codebooks of both halves, and some of the vectors that they are fitted on.

    ``codes`` is the least number of codes and ``sample_rows`` the least size of the sample; both
    grow with the square root of the table (:func:`grid_codes`).
    """
    n = units.count()
    codes = grid_codes(n, codes)
    share = min(1.0, max(sample_rows, SAMPLE_PER_CODE * codes) / max(1, n))
    picked = materialize(units.filter(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
                         .select("unit"), "vector_sample")
    books = []
    for first, size in ((1, dim // 2), (dim // 2 + 1, dim - dim // 2)):
        halves = picked.select(F.slice("unit", first, size).alias("half")).distinct()
        few = halves.limit(codes + 1).collect()
        if len(few) <= codes:
            # Each half can have a code of its own.
            books.append(np.array([r.half for r in few]))
            continue
        fitted = KMeans(k=codes, seed=seed, maxIter=10, initMode="random").fit(
            halves.select(array_to_vector("half").alias("features")))
        books.append(np.array(fitted.clusterCenters()))
    return books[0], books[1], np.array([r.unit for r in picked.limit(2000).collect()])


class Grid:
    """The product grid of two codebooks and the traversal of its cells."""

    def __init__(self, first: np.ndarray, second: np.ndarray, visits: int = 1):
        self.books, self.visits = (first, second), visits

    def _ranked(self, units: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        ranked, cut = [], self.books[0].shape[1]
        for half, book in zip((units[:, :cut], units[:, cut:]), self.books):
            far = (book ** 2).sum(axis=1) - 2 * half @ book.T
            order = np.argsort(far, axis=1, kind="stable")
            ranked.append((order, np.take_along_axis(far, order, axis=1)))
        return ranked

    def cells(self, units: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The nearest cells of each vector, home first."""
        visits = visits or self.visits
        (a, far_a), (b, far_b) = self._ranked(units)
        # The n-th nearest cell has ranks i and j with (i + 1) * (j + 1) <= n: all nearer pairs of
        # codes come before it.
        i, j = np.array([(i, j) for i in range(min(visits, a.shape[1]))
                         for j in range(min(visits // (i + 1), b.shape[1]))]).T
        nearest = np.argsort(far_a[:, i] + far_b[:, j], axis=1, kind="stable")[:, :visits]
        cells = a[:, i] * len(self.books[1]) + b[:, j]
        return np.take_along_axis(cells, nearest, axis=1)

    def calibrate(self, sample: np.ndarray, threshold: float, recall: float, seed: int = 7) -> int:
        """Cells to visit so that the share ``recall`` of neighbours at ``threshold`` is found."""
        noise = np.random.default_rng(seed).normal(size=sample.shape)
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
        moved = threshold * sample + np.sqrt(1 - threshold ** 2) * noise
        (a, far_a), (b, far_b) = self._ranked(sample)
        home_a, home_b = (order[:, :1] for order, _ in self._ranked(moved))
        reach = far_a[a == home_a] + far_b[b == home_b]
        # Distances are sorted, so the cells nearer than the one sought are counted, not listed.
        nearer = [np.searchsorted(right, limit - left).sum() for left, right, limit in zip(far_a, far_b, reach)]
        return int(np.quantile(np.array(nearer) + 1, recall, method="higher"))


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of links that connect all that ``linked`` connects, without cycles."""
    seen_row, seen_col = np.zeros(linked.shape[0], bool), ~linked.any(axis=0)
    rows, cols = [np.zeros(0, int)], [np.zeros(0, int)]
    for start in np.flatnonzero(~seen_col):
        if seen_col[start]:
            continue
        seen_col[start], front = True, np.array([start])
        while len(front):
            step = linked[:, front] & ~seen_row[:, None]
            reached = np.flatnonzero(step.any(axis=1))
            rows.append(reached)
            cols.append(front[step[reached].argmax(axis=1)])
            seen_row[reached] = True
            step = linked[reached] & ~seen_col
            front = np.flatnonzero(step.any(axis=0))
            if len(front):
                rows.append(reached[step[:, front].argmax(axis=0)])
                cols.append(front)
                seen_col[front] = True
    return np.concatenate(rows), np.concatenate(cols)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    # All lists of a column have one length.
    flat = pc.list_flatten(column)
    return (flat.to_numpy() if isinstance(flat, pa.ChunkedArray) else flat.to_numpy(zero_copy_only=False)).reshape(len(column), -1)


def _compare(threshold: float):
    """Compare the searching vectors of a block with those that live in the cell."""
    def run(block: pa.Table) -> pa.Table:
        living, searching = block.filter(pc.field("lives")), block.filter(~pc.field("lives"))
        if not len(searching) or not len(living):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()),
                             "n": pa.array([], pa.int64())})
        ids, others = searching.column("rep").to_numpy(), living.column("rep").to_numpy()
        linked = _matrix(searching.column("unit")) @ _matrix(living.column("unit")).T >= threshold
        linked &= ids[:, None] != others[None, :]
        # A pair is met twice when each vector visits the other's cell; else both count it here.
        visited, home = _matrix(living.column("visited")), searching.column("home").to_numpy()
        once = np.zeros_like(linked)
        for r in np.flatnonzero(linked.any(axis=1)):
            c = np.flatnonzero(linked[r])
            once[r, c] = ~(visited[c] == home[r]).any(axis=1)
        counts = linked @ living.column("copies").to_numpy()
        back = searching.column("copies").to_numpy() @ once
        r, c = spanning_links(linked)
        some, more = counts > 0, back > 0
        a = np.concatenate([ids[some], others[more], ids[r]])
        b = np.ma.array(np.concatenate([a[:len(a) - len(r)], others[c]]),
                        mask=np.arange(len(a)) < len(a) - len(r))
        n = np.concatenate([counts[some], back[more], np.zeros(len(r), np.int64)])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b.data, pa.int64(), mask=np.ma.getmaskarray(b)),
                         "n": pa.array(n, pa.int64())})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label",
                           codes: int = CODES, sample_rows: int = SAMPLE_ROWS,
                           recall: float = TARGET_RECALL, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Vectors of one label whose cosine is at least ``threshold``: links and groups.

    One row per vector: ``vec_id, n_links, component_id, kept``. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable, and ``kept`` is true
    for one vector of each group. No link below the threshold is made; at least about ``recall``
    of those at it, and more of the closer ones, are found. Vectors that are NULL, zero or hold
    NULL or non-finite numbers, and rows without an id or a label, link with nothing; vectors of
    different lengths do not link. An empty table gives an empty result; other columns are ignored.
    """
    rows = materialize(prepare(vectors, id_col, vector_col, label_col), "unit_vectors")
    usable = rows.filter(F.col("key").isNotNull())
    dim = usable.agg(F.max(F.size("unit"))).first()[0]
    classes = materialize(
        usable.groupBy("label", "key").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
                                           F.any_value("unit").alias("unit"))
        # Zeros at the end change no cosine.
        .withColumn("unit", F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(max(2, dim or 0)) - F.size("unit")))),
        "vector_classes")
    if dim is None:
        found = rows.sparkSession.createDataFrame([], "a bigint, b bigint, n bigint")
    else:
        found = materialize(_search(classes, max(2, dim), threshold, codes, sample_rows, recall, block_rows),
                            "vector_links")
    groups = connected_components(found.filter(F.col("b").isNotNull()).select("a", "b"), "vector_groups")
    counts = found.filter(F.col("b").isNull()).groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    resolved = (classes.select("label", "key", "rep", "copies").join(counts, "rep", "left")
                .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                .select("label", "key", F.coalesce("component", "rep").alias("component_id"),
                        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component_id", "vec_id")
    return (spread_join(rows.select("vec_id", "label", "key"), resolved, ["label", "key"], ["vec_id"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def _search(classes: DataFrame, dim: int, threshold: float, codes: int, sample_rows: int,
            recall: float, block_rows: int) -> DataFrame:
    *books, sample = fit_codebooks(classes, dim, codes, sample_rows)
    grid = Grid(*books)
    grid.visits = grid.calibrate(sample, threshold, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = grid.cells(_matrix(batch.column(batch.schema.names.index("unit"))))
                yield pa.record_batch([*batch.columns, pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32()))],
                                      [*batch.schema.names, "visited"])

    placed = materialize(classes.select("label", "rep", "copies", "unit").mapInArrow(
        assign, "label string, rep bigint, copies bigint, unit array<double>, visited array<int>")
        .withColumn("home", F.element_at("visited", 1)), "vector_cells")
    living = placed.withColumn("cell", F.col("home"))
    searching = placed.withColumn("cell", F.explode("visited"))
    # Large cells are cut on both sides, so that every block of either side meets every other.
    sizes = (living.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("living"))
             .join(searching.groupBy("label", "cell")
                   .agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("searching")), ["label", "cell"]))
    sizes = materialize(sizes, "cell_sizes")

    def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        dealt = spread_join(side, sizes, ["label", "cell"], ["rep"])
        return (dealt.withColumn(f"{own}_block", F.pmod(F.xxhash64("rep"), F.col(own)))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
                .drop("living", "searching").withColumn("lives", F.lit(own == "living")))

    # Only those that live in a cell are asked what they visit.
    searching = searching.withColumn("visited", F.lit(None).cast("array<int>"))
    return (blocks(searching, "searching", "living").unionByName(blocks(living, "living", "searching"))
            .groupBy("label", "cell", "living_block", "searching_block")
            .applyInArrow(_compare(threshold), "a bigint, b bigint, n bigint"))
