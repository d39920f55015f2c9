"""Links between embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from dramatis.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, cell string"


def clustered(n=1500, dim=16, seed=3):
    """Made-up vectors: tight and loose clusters, exact and scaled copies, unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(60, dim))
    rows = [(centres[i % 60] + rng.normal(scale=0.05 + 0.25 * (i % 3), size=dim)).tolist() for i in range(n)]
    rows += [rows[0]] * 20 + [[2 * x for x in rows[1]]] * 2
    table = [(i, v, i % 60 % 4, "x") for i, v in enumerate(rows)]
    bad = [None, [0.0] * dim, [float("nan")] * dim, [None] * dim, [float("inf")] * dim]
    return table + [(9000 + i, v, 1, "x") for i, v in enumerate(bad)] + [(9100, rows[0], None, "x"), (9101, rows[0], None, "x")]


@pytest.mark.parametrize("block_rows", [13, 2048])
def test_links_against_all_pairs(spark, block_rows):
    rows = clustered()
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), codes=8, block_rows=block_rows).collect()}
    assert len(got) == len(rows)
    usable = [r for r in rows if r[0] < 9000]
    m = np.array([r[1] for r in usable], np.float32).astype(float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    linked = (m @ m.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    want, found = linked.sum(axis=1), np.array([got[r[0]].n_links for r in usable])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum() and found.sum() % 2 == 0
    # Groups hold only what real links connect.
    group = np.arange(len(usable))
    for _ in range(len(usable)):
        new = np.minimum(group, np.where(linked, group, len(usable)).min(axis=1))
        if (new == group).all():
            break
        group = new
    component = np.array([got[r[0]].component_id for r in usable])
    assert (group[component] == group).all() and (component == group).mean() > 0.95
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in got if i >= 9000)


def test_spanning_links_connect_without_cycles():
    linked = np.random.default_rng(1).random((40, 50)) < 0.04
    rows, cols = vectors.spanning_links(linked)
    assert linked[rows, cols].all()
    def groups(pairs):
        root = list(range(90))
        def find(i):
            while root[i] != i:
                i = root[i]
            return i
        joined = 0
        for r, c in pairs:
            a, b = find(r), find(40 + c)
            joined += a != b
            root[max(a, b)] = min(a, b)
        return [find(i) for i in range(90)], joined
    assert groups(zip(rows, cols)) == groups(np.argwhere(linked)) and groups(zip(rows, cols))[1] == len(rows)


def test_visits_are_counted_as_cells_lists_them():
    rng = np.random.default_rng(4)
    units = rng.normal(size=(300, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    grid = vectors.Grid(units[:12, :4], units[:9, 4:])
    every = grid.cells(units, 12 * 9)
    assert (np.sort(every, axis=1) == np.arange(12 * 9)).all()
    visits = grid.calibrate(units, 0.93, 0.9)
    # Move the vectors as calibration does, and look for their new home among the nearest cells.
    noise = np.random.default_rng(7).normal(size=units.shape)
    noise -= (noise * units).sum(axis=1, keepdims=True) * units
    moved = 0.93 * units + np.sqrt(1 - 0.93 ** 2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    found = lambda n: (grid.cells(units, n) == grid.cells(moved, 1)).any(axis=1).mean()
    assert found(visits) >= 0.9 > found(max(1, visits - 2))


def test_the_grid_grows_with_the_table():
    assert [vectors.grid_codes(n) for n in (0, 10 ** 4, 10 ** 6, 10 ** 8)] == [32, 32, 125, 1250]


def test_empty_and_unusable_tables(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    got = vectors.near_duplicate_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, 0, 1, True)]


def test_few_vectors_of_different_lengths(spark):
    v = [1.0, 0.0, 0.5, 0.25]
    rows = [(1, v), (1, v), (2, [2 * x for x in v]), (None, v), (4, v[:3]), (5, v[:3]), (6, [1.0]), (7, [3.0]), (8, []), (9, v + [0.0])]
    got = vectors.near_duplicate_vectors(spark.createDataFrame([(i, e, 1, "x") for i, e in rows], SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True), (4, 1, 4, True), (5, 1, 4, False),
        (6, 1, 6, True), (7, 1, 6, False), (8, 0, 8, True), (9, 0, 9, True)]))
