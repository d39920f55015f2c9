"""Shard sizes, places and randomness of the uniform shuffle."""

import zlib
from collections import Counter, defaultdict

import numpy as np

from dramatis.llm import sharding

SCHEMA = "doc_id bigint, text string, shard int, block string"


def test_every_row_gets_one_place(spark):
    rows = [(i, "é" * (i % 50), 9, "x") for i in range(1003)] + [(5, "é" * 5, 9, "x"), (None, None, None, None)] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sharding.shuffle_to_shards(docs, shards=7, rows_per_block=20).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    again = sharding.shuffle_to_shards(docs.repartition(5), shards=7, rows_per_block=20).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    other = sharding.shuffle_to_shards(docs, shards=7, rows_per_block=20, seed=1).collect()
    assert sorted(map(repr, got)) != sorted(map(repr, other))


def test_neighbours_are_spread(spark):
    got = sharding.shuffle_to_shards(spark.range(6000).selectExpr("id as doc_id", "'' as text"), shards=6).collect()
    place = {r.doc_id: (r.shard, r.slot) for r in got}
    together = sum(place[i][0] == place[i + 1][0] for i in range(5999)) / 5999
    assert abs(together - 1 / 6) < 0.03
    order = np.corrcoef([place[i][1] for i in range(6000)], range(6000))[0, 1]
    assert abs(order) < 0.05


def test_matrix_has_exact_sums_and_the_right_spread():
    rows = [10, 0, 3, 250, 7]
    draws = np.array([sharding.communication_matrix(rows, 4, seed) for seed in range(3000)])
    assert (draws.sum(axis=2) == rows).all()
    assert (np.sort(draws.sum(axis=1), axis=1) == [67, 67, 68, 68]).all()
    # Hypergeometric mean and variance of what block 0 sends to shard 0 (68 of 270 places).
    sent = draws[:, 0, 0]
    assert abs(sent.mean() - 10 * 68 / 270) < 0.1
    assert abs(sent.var() - 10 * (68 / 270) * (202 / 270) * (260 / 269)) < 0.2
    large = sharding.communication_matrix([3_000_000_000] * 4, 3, 1)
    assert (large.sum(axis=0) == 4_000_000_000).all() and (large.sum(axis=1) == 3_000_000_000).all()


def test_empty_table(spark):
    assert sharding.shuffle_to_shards(spark.createDataFrame([], SCHEMA)).collect() == []
