"""Fingerprints and groups of near duplicates against plain Python on small tables."""

import random

import pytest
import xxhash

from dramatis.llm import simhash, spread

SCHEMA = "doc_id bigint, text string, fingerprint string"


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance):
    root = {i: i for i in prints}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def near_texts():
    """Made-up texts: chains of small edits, exact copies, short, blank and missing texts."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "ONE", "one", "two words", "É É É"]
    for _ in range(12):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(400)]
        for _ in range(8):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = rng.choice("xyz")
    return texts + texts[-5:]


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_groups_match_all_pairs(spark, distance):
    texts = near_texts()
    rows = [(3 * i + 1, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in
           simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), distance=distance).collect()}
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == slow_groups(prints, distance)


def test_every_near_pair_shares_a_bucket():
    rng = random.Random(1)
    for distance in (1, 2, 3):
        masks = simhash.covering_masks(distance)
        assert len(masks) == 2 ** (distance + 1) - 1
        for _ in range(2000):
            flips = sum(1 << b for b in rng.sample(range(64), distance))
            assert any(flips & mask == 0 for mask in masks)


def test_empty_table_and_far_distance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).collect() == []
    with pytest.raises(ValueError):
        simhash.near_duplicates(spark.createDataFrame([(1, "a", "")], SCHEMA), distance=5)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(5)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, i) for i in range(200, 400)] + [(1, 1), (2, 7), (2, 7)]
    found = spread.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = {i: 100 for i in chain} | {i: 2 for i in [2, 7, *range(200, 400)]}
    assert len(found) == len(want) and {r.node: r.component for r in found} == want
