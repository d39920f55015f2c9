"""Ranked search against plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from dramatis.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_ranking(docs, items, k=10):
    """Every document scored for every item, with Python's own numbers."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 100 - 75 + 75 * c.total() * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scored)[:k])]
    return rows


def _found(spark, docs, items, **options):
    result = search.rank_documents(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                   spark.createDataFrame(items, "item_id bigint, text string"), **options)
    return sorted((tuple(r) for r in result.collect()), key=repr)


def test_equals_plain_scoring(spark):
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=20))) for i in range(25)] + [(90, docs[7][1]), (91, docs[3][1][:60])]
    assert _found(spark, docs, items, tree_rows=250) == sorted(plain_ranking(docs, items), key=repr)


def test_sample_tables(spark, small_tables):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()]
    assert _found(spark, docs, items) == sorted(plain_ranking(docs, items), key=repr)


def test_odd_rows(spark):
    docs = [(1, "Élan élan x1"), (1, "Élan élan x1"), (2, None), (3, ""), (None, "x1 x1"), (5, "a-b_c'd\x00e"),
            (6, "long " * 300_000 + "x1"), (7, "-- !!")]
    items = [(1, "X1 lan"), (1, "X1 lan"), (1, "ÉLAN"), (2, None), (3, ""), (None, "b c"), (4, "élan x1 x1")]
    assert _found(spark, docs, items) == sorted(plain_ranking(docs, list(dict.fromkeys(items))), key=repr)
    assert _found(spark, [], items) == [] and _found(spark, docs, []) == []


def test_tree_leaves_out_branches():
    rng = np.random.default_rng(1)
    ranks = [np.sort(rng.choice(300, size=12, replace=False)) for _ in range(4000)]
    offsets = np.arange(4001) * 12
    tree = search.TermTree(np.arange(4000), np.full(4000, 100), offsets, np.concatenate(ranks),
                           np.ones(48_000, np.int64), 300, leaf_rows=32)
    looked, scores = [], tree._scores
    tree._scores = lambda leaf, *rest: looked.append(leaf) or scores(leaf, *rest)
    best = tree.search(ranks[5], np.arange(1, 13) * 100, np.zeros((0, 2), np.int64), 1)
    leaves = sum(not c for c in tree.children)
    assert best[0, 1] == 5 and len(looked) < leaves / 4
    assert sum(e - s for s, e, c in zip(tree.start, tree.end, tree.children) if not c) == 4000
