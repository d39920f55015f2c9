"""Weighted fingerprints against exact similarities, and the edited texts against plain slicing."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from dramatis.llm import weighted


def _fingerprints(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return weighted.edited_fingerprints(docs, **options).collect()


def _edited(text, following):
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def _similarity(a, b):
    a, b = Counter(a.lower().split() or [""]), Counter(b.lower().split() or [""])
    return (a & b).total() / (a | b).total()


def _agreement(a, b):
    return sum(x == y for x, y in zip(a, b)) / len(a)


def test_agreement_equals_weighted_jaccard(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(rng.choices(words, [1 / (j + 1) for j in range(60)], k=rng.randint(20, 200))) for i in range(40)}
    rows = {r.doc_id: r for r in _fingerprints(spark, list(texts.items()), samples=4800)}
    errors = []
    for i, text in texts.items():
        following = texts[(i - 1) % 40]
        edited = _edited(text, following)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        errors += [_agreement(rows[i].own, rows[i].edited) - _similarity(text, edited),
                   _agreement(rows[i].own, rows[i].next) - _similarity(text, following)]
        assert rows[i].next == rows[(i - 1) % 40].own
    # The standard error of one agreement is 0.007 at most; common words make the errors of texts alike.
    assert max(map(abs, errors)) < 0.03 and abs(sum(errors) / len(errors)) < 0.01


def test_order_of_scattered_ids(spark):
    rng = random.Random(2)
    texts = {i: f"{i} ä€😀 " * rng.randint(0, 9) for i in rng.sample(range(-10**15, 10**15), 700)}
    ids = sorted(texts, reverse=True)
    following = dict(zip(ids, ids[1:] + ids[:1]))
    for rows_per_range in (1, 100_000):
        for r in _fingerprints(spark, list(texts.items()), samples=8, rows_per_range=rows_per_range):
            edited = _edited(texts[r.doc_id], texts[following[r.doc_id]])
            assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(3, "A b  a"), (3, "A b  a"), (2, None), (1, ""), (None, "a B a "), (None, None), (7, "x " * 500_000)]
    found = _fingerprints(spark, rows)
    assert sorted(r.n_chars for r in found) == [0, 0, 0, 6, 6, 6, 1_000_000]
    prints = {}
    for r in found:
        prints.setdefault(r.n_chars, set()).add(tuple(r.own))
    # Case and spacing do not matter, and texts without words are alike.
    assert {n: len(p) for n, p in prints.items()} == {0: 1, 6: 1, 1_000_000: 1}
    single = _fingerprints(spark, [(5, "one two three")])[0]
    assert single.next == single.own and single.edited_sha256 == hashlib.sha256(b"one two throne t"[:9] + b"one ").hexdigest()
    assert _fingerprints(spark, []) == []


def test_text_form(spark):
    row = spark.range(1).select(weighted.as_text(F.array(F.lit(1), F.lit(0xABCDEF))).alias("t"),
                                weighted.likeness(F.array(F.lit(1), F.lit(2)), F.array(F.lit(1), F.lit(3))).alias("l")).first()
    assert tuple(row) == ("000001abcdef", 0.5)
