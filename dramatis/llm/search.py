"""Ranked lexical search: the best documents for each of a set of items, exactly.

The terms of all items are the only ones that matter, so a document is kept as a short vector of
those terms, most frequent first. Vectors that begin alike share the path of a tree. Every node knows
the highest frequency of each term below it and the shortest document below it, which bounds the score
that any document there can reach. A search goes depth first into the most promising branch and leaves
out branches that cannot enter the item's list any more.

Scores are those of BM25 in whole numbers, so results do not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramatis.session import materialize

# Characters of item texts that are searched for in one pass over the documents, on average.
ITEM_CHARS = 20_000_000
# Documents in one tree, and in a leaf of it, unless more of them are alike.
TREE_ROWS = 10_000
LEAF_ROWS = 128
# Stands for a missing document id, so that it comes last among equal scores.
NO_ID = 2 ** 63 - 1
# Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included: runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_LETTERS).split()


def gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to the score for each unit of its weight; grows with ``tf``, falls with ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class TermTree:
    """A tree over document vectors; its nodes are ranges of the documents in the order of their terms."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, tfs: np.ndarray,
                 n_ranks: int, leaf_rows: int = LEAF_ROWS):
        paths = [ranks[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        keys = [p.astype(">u4").tobytes() for p in paths]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        self.ids, self.m, self.n_ranks = ids[order], m[order], n_ranks
        self._length = np.diff(offsets)[order]
        # How many terms each document shares with the one before it.
        self._shared = np.zeros(len(order), np.int64)
        for i in range(1, len(order)):
            a, b = paths[order[i - 1]], paths[order[i]]
            size = min(len(a), len(b))
            differ = a[:size] != b[:size]
            at = int(differ.argmax()) if size else 0
            self._shared[i] = at if size and differ[at] else size
        self.start, self.end, self.children = [0], [len(order)], [[]]
        waiting = [0]
        while waiting:
            node = waiting.pop()
            cuts = self._split(self.start[node], self.end[node], leaf_rows)
            for a, b in zip(cuts[:-1], cuts[1:]) if len(cuts) > 2 else ():
                self.children[node].append(len(self.start))
                waiting.append(len(self.start))
                self.start.append(a)
                self.end.append(b)
                self.children.append([])
        self._measure(order, offsets, ranks, tfs)

    def _split(self, low: int, high: int, leaf_rows: int) -> list[int]:
        """Where the paths of a node part; small neighbours stay together."""
        cuts, a, b = {low, high}, low, high
        while b - a > leaf_rows and high - low - (b - a) < leaf_rows:
            shared = self._shared[a + 1:b]
            depth = shared.min()
            if depth == self._length[a:b].max():
                break  # all are alike
            parts = a + 1 + np.flatnonzero(shared == depth)
            cuts.update(parts.tolist())
            ends = np.concatenate([[a], parts, [b]])
            widest = int(np.diff(ends).argmax())
            a, b = int(ends[widest]), int(ends[widest + 1])
        merged = [low]
        ordered = sorted(cuts)
        for cut, after in zip(ordered[1:], ordered[2:] + [None]):
            if after is None or after - merged[-1] > leaf_rows:
                merged.append(cut)
        return merged

    def _measure(self, order: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, tfs: np.ndarray) -> None:
        nodes = len(self.start)
        leaf_of = np.zeros(len(order), np.int64)
        self.least_m = np.array([self.m[a:b].min() for a, b in zip(self.start, self.end)], np.int64)
        for node in range(nodes):
            if not self.children[node]:
                leaf_of[self.start[node]:self.end[node]] = node
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        docs = np.repeat(place, np.diff(offsets))
        keys = leaf_of[docs] * self.n_ranks + ranks
        by_key = np.argsort(keys, kind="stable")
        self._keys, self._docs, self._tfs = keys[by_key], docs[by_key], tfs[by_key]
        self.most = np.zeros((nodes, self.n_ranks), np.int32)
        if len(keys):
            firsts = np.flatnonzero(np.diff(self._keys, prepend=-1))
            self.most.reshape(-1)[self._keys[firsts]] = np.maximum.reduceat(self._tfs, firsts)
        for node in reversed(range(nodes)):
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(axis=0)

    def _scores(self, leaf: int, ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
        wanted = leaf * self.n_ranks + ranks
        first, last = np.searchsorted(self._keys, wanted), np.searchsorted(self._keys, wanted, side="right")
        sizes = last - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        docs, low = self._docs[at], self.start[leaf]
        total = np.zeros(self.end[leaf] - low, np.int64)
        np.add.at(total, docs - low, np.repeat(weights, sizes) * gain(self._tfs[at], self.m[docs]))
        return total

    def search(self, ranks: np.ndarray, weights: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """Merge the documents of this tree into ``best``: up to ``k`` rows of score and id, best first."""
        def bounds(nodes: list[int]) -> np.ndarray:
            return gain(self.most[np.ix_(nodes, ranks)].astype(np.int64), self.least_m[nodes][:, None]) @ weights

        waiting = [(int(bounds([0])[0]), 0)]
        while waiting:
            bound, node = waiting.pop()
            if bound <= 0 or len(best) == k and bound < best[-1, 0]:
                continue
            if self.children[node]:
                reach = bounds(self.children[node])
                waiting += [(int(reach[i]), self.children[node][i]) for i in np.argsort(reach, kind="stable")]
                continue
            scores = self._scores(node, ranks, weights)
            found = np.flatnonzero(scores >= max(1, best[-1, 0] if len(best) == k else 1))
            if len(found):
                rows = np.concatenate([best, np.stack([scores[found], self.ids[self.start[node] + found]], axis=1)])
                best = rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:k]]
        return best


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, tfs)`` of every document: its length and its terms among ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = terms(text.as_py())
                found = Counter(words)
                some = found.keys() & known.keys()
                lengths.append(len(words))
                numbers.append([known[t] for t in some])
                counts.append([found[t] for t in some])
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "tfs"])

    return docs.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, tfs array<int>")


def _length_norms(n: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    # Python's own numbers where a very long text in a very large corpus would overflow.
    exact = n.astype(object) if len(n) and 75 * int(n.max()) * n_docs >= 2 ** 63 else n
    return (25 + 75 * exact * n_docs // max(1, n_terms)).astype(np.int64)


def _search_block(docs: DataFrame, items: list, k: int, tree_rows: int) -> DataFrame:
    """The best ``k`` documents of every task for the given ``(item_id, text)`` rows."""
    asked = [Counter(terms(item.text.encode())) for item in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    rows = materialize(_vectors(docs, vocabulary), "term_vectors")
    n_docs, n_terms = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for r in rows.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        df[r.t] = r["count"]
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df]
    queries = []
    for terms_of_item in asked:
        numbers = [vocabulary[t] for t in terms_of_item]
        queries.append((rank[numbers], np.array([weight[t] * c for t, c in zip(numbers, terms_of_item.values())], np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast((rank, queries))  # as large as the item texts of a block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks_of, asked_for = shared.value
        best = [np.zeros((0, 2), np.int64) for _ in asked_for]
        for batch in batches:
            for start in range(0, len(batch), tree_rows):
                part = batch.slice(start, tree_rows)
                lists = part.column(2)
                offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                ranks, tfs = ranks_of[lists.flatten().to_numpy()], part.column(3).flatten().to_numpy().astype(np.int64)
                order = np.lexsort((ranks, np.repeat(np.arange(len(part)), np.diff(offsets))))
                tree = TermTree(part.column(0).fill_null(NO_ID).to_numpy(),
                                _length_norms(part.column(1).to_numpy(), n_docs, n_terms),
                                offsets, ranks[order], tfs[order], len(ranks_of))
                best = [tree.search(*query, found, k) for query, found in zip(asked_for, best)]
        found = np.concatenate(best) if best else np.zeros((0, 2), np.int64)
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(best)), [len(b) for b in best]), pa.int32()),
                               pa.array(found[:, 1], pa.int64(), mask=found[:, 1] == NO_ID), pa.array(found[:, 0], pa.int64())],
                              ["item", "doc_id", "score"])

    names = docs.sparkSession.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], "item int, item_id bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (rows.mapInArrow(run, "item int, doc_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", tree_rows: int = TREE_ROWS) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: ``item_id, rank, doc_id, score``.

    A term counts more the fewer documents hold it, and more often in a short document; equal scores go by
    ascending id, and documents without one come last. Items are searched in blocks of bounded size.

    NULL and empty texts have no terms: such an item has no rows, such a document is never found. Repeated
    documents are ranked one by one. Equal item rows are one item; items that share an id but not their
    text each get a list of their own. Empty tables give an empty result; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    items = (items.select(F.col(item_id_col).cast("bigint").alias("item_id"), F.col(item_text_col).alias("text"))
             .filter(F.col("text").isNotNull()).distinct())
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / ITEM_CHARS))
    parts = []
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        parts.append(_search_block(docs, chosen, k, tree_rows))
    return reduce(DataFrame.unionByName, parts)
