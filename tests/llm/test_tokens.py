"""Tokens of whole texts, and their packing, against the tokenizers library."""

import os
import random
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from dramatis.llm import bpe, packing

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
SCHEMA = "doc_id bigint, text string, ids string"
PARTS = ["a", "The", "'s", "'", "ll", " ", "\n\n", "\t", "é", "é", "\U0001f618", "漢字", "ΑΣ", "1", "!!",
         "<|endoftext|>", "<|end", "\xa0", "\x1c", "　", "ß", "\x00"]


def odd_texts(n=300, seed=2):
    """Made-up texts of awkward pieces, with missing, empty and very long ones."""
    rng = random.Random(seed)
    return [None, "", " \n"] + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(n)] + ["ab c" * 20000]


def test_encode_and_decode(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    library = Tokenizer.from_file(WORDS)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    decoded = [library.decode(ids, skip_special_tokens=False) for ids in want]
    got = {r.doc_id: r for r in bpe.encode_texts(docs, WORDS).collect()}
    assert [got[i].ids for i in range(len(texts))] == want
    assert [got[i].decoded for i in range(len(texts))] == decoded
    digests = {r.doc_id: r for r in bpe.token_digests(docs, WORDS).collect()}
    for i, ids in enumerate(want):
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == sha256(decoded[i].encode()).hexdigest()


def test_long_runs_by_tree_concatenation():
    encoder = bpe.WordEncoder(WORDS, long_run=60)
    rng = random.Random(4)
    solid = [p for p in PARTS if not p.isspace()]
    runs = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2000)), "a" * 2001, "漢字" * 700, "\U0001f618" * 500]
    runs += ["".join(rng.choices(solid, k=400)) for _ in range(40)]
    for run in runs:
        assert encoder.encode_run(run).ids.tolist() == encoder.tokenizer.encode(run, add_special_tokens=False).ids


def test_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError):
        bpe.WordEncoder(BYTES + ".json")


def test_packing_places_every_token_once(spark):
    texts = odd_texts(800)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    library = Tokenizer.from_file(BYTES + ".json")
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    rows = packing.pack_documents(docs, BYTES + ".tiktoken", max_tokens=256, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, ids in want.items():
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert sum((r.ids for r in pieces), []) == ids
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length == 256 for r in pieces[1:]) and (len(ids) > 256 or len(pieces) == 1)
    for placed in by_sequence.values():
        placed.sort(key=lambda r: r.offset)
        assert [r.offset for r in placed] == [sum(p.length for p in placed[:k]) for k in range(len(placed))]
        assert sum(r.length for r in placed) <= 256
    assert len(by_sequence) <= -(-sum(map(len, want.values())) // 256) + 1


def test_packing_takes_a_million_spaces(spark):
    # Made-up text: two words with a very long gap, next to an ordinary document.
    texts = ["one" + " " * 1_000_100 + "two", "one two"]
    library = Tokenizer.from_file(BYTES + ".json")
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                                  BYTES + ".tiktoken", with_ids=True).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = sum((r.ids for r in rows if r.doc_id == i), [])
        assert ids == library.encode(text, add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_best_fit_respects_every_capacity(score):
    lengths = np.array([random.Random(i).randint(1, 100) for i in range(2000)])
    sequence, offset = packing.best_fit(lengths, (100, 4, 10_000), score)
    for s in np.unique(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 10_000
    with pytest.raises(ValueError):
        packing.best_fit(lengths, (100, 4, 50), score)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert bpe.encode_texts(empty, WORDS).collect() == []
    assert packing.pack_documents(empty, BYTES + ".tiktoken").collect() == []
