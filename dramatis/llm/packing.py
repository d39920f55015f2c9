"""Packing tokenized documents into training sequences by vector best fit.

A sequence has several capacities at once: tokens, documents, and attention cost (the sum of
squared piece lengths, which is what attention within documents costs). Pieces are placed in
order of falling length, each into the open sequence that suits it best under every constraint:
the one left with the smallest weighted residual, or with the largest weighted dot product of
its residual and the piece's demand.

Pieces are dealt at random to groups of a few thousand, and each group is packed on its own, so
work grows with the corpus and no task sees more than its group. A group leaves about one
sequence partly filled.
"""

from __future__ import annotations

import base64
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dramatis.llm.bpe import text_batches

MAX_TOKENS = 2048
# Documents whose pieces are packed together, on average.
DOCS_PER_GROUP = 8192
# Weights of tokens, documents and attention cost when sequences are compared.
WEIGHTS = (1.0, 0.01, 0.01)

# The word pattern and the special token that go with the byte-level vocabulary of 50,256 ranks.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


@lru_cache(maxsize=2)
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of byte-pair ranks; each Python worker loads it once."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def full_tokenizer(path: str) -> Tokenizer:
    """The ``tokenizers`` file of the same vocabulary, which lies beside the file of ranks."""
    tokenizer = Tokenizer.from_file(str(Path(path).with_suffix(".json")))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_text(text: str, path: str) -> list[int]:
    """The ids of a whole text.

    The rank encoder is the faster one, but its word pattern gives up on about a million white-space
    characters in a row; such a text goes to the slower tokenizer, which gives the same ids.
    """
    try:
        return rank_encoding(path).encode(text, allowed_special="all")
    except ValueError:
        return full_tokenizer(path).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, max_tokens: int = MAX_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than a sequence.

    ``tokenizer`` is the path of a file of byte-pair ranks that every node can read, with the
    ``tokenizers`` file of the same name (``.json``) beside it; the name of a special token in a
    text becomes that token.
    Returns ``doc_id, piece, start, length, ids_crc32`` and, on request, ``ids``. All pieces of
    a cut document have ``max_tokens`` tokens but the first, which may be shorter. A NULL or
    empty text is one piece with the end token alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_batches(batch, 1):
                out: list[tuple] = []
                for doc_id, text in zip(rows.column(0).to_pylist(), texts):
                    ids = np.array(encode_text(text, tokenizer), "<u4").tobytes() + end
                    n = len(ids) // 4
                    cuts = [0, *range(n % max_tokens or max_tokens, n + 1, max_tokens)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        own = ids[4 * a:4 * b]
                        out.append((doc_id, piece, a, b - a, zlib.crc32(own), own))
                columns = list(zip(*out))
                arrays = [pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                if with_ids:
                    arrays.append(pa.array([np.frombuffer(b, "<i4") for b in columns[5]],
                                           pa.list_(pa.int32())))
                yield pa.record_batch(arrays, names)

    schema = PIECES + (", ids array<int>" if with_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema))


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float], score: str = "norm",
             weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces into sequences; returns each one's sequence number and token offset."""
    caps = np.array(capacities, np.float64)
    demands = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1)
    if (demands > caps).any():
        raise ValueError("a piece exceeds a capacity of an empty sequence")
    scale = np.sqrt(np.array(weights)) / caps
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=0)
    residual, number = np.empty((0, 3)), np.empty(0, np.int64)
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for item in order:
        demand = demands[item]
        fits = np.flatnonzero((residual >= demand).all(axis=1))
        if len(fits):
            open_ones = residual[fits] * scale
            if score == "norm":
                best = np.argmin((((open_ones - demand * scale)) ** 2).sum(axis=1))
            else:
                best = np.argmax(open_ones @ (demand * scale))
            at = fits[best]
        else:
            at, used = len(residual), used + 1
            residual, number = np.vstack([residual, caps]), np.append(number, used - 1)
        sequence[item], offset[item] = number[at], caps[0] - residual[at, 0]
        residual[at] -= demand
        if residual[at, 0] < least or residual[at, 1] < 1:
            # Nothing fits any more: close it, so that the search looks at open ones only.
            residual[at], number[at] = residual[-1], number[-1]
            residual, number = residual[:-1], number[:-1]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, max_tokens: int = MAX_TOKENS,
                   max_documents: int | None = None, max_attention: float | None = None,
                   id_col: str = "doc_id", text_col: str = "text", score: str = "norm",
                   with_ids: bool = False, docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """Pack every document into sequences: one row per piece with its place.

    Adds ``sequence_id`` (unique, any number) and ``offset`` to :func:`token_pieces`; offsets
    within a sequence leave no gap. ``max_documents`` and ``max_attention`` bound pieces and the
    sum of squared lengths per sequence; left out, tokens are the only bound that binds. Every
    row of ``docs`` is packed, repeated and blank ones included; an empty table gives an empty
    result; other columns are ignored.
    """
    capacities = (max_tokens, max_documents or max_tokens, max_attention or float(max_tokens) ** 2)
    groups = max(1, math.ceil(docs.count() / docs_per_group))
    pieces = token_pieces(docs, tokenizer, end_id, max_tokens, id_col, text_col, with_ids)
    dealt = pieces.withColumn("group", F.pmod(
        F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("bigint"))

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), capacities, score)
        group = table.column("group")[0].as_py()
        return (table.drop_columns(["group"])
                .append_column("sequence_id", pa.array(sequence + (group << 32)))
                .append_column("offset", pa.array(offset)))

    return dealt.groupBy("group").applyInArrow(pack, PIECES + (", ids array<int>" if with_ids else "")
                                               + ", sequence_id bigint, offset bigint")
