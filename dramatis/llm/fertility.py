"""Quality rules for documents: word counts, repetition, and how a tokenizer takes the text.

A public vocabulary was built on clean text. Clean text in a language it covers gives few tokens
per word, hardly ever falls back to single bytes, and spreads over many tokens; shouting, symbol
noise, broken encodings and repetition do not. The rules measure characters per token, the share
of byte-fallback tokens and the entropy of the tokens, and reject a document outside the bands of
its language or, if it has none, its script.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# A document fails when over half of its words lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
# Entropy is compared with that of so many equally frequent tokens, or fewer in shorter texts.
TYPICAL_TOKENS = 500
_SCRIPTS = {"cyrillic": re.compile("[Ѐ-ӿ]"), "greek": re.compile("[Ͱ-Ͽ]"),
            "arabic": re.compile("[؀-ۿ]"), "han": re.compile("[぀-ヿ一-鿿]"),
            "latin": re.compile("[A-Za-zÀ-ɏ]")}


class Band(NamedTuple):
    """What is accepted: least characters per token, most byte-fallback tokens, least entropy.

    Entropy is in parts of what ``TYPICAL_TOKENS`` equally frequent tokens have (or as many as the
    text has, if fewer).
    """

    min_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


# By language or script; scripts that the vocabulary covers thinly get wide bands.
BANDS = {
    "en": Band(1.85, 0.05, 0.70), "de": Band(1.85, 0.05, 0.685), "fr": Band(1.7, 0.05, 0.68),
    "es": Band(1.7, 0.05, 0.68), "latin": Band(1.3, 0.1, 0.66), "cyrillic": Band(1.0, 0.2, 0.6),
    "greek": Band(0.6, 0.5, 0.5), "arabic": Band(0.6, 0.5, 0.5), "han": Band(0.4, 0.8, 0.5),
    "other": Band(0.2, 1.0, 0.4),
}


def script_of(text: str) -> str:
    """The script with the most letters among the known ones, else ``other``."""
    counts = {name: len(pattern.findall(text)) for name, pattern in _SCRIPTS.items()}
    best = max(counts, key=counts.get)
    return best if counts[best] else "other"


class Vocabulary:
    """A SentencePiece vocabulary and which of its pieces stand for single bytes."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) or self.model.is_unknown(i)
                                 for i in range(self.model.get_piece_size())])

    def ids(self, words: list[bytes]) -> np.ndarray:
        """Token ids of a text, given as its words in UTF-8."""
        return np.array(self.model.encode(b" ".join(words).decode(), num_threads=1), np.int64)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file; each Python worker loads it once."""
    return Vocabulary(path)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more, the first included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    inside = np.zeros(len(words), bool)
    found = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    for shift in range(3):
        inside[shift:shift + len(found)] |= found
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def token_shape(ids: np.ndarray, chars: int, is_byte: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, byte-fallback share and relative entropy; without tokens 0, 0, 0."""
    n = len(ids)
    if not n:
        return 0.0, 0.0, 0.0
    counts = np.bincount(ids)
    counts = counts[counts > 0]
    entropy = math.log2(n) - float((counts * np.log2(counts)).sum()) / n
    return chars / n, float(is_byte[ids].mean()), entropy / math.log2(min(n, TYPICAL_TOKENS)) if n > 1 else 1.0


OUTPUT = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, kept boolean, chars_per_token double, "
          "fallback_share double, token_entropy double, band string")


def _measured(rows: Iterable[tuple], vocabulary_path: str, bands: dict[str, Band]) -> Iterator[tuple]:
    """The columns of ``OUTPUT`` for each ``(doc_id, text, lang)``."""
    vocab = vocabulary(vocabulary_path)
    for doc_id, text, lang in rows:
        text = text or ""
        octets = text.encode()
        words = octets.split()
        n, repeated = len(words), repeated_words(words)
        chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
        failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
        shape = token_shape(vocab.ids(words), chars, vocab.is_byte)
        name = lang if lang in bands else script_of(text)
        band = bands[name]
        inside = (shape[0] >= band.min_chars_per_token and shape[1] <= band.max_fallback_share
                  and shape[2] >= band.min_entropy)
        yield (doc_id, n, chars, sum(map(text.count, SYMBOLS)), repeated_lines(octets), repeated,
               failed, inside and not failed, *shape, name)


def quality_rules(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str | None = "lang", bands: dict[str, Band] = BANDS) -> DataFrame:
    """Measure every whole text and say whether it is kept.

    Words are runs without ASCII white space. ``base_failed`` is true below ``MIN_WORDS`` words or
    when over ``MAX_REPEATED_PERCENT`` of them are repeated; ``kept`` is false then, and for a text
    outside the band of its language (``lang_col``) or script. A NULL or blank text has no words
    and fails; repeated rows are each measured; an empty table gives an empty result.
    """
    names = [field.split()[0] for field in OUTPUT.split(", ")]
    types = [{"bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "string": pa.string()}[
        field.split()[1]] for field in OUTPUT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            columns = list(zip(*_measured(rows, vocabulary_path, bands))) or [()] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    lang = F.col(lang_col) if lang_col else F.lit(None)
    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                        lang.cast("string").alias("lang")).mapInArrow(run, OUTPUT))


def keep_good(docs: DataFrame, vocabulary_path: str, text_col: str = "text", lang_col: str = "lang",
              bands: dict[str, Band] = BANDS) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_rules` keeps, with all their columns."""
    text_at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)
    kept_at = [field.split()[0] for field in OUTPUT.split(", ")].index("kept")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(range(len(batch)), batch.column(text_at).to_pylist(), batch.column(lang_at).to_pylist())
            kept = [row[kept_at] for row in _measured(rows, vocabulary_path, bands)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
