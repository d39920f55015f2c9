"""Exact byte-pair tokens of whole texts, fast on ordinary prose and on text without spaces.

A tokenizer with word ends drops white space, so no token reaches from one word into the next. A
text is therefore encoded word by word, and each distinct word once.

A run without white space (a key, a log line, a script that writes none) may be megabytes long.
It is encoded by tree concatenation: halves are encoded in parallel, then a window around each
join is encoded again, and grows until it agrees with both sides on a token. Byte-pair encoding
is local in this sense: if every two neighbouring tokens stand in some correct encoding side by
side, the whole sequence is the correct encoding. One agreed token on each side is proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Distinct words whose tokens a worker remembers, and the longest one it does.
CACHED_WORDS = 1_000_000
LONG_RUN = 4096
FIRST_WINDOW = 32
# Characters of text that are tokenized together.
BATCH_CHARS = 4_000_000


class Encoded:
    """Token ids of a stretch of text with the characters each covers, from ``start`` on."""

    def __init__(self, ids: np.ndarray, begins: np.ndarray, ends: np.ndarray):
        self.ids, self.begins, self.ends = ids, begins, ends

    def whole(self) -> dict[tuple[int, int, int], int]:
        """Tokens that begin and end between characters, with their positions."""
        clean = np.ones(len(self.ids), bool)
        clean[1:] &= self.ends[:-1] <= self.begins[1:]
        clean[:-1] &= self.ends[:-1] <= self.begins[1:]
        return {(int(self.ids[i]), int(self.begins[i]), int(self.ends[i])): int(i)
                for i in np.flatnonzero(clean)}

    def cut(self, first: int, last: int) -> Encoded:
        return Encoded(self.ids[first:last], self.begins[first:last], self.ends[first:last])


def _chain(parts: list[Encoded]) -> Encoded:
    return Encoded(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("ids", "begins", "ends")))


class WordEncoder:
    """Encodes whole texts as a tokenizer file with word ends says, without added special tokens."""

    def __init__(self, path: str, long_run: int = LONG_RUN):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        apart = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in ("a", "b", " a\n\n b ")]
        if apart[0] + apart[1] != apart[2]:
            raise ValueError(f"{path} keeps white space, so words cannot be encoded apart")
        self.long_run = long_run
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [text.encode().split() for text in texts]
        seen = set().union(*split)
        if len(self.known) > CACHED_WORDS:
            # Frequent words are among those just seen.
            self.known = {word: self.known[word] for word in seen if word in self.known}
        known = self.known
        new = list(seen.difference(known))
        short = [word for word in new if len(word) <= self.long_run]
        for start in range(0, len(short), 5000):
            self._learn(short[start:start + 5000])
        long = [word for word in new if len(word) > self.long_run]
        for word in long:
            known[word] = self.encode_run(word.decode()).ids.astype("<u4").tobytes()
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in long:
            del known[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, special tokens included."""
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _learn(self, words: list[bytes]) -> None:
        """Encode words on lines of their own and tell their tokens apart by position."""
        lines = [word.decode() for word in words]
        found = self.tokenizer.encode("\n".join(lines), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        begins = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
        starts = np.cumsum([0, *(len(line) + 1 for line in lines)])
        cuts = (4 * np.searchsorted(begins, starts)).tolist()
        self.known.update(zip(words, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))

    def _direct(self, text: str, spans: list[tuple[int, int]]) -> list[Encoded]:
        found = self.tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
        out = []
        for (a, _), e in zip(spans, found):
            offsets = np.array(e.offsets, np.int64).reshape(-1, 2) + a
            out.append(Encoded(np.array(e.ids, np.int64), offsets[:, 0], offsets[:, 1]))
        return out

    def encode_run(self, text: str) -> Encoded:
        """Encode one long run by tree concatenation."""
        pieces = 2 ** max(1, (len(text) // self.long_run).bit_length())
        edges = [len(text) * i // pieces for i in range(pieces + 1)]
        spans = list(zip(edges[:-1], edges[1:]))
        parts = self._direct(text, spans)
        while len(parts) > 1:
            parts = [self._join(text, parts[i], parts[i + 1], spans[i][0], spans[i][1], spans[i + 1][1])
                     for i in range(0, len(parts), 2)]
            spans = [(spans[i][0], spans[i + 1][1]) for i in range(0, len(spans), 2)]
        return parts[0]

    def _join(self, text: str, left: Encoded, right: Encoded, begin: int, middle: int,
              end: int) -> Encoded:
        window = FIRST_WINDOW
        while True:
            low, high = max(begin, middle - window), min(end, middle + window)
            centre = self._direct(text, [(low, high)])[0]
            seen = centre.whole()
            # Up to the agreed token the left half holds, after the right one the right half.
            first, kept = 0, left.cut(0, 0)
            if low > begin:
                tail = left.cut(int(np.searchsorted(left.begins, low)), len(left.ids))
                common = [(seen[t], i) for t, i in tail.whole().items() if t in seen]
                if not common:
                    window *= 2
                    continue
                first, i = min(common)
                kept = left.cut(0, len(left.ids) - len(tail.ids) + i)
            last, rest = len(centre.ids), right.cut(0, 0)
            if high < end:
                head = right.cut(0, int(np.searchsorted(right.begins, high)))
                common = [(seen[t], i) for t, i in head.whole().items() if t in seen]
                if not common:
                    window *= 2
                    continue
                last, i = max(common)
                rest = right.cut(i, len(right.ids))
            return _chain([kept, centre.cut(first, last), rest])


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; each Python worker loads it once."""
    return WordEncoder(path)


def text_batches(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with their texts (NULL as empty), each of bounded total length."""
    texts = [t or "" for t in batch.column(column).to_pylist()]
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BATCH_CHARS:
            yield batch.slice(start, i - start), texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield batch.slice(start), texts[start:]


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)``: the token ids of every whole text and the text they decode to.

    ``tokenizer`` is the path of a ``tokenizers`` file that every node can read. Ids equal what
    the library gives for the whole text without added special tokens; ``decoded`` keeps special
    tokens. A NULL or empty text has no ids and decodes to the empty text; an empty table gives
    an empty result; repeated rows and ids are kept; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for rows, texts in text_batches(batch, 1):
                ids = [np.frombuffer(b, "<u4") for b in encoder.encode(texts)]
                decoded = [encoder.decode(i) for i in ids]
                flat = np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.record_batch(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, ids array<int>, decoded string"))


def token_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """What :func:`encode_texts` gives, as ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are lower-case hexadecimal SHA-256 of the ids as little-endian unsigned 32-bit
    numbers and of the decoded text in UTF-8; they are taken where the text is encoded, so no
    token array leaves the worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for rows, texts in text_batches(batch, 1):
                ids = encoder.encode(texts)
                decoded = [encoder.decode(np.frombuffer(b, "<u4")) for b in ids]
                yield pa.record_batch(
                    [rows.column(0), pa.array([len(b) // 4 for b in ids], pa.int64()),
                     pa.array([hashlib.sha256(b).hexdigest() for b in ids], pa.string()),
                     pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))
