"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; two texts link when theirs differ in few bits. Covering hashing
finds every such pair: each bit gets a non-zero code of ``d + 1`` bits (``d`` the distance
sought), and for every non-zero vector of that length a table keeps the bits whose code has an
odd inner product with it. Any ``d`` codes have a common orthogonal vector, so in its table none
of the differing bits counts and the pair falls into one bucket -- with certainty, not with some
probability.

Copies share a fingerprint and are folded first. A bucket may still hold very many texts, so no
pairs are built inside it: each member names the fingerprints one flip away (only over bits its
buckets leave free), and two members at distance two or less name a common one. Such a meeting
point has at most 65 members, however large the group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramatis.functions.joins import spread_join
from dramatis.llm.spread import connected_components
from dramatis.session import materialize

BITS = 64
SEED = 42
# Row b: the eight bits of byte value b, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number; 0 without words.

    A-Z are lower-cased and words are runs without ASCII white space. A bit is set when it is
    set in over half of the XXH64 hashes of all word shingles, repeats included; a text shorter
    than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), np.uint64,
                         len(words) - shingle_words + 1)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS
                             for i in range(8)])
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text; the fingerprint is a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t, shingle_words)
                     for t in batch.column(1).cast(pa.binary()).to_pylist()]
            signed = np.array(found, np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, fingerprint bigint"))


def covering_masks(distance: int) -> list[int]:
    """Masks such that any two fingerprints within ``distance`` bits agree under one of them."""
    codes = 2 ** (distance + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if ((1 + bit % codes) & v).bit_count() % 2)
            for v in range(1, codes + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(classes: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect what lies within ``distance`` bits (0, 1 or 2).

    ``classes`` is ``(fingerprint, rep)`` with each fingerprint once. Every link is real, and
    whatever a chain of near fingerprints connects, the links connect.
    """
    if distance not in (0, 1, 2):
        raise ValueError("the distance must be 0, 1 or 2 bits")
    if distance == 0:
        return classes.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(_signed(mask)).alias("mask"))
                       for i, mask in enumerate(covering_masks(distance))])
    keyed = (classes.select("fingerprint", "rep", F.explode(tables).alias("t"))
             .select("fingerprint", "rep", "t.table", "t.mask",
                     F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("bucket")))
    shared = (keyed.groupBy("table", "bucket")
              .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .filter("low < high").select("table", "bucket"))
    members = (spread_join(keyed, shared, ["table", "bucket"], ["fingerprint"])
               .groupBy("fingerprint", "rep").agg(F.expr("bit_or(~mask)").alias("free")))
    flips = F.filter(F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)]),
                     lambda bit: bit.bitwiseAND(F.col("free")) != 0)
    points = F.concat(F.array("fingerprint"),
                      F.transform(flips, lambda bit: bit.bitwiseXOR(F.col("fingerprint"))))
    meetings = (members.select("fingerprint", "rep", F.explode(points).alias("point"))
                .groupBy("point")
                .agg(F.collect_list(F.struct("fingerprint", "rep")).alias("near"))
                .filter(F.size("near") > 1))
    if distance == 1:
        # Only a member at the meeting point itself is within one bit of the others.
        centre = F.element_at(F.filter("near", lambda m: m["fingerprint"] == F.col("point")), 1)
        meetings = meetings.filter(F.exists("near", lambda m: m["fingerprint"] == F.col("point")))
    else:
        centre = F.array_min("near")
    links = meetings.select(centre.alias("c"), F.explode("near").alias("m"))
    differing = F.bit_count(F.col("c.fingerprint").bitwiseXOR(F.col("m.fingerprint")))
    return (links.filter((F.col("c.rep") != F.col("m.rep")) & (differing <= distance))
            .select(F.col("c.rep").alias("a"), F.col("m.rep").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Groups of near-duplicate texts: ``doc_id, fingerprint, component_id``.

    One row per document. ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the
    smallest document id reachable over links of at most ``distance`` differing bits, so one
    document of each group has it as its own id. NULL and blank texts have fingerprint 0 and are
    linked like any other; an empty table gives an empty result; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")),
                          "fingerprint_classes")
    groups = connected_components(fingerprint_links(classes, distance), "fingerprint_links")
    resolved = (classes.join(groups, F.col("rep") == F.col("node"), "left")
                .select("fingerprint", F.coalesce("component", "rep").alias("component_id")))
    return (spread_join(prints, resolved, ["fingerprint"], ["doc_id"], "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
