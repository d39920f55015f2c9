"""A uniform shuffle of a corpus into shards of exact sizes, with built-in expressions only.

Rows are dealt to blocks by a hash. A block-by-shard matrix says how many rows each block sends
to each shard; it is drawn from the multivariate hypergeometric distribution, which is how a
uniform permutation of all rows would spread them. Each block permutes its rows and sends them
by the matrix, and each shard permutes what it gets, so shard sizes are exact and every
arrangement is equally likely. The matrix is the only thing that all tasks share.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows that one block, and one part of a shard, holds on average; a task sorts one at a time.
ROWS_PER_BLOCK = 1_000_000
MIN_BLOCKS = 32


def _hypergeometric(rng: np.random.Generator, marked: int, total: int, drawn: int) -> int:
    """How many of ``drawn`` out of ``total`` are among the ``marked``; any population size.

    Inverts the distribution over its mode plus and minus 12 standard deviations; what lies
    beyond is less likely than one in 10**30.
    """
    low, high = max(0, drawn + marked - total), min(drawn, marked)
    if low == high:
        return low
    mean = drawn * marked / total
    spread = 12 * math.sqrt(mean * (1 - marked / total) * (total - drawn) / (total - 1)) + 12
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=np.float64)
    steps = (np.log(marked - k[:-1]) + np.log(drawn - k[:-1])
             - np.log(k[1:]) - np.log(total - marked - drawn + k[1:]))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    ends = np.cumsum(np.exp(logs - logs.max()))
    return int(k[min(np.searchsorted(ends, rng.random() * ends[-1], side="right"), len(k) - 1)])


def communication_matrix(rows_in: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each block sends to each shard; shard sizes differ by at most one."""
    rng = np.random.default_rng(seed)
    total = sum(rows_in)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = np.zeros((len(rows_in), shards), np.int64)
    for block, rows in enumerate(rows_in):
        places = sum(room)
        for shard in range(shards):
            sent = _hypergeometric(rng, room[shard], places, rows)
            places -= room[shard]
            room[shard] -= sent
            rows -= sent
            matrix[block, shard] = sent
    return matrix


def _inline(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table as a literal of the plan."""
    return (spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rows)),
                                                        f"array<struct<{schema}>>")).alias("r"))
            .select("r.*"))


def shuffle_to_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id",
                      text_col: str = "text", seed: int = 42,
                      rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Assign every row a shard and a place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, 0 for NULL, plus 8 for the id),
    ``text_crc32``, ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).
    Shard sizes differ by at most one row; the same rows and seed give the same assignment, so a
    task that runs again gives the same rows. Repeated rows each get a place of their own; an
    empty table gives an empty result; other columns are ignored. Rows equal in id and text
    cannot be told apart, so very many of them would share a block.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"))
    # Blocks by id alone: counting them then reads no text.
    count = docs.count()
    blocks = max(MIN_BLOCKS, math.ceil(count / rows_per_block))
    draw = lambda step: F.xxhash64(F.lit(f"{seed}:{step}"), "doc_id")
    block = F.pmod(draw("block"), F.lit(blocks)).cast("int")
    rows = rows.withColumn("block", block)
    sizes = {r["block"]: r["count"] for r in
             docs.select(F.col(id_col).alias("doc_id")).groupBy(block.alias("block")).count().collect()}
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], shards, seed)
    sent = _inline(docs.sparkSession,
                   [{"block": b, "ends": ends} for b, ends in enumerate(matrix.cumsum(axis=1).tolist())],
                   "block int, ends array<bigint>")

    # Permute locally; the matrix row then cuts the block into runs, one for each shard.
    local = Window.partitionBy("block").orderBy(draw("local"), "doc_id", "text_crc32", "size")
    dealt = (rows.withColumn("rank", F.row_number().over(local)).join(F.broadcast(sent), "block")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("rank"))))
             .select("doc_id", "size", "text_crc32", "shard"))

    # Permute each shard: random parts, their first slots by a running sum, and an order within.
    parts = max(1, math.ceil(blocks / shards))
    dealt = dealt.withColumn("part", F.pmod(draw("part"), F.lit(parts)).cast("int"))
    order = Window.partitionBy("shard", "part").orderBy(draw("slot"), "doc_id", "text_crc32", "size")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("rank", F.row_number().over(order))
    starts = (dealt.groupBy("shard", "part").count()
              .withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    # One row for each shard and part, of which there are about as many as blocks.
    return (placed.join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("rank") - 1).cast("bigint").alias("slot")))
