"""Logged conversations to training text, without the snapshots that longer logs contain.

Chat logs often hold a conversation many times: once after each turn. A snapshot is recognised by
cumulative hashes. Each turn is hashed with its position, and a conversation's prefix of ``k``
turns has the exclusive or of its first ``k`` hashes; a conversation is a snapshot when its whole
hash is that of a shorter prefix of another one. Such hashes can be built in pieces, so even a
conversation with a large share of all turns is hashed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramatis.functions.joins import spread_join
from dramatis.session import materialize

# Turns hashed, and rendered into one text, together.
TURNS_PER_PART = 1000
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _positions(turns: DataFrame, part_turns: int) -> DataFrame:
    """Number each conversation's turns from 1 and add the cumulative hashes ``h1`` and ``h2``."""
    # By ranges of turn numbers first, then over one row per range.
    ranged = turns.withColumn("range", F.floor(F.coalesce(F.col("turn").cast("double"), F.lit(-1.0))
                                               / part_turns).cast("bigint"))
    order = ["turn", "role", "text"]
    inside = Window.partitionBy("conv_id", "range").orderBy(*order)
    ranged = ranged.withColumn("place", F.row_number().over(inside))
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("conv_id", "range").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    numbered = (spread_join(ranged, starts, ["conv_id", "range"], ["place"])
                .withColumn("place", F.col("place") + F.col("before")).drop("before"))
    # Together 128 bits, so that no two prefixes agree by chance.
    seeded = lambda seed: F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role",
                                     F.col("text").isNull(), "text")
    numbered = numbered.withColumn("h1", seeded(1)).withColumn("h2", seeded(2))
    running = (Window.partitionBy("conv_id", "range").orderBy("place")
               .rowsBetween(Window.unboundedPreceding, 0))
    earlier = (numbered.groupBy("conv_id", "range").agg(F.bit_xor("h1").alias("s1"), F.bit_xor("h2").alias("s2"))
               .withColumn("b1", F.coalesce(F.bit_xor("s1").over(before), F.lit(0)))
               .withColumn("b2", F.coalesce(F.bit_xor("s2").over(before), F.lit(0))).drop("s1", "s2"))
    hashed = (numbered.withColumn("h1", F.bit_xor("h1").over(running))
              .withColumn("h2", F.bit_xor("h2").over(running)))
    return (spread_join(hashed, earlier, ["conv_id", "range"], ["place"])
            .select("conv_id", "place", "role", "text", F.col("h1").bitwiseXOR(F.col("b1")).alias("h1"),
                    F.col("h2").bitwiseXOR(F.col("b2")).alias("h2")))


def maximal_conversations(turns: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """The turns ``(conv_id, place, role, text)`` of conversations that no longer one begins with.

    Of equal conversations the smallest id stays. Turns are ordered by number, then role and
    text; positions count from 1, so gaps and repeated numbers do no harm. Rows without a
    conversation id belong to none and are dropped.
    """
    rows = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text")
    placed = materialize(_positions(rows, part_turns), "turn_prefixes")
    lengths = placed.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    ends = (placed.join(lengths.withColumnRenamed("n_turns", "place"), ["conv_id", "place"])
            .groupBy("place", "h1", "h2").agg(F.min("conv_id").alias("conv_id")))
    # Shared openings are folded to one row each before they meet the ends.
    prefixes = (spread_join(placed.select("conv_id", "place", "h1", "h2"), lengths, ["conv_id"], ["place"])
                .filter(F.col("place") < F.col("n_turns")).select("place", "h1", "h2").distinct())
    kept = ends.join(prefixes, ["place", "h1", "h2"], "left_anti").select("conv_id")
    return spread_join(placed, kept, ["conv_id"], ["place"], "left_semi").drop("h1", "h2")


def format_conversations(turns: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Collapse snapshots and render what stays: ``conv_id, part, n_turns, text``.

    Each turn becomes its role and text between turn markers; markers inside a text are broken up
    so that no text can end its own turn. A NULL role is ``user``, a NULL text empty. A text
    holds at most ``part_turns`` turns; longer conversations go on in the next ``part``. An empty
    table gives an empty result; other columns are ignored.
    """
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
    rendered = F.concat(F.lit(OPEN), F.coalesce("role", F.lit("user")), F.lit("\n"), safe, F.lit(CLOSE + "\n"))
    part = F.floor((F.col("place") - 1) / part_turns).cast("int")
    return (maximal_conversations(turns, part_turns)
            .groupBy("conv_id", part.alias("part"))
            .agg(F.count(F.lit(1)).alias("n_turns"),
                 F.sort_array(F.collect_list(F.struct("place", rendered.alias("t")))).alias("turns"))
            .select("conv_id", "part", "n_turns", F.array_join("turns.t", "").alias("text")))
