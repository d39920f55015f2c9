"""Who each line is about.

A *target* is one character on one line. Dialogue targets its speaker; narration targets each
character of the screenplay it names. Names are matched token by token with the same tokenizer
as the text, so ``Ann`` does not match inside ``Anna`` (Chinese names match as Han character
sequences, which can still hit inside a longer word).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramatis.functions.joins import spread_join
from dramatis.functions.text import strip_space, tokens

TARGET_COLUMNS = ["script_id", "line_id", "line_no", "scene_no", "character", "text", "via"]
# Tasks over which one screenplay's lines are spread when they meet its cast.
CAST_SALTS = 32
# Line numbers per range of the context window; bounds the rows one window task holds.
CONTEXT_CHUNK_LINES = 10_000


def name_key(c) -> F.Column:
    """Match key of a name: its tokens joined by one space (case and spacing folded)."""
    return F.array_join(tokens(c), " ")


def cast_names(cast_members: DataFrame) -> DataFrame:
    """Every name a cast member answers to: ``(script_id, character, key, is_alias)``.

    ``character`` is the credited name without surrounding space; ``key`` is the match key of
    the name itself or of one of its aliases.
    """
    base = cast_members.select("script_id", strip_space("name").alias("character"), "aliases")
    names = base.select("script_id", "character", F.col("character").alias("alias"),
                        F.lit(False).alias("is_alias"))
    aliases = base.select("script_id", "character",
                          F.explode(F.coalesce("aliases", F.array().cast("array<string>")))
                          .alias("alias"), F.lit(True).alias("is_alias"))
    return (names.unionByName(aliases)
            .select("script_id", "character", name_key("alias").alias("key"), "is_alias")
            .filter(F.col("key") != "").distinct())


def resolve_speakers(lines: DataFrame, cast_members: DataFrame) -> DataFrame:
    """Replace speaker spellings (case variants, aliases) by the credited cast name.

    An exact name beats an alias, and an alias shared by two cast members goes to the first in
    name order. Speakers outside the cast list keep their cleaned spelling.
    """
    names = cast_names(cast_members)
    best = (names.groupBy("script_id", "key")
            .agg(F.min(F.struct("is_alias", "character")).alias("m"))
            .select("script_id", F.col("key").alias("speaker_key"),
                    F.col("m.character").alias("credited")))
    # Narration has no speaker; a random part number in place of the key spreads it over tasks.
    keyed = lines.withColumn("speaker_key", F.when(
        F.col("speaker").isNotNull(), name_key("speaker"))
        .otherwise(F.concat(F.lit("\n"), (F.col("line_no") % 1000).cast("string"))))
    # The names of all casts grow with the corpus: never broadcast them.
    return (spread_join(keyed, best.hint("merge"), ["script_id", "speaker_key"], ["line_no"], "left", CAST_SALTS)
            .withColumn("speaker", F.coalesce("credited", "speaker"))
            .drop("speaker_key", "credited"))


def character_roster(lines: DataFrame, cast_members: DataFrame | None = None) -> DataFrame:
    """Characters of each screenplay: ``(script_id, character, n_lines, first_line)``.

    Speakers count their lines and first line. With ``cast_members``, credited characters who
    never speak are added with ``n_lines`` 0 and NULL ``first_line``.
    """
    spoken = (lines.filter(F.col("speaker").isNotNull())
              .groupBy("script_id", F.col("speaker").alias("character"))
              .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line")))
    if cast_members is None:
        return spoken
    credited = (cast_members.select("script_id", strip_space("name").alias("character"))
                .distinct())
    silent = (credited.join(spoken, ["script_id", "character"], "left_anti")
              .select("script_id", "character", F.lit(0).cast("bigint").alias("n_lines"),
                      F.lit(None).cast("bigint").alias("first_line")))
    return spoken.unionByName(silent)


def character_targets(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Decide which characters each line is about.

    ``names`` is ``(script_id, character, key)`` -- from :func:`cast_names`, or a roster with
    ``key = name_key(character)``. Dialogue targets its speaker (``via = 'speaker'``);
    narration targets each character whose name or alias it contains, once
    (``via = 'mention'``).

    Each line meets the cast of its own screenplay once, held in one row, and narration looks for
    the characters' names between its tokens. The lines of a long screenplay are spread over many
    tasks; what is copied for that is its cast list.
    """
    # With a space on either side, a name is found only where whole tokens match.
    spaced = lambda c: F.concat(F.lit(" "), c, F.lit(" "))
    spoken = F.col("speaker").isNotNull()
    cast = (names.groupBy("script_id", "character")
            .agg(F.collect_set(spaced(F.col("key"))).alias("keys"))
            .groupBy("script_id").agg(F.collect_list(F.struct("character", "keys")).alias("cast")))
    rows = (lines.select("script_id", "line_id", "line_no", "scene_no", "speaker", "text")
            .withColumn("spaced", F.when(~spoken, spaced(name_key("text")))))
    named = F.filter("cast", lambda c: F.exists(c["keys"], lambda key: F.contains(F.col("spaced"), key)))
    about = F.when(spoken, F.array("speaker")).otherwise(F.transform(named, lambda c: c["character"]))
    return (spread_join(rows, cast.hint("merge"), ["script_id"], ["line_no"], "left", CAST_SALTS)
            .withColumn("via", F.when(spoken, "speaker").otherwise("mention"))
            .withColumn("character", F.explode(about))
            .select(*TARGET_COLUMNS))


def character_context(targets: DataFrame, k: int = 2,
                      chunk_lines: int = CONTEXT_CHUNK_LINES) -> DataFrame:
    """Attach the texts of the character's previous ``k`` targets, oldest first.

    The context runs per screenplay and character in line order, crosses scenes but never
    screenplays, and excludes the current line; a character's first line gets ``[]``.

    One character can hold a large share of the corpus (the lead of a long serial), so the
    window never spans a whole character. Lines are cut into ranges of ``chunk_lines`` line
    numbers, and the window runs within a range. Rows near the start of a range take the rest
    of their context from the last ``k`` texts of the character's earlier ranges: a window over
    one small summary row per range. No task holds more than one range of one character.
    """
    chunk = F.floor(F.col("line_no") / chunk_lines).cast("bigint")
    rows = targets.withColumn("_chunk", chunk)
    in_range = Window.partitionBy("script_id", "character", "_chunk").orderBy("line_no")
    rows = (rows
            .withColumn("_own", F.collect_list("text").over(in_range.rowsBetween(-k, -1)))
            .withColumn("_from_end", F.row_number().over(
                Window.partitionBy("script_id", "character", "_chunk")
                .orderBy(F.col("line_no").desc()))))
    tails = (rows.filter(F.col("_from_end") <= k)
             .groupBy("script_id", "character", "_chunk")
             .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_tail"))
             .select("script_id", "character", "_chunk", F.col("_tail.text").alias("_tail")))
    earlier = (Window.partitionBy("script_id", "character").orderBy("_chunk")
               .rowsBetween(-k, -1))
    priors = tails.select("script_id", "character", "_chunk",
                          F.flatten(F.collect_list("_tail").over(earlier)).alias("_prior"))
    joined = rows.join(priors, ["script_id", "character", "_chunk"], "left")
    both = F.concat(F.coalesce("_prior", F.array().cast("array<string>")), F.col("_own"))
    last_k = F.slice(both, F.greatest(F.size(both) - k + 1, F.lit(1)), k)
    return (joined.withColumn("context", last_k)
            .select(*targets.columns, "context"))
