"""Learning from labels which contexts reverse or weaken an emotion word.

The lexicon scorer zeroes an emotion term right after a negator (``not happy``, ``不开心``). Real
text negates from further away (``not very happy``, ``no longer all that happy``) and in words no
list has. A *cue* is a word, or a listed modifier of any length, that stands before an emotion
term in the same clause; whether it stands right before the term is told apart.

Words that merely accompany a negator share its outcomes, so cues are judged in two passes. The
first measures how far the consensus of the raters lies from the term's mean over all occurrences
of each cue. The second takes only the occurrences in which no stronger cue stands in the clause,
and compares them with what the term gets where no strong cue stands at all. Rare cues stay in
the report; a verdict is given only where chance is ruled out, counting how many cues were tried.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramatis.functions.text import tokens
from dramatis.operators.scoring import NEGATOR, term_hits
from dramatis.session import materialize

# Ratios of mean intensity to the usual one that classify a cue.
REVERSES_BELOW = 0.25
WEAKENS_BELOW = 0.75
STRENGTHENS_ABOVE = 1.25
# The chance of any false verdict in a report.
FALSE_VERDICTS = 0.05
# Modifiers of several tokens are inlined into the plan; a list longer than this is refused.
MAX_LONG_MODIFIERS = 1000
_JOINT = "\x1f"


def _cues(text, position, long_modifiers: list[str]) -> F.Column:
    """The cues before the token at ``position`` (1-based), back to the last punctuation mark."""
    before = F.slice(text, 1, position - 1)
    marks = F.transform(before, lambda t, i: F.when(t.rlike(r"^[\p{P}\p{S}]$"), i + 1).otherwise(0))
    start = F.coalesce(F.array_max(marks), F.lit(0))
    clause = F.concat(F.lit(" "), F.array_join(F.slice(before, start + 1, F.greatest(F.size(before) - start, F.lit(0))), "  "),
                      F.lit(" "))
    for term in long_modifiers:
        clause = F.replace(clause, F.lit(f" {term.replace(' ', '  ')} "), F.lit(f" {term.replace(' ', _JOINT)} "))
    words = F.filter(F.split(clause, " +"), lambda w: w != "")
    return F.transform(words, lambda w, i: F.struct(F.replace(w, F.lit(_JOINT), F.lit(" ")).alias("cue"),
                                                    (i == F.size(words) - 1).alias("adjacent")))


def negation_scope(lines: DataFrame, consensus: DataFrame, lexicon: DataFrame,
                   modifiers: DataFrame) -> DataFrame:
    """Cues before emotion terms and their effect on labelled intensity.

    ``lines`` is ``(line_id, text)``; ``consensus`` is ``(line_id, character, emotion,
    intensity)``. One row per ``cue`` and ``adjacent`` (right before the term or not):
    ``cue_kind`` (``negator``, ``intensifier`` or NULL), ``n_targets`` (labelled occurrences),
    ``n_judged`` (those without a stronger cue), and over the latter ``mean_intensity``,
    ``usual_intensity``, ``effect`` (their difference), ``std_error`` and ``ratio``. ``verdict`` is
    ``reverses``, ``weakens``, ``strengthens``, ``none`` or, where chance may explain the effect,
    ``uncertain``. ``beyond_rule`` is false only for a listed negator right before the term, which
    the lexicon rule already handles.
    """
    long_terms = [r.term for r in modifiers.filter("n_tokens > 1").orderBy(F.desc("n_tokens"), "term")
                  .select("term").limit(MAX_LONG_MODIFIERS + 1).collect()]
    if len(long_terms) > MAX_LONG_MODIFIERS:
        raise ValueError(f"more than {MAX_LONG_MODIFIERS} modifiers of several tokens")
    kinds = modifiers.groupBy(F.col("term").alias("cue")).agg(F.max("kind").alias("cue_kind"))
    labelled = lines.join(consensus.select("line_id").distinct(), "line_id", "left_semi")
    outcomes = (term_hits(labelled, lexicon, keys=["line_id"]).select("line_id", "pos", "term", "emotion")
                .join(consensus, ["line_id", "emotion"])
                .join(labelled.select("line_id", tokens("text").alias("toks")), "line_id")
                .withColumn("cues", _cues(F.col("toks"), F.col("pos"), long_terms)).drop("toks")
                .withColumn("use", F.struct("line_id", "pos", "term", "emotion", "character")))
    uses = materialize(outcomes.select("use", "term", "emotion", "intensity", F.explode_outer("cues").alias("c"))
                       .select("use", "term", "emotion", "intensity", "c.*").join(kinds, "cue", "left"),
                       "emotion_cues")
    means = (uses.select("use", "term", "emotion", "intensity").distinct()
             .groupBy("term", "emotion").agg(F.avg("intensity").alias("term_mean")))
    measured = (uses.filter(F.col("cue").isNotNull()).join(means, ["term", "emotion"])
                .withColumn("off", F.col("intensity") - F.col("term_mean")))
    spread, n_cues = measured.agg(F.sqrt(F.avg(F.col("off") ** 2)),
                                  F.count_distinct("cue", "adjacent")).first()
    # A normal deviate exceeds z with a chance below 2 exp(-z^2 / 2).
    certain = math.sqrt(2 * math.log(2 * max(1, n_cues) / FALSE_VERDICTS))
    deviate = F.abs(F.avg("off")) * F.sqrt(F.count(F.lit(1))) / F.lit(spread or 1.0)
    first = measured.groupBy("cue", "adjacent").agg(deviate.alias("z"), F.count(F.lit(1)).alias("n_targets"))

    # Of equally strong cues a negator explains the outcome, then another listed one.
    listed = F.when(F.col("cue_kind") == NEGATOR, 2).when(F.col("cue_kind").isNotNull(), 1).otherwise(0)
    rank = F.when(F.col("z").isNotNull(), F.struct(F.round("z", 6).alias("z"), listed.alias("listed"), "cue", "adjacent"))
    strongest = F.max("rank").over(Window.partitionBy("use"))
    ranked = materialize(
        uses.join(first, ["cue", "adjacent"], "left").withColumn("rank", rank).withColumn("strongest", strongest)
        .withColumn("plain", F.coalesce(F.col("strongest.z") < certain, F.lit(True)))
        .withColumn("judged", F.col("plain") | (F.col("strongest") == F.col("rank")))
        .drop("rank", "strongest"), "ranked_cues")
    plain = ranked.filter("plain").select("use", "term", "emotion", "intensity").distinct()
    usual = plain.groupBy("term", "emotion").agg(F.avg("intensity").alias("term_usual"))
    of_emotion = plain.groupBy("emotion").agg(F.avg("intensity").alias("emotion_usual"))
    ranked = (ranked.filter(F.col("cue").isNotNull()).join(usual, ["term", "emotion"], "left")
              .join(of_emotion, "emotion", "left").withColumn("usual", F.coalesce("term_usual", "emotion_usual")))
    report = (ranked.groupBy("cue", "adjacent", "cue_kind")
              .agg(F.first("n_targets").alias("n_targets"), F.count_if("judged").alias("n_judged"),
                   F.avg(F.when(F.col("judged"), F.col("intensity"))).alias("mean_intensity"),
                   F.avg(F.when(F.col("judged"), F.col("usual"))).alias("usual_intensity"))
              .withColumn("effect", F.col("mean_intensity") - F.col("usual_intensity"))
              .withColumn("std_error", F.try_divide(F.lit(spread), F.sqrt("n_judged")))
              .withColumn("ratio", F.try_divide("mean_intensity", "usual_intensity")))
    sure = F.abs("effect") >= F.lit(certain) * F.col("std_error")
    near = F.lit(certain) * F.col("std_error") <= (1 - WEAKENS_BELOW) * F.col("usual_intensity")
    verdict = (F.when(sure & (F.col("ratio") <= REVERSES_BELOW), "reverses")
               .when(sure & (F.col("ratio") <= WEAKENS_BELOW), "weakens")
               .when(sure & (F.col("ratio") >= STRENGTHENS_ABOVE), "strengthens")
               .when(sure | near, "none").otherwise("uncertain"))
    return report.select(
        "cue", "adjacent", "cue_kind", "n_targets", "n_judged", "mean_intensity", "usual_intensity",
        "effect", "std_error", "ratio", verdict.alias("verdict"),
        (~(F.col("adjacent") & F.coalesce(F.col("cue_kind") == NEGATOR, F.lit(False)))).alias("beyond_rule"))
