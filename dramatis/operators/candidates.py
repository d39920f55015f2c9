"""Terms that could extend the emotion lexicon, found in labelled lines it does not explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramatis.functions.text import ngrams, tokens
from dramatis.operators.scoring import TARGET

# A line shows an emotion from this mean intensity on.
SHOWN_FROM = 0.5
MAX_TOKENS = 3


def lexicon_candidates(targets: DataFrame, gold: DataFrame, scores: DataFrame,
                       lexicon: DataFrame) -> DataFrame:
    """Terms more frequent where an emotion is seen: ``term, emotion, n_lines, n_shown, g2``.

    Per emotion, the lines are those whose speaker was labelled and whose lexicon score is 0. A
    term is one to three tokens without punctuation that the lexicon lacks for the emotion. ``g2``
    is the log-likelihood ratio of the table *term present* by *emotion shown*; a term is reported
    when a larger share of the lines with it than of those without it shows the emotion.

    Terms are counted once per line before emotions are told apart by a map of the line's labels,
    so only the small counts per term and emotion meet the totals.
    """
    spoken = targets.filter(F.col("via") == "speaker").select(*TARGET, "text")
    open_labels = gold.join(scores.select(*TARGET, "emotion"), [*TARGET, "emotion"], "left_anti")
    labels = (open_labels.groupBy(*TARGET).agg(F.collect_list(F.struct(
        "emotion", (F.col("intensity") >= SHOWN_FROM).cast("bigint").alias("shown"))).alias("labels")))
    lines = spoken.join(labels, TARGET).select("labels", tokens("text").alias("toks"))
    terms = F.array_distinct(F.filter(F.concat(*[ngrams("toks", n) for n in range(1, MAX_TOKENS + 1)]),
                                      lambda term: ~term.rlike(r"[\p{P}\p{S}]")))
    counts = (lines.select("labels", F.explode(terms).alias("term"))
              .select("term", F.inline("labels")).groupBy("term", "emotion")
              .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("shown").alias("n_shown"))
              .join(lexicon.select("term", "emotion"), ["term", "emotion"], "left_anti"))
    totals = (lines.select(F.inline("labels")).groupBy("emotion")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("shown").alias("s")))
    a, b, n, s = (F.col(c) for c in ("n_lines", "n_shown", "n", "s"))
    cells = [(b, a * s), (a - b, a * (n - s)), (s - b, (n - a) * s), (n - a - s + b, (n - a) * (n - s))]
    g2 = sum(F.when(seen > 0, seen * F.ln(seen * n / expected)).otherwise(0.0) for seen, expected in cells)
    return (counts.join(totals, "emotion").filter((a < n) & (b * (n - a) > (s - b) * a))
            .select("term", "emotion", "n_lines", "n_shown", (2 * g2).alias("g2")))
