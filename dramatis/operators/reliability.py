"""Which emotions a labelled target really shows, judged by how reliable its raters prove.

Some raters see an emotion everywhere, others miss it. Expectation maximisation finds out without any
known truth: from the current belief in what each target shows follow each rater's two rates of saying
yes, on targets that show the emotion and on those that do not; from all rates follows a new belief.

Answers are kept as one row per target, written once. A round is one pass over them in which every task
adds up its own targets, so nothing but sums by rater and emotion is ever moved or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramatis.session import materialize

# A rater says yes to an emotion from this intensity on.
YES_FROM = 0.5
ROUNDS = 50
# Two rates per rater and emotion go to every task; refuse more raters than this.
MAX_RATERS = 1_000_000

TARGET = ["script_id", "line_no", "character"]


def rater_answers(clean: DataFrame, leaves: list[str]) -> tuple[DataFrame, list[int]]:
    """One row per target, ``TARGET, raters, yes``, and the ids of all raters.

    ``raters`` holds places in the list of ids; ``yes`` holds one answer per leaf emotion for each of them
    in turn. Not naming an emotion is a no.
    """
    ids = sorted(r.annotator_id for r in clean.select("annotator_id").distinct().limit(MAX_RATERS + 1).collect())
    if len(ids) > MAX_RATERS:
        raise ValueError(f"more than {MAX_RATERS} raters")
    seen = F.collect_set(F.when(F.col("intensity") >= YES_FROM, F.col("emotion")))
    said = F.array(*[F.array_contains("seen", leaf) for leaf in leaves])
    place = F.broadcast(clean.sparkSession.createDataFrame(list(enumerate(ids)), "rater int, annotator_id bigint"))
    answers = (clean.groupBy(*TARGET, "annotator_id").agg(seen.alias("seen")).join(place, "annotator_id")
               .groupBy(*TARGET).agg(F.array_sort(F.collect_list(F.struct("rater", said.alias("yes")))).alias("a"))
               .select(*TARGET, F.col("a.rater").alias("raters"), F.flatten("a.yes").alias("yes")))
    return answers, ids


def _beliefs(batch: pa.RecordBatch, n_leaves: int, rates: np.ndarray | None, prior: np.ndarray | None):
    """Answers of a batch (target, rater, yes by emotion) and how likely each target shows each emotion."""
    lists = batch.column(batch.schema.names.index("raters"))
    raters, counts = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    yes = batch.column(batch.schema.names.index("yes")).flatten().to_numpy(zero_copy_only=False)
    yes = yes.astype(bool).reshape(-1, n_leaves)
    starts = np.cumsum(counts) - counts
    if rates is None:
        shown = np.add.reduceat(yes.astype(float), starts, axis=0) / counts[:, None]
    else:
        given = np.where(yes[:, None, :], rates[raters], 1 - rates[raters])
        odds = np.log(given[:, 0]) - np.log(given[:, 1])
        with np.errstate(divide="ignore", over="ignore"):
            odds = np.log(prior) - np.log(1 - prior) + np.add.reduceat(odds, starts, axis=0)
            shown = 1 / (1 + np.exp(-odds))
    return np.repeat(np.arange(len(counts)), counts), raters, yes, shown


def _round(answers: DataFrame, n_raters: int, n_leaves: int, rates: np.ndarray | None,
           prior: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Rates by rater, truth (shown, not shown) and emotion, and the share of targets that show each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row is for all targets: their number and how many are expected to show the emotion.
        said, asked = np.zeros((2, n_raters + 1, 2, n_leaves))
        for batch in batches:
            if len(batch):
                target, raters, yes, shown = _beliefs(batch, n_leaves, rates, prior)
                weight = np.stack([shown, 1 - shown], axis=1)
                np.add.at(asked, raters, weight[target])
                np.add.at(said, raters, weight[target] * yes[:, None, :])
                asked[-1] += len(batch)
                said[-1] += weight.sum(axis=0)
        cells = np.flatnonzero(asked)
        yield pa.record_batch([pa.array(cells, pa.int64()), pa.array(said.reshape(-1)[cells]),
                               pa.array(asked.reshape(-1)[cells])], ["cell", "said", "asked"])

    sums = (answers.select("raters", "yes").mapInArrow(run, "cell bigint, said double, asked double")
            .groupBy("cell").agg(F.sum("said").alias("said"), F.sum("asked").alias("asked")).collect())
    said, asked = np.zeros((2, (n_raters + 1) * 2 * n_leaves))
    for r in sums:
        said[r.cell], asked[r.cell] = r.said, r.asked
    shape = (n_raters + 1, 2, n_leaves)
    said, asked = said.reshape(shape), asked.reshape(shape)
    return (said[:-1] + 1) / (asked[:-1] + 2), said[-1, 0] / np.maximum(1, asked[-1, 0])


def reliable_labels(clean: DataFrame, leaves: list[str], rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """What each labelled target shows, and how each rater answers.

    The first result has one row per target and leaf emotion: ``script_id, line_no, character, emotion,
    n_raters, p_shown``. The second has one per rater and leaf emotion: ``annotator_id, emotion,
    yes_if_shown, yes_if_not``. ``clean`` are the labels of
    :func:`~dramatis.operators.labels.clean_annotations`; without labels both results are empty.
    """
    answers, ids = rater_answers(clean, leaves)
    answers = materialize(answers, "rater_answers")
    rates = prior = None
    for _ in range(rounds if ids and leaves else 0):
        rates, prior = _round(answers, len(ids), len(leaves), rates, prior)
    schema = "annotator_id bigint, emotion string, yes_if_shown double, yes_if_not double"
    reliability = clean.sparkSession.createDataFrame(
        [(rater, leaf, float(rates[i, 0, j]), float(rates[i, 1, j])) for i, rater in enumerate(ids)
         for j, leaf in enumerate(leaves)] if rates is not None else [], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                shown = _beliefs(batch, len(leaves), rates, prior)[3]
                yield pa.record_batch([*batch.columns[:4], pa.array(list(shown), pa.list_(pa.float64()))],
                                      [*TARGET, "raters", "shown"])

    emotions = F.array(*[F.lit(leaf) for leaf in leaves]).cast("array<string>")
    shown = (answers.mapInArrow(run, "script_id bigint, line_no bigint, character string, raters array<int>, shown array<double>")
             .select(*TARGET, F.size("raters").cast("bigint").alias("n_raters"),
                     F.explode(F.arrays_zip(emotions.alias("emotion"), F.col("shown").alias("p_shown"))).alias("e"))
             .select(*TARGET, "e.emotion", "n_raters", "e.p_shown"))
    return shown, reliability
