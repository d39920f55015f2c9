"""The utterance change log: landing-batch quality and the current state of each line.

``utterances`` arrives as a change log: one row per delivered version of a line, stored in
arrival order, with repeated deliveries of the same row and late arrivals. Rows equal in
``(line_id, version)`` are copies of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramatis.functions.text import blank

# What a line carries besides its id.
LINE_COLUMNS = ("script_id", "scene_no", "line_no", "speaker", "text", "lang", "version", "written_at")
# A row is late when it lands more than a day after it was written at the source.
LATE_AFTER_SECONDS = 86_400


def delay_micros() -> F.Column:
    return F.unix_micros("ingested_at") - F.unix_micros("written_at")


def is_late() -> F.Column:
    return delay_micros() > LATE_AFTER_SECONDS * 1_000_000


def batch_quality_report(utterances: DataFrame) -> DataFrame:
    """One row of quality counts per landing batch (``source_file``).

    ``n_repeats`` is rows minus distinct rows within the batch; ``n_blank_text`` counts live
    rows whose text is NULL or white space only; ``n_deletes`` deletions; ``n_updates`` live
    rows of version 2 and up; ``n_late`` rows landing more than a day after they were written.

    Two aggregation levels: first by ``(source_file, line_id, version)``, which folds copies
    and spreads even a huge batch over many tasks, then by ``source_file`` from the small
    partial aggregates. No batch is ever gathered into one task.
    """
    flags = utterances.select(
        "source_file", "line_id", "version", "ingested_at",
        (blank("text") & ~F.col("is_deleted")).cast("int").alias("blank"),
        F.col("is_deleted").cast("int").alias("deleted"),
        ((F.col("version") > 1) & ~F.col("is_deleted")).cast("int").alias("update"),
        is_late().cast("int").alias("late"))
    # Copies agree in every column, so per-copy flags are equal and may be summed.
    per_row = (flags.groupBy("source_file", "line_id", "version")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.sum("blank").alias("blank"), F.sum("deleted").alias("deleted"),
                    F.sum("update").alias("update"), F.sum("late").alias("late"),
                    F.min("ingested_at").alias("first_ingested"),
                    F.max("ingested_at").alias("last_ingested")))
    return (per_row.groupBy("source_file")
            .agg(F.sum("copies").alias("n_rows"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("n_repeats"),
                 F.sum("blank").alias("n_blank_text"),
                 F.sum("deleted").alias("n_deletes"),
                 F.sum("update").alias("n_updates"),
                 F.sum("late").alias("n_late"),
                 F.min("first_ingested").alias("first_ingested"),
                 F.max("last_ingested").alias("last_ingested"))
            .select("source_file", *[F.col(c).cast("bigint") for c in
                                     ("n_rows", "n_repeats", "n_blank_text", "n_deletes",
                                      "n_updates", "n_late")],
                    "first_ingested", "last_ingested"))


def current_lines(utterances: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """The latest live version of every line: ``line_id`` and ``columns``.

    Keeps, per ``line_id``, the row of the highest version; lines whose highest version is a
    deletion disappear. Repeated deliveries and arrival order do not matter. Only the columns
    asked for travel, and rows are dealt out by line before they are compared, so their text is
    shuffled and sorted once.
    """
    latest = (utterances.select("line_id", "version", "is_deleted", *columns).repartition("line_id")
              .groupBy("line_id")
              .agg(F.max_by(F.struct("is_deleted", *columns), F.col("version")).alias("row")))
    return latest.filter(~F.col("row.is_deleted")).select("line_id", *[f"row.{c}" for c in columns])
