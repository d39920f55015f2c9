"""Character profiles that stay current while lines arrive, change and are deleted.

The change log is read as a stream. Per line, a streaming aggregate keeps the delivered versions
and the micro-batches that brought them, so each batch knows what a line said before and what it
says now. A changed line is scored twice: its old text is taken out of the profiles and its new
text put in. Lines that did not change are never scored again.

A highest score cannot be taken back from a maximum, so profiles are kept as counts: how many
targets of a character have which score for an emotion. Counts add up in any order, also when
some are negative. Each batch writes its changes to a folder named by its batch id, which a
replayed batch overwrites; now and then all changes so far are summed up, so readers never add up
more than ``BATCHES_PER_TOTAL`` of them.

The aggregate is combined map-side and repeated deliveries are equal, so they fold before the
shuffle. Its state holds every distinct version of every line: use the RocksDB state store at
scale. No row is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dramatis.operators import characters, corpus, scoring
from dramatis.streaming.arrivals import FILES_PER_TRIGGER, read_change_log, read_if_there

BATCHES_PER_TOTAL = 100
LINE = ["script_id", "scene_no", "line_no", "speaker", "text"]
COUNT_KEYS = ["script_id", "character", "emotion", "score"]
COUNTS_SCHEMA = "script_id bigint, character string, emotion string, score double, n bigint"


def _line_versions(stream: DataFrame) -> DataFrame:
    """Per line: its distinct versions, and which batch brought which version."""
    return (stream.withColumn("batch_time", F.current_timestamp())
            .groupBy("line_id")
            .agg(F.collect_set(F.struct("version", "is_deleted", *LINE)).alias("versions"),
                 F.collect_set(F.struct("version", "batch_time")).alias("arrivals")))


def changed_lines(lines: DataFrame) -> DataFrame:
    """``line_id, before, now`` of the lines whose newest version came with their latest batch.

    ``before`` and ``now`` are what the line said and says; NULL where it was not there or is
    deleted. A late lower version and a repeated delivery change nothing.
    """
    latest = F.array_max(F.transform("arrivals", lambda a: a["batch_time"]))
    earlier = F.transform(F.filter("arrivals", lambda a: a["batch_time"] < F.col("latest")), lambda a: a["version"])
    live = lambda line: F.when(~line["is_deleted"], line)
    return (lines.withColumn("latest", latest)
            .withColumn("known", F.array_max(earlier))
            .withColumn("newest", F.array_max("versions"))
            .filter(F.col("known").isNull() | (F.col("newest.version") > F.col("known")))
            .withColumn("old", F.array_max(F.filter("versions", lambda v: v["version"] == F.col("known"))))
            .select("line_id", live(F.col("old")).alias("before"), live(F.col("newest")).alias("now")))


def score_counts(lines: DataFrame, cast_members: DataFrame, emotion_terms: DataFrame) -> DataFrame:
    """How many targets of each character have which score: ``script_id, character, emotion, score, n``.

    Scores of 0 are left out; the row without an emotion counts all targets of the character.
    """
    targets = characters.character_targets(characters.resolve_speakers(lines, cast_members),
                                           characters.cast_names(cast_members))
    scores = scoring.lexicon_scores(targets, scoring.normalized_lexicon(emotion_terms),
                                    scoring.modifier_terms(emotion_terms))
    every = (targets.select(*scoring.TARGET).distinct()
             .withColumn("emotion", F.lit(None).cast("string")).withColumn("score", F.lit(0.0)))
    return every.unionByName(scores).groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("n"))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNT_KEYS).agg(F.sum("n").cast("bigint").alias("n")).filter("n != 0")


def _read_counts(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The counts after all batches, or after those below ``before``."""
    totals, changes = (read_if_there(spark.read.parquet, f"{output}/{kind}") for kind in ("totals", "changes"))
    if changes is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    if before is not None:
        changes = changes.filter(F.col("batch") < before)
        totals = totals and totals.filter(F.col("batch") < before)
    last = totals.agg(F.max("batch")).first()[0] if totals else None
    if last is not None:
        changes = changes.filter(F.col("batch") > last).unionByName(totals.filter(F.col("batch") == last))
    return _sum_counts(changes.drop("batch"))


def _count_writer(cast_members: DataFrame, emotion_terms: DataFrame, output: str, batches_per_total: int):
    spark = cast_members.sparkSession

    def counts(changed: DataFrame, side: str) -> DataFrame:
        rows = changed.filter(F.col(side).isNotNull()).select("line_id", f"{side}.*")
        lines = corpus.dialogue_lines(rows, "script_id", "line_no", "speaker", "text", scene="scene_no",
                                      line_id="line_id")
        return score_counts(lines, cast_members, emotion_terms)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Several passes read the changed lines. A stream's own session plans without adaptive
        # execution, so they are written once and scored in the session that started the stream.
        path = f"{output}/lines/batch={batch_id}"
        changed_lines(batch).write.mode("overwrite").parquet(path)
        changed = spark.read.parquet(path)
        delta = counts(changed, "now").unionByName(counts(changed, "before").withColumn("n", -F.col("n")))
        _sum_counts(delta).write.mode("overwrite").parquet(f"{output}/changes/batch={batch_id}")
        if batch_id % batches_per_total == batches_per_total - 1:
            (_read_counts(spark, output, before=batch_id + 1)
             .write.mode("overwrite").parquet(f"{output}/totals/batch={batch_id}"))
    return write


def read_profiles(spark: SparkSession, output: str, emotions: list[str]) -> DataFrame:
    """The profiles as of the last finished batch, shaped like :func:`scoring.character_profile`."""
    counts = _read_counts(spark, output)
    per_character = (counts.filter(F.col("emotion").isNull())
                     .select("script_id", "character", F.col("n").alias("n_targets")))
    per_emotion = (counts.filter(F.col("emotion").isNotNull()).groupBy("script_id", "character", "emotion")
                   .agg(F.sum(F.col("score") * F.col("n")).alias("total"), F.max("score").alias("top"),
                        F.sum("n").alias("n_scored")))
    return scoring.complete_profile(per_character, per_emotion, emotions)


def live_profiles_stream(spark: SparkSession, source: str, schema: StructType, cast_members: DataFrame,
                         emotion_terms: DataFrame, checkpoint: str, output: str,
                         max_files_per_trigger: int = FILES_PER_TRIGGER,
                         batches_per_total: int = BATCHES_PER_TOTAL) -> DataFrame:
    """Bring the profiles up to date with the change log at ``source`` and return them.

    ``checkpoint`` holds offsets and state, ``output`` the counts and each batch's changed lines
    (``lines``, not needed once the batch is done); both must be on storage shared by all nodes. Calling again reads only files that landed since. The cast and the lexicon must
    stay as they were: with other ones, start again in new folders. As everywhere, no two lines of
    a screenplay share a line number.
    """
    stream = (read_change_log(spark, source, schema, checkpoint, max_files_per_trigger)
              .select("line_id", "version", "is_deleted", *LINE))
    query = (_line_versions(stream).writeStream.outputMode("update")
             .foreachBatch(_count_writer(cast_members, emotion_terms, output, batches_per_total))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_profiles(spark, output, scoring.lexicon_emotions(scoring.normalized_lexicon(emotion_terms)))
