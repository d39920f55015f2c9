"""What grows with the corpus is neither gathered on Spark's driver nor held by a single task."""

from __future__ import annotations

import datetime as dt

from dramatis.operators import characters, corpus
from dramatis.streaming.arrivals import new_change_counts

LINES = "script_id bigint, line_id bigint, line_no bigint, scene_no bigint, speaker string, text string"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lines_and_cast(spark):
    return (spark.createDataFrame([(1, 1, 1, 1, "ann", "Hi."), (1, 2, 2, 1, None, "Ann waits.")], LINES),
            spark.createDataFrame([(1, "Ann", None)], "script_id bigint, name string, aliases array<string>"))


def test_speakers_meet_the_names_of_all_casts_without_a_broadcast(spark):
    assert "Broadcast" not in _plan(characters.resolve_speakers(*_lines_and_cast(spark)))


def test_narration_meets_the_names_of_all_casts_without_a_broadcast(spark):
    lines, cast = _lines_and_cast(spark)
    assert "Broadcast" not in _plan(characters.character_targets(lines, characters.cast_names(cast)))


def test_uploads_meet_the_names_of_all_casts_without_a_broadcast(spark):
    names = characters.cast_names(_lines_and_cast(spark)[1])
    uploads = spark.createDataFrame([(1, "Ann: Hi.")], "script_id bigint, body string")
    assert "Broadcast" not in _plan(corpus.segment_scripts(uploads, names=names))


def test_lines_are_worked_out_once_for_speech_and_narration(spark, tmp_path):
    lines, cast = _lines_and_cast(spark)
    lines.write.parquet(str(tmp_path / "lines"))
    targets = characters.character_targets(spark.read.parquet(str(tmp_path / "lines")), characters.cast_names(cast))
    assert _plan(targets).count("FileScan parquet") == 1


def test_daily_counts_of_a_batch_are_finished_by_many_tasks(spark):
    at = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(1)
    batch = spark.createDataFrame([(1, 1, at, at, at, at), (2, 1, at, at, at, at), (3, 1, at, at, at, later)],
                                  "line_id bigint, version int, written_at timestamp, ingested_at timestamp, "
                                  "first_batch timestamp, last_batch timestamp")
    counts = new_change_counts(batch)
    assert [tuple(row) for row in counts.collect()] == [(dt.date(2025, 5, 1), 2, 0, 0)]
    assert "Coalesce " not in _plan(counts)
