"""The daily-arrivals stream resumes from its checkpoint and never counts a change twice."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from dramatis.streaming.arrivals import (
    daily_arrivals_stream,
    daily_change_counts,
    first_arrivals,
)
from dramatis.plans import jobs
from tests.helpers import rows_of

SCHEMA = "line_id bigint, version int, written_at timestamp, ingested_at timestamp"


def _changes(spark, *rows):
    """Made-up changes: (line, version, hours from midnight of 1 May to the edit, hours to arrival)."""
    start = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    hours = lambda n: dt.timedelta(hours=n)
    return spark.createDataFrame([(line, version, start + hours(at), start + hours(at + late))
                                  for line, version, at, late in rows], SCHEMA).coalesce(1)


def _land(table, folder, name):
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{name}.parquet")


def test_restart_counts_each_change_once(spark, small_tables, tmp_path):
    source = pq.read_table(f"{small_tables}/utterances.parquet")
    n = source.num_rows
    first, second, third = source.slice(0, n // 3), source.slice(n // 3, n // 3), \
        source.slice(2 * (n // 3))
    landing = tmp_path / "landing"
    checkpoint, output = str(tmp_path / "checkpoint"), str(tmp_path / "result")
    schema = spark.read.parquet(f"{small_tables}/utterances.parquet").schema

    _land(first, landing, "batch-1")
    _land(second, landing, "batch-2")
    after_two = daily_arrivals_stream(spark, str(landing), schema, checkpoint, output)
    expected_two = daily_change_counts(first_arrivals(
        spark.read.schema(schema).parquet(str(landing))))
    assert rows_of(after_two) == rows_of(expected_two)

    # The third batch lands together with a second delivery of the first one.
    _land(third, landing, "batch-3")
    _land(first, landing, "batch-1-again")
    resumed = daily_arrivals_stream(spark, str(landing), schema, checkpoint, output)
    whole = daily_change_counts(first_arrivals(
        spark.read.parquet(f"{small_tables}/utterances.parquet")))
    assert rows_of(resumed) == rows_of(whole)

    # Nothing new landed: running again changes nothing.
    again = daily_arrivals_stream(spark, str(landing), schema, checkpoint, output)
    assert rows_of(again) == rows_of(whole)


def test_single_file_source(spark, small_tables, tmp_path):
    path = f"{small_tables}/utterances.parquet"
    schema = spark.read.parquet(path).schema
    result = daily_arrivals_stream(spark, path, schema, str(tmp_path / "cp"),
                                   str(tmp_path / "out"), max_files_per_trigger=1)
    whole = daily_change_counts(first_arrivals(spark.read.parquet(path)))
    assert rows_of(result) == rows_of(whole)
    assert result.filter("n_late > n_changes").count() == 0


def test_days_worked_out_by_hand(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _changes(spark, (1, 1, 1, 2), (1, 1, 1, 2), (1, 2, 23, 24), (2, 1, 25, 25), (3, 1, 26, 0.5)).write.parquet(landing)
    result = daily_arrivals_stream(spark, landing, _changes(spark).schema, str(tmp_path / "cp"), str(tmp_path / "out"))
    # A delay of exactly a day is not late; the repeated delivery of line 1 counts once.
    assert rows_of(result) == [(dt.date(2025, 5, 1), 2, 0, 86_400), (dt.date(2025, 5, 2), 2, 1, 90_000)]


def test_old_files_that_land_late_are_counted(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), (str(tmp_path / "cp"), str(tmp_path / "out"))
    schema = _changes(spark).schema
    _changes(spark, (1, 1, 1, 1)).write.parquet(landing)
    daily_arrivals_stream(spark, landing, schema, *state)
    _changes(spark, (2, 1, 1, 1)).write.mode("append").parquet(landing)
    newest = max((tmp_path / "landing").glob("*.parquet"), key=os.path.getmtime)
    month_ago = os.path.getmtime(newest) - 30 * 86_400
    os.utime(newest, (month_ago, month_ago))
    assert rows_of(daily_arrivals_stream(spark, landing, schema, *state)) == [(dt.date(2025, 5, 1), 2, 0, 3600)]


def test_rewritten_tables(spark, tmp_path):
    schema = _changes(spark).schema
    def replace(*rows):
        pq.write_table(_changes(spark, *rows).toArrow(), tmp_path / "utterances.parquet")
    replace((1, 1, 1, 1))
    assert rows_of(jobs.daily_arrivals(spark, str(tmp_path)), ["n_changes"]) == [(1,)]
    replace((1, 1, 1, 1), (2, 1, 2, 1), (3, 1, 2, 1))
    assert rows_of(jobs.daily_arrivals(spark, str(tmp_path)), ["n_changes"]) == [(3,)]

    # In a folder, what was counted cannot be taken back.
    landing, state = tmp_path / "landing", (str(tmp_path / "cp"), str(tmp_path / "out"))
    landing.mkdir()
    pq.write_table(_changes(spark, (1, 1, 1, 1)).toArrow(), landing / "batch 1.parquet")
    daily_arrivals_stream(spark, str(landing), schema, *state)
    later = os.path.getmtime(landing / "batch 1.parquet") + 60
    os.utime(landing / "batch 1.parquet", (later, later))
    with pytest.raises(ValueError, match="batch"):
        daily_arrivals_stream(spark, str(landing), schema, *state)
