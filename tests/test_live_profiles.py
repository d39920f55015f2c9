"""Live character profiles equal the batch job after every batch, however the changes arrive."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from dramatis.streaming.profiles import live_profiles_stream
from tests.helpers import rows_of

SCHEMA = ("line_id bigint, version int, is_deleted boolean, script_id bigint, scene_no bigint, line_no bigint, "
          "speaker string, text string")


@pytest.fixture
def small_world(spark):
    """A made-up cast of one screenplay and a made-up lexicon."""
    cast = spark.createDataFrame([(1, "Ann", None), (1, "Bob", ["Bobby"])],
                                 "script_id bigint, name string, aliases array<string>")
    terms = spark.createDataFrame([("happy", "emotion", "joy", 2), ("glad", "emotion", "joy", 1),
                                   ("not", "negator", None, 1)],
                                  "term string, kind string, emotion string, weight bigint")
    return cast, terms


def test_edits_deletions_and_late_versions(spark, tmp_path, small_world):
    landing = tmp_path / "landing"
    landing.mkdir()

    def deliver(name, *rows):
        """Made-up changes of lines: (line, version, speaker, text); no text deletes the line."""
        table = spark.createDataFrame([(line, version, text is None, 1, 0, line, speaker, text)
                                       for line, version, speaker, text in rows], SCHEMA).toArrow()
        pq.write_table(table, landing / f"{name}.parquet")
        return rows_of(live_profiles_stream(
            spark, str(landing), spark.createDataFrame([], SCHEMA).schema, *small_world,
            str(tmp_path / "checkpoint"), str(tmp_path / "counts"), batches_per_total=2),
            ["character", "n_targets", "mean_score", "max_score"])

    assert deliver("a", (1, 1, "Ann", "So happy"), (2, 1, "Ann", "glad"), (3, 1, None, "Bobby is glad")) == [
        ("Ann", 2, 1.5, 2.0), ("Bob", 1, 1.0, 1.0)]
    # The highest score goes with the edit that takes it away; the mention of Bob is deleted.
    assert deliver("b", (1, 2, "Ann", "not happy"), (3, 2, None, None)) == [("Ann", 2, 0.5, 1.0)]
    # A late lower version and a repeated delivery change nothing; the deleted line comes back.
    assert deliver("c", (1, 1, "Ann", "So happy"), (2, 1, "Ann", "glad"), (3, 3, "Bob", "Hm")) == [
        ("Ann", 2, 0.5, 1.0), ("Bob", 1, 0.0, 0.0)]
    # Version 3 arrives before version 2, and the line changes hands.
    assert deliver("d", (2, 3, "Bob", "happy happy")) == [("Ann", 1, 0.0, 0.0), ("Bob", 2, 2.0, 4.0)]
    assert deliver("e", (2, 2, "Ann", "happy"), (1, 3, None, None)) == [("Bob", 2, 2.0, 4.0)]
