"""The range-split context window equals one window over each whole character."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dramatis.operators import characters
from dramatis.plans import jobs
from tests.helpers import rows_of


def _whole_window(targets, k):
    previous = (Window.partitionBy("script_id", "character").orderBy("line_no")
                .rowsBetween(-k, -1))
    return targets.withColumn("context", F.collect_list("text").over(previous))


@pytest.mark.parametrize("k,chunk_lines", [(2, 7), (3, 1), (2, 10_000), (5, 3)])
def test_ranges_match_whole_window(spark, small_tables, k, chunk_lines):
    targets = jobs.line_targets(spark, small_tables).cache()
    got = characters.character_context(targets, k=k, chunk_lines=chunk_lines)
    assert got.columns == targets.columns + ["context"]
    assert rows_of(got) == rows_of(_whole_window(targets, k))


def test_gaps_and_sparse_ranges(spark):
    # One character with far-apart lines (empty ranges between them) and one with a single line.
    rows = [(1, n, "A", f"t{n}") for n in (0, 1, 50, 51, 52, 400, 1000)] + [(1, 5, "B", "b")]
    targets = spark.createDataFrame(rows, "script_id long, line_no long, character string, "
                                          "text string")
    got = {(r.character, r.line_no): r.context
           for r in characters.character_context(targets, k=2, chunk_lines=10).collect()}
    assert got[("A", 0)] == []
    assert got[("A", 50)] == ["t0", "t1"]
    assert got[("A", 52)] == ["t50", "t51"]
    assert got[("A", 400)] == ["t51", "t52"]
    assert got[("A", 1000)] == ["t52", "t400"]
    assert got[("B", 5)] == []
