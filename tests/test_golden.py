"""Two small screenplays followed from raw text to lines, targets, scores, labels and metrics.

Screenplay 1 is Chinese, screenplay 2 English. The expected values were worked out by hand from
the rules each operator documents.
"""

from __future__ import annotations

import pytest

from dramatis.operators import characters, corpus
from tests.helpers import row_order, rows_of

SCREENPLAY_ZH = "\n".join([
    "第1场 客厅",
    "小林：今天真开心，太开心了！",
    "阿梅：小林，我很害怕。",
    "",
    "小林看着阿梅。",
    "第2场 街道",
    "阿梅：我又生气又难过。",
    "小林：我不开心。",
])
SCREENPLAY_EN = "\n".join([
    "INT. KITCHEN",
    "Ann: I am HAPPY.",
    "Bob: Anna said: hello.",
])
LEXICON = [("开心", "joy", 1), ("happy", "joy", 1), ("害怕", "fear", 2), ("生气", "anger", 1),
           ("难过", "sadness", 1)]
EMOTIONS = ["anger", "fear", "joy", "sadness"]


@pytest.fixture(scope="module")
def lines(spark):
    scripts = spark.createDataFrame([(1, SCREENPLAY_ZH), (2, SCREENPLAY_EN)],
                                    "script_id long, body string")
    return corpus.segment_scripts(scripts).cache()


@pytest.fixture(scope="module")
def targets(lines):
    roster = characters.character_roster(lines)
    names = roster.select("script_id", "character",
                          characters.name_key("character").alias("key"))
    return characters.character_targets(lines, names).cache()


def test_segmentation(lines):
    assert rows_of(lines, ["script_id", "line_no", "scene_no", "speaker", "text"]) == sorted([
        (1, 1, 1, "小林", "今天真开心，太开心了！"),
        (1, 2, 1, "阿梅", "小林，我很害怕。"),
        (1, 4, 1, None, "小林看着阿梅。"),
        (1, 6, 2, "阿梅", "我又生气又难过。"),
        (1, 7, 2, "小林", "我不开心。"),
        (2, 1, 1, "Ann", "I am HAPPY."),
        (2, 2, 1, "Bob", "Anna said: hello."),
    ], key=row_order)


def test_roster(lines):
    assert rows_of(characters.character_roster(lines)) == sorted([
        (1, "小林", 2, 1), (1, "阿梅", 2, 2), (2, "Ann", 1, 1), (2, "Bob", 1, 2)], key=row_order)


def test_targets(targets):
    # The addressee of line 2 is not a target; narration names both characters; Anna is not Ann.
    assert rows_of(targets, ["script_id", "line_no", "character", "via"]) == sorted([
        (1, 1, "小林", "speaker"), (1, 2, "阿梅", "speaker"), (1, 4, "小林", "mention"),
        (1, 4, "阿梅", "mention"), (1, 6, "阿梅", "speaker"), (1, 7, "小林", "speaker"),
        (2, 1, "Ann", "speaker"), (2, 2, "Bob", "speaker")], key=row_order)


def test_context(targets):
    context = characters.character_context(targets, k=2)
    got = {(r.script_id, r.line_no, r.character): r.context for r in context.collect()}
    assert got[(1, 7, "小林")] == ["今天真开心，太开心了！", "小林看着阿梅。"]
    assert got[(1, 1, "小林")] == []
    assert got[(2, 2, "Bob")] == []
