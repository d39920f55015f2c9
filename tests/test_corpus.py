"""Tokenizing, segmentation and targeting edge cases, and independence from partitioning."""

from pyspark.sql import functions as F

from dramatis.functions.text import blank, ngrams, strip_space, tokens
from dramatis.operators import characters, corpus
from dramatis.sources.tables import read_table
from tests.helpers import rows_of


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_tokens_mixed_text(spark):
    text = F.lit("Ann说：I'm SO happy，真的!! 42岁")
    assert _one(spark, tokens(text)) == ["ann", "说", "：", "i", "'", "m", "so", "happy", "，",
                                         "真", "的", "!", "!", "42", "岁"]
    assert _one(spark, tokens(F.lit(None).cast("string"))) == []


def test_ngrams_shorter_than_n(spark):
    toks = F.array(F.lit("a"), F.lit("b"))
    assert _one(spark, ngrams(toks, 2)) == ["a b"]
    assert _one(spark, ngrams(toks, 3)) == []
    assert _one(spark, ngrams(F.array().cast("array<string>"), 1)) == []


def test_unicode_white_space(spark):
    # Ideographic and no-break spaces count as white space.
    assert _one(spark, strip_space(F.lit("　小林  "))) == "小林"
    assert _one(spark, blank(F.lit("　 \t"))) is True
    assert _one(spark, blank(F.lit(" x "))) is False


def test_segmentation_edge_cases(spark):
    # A byte-order mark, CRLF, bare CR and LF endings in one body.
    body = "\ufeff序幕旁白。\r\n第一场 夜 内\r\n\r\n阿梅 ：你好\rFADE IN:\n- 3 -\n" \
           "INT. OFFICE - DAY\n      BOB\n  Where is it?\nBob (V.O.): here"
    lines = corpus.segment_scripts(spark.createDataFrame(
        [(1, body), (2, None), (3, "")], "script_id long, body string"))
    assert rows_of(lines, ["script_id", "line_no", "scene_no", "speaker", "text"]) == [
        (1, 0, 0, None, "序幕旁白。"),        # before the first heading: scene 0
        (1, 3, 1, "阿梅", "你好"),            # space before a full-width colon
        (1, 8, 2, "BOB", "Where is it?"),     # speaker cue on its own indented line
        (1, 9, 2, "Bob", "here"),             # voice-over suffix removed
    ]
    empty = corpus.segment_scripts(spark.createDataFrame([], "script_id long, body string"))
    assert empty.count() == 0


def test_long_speaker_names(spark):
    long = "Featherstonehaugh-Cholmondeley"
    body = (f"CHRISTOPHERSON (V.O.): Hello\n{long}: Good day\n{long} (aside): Hm\nALEXANDRA {long.upper()} (O.S.): Wait\n"
            "On the door hangs a note that says: closed\nBob (whispering loudly): Hi")
    scripts = spark.createDataFrame([(1, body), (2, f"{long}: Good day")], "script_id long, body string")
    cast = spark.createDataFrame([(1, long, None)], "script_id long, name string, aliases array<string>")
    lines = corpus.segment_scripts(scripts, names=characters.cast_names(cast))
    assert rows_of(lines, ["script_id", "line_no", "speaker", "text"]) == [
        (1, 0, "CHRISTOPHERSON", "Hello"),
        (1, 1, long, "Good day"),
        (1, 2, long, "Hm"),
        (1, 3, f"ALEXANDRA {long.upper()}", "Wait"),
        (1, 4, None, "On the door hangs a note that says: closed"),
        (1, 5, "Bob", "Hi"),
        (2, 0, None, f"{long}: Good day"),     # not in this screenplay's cast
    ]


def test_one_name_in_two_screenplays(spark):
    lines = spark.createDataFrame([
        (1, 1, 1, "Ann", "Hello."), (1, 2, 1, None, "Ann waves."),
        (2, 1, 1, "Bob", "Hi."), (2, 2, 1, None, "Ann is not here."),
    ], "script_id long, line_no long, scene_no long, speaker string, text string")
    lines = lines.withColumn("line_id", F.lit(None).cast("bigint"))
    roster = characters.character_roster(lines)
    names = roster.select("script_id", "character", characters.name_key("character").alias("key"))
    got = rows_of(characters.character_targets(lines, names), ["script_id", "line_no",
                                                               "character", "via"])
    # Screenplay 2 has no Ann in its roster, so its narration names nobody.
    assert got == [(1, 1, "Ann", "speaker"), (1, 2, "Ann", "mention"), (2, 1, "Bob", "speaker")]


def test_dialogue_lines(spark):
    # A generic dialogue table with its own column names, made up for this test.
    turns = spark.createDataFrame([
        (7, 1, " Ann ", "Hello."),
        (7, 2, "", "The door opens."),
        (7, 3, "BOB (V.O.)", "Later."),
        (7, 4, "小林（画外音）", "走吧。"),
        (7, 5, "Ann", "   "),
        (7, 6, None, None),
    ], "episode int, turn int, role string, said string")
    lines = corpus.dialogue_lines(turns, script="episode", line="turn", speaker="role",
                                  text="said")
    assert lines.columns == ["script_id", "line_id", "line_no", "scene_no", "speaker", "text"]
    assert rows_of(lines) == [
        (7, None, 1, 0, "Ann", "Hello."),
        (7, None, 2, 0, None, "The door opens."),
        (7, None, 3, 0, "BOB", "Later."),
        (7, None, 4, 0, "小林", "走吧。"),
    ]
