"""Characters named in narration, with expected rows worked out by hand."""

from dramatis.operators import characters


def test_names_match_whole_tokens_of_their_own_screenplay(spark):
    cast = spark.createDataFrame(
        [(1, "Ann", ["Annie"]), (1, "Mary Lou ", None), (1, "李雷", ["阿雷"]), (2, "Bob", [])],
        "script_id bigint, name string, aliases array<string>")
    texts = ["Anna waits.", "ANN, called Annie, sits.", "Mary  Lou and Ann leave.", "Mary, Lou leaves.",
             "李雷走了。", "Bob waits.", None, ""]
    lines = spark.createDataFrame(
        [(1, n, n, 1, None, text) for n, text in enumerate(texts)] + [(2, 20, 0, 1, None, "Bob and Ann.")],
        "script_id bigint, line_id bigint, line_no bigint, scene_no bigint, speaker string, text string")
    got = characters.character_targets(lines, characters.cast_names(cast)).collect()
    assert sorted((r.script_id, r.line_no, r.character, r.via) for r in got) == [
        (1, 1, "Ann", "mention"), (1, 2, "Ann", "mention"), (1, 2, "Mary Lou", "mention"),
        (1, 4, "李雷", "mention"), (2, 0, "Bob", "mention")]
