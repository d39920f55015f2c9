"""Jobs over a made-up corpus in which one screenplay is delivered as lines and two as uploads."""

from __future__ import annotations

import datetime as dt

import pytest

from dramatis.plans import jobs
from tests.helpers import rows_of

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    line = lambda line_id, no, speaker, text, version=1, deleted=False, at=AT: (
        line_id, 1, 1, no, speaker, text, "en", version, deleted, at, at, "batch")
    tables = {
        "utterances": ([line(10, 1, "ANNIE (V.O.)", "I am happy."), line(11, 2, "Bob", "Sad."),
                        line(11, 2, "Bob", "Happy!", 2, at=AT + 2 * DAY), line(12, 3, None, "Ann waves."),
                        line(13, 4, "Bob", "Gone."), line(13, 4, None, None, 2, True)],
                       "line_id bigint, script_id bigint, scene_no bigint, line_no bigint, speaker string, "
                       "text string, lang string, version int, is_deleted boolean, written_at timestamp, "
                       "ingested_at timestamp, source_file string"),
        "script_files": ([(1, 1, "a", AT, "Ann: Never read, lines win."),
                          (2, 2, "b", AT, "INT. ROOM\nCid: So happy!"), (3, 2, "b", AT + DAY, "  \n"),
                          (4, 2, "b", AT + 2 * DAY, "INT. ROOM\nCid: So happy!\nCid: Yes.")],
                         "file_id bigint, script_id bigint, file_name string, uploaded_at timestamp, body string"),
        "cast_members": ([(1, 1, "Ann", ["Annie"], 1, "f"), (2, 1, "Bob", None, 2, "m")],
                         "char_id bigint, script_id bigint, name string, aliases array<string>, billing int, gender string"),
        "emotion_terms": ([(1, "happy", "en", "emotion", "joy", 2)],
                          "term_id bigint, term string, lang string, kind string, emotion string, weight bigint"),
        "emotions": ([("positive", None), ("joy", "positive")], "emotion string, parent string"),
        "annotations": ([(1, 10, 1, 1, "Ann", "joy", 2.0, 5, AT + DAY), (2, 11, 1, 2, "Bob", "joy", 0.5, 5, AT + DAY)],
                        "ann_id bigint, line_id bigint, script_id bigint, line_no bigint, character string, "
                        "emotion string, intensity double, annotator_id bigint, annotated_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_lines_of_both_kinds(spark, corpus):
    assert rows_of(jobs.screenplay_lines(spark, corpus), ["script_id", "line_no", "scene_no", "speaker", "text"]) == [
        (1, 1, 1, "ANNIE", "I am happy."), (1, 2, 1, "Bob", "Happy!"), (1, 3, 1, None, "Ann waves."),
        (2, 1, 1, "Cid", "So happy!"), (2, 2, 1, "Cid", "Yes.")]


def test_profiles_of_both_kinds(spark, corpus):
    assert rows_of(jobs.character_profile(spark, corpus)) == [
        (1, "Ann", "joy", 2, 1.0, 2.0), (1, "Bob", "joy", 1, 2.0, 2.0), (2, "Cid", "joy", 2, 1.0, 2.0)]


def test_scenes_and_arcs(spark, corpus):
    assert rows_of(jobs.scene_emotions(spark, corpus)) == [
        (1, 1, "joy", 3, 4.0, round(4 / 3, 6), 1.0), (2, 1, "joy", 2, 2.0, 1.0, 1.0)]
    # Lines 1 to 3 in ten parts: floor(10 * (n - 1) / 3).
    assert rows_of(jobs.emotion_arcs(spark, corpus).filter("script_id = 1")) == [
        (1, "Ann", 0, "joy", 1, 2.0), (1, "Ann", 6, "joy", 1, 0.0), (1, "Bob", 3, "joy", 1, 2.0)]


def test_labels_of_an_edited_text_are_no_gold(spark, corpus):
    assert rows_of(jobs.gold_intensities(spark, corpus)) == [(1, 1, "Ann", "joy", 2.0)]


@pytest.mark.parametrize("name", ["character_context", "character_profile", "dominant_emotions", "gold_intensities",
                                  "scene_emotions", "line_targets"])
def test_no_job_broadcasts_the_copies_of_all_casts(spark, corpus, name):
    plan = getattr(jobs, name)(spark, corpus)._jdf.queryExecution().executedPlan().toString()
    salted = [line for line in plan.splitlines() if "Join" in line and "_salt" in line]
    assert salted and not [line for line in salted if "Broadcast" in line]


def test_blank_uploads_are_no_revisions(spark, corpus):
    assert rows_of(jobs.upload_revisions(spark, corpus)) == [(2, 4, 2, 2, 1, 1, 0)]


def test_a_saved_model_labels_every_target(spark, corpus, tmp_path):
    path = str(tmp_path / "model")
    jobs.train_emotion_model(spark, corpus, path)
    first, again = (rows_of(jobs.predicted_emotions(spark, corpus, path)) for _ in range(2))
    assert first == again and [r[:3] for r in first] == [
        (1, 1, "Ann"), (1, 2, "Bob"), (1, 3, "Ann"), (2, 1, "Cid"), (2, 2, "Cid")]
    # The only label gives joy an intensity of 2.
    assert first[0][3:] == ("joy", 2.0)
