"""Held-out accuracy of language identification."""

import random

from pyspark.sql import functions as F

from dramatis.llm import jobs, language


def test_held_out_accuracy(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, small_tables).join(docs, "doc_id").filter("held_out")
    right, sure = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right >= 0.97 and 0 <= sure <= 1


def test_odd_texts(spark):
    rng = random.Random(2)
    words = {"en": "the and of with this", "de": "der und nicht ist ein", "fr": "le est dans une pour", "xx": "qo zu ki ju wy"}
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(list(words) * 20)]
    rows += [(900, None, "en"), (901, "text", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert sorted(model.languages) == ["germanic", "romance", "xx"]
    asked = [(1, "Das ist nicht der ein und", "x"), (1, "LE EST DANS UNE", "x"), (2, None, "x"), (3, "", "x"), (4, "12 :-)", "x"), (6, "½ ② ²", "x"), (5, "the of with " * 200_000, "x")]
    docs = spark.createDataFrame(asked, "doc_id bigint, text string, score string")
    got = sorted((r.doc_id, r.lang_pred) for r in language.identify_languages(docs, model).collect())
    assert got == [(1, "de"), (1, "fr"), (2, "und"), (3, "und"), (4, "und"), (5, "en"), (6, "und")]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    model = language.fit_languages(empty)
    assert model.predict("text") == ("und", 0.0)
    assert language.identify_languages(empty, model).collect() == []
