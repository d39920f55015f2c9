"""The corpus pipeline from documents to packed sequences."""

import pytest

import corpus_pipeline
from dramatis.llm import pii


def test_each_stage_keeps_its_promise(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] == counts[-2] > 500
    assert not any(pii.find_spans(r.text) for r in docs.select("text").collect())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_any_language(spark, label):
    rows = [(1, "A plain sentence.", label), (2, "漢字", label), (3, "12 + 3 = 15", label), (4, "", label), (5, None, label)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.identify_language(spark, docs, "").collect())) == rows[:2]


def test_rows_without_an_id_or_repeated(spark, small_tables):
    good = corpus_pipeline.apply_quality_rules(spark, spark.read.parquet(f"{small_tables}/documents.parquet"), "")
    one, other = (good.filter(f"lang = '{lang}' and n_chars > 1000").orderBy("doc_id").first().text for lang in ("en", "de"))
    rows = [(None, one), (None, one), (1, one), (1, one), (2, one), (3, other), (4, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "de" if t == other else "en", None, None, "x") for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        counts.append(docs.count())
    assert counts == [6, 6, 5, 5]
    assert sorted(str(r.doc_id) for r in docs.collect()) == ["1", "1", "3", "None", "None"]
