"""The jobs over sample tables, and over tables with nulls and repeated rows."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from dramatis.llm import jobs, pii

TABLES = {
    jobs.archive_pages: "pages", jobs.near_duplicate_documents: "documents", jobs.personal_data_report: "documents",
    jobs.document_tokens: "documents", jobs.near_duplicate_embeddings: "embeddings",
    jobs.document_languages: "documents", jobs.document_quality: "documents", jobs.document_shards: "documents",
}


@pytest.mark.parametrize("job", TABLES, ids=lambda job: job.__name__)
def test_one_row_for_each_input_row(spark, odd_tables, job):
    result = job(spark, odd_tables)
    assert result.count() == spark.read.parquet(f"{odd_tables}/{TABLES[job]}.parquet").count()


def test_every_document_is_packed(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    packed = jobs.packed_sequences(spark, odd_tables)
    assert packed.filter("piece = 0").count() == docs.count()
    assert jobs.chat_documents(spark, odd_tables).count() > 0


def test_personal_data_digests(spark, small_tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    for r in jobs.personal_data_report(spark, small_tables).collect():
        spans = pii.find_spans(texts[r.doc_id])
        places = lambda chosen: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in chosen)
        certain = [s for s in spans if s.kind in pii.CERTAIN]
        assert r.spans == places(spans)
        assert r.base_sha256 == hashlib.sha256(places(certain).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.kind == k for s in spans) for k in pii.CERTAIN]


def test_packed_tokens_are_the_tokenizers(spark, small_tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    lengths = {r.doc_id: r.total for r in jobs.packed_sequences(spark, small_tables).groupBy("doc_id")
               .agg({"length": "sum"}).toDF("doc_id", "total").collect()}
    found = library.encode_batch([r.text or "" for r in docs], add_special_tokens=False)
    assert lengths == {r.doc_id: len(e.ids) + 1 for r, e in zip(docs, found)}
