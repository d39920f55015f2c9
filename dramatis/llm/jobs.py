"""The operators applied to a folder of tables, with their production settings.

Each job takes a session and the folder that holds ``<table>.parquet`` and returns a DataFrame.
Tokenizer files lie in the folder that the environment variable ``TOKENIZER_DIR`` names, which
must exist on every node.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dramatis.llm import (bpe, chat, fertility, language, packing, pii, search, sharding, simhash, vectors, warc,
                          weighted, whitening)
from dramatis.session import checkpoint_root
from dramatis.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, each payload once, and list the records read back."""
    path = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, folder, "pages"), path)
    return (warc.read_archives(spark, path)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints are within two bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, distance=2)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of the certain kinds and digests of all places."""
    found = pii.personal_data(_table(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["kind"].isin(*pii.CERTAIN))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in pii.CERTAIN]
    return found.select("doc_id", *counts, F.sha2(places(certain), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return bpe.token_digests(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def chat_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all conversations that are not snapshots of longer ones."""
    return chat.format_conversations(_table(spark, folder, "conversations"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label with a cosine of at least 0.93, linked and grouped."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.93)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    Documents whose ``crc32(doc_id)`` is divisible by five are held out of training, so that
    accuracy can be measured on them.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit_languages(docs.filter(~held_out))
    return (language.identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return fertility.quality_rules(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order in 24 shards whose row counts differ by at most one."""
    return (sharding.shuffle_to_shards(_table(spark, folder, "documents"), shards=24)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first eight whitened components.

    ``deviation`` is NULL where it does not fit 64 bits.
    """
    found = whitening.whitened_components(_table(spark, folder, "embeddings"), components=8)
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, and how alike they are."""
    found = weighted.edited_fingerprints(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", "edited_sha256", weighted.as_text("own").alias("fingerprint"),
                        weighted.as_text("edited").alias("edited_fingerprint"),
                        weighted.likeness("own", "edited").alias("near_edited"),
                        weighted.likeness("own", "next").alias("near_next"))
