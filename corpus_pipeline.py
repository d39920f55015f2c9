"""From raw documents to packed training sequences.

Five stages run one after the other over the ``documents`` table: language identification,
quality rules, near-duplicate removal, redaction of personal data, and packing. Each stage reads
what the one before it wrote, so a failed run loses one stage at most.

Rows need not have an id, nor one of their own. Texts without an id never count as duplicates of
others; rows that share an id are one document to the near-duplicate stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dramatis.llm import fertility, language, packing, pii, simhash
from dramatis.llm.jobs import tokenizer_file
from dramatis.session import materialize
from dramatis.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; texts without a letter go.

    Languages are learned from the rows that name one. Where none does, ``lang`` stays as it is.
    """
    model = language.fit_languages(docs.filter(F.col("lang") != language.UNKNOWN))
    if model.families is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.label_languages(docs, model).filter(F.col("lang") != language.UNKNOWN)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return fertility.keep_good(docs, tokenizer_file("piece_bpe_32k.model"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    known = docs.filter(F.col("doc_id").isNotNull())
    groups = simhash.near_duplicates(known, shingle_words=3, distance=2)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return (known.join(first, "doc_id", "left_semi").select(*docs.columns)
            .unionByName(docs.filter(F.col("doc_id").isNull())))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count characters anew."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
