"""Quality measures against plain counts, and what the token bands reject."""

import os
import random
import re

from pyspark.sql import functions as F

from dramatis.llm import fertility

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, lang string, kept string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_base_counts(spark):
    rng = random.Random(9)
    texts = [None, "", " \n ", "a b"] + ["".join(rng.choices(["a", "b ", "c\n", " ", "#", "é ", "\t", "dd e\n"], k=rng.randint(1, 150))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    for r in fertility.quality_rules(docs, VOCABULARY).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id])
        assert not (r.kept and r.base_failed)


def test_bands(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    labels = spark.read.parquet(f"{small_tables}/labels.parquet")
    judged = fertility.quality_rules(docs, VOCABULARY).join(labels, "doc_id").filter("not base_failed")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.35


def test_scripts_and_empty_table(spark):
    assert [fertility.script_of(t) for t in ("Straße", "Привет", "你好", "123")] == ["latin", "cyrillic", "han", "other"]
    assert fertility.quality_rules(spark.createDataFrame([], SCHEMA), VOCABULARY).collect() == []
