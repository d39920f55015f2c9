"""Language identification in two steps: the family first, then the language within it.

Related languages are hard to tell apart, and a model for all languages spends its weights on the
easy differences. Here one set of linear support vector machines tells families apart, and within
a family every pair of languages has a machine of its own; the language that wins most of its
pairs is the answer. Features are hashed sequences of three and four bytes of the lower-cased
text. Machines are trained by MLlib on a bounded sample of labelled texts and applied to whole
texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramatis.session import materialize

# Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
FEATURES = 4096
# Labelled texts of each language that the machines are trained on, at most (on average).
TRAIN_ROWS = 500
# Characters of the extra training row that shows what a short text looks like.
SNIPPET = 150
MAX_LANGUAGES = 500
# Training rows per task. A step of the fit is short, so many small tasks would cost more than the step.
ROWS_PER_TASK = 2_000
# Bytes that are hashed at a time.
_CHUNK = 1 << 20


def family(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def byte_features(text: str, features: int = FEATURES) -> np.ndarray:
    """Counts of hashed three- and four-byte sequences of the lower-cased text, of length 1."""
    octets = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(features)
    for start in range(0, len(octets), _CHUNK):
        b = octets[start:start + _CHUNK + 3].astype(np.uint32)
        three = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
        three, four = three[:_CHUNK], (three[:-1] + b[3:] * np.uint32(0x27D4EB2F))[:_CHUNK]
        for hashes in (three, four):
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount((mixed >> np.uint32(8)) % np.uint32(features), minlength=features)
    return counts / max(1.0, float(np.linalg.norm(counts)))


class Machines:
    """One-versus-one linear machines between the members of one group."""

    def __init__(self, members: list[str], pairs: list[tuple[int, int]], weights: np.ndarray, offsets: np.ndarray):
        self.members, self.pairs, self.weights, self.offsets = members, pairs, weights, offsets

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """The winner and how clearly it beats its closest rival, 0.5 to 1."""
        if not self.pairs:
            return self.members[0], 1.0
        margins = self.weights @ features + self.offsets
        wins, sums = np.zeros(len(self.members)), np.zeros(len(self.members))
        for (a, b), margin in zip(self.pairs, margins):
            wins[a if margin > 0 else b] += 1
            sums[a] += margin
            sums[b] -= margin
        best = int(np.lexsort((sums, wins))[-1])
        closest = min(m if a == best else -m for (a, b), m in zip(self.pairs, margins) if best in (a, b))
        return self.members[best], float(1 / (1 + np.exp(-2 * max(0.0, closest))))


class LanguageModel:
    """Machines between families and, for each family, between its languages."""

    def __init__(self, families: Machines | None, languages: dict[str, Machines]):
        self.families, self.languages = families, languages

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of one text; ``und`` and 0 without a letter or without a model."""
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        features = byte_features(text)
        name, sure = self.families.decide(features)
        lang, within = self.languages[name].decide(features)
        return lang, sure * within


def _fit_machines(rows: DataFrame, column: str, members: list[str]) -> Machines:
    pairs, weights, offsets = list(combinations(range(len(members)), 2)), [], []
    for a, b in pairs:
        both = (rows.filter(F.col(column).isin(members[a], members[b]))
                .select("features", (F.col(column) == members[a]).cast("double").alias("label")))
        fitted = LinearSVC(regParam=1e-4, maxIter=30, standardization=False).fit(both)
        weights.append(fitted.coefficients.toArray())
        offsets.append(fitted.intercept)
    return Machines(members, pairs, np.array(weights), np.array(offsets))


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  train_rows: int = TRAIN_ROWS, seed: int = 7) -> LanguageModel:
    """Train on a sample of about ``train_rows`` texts of each language, chosen by a hash.

    Rows without a language or text do not count. A snippet of each sampled text is a training
    row of its own, so that short texts are known too. Without labelled rows the model says
    ``und`` for every text.
    """
    rows = (labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
            .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    counts = {r.lang: r["count"] for r in
              labelled.filter(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang"))
              .count().limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not counts:
        return LanguageModel(None, {})
    shares = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, train_rows / n))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) / 1_000_000

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs, found = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            for i, text in enumerate(texts):
                middle = max(0, len(text) // 2 - SNIPPET // 2)
                found += [byte_features(text), byte_features(text[middle:middle + SNIPPET])]
            yield pa.record_batch([pa.array(np.repeat(np.array(langs, object), 2), pa.string()),
                                   pa.array(found, pa.list_(pa.float64()))], ["lang", "features"])

    families = F.create_map(*[F.lit(v) for lang in counts for v in (lang, family(lang))])
    tasks = ceil(2 * sum(min(n, train_rows) for n in counts.values()) / ROWS_PER_TASK)
    # The draw goes by the text, so copies come together; one of them is enough.
    sample = materialize(rows.filter(draw < shares[F.col("lang")]).dropDuplicates(["lang", "text"])
                         .mapInArrow(features, "lang string, features array<double>")
                         .withColumn("family", families[F.col("lang")]).repartition(tasks), "language_sample")
    seen = sorted(r.lang for r in sample.select("lang").distinct().collect())
    if not seen:
        return LanguageModel(None, {})
    by_family: dict[str, list[str]] = {}
    for lang in seen:
        by_family.setdefault(family(lang), []).append(lang)
    training = sample.select("lang", "family", array_to_vector("features").alias("features"))
    return LanguageModel(_fit_machines(training, "family", sorted(by_family)),
                         {name: _fit_machines(training, "lang", langs) for name, langs in by_family.items()})


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every whole text, from the text alone.

    ``score`` is from 0 to 1. A text that is NULL or has no letter is ``und`` with score 0;
    repeated rows are each answered; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x features numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, lang_pred string, score double"))


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """``docs`` with the language of each whole text in ``lang_col``; all else stays as it is."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x features numbers
    text_at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shared.value.predict(t.as_py())[0] for t in batch.column(text_at)], pa.string())
            columns = [found if i == lang_at else c for i, c in enumerate(batch.columns)]
            yield pa.record_batch(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
