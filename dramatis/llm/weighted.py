"""Document fingerprints by consistent weighted sampling, with built-in expressions only.

The terms of a text are its lower-cased words, weighted by how often they occur. Each of the
samples that make up a fingerprint draws, for every term, two gamma variates and a uniform one from
a hash of the term; they turn the term's weight into a value, and the term with the smallest value
is sampled together with the step that its weight lies on. Two texts draw alike wherever they share
a term and its step, so a sample agrees with a chance equal to the generalised Jaccard similarity of
the texts: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Samples in a fingerprint; a likeness has a standard error of 1 / (2 * sqrt(SAMPLES)) at most.
SAMPLES = 48
# Samples drawn side by side. More would make a method too large for Java to compile.
BLOCK = 8
# A 64-bit number holds a sample: its value, in steps of 2 ** -36 up to 8, and 24 bits of its identity.
IDENTITY_BITS = 24
VALUE_STEPS = 2.0 ** 36
# A 64-bit number holds a term: a hash of the word and, in the lowest bits, how often it occurs.
COUNT_BITS = 24
MAX_COUNT = (1 << COUNT_BITS) - 1
# Documents that are put in order together, on average, and the fewest such ranges.
ROWS_PER_RANGE = 20_000
MIN_RANGES = 256


def weighted_terms(texts: DataFrame, text: str, terms: str) -> DataFrame:
    """Add ``terms``: a number for each different word of the column ``text`` and how often it occurs.

    The count is in the lowest bits and a hash of the word in the others. A text without words has one
    empty word, so that such texts are alike.
    """
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    words = F.when(F.size(words) == 0, F.array(F.lit(""))).otherwise(words)
    hashes = F.sort_array(F.transform(words, lambda word: F.shiftleft(F.xxhash64(word), COUNT_BITS)))
    starts = F.filter(F.sequence(F.lit(0), F.size("_hashes") - 1),
                      lambda i: (i == 0) | (F.get("_hashes", i) != F.get("_hashes", i - 1)))
    ends = F.concat(F.slice("_starts", 2, F.size("_starts")), F.array(F.size("_hashes")))
    found = F.zip_with("_starts", ends, lambda start, end: F.get("_hashes", start).bitwiseOR(
        F.least(end - start, F.lit(MAX_COUNT)).cast("bigint")))
    return (texts.withColumn("_hashes", hashes).withColumn("_starts", starts).withColumn(terms, found)
            .drop("_hashes", "_starts"))


def draw(seed: Column, log_weight: Column, sample: int) -> Column:
    """The value of a term in one sample, with the term's identity in the lowest bits.

    With r and c from Gamma(2, 1) and b uniform, the weight w lies on step t = floor(ln w / r + b)
    and has the value c / exp(r * (t - b + 1)).
    """
    first = F.xxhash64(seed, F.lit(sample))
    second = F.xxhash64(first)
    third = F.xxhash64(second)

    def gamma(bits: Column) -> Column:
        low, high = bits.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(bits, 32)
        return -F.ln((low + F.lit(0.5)) * (high + F.lit(0.5)) * F.lit(2.0 ** -64))

    r, c = gamma(first), gamma(second)
    b = F.shiftrightunsigned(third, 32) * F.lit(2.0 ** -32)
    step = F.floor(log_weight / r + b)
    value = F.least(c * F.exp(r * (b - step - 1)), F.lit(7.99))
    identity = third.bitwiseXOR(step).bitwiseAND((1 << IDENTITY_BITS) - 1)
    return F.shiftleft((value * F.lit(VALUE_STEPS)).cast("bigint"), IDENTITY_BITS).bitwiseOR(identity)


def weighted_samples(pairs: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """The sampled identities of the terms ``own`` and ``edited`` of each row, which ``keys`` tell apart.

    A term that occurs equally often in both is drawn once for both. Terms are drawn in the task that has
    the row, so only samples move.
    """
    shares = F.array(F.struct(F.lit(1).alias("side"), F.array_except("own", "edited").alias("terms")),
                     F.struct(F.lit(2).alias("side"), F.array_except("edited", "own").alias("terms")),
                     F.struct(F.lit(3).alias("side"), F.array_intersect("own", "edited").alias("terms")))
    blocks = math.ceil(samples / BLOCK)
    log_weight = F.ln(F.col("term").bitwiseAND(MAX_COUNT).cast("double"))
    word = F.shiftrightunsigned("term", COUNT_BITS)
    drawn = (pairs.select(*keys, F.explode(shares).alias("s"))
             .select(*keys, "s.side", F.explode("s.terms").alias("term"))
             .select(*keys, "side", word.alias("word"), log_weight.alias("log_weight"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
             .withColumn("seed", F.xxhash64("word", "block"))
             .withColumns({f"s{i}": draw(F.col("seed"), F.col("log_weight"), i) for i in range(BLOCK)}))
    least = [F.min(F.when(F.col("side") != other, F.col(f"s{i}"))).alias(f"{name}{i}")
             for name, other in (("own", 2), ("edited", 1)) for i in range(BLOCK)]
    identity = lambda name: F.array(*[F.col(f"{name}{i}").bitwiseAND((1 << IDENTITY_BITS) - 1).cast("int")
                                      for i in range(BLOCK)]).alias(name)
    parts = F.array_sort(F.collect_list(F.struct("block", identity("own"), identity("edited")))).alias("parts")
    whole = lambda name: F.slice(F.flatten(f"parts.{name}"), 1, samples).alias(name)
    return (drawn.groupBy(*keys, "block").agg(*least).groupBy(*keys).agg(parts)
            .select(*keys, whole("own"), whole("edited")))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of samples that agree, an estimate of the generalised Jaccard similarity."""
    agree = F.zip_with(a, b, lambda x, y: x == y)
    return F.size(F.filter(agree, lambda same: same)) / F.size(a)


def as_text(samples: Column | str) -> Column:
    """A fingerprint as hexadecimal digits, six for each sample."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 6, "0")), "")


def _ranges(docs: DataFrame, rows_per_range: int) -> tuple[Column, int]:
    """An expression for the range of ids that ``doc_id`` lies in, and how many there are.

    The ends of the ranges are quantiles, found by halving: 16 steps are enough for 65,536 ranges.
    """
    steps = max(MIN_RANGES, math.ceil(docs.count() / rows_per_range) - 1).bit_length()
    count = 1 << steps
    ends = docs.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [i / count for i in range(1, count)], 0.25 / count)
    ends = F.lit(sorted(int(end) for end in ends) or [0])
    return F.aggregate(F.lit([1 << i for i in reversed(range(steps))]), F.lit(0), lambda at, step: F.when(
        F.try_element_at(ends, at + step) <= F.col("doc_id"), at + step).otherwise(at)), count


def with_next(docs: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``next_text``: the text of the document with the next smaller id; the last one has the first's.

    ``docs`` is ``(doc_id, text)``. Ranges of ids are put in order apart from each other. Each also
    holds a copy of the document that follows its last one, marked ``guest``. ``place`` is the order
    within a ``range``. Rows that share an id go by their texts, and rows without one come last.
    """
    found, count = _ranges(docs, rows_per_range)
    docs = docs.withColumn("range", found)
    heads = {r["range"]: r["head"] for r in
             docs.select("doc_id", "range").groupBy("range").agg(F.max("doc_id").alias("head")).collect()}
    filled = sorted(heads)
    above = dict(zip(filled, filled[1:] + filled[:1]))
    of_range = lambda values, kind: F.get(F.lit([values.get(r, -1) for r in range(count)]).cast(f"array<{kind}>"), F.col("range"))
    known = {r: head for r, head in heads.items() if head is not None}
    named = F.get(F.lit([r in known for r in range(count)]), F.col("range"))
    first = F.when(named, F.col("doc_id") == of_range(known, "bigint")).otherwise(True)
    guests = (docs.filter(first).groupBy("range").agg(F.min("text").alias("text"))
              .select(F.lit(None).cast("bigint").alias("doc_id"), "text", of_range(above, "int").alias("range"),
                      F.lit(True).alias("guest")))
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    return (docs.withColumn("guest", F.lit(False)).unionByName(guests)
            .withColumn("place", F.row_number().over(order)).withColumn("next_text", F.lead("text").over(order)))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        samples: int = SAMPLES, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Fingerprints of all texts and of an edited version of each, to see how edits move them.

    The edited text has its last third (``floor(n_chars / 3)`` characters) replaced by as many from the
    start of the next document by descending id, or by all of it if it is shorter. Returns ``doc_id,
    n_chars, edited_sha256``, the samples ``own``, ``edited`` and ``next`` of the text, the edited
    text and the next document's text.

    NULL and empty texts are alike and have no words; each repeated row is answered; rows that share an
    id follow each other by their texts, and rows without an id come last; an empty table gives an empty
    result; other columns are ignored.
    """
    rows = with_next(docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                                 F.coalesce(F.col(text_col), F.lit("")).alias("text")), rows_per_range)
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - cut), F.substring("next_text", F.lit(1), cut))
    rows = (rows.withColumn("n_chars", F.char_length("text"))
            .withColumn("edited_text", F.when(~F.col("guest"), edited)).drop("next_text")
            .withColumn("digest", F.unhex(F.sha2(F.col("edited_text").cast("binary"), 256))))
    rows = weighted_terms(weighted_terms(rows, "text", "own"), "edited_text", "edited")
    # Of a copied document only its own fingerprint is asked for.
    rows = rows.withColumn("edited", F.coalesce("edited", F.array().cast("array<bigint>")))
    keys = ["range", "place", "guest", "doc_id", "n_chars", "digest"]
    return (weighted_samples(rows, keys, samples)
            .withColumn("next", F.lead("own").over(Window.partitionBy("range").orderBy("place")))
            .filter(~F.col("guest"))
            .select("doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), F.lower(F.hex("digest")).alias("edited_sha256"),
                    "own", "edited", "next"))
