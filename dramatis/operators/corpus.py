"""From raw text to lines and terms.

``lines`` is the common shape every later step reads: one row per line of a screenplay with
``script_id, line_id, line_no, scene_no, speaker, text``. ``speaker`` is NULL for narration and
``line_id`` is NULL when the source has no stable line ids (raw uploads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramatis.functions.text import blank, ngrams, strip_space, tokens
from dramatis.operators.characters import name_key

# Scene headings: Chinese "第N场" (Arabic or Chinese numerals) and English sluglines.
SCENE_PATTERN = r"^\s*(第.{1,6}场|INT\.|EXT\.|INT/EXT\.)"
# Dialogue: a name, an ASCII or full-width colon, then the speech. The name is short, since narration
# has colons too; a bracketed suffix does not count, and with one such as (V.O.) any length will do.
SPEAKER_PATTERN = (r"^\s*([^:：]{1,20}?(?:\s*[（(][^:：）)]*[）)])?|[^\s:：][^:：]*?\([A-Z][A-Z.' ]*\))"
                   r"\s*[:：]\s*(.*)$")
# Whatever stands before the first colon, to be looked up in the cast.
PREFIX_PATTERN = r"^([^:：]+)[:：]"
# Lines that carry no content: transitions and page markers.
SKIP_PATTERN = r"^\s*(FADE IN|FADE OUT|FADE TO BLACK|CUT TO|DISSOLVE TO|SMASH CUT TO)\s*[:.]?\s*$|^\s*-\s*\d+\s*-\s*$"
# A speaker cue on its own indented line: upper-case name, optional (V.O.)/(O.S.)/(CONT'D).
CUE_PATTERN = r"^\s{2,}[A-Z][A-Z .'\-]{0,29}(\s*\([A-Z.' ]+\))?\s*$"
# Voice-over and similar suffixes of a speaker name, ASCII or full-width brackets.
SPEAKER_SUFFIX = r"\s*[（(][^）)]*[）)]\s*$"

LINE_COLUMNS = ["script_id", "line_id", "line_no", "scene_no", "speaker", "text"]


def clean_speaker(c) -> F.Column:
    """Speaker name without surrounding space or a voice-over suffix; NULL when blank."""
    name = strip_space(F.regexp_replace(strip_space(c), SPEAKER_SUFFIX, ""))
    return F.when(blank(name), F.lit(None).cast("string")).otherwise(name)


def dialogue_lines(df: DataFrame, script: str, line: str, speaker: str, text: str,
                   scene: str | None = None, line_id: str | None = None) -> DataFrame:
    """Map any table of dialogue turns onto ``lines``.

    Rows with NULL or blank text are dropped; a blank speaker becomes NULL (narration); speaker
    names lose surrounding space and voice-over suffixes. Without a scene column ``scene_no``
    is 0. The caller guarantees that ``(script, line)`` is unique.
    """
    return (df.filter(~blank(F.col(text)))
            .select(F.col(script).cast("bigint").alias("script_id"),
                    (F.col(line_id).cast("bigint") if line_id
                     else F.lit(None).cast("bigint")).alias("line_id"),
                    F.col(line).cast("bigint").alias("line_no"),
                    (F.col(scene).cast("bigint") if scene else F.lit(0).cast("bigint"))
                    .alias("scene_no"),
                    clean_speaker(F.col(speaker)).alias("speaker"),
                    F.col(text).cast("string").alias("text")))


def latest_uploads(script_files: DataFrame) -> DataFrame:
    """The most recent upload of each screenplay that has content (a re-upload is a revision).

    Uploads whose body is NULL or white space only were lost in transfer; they never replace
    an earlier upload with content.
    """
    return (script_files.filter(~blank("body"))
            .groupBy("script_id")
            .agg(F.max_by(F.struct("file_id", "body"), F.struct("uploaded_at", "file_id"))
                 .alias("f"))
            .select("script_id", "f.file_id", "f.body"))


def segment_scripts(scripts: DataFrame, scene_pattern: str = SCENE_PATTERN,
                    speaker_pattern: str = SPEAKER_PATTERN, names: DataFrame | None = None) -> DataFrame:
    """Split raw screenplays ``(script_id, body)`` into ``lines``.

    ``line_no`` is the 0-based physical line, after removing a byte-order mark and treating
    CRLF, CR and LF alike. Blank lines, scene headings, transitions and page markers are
    dropped, leaving gaps. ``scene_no`` counts headings so far; lines before the first heading
    are scene 0. ``NAME: text`` (ASCII or full-width colon) is dialogue, and so is a line right
    after an indented upper-case speaker cue; anything else is narration. A long name counts if it
    carries a suffix such as (V.O.) or is among the cast's ``names`` (``script_id, key``, as
    :func:`~dramatis.operators.characters.cast_names` gives them).

    A body is one row, so its lines are born in one task; the window that numbers scenes and
    finds cues is partitioned by screenplay and holds one screenplay's lines.
    """
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    scripts = scripts.filter(F.col("body").isNotNull())
    if names is None:
        scripts = scripts.withColumn("names", F.array().cast("array<string>"))
    else:
        # The names of all casts grow with the corpus: never broadcast them.
        cast = names.groupBy("script_id").agg(F.collect_set("key").alias("names")).hint("merge")
        scripts = scripts.join(cast, "script_id", "left")
    prefix = F.regexp_extract("raw", PREFIX_PATTERN, 1)
    raw = (scripts
           .select("script_id", "names", F.posexplode(F.split(body, r"\r\n|\r|\n")).alias("line_no", "raw"))
           .select("script_id", F.col("line_no").cast("bigint").alias("line_no"), "raw",
                   F.coalesce(F.array_contains("names", name_key(clean_speaker(prefix))), F.lit(False))
                   .alias("credited")))
    in_order = Window.partitionBy("script_id").orderBy("line_no")
    is_heading = F.col("raw").rlike(scene_pattern)
    is_cue = F.col("raw").rlike(CUE_PATTERN)
    marked = (raw
              .withColumn("heading", is_heading.cast("int"))
              .withColumn("scene_no", F.sum("heading").over(
                  in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
              .withColumn("cue", F.lag(F.when(is_cue, F.col("raw")), 1).over(in_order))
              .filter((F.col("heading") == 0) & ~blank("raw") & ~F.col("raw").rlike(SKIP_PATTERN)
                      & ~is_cue))
    short = F.col("raw").rlike(speaker_pattern)
    said = F.when(short, F.regexp_extract("raw", speaker_pattern, 1)).otherwise(prefix)
    speech = (F.when(short, F.regexp_extract("raw", speaker_pattern, 2))
              .otherwise(F.regexp_replace("raw", PREFIX_PATTERN + r"\s*", "")))
    has_colon = short | F.col("credited")
    lines = marked.select(
        "script_id", F.lit(None).cast("bigint").alias("line_id"), "line_no", "scene_no",
        F.when(F.col("cue").isNotNull(), clean_speaker(F.col("cue")))
        .when(has_colon, clean_speaker(said)).alias("speaker"),
        F.when(F.col("cue").isNull() & has_colon, speech)
        .otherwise(strip_space("raw")).alias("text"))
    return lines.filter(~blank("text")).select(*LINE_COLUMNS)


def line_terms(lines: DataFrame, max_n: int = 1, keys: list[str] | None = None) -> DataFrame:
    """One row per token n-gram occurrence of each line, for ``n`` in ``1..max_n``.

    Output: the key columns, ``pos`` (1-based index of the first token), ``n`` and ``term``
    (tokens joined by one space). The text column is tokenized once and dropped before the
    explode, so exploded rows carry only keys.
    """
    keys = keys or ["script_id", "line_no"]
    toks = lines.select(*keys, tokens("text").alias("toks"))
    per_n = F.array(*[F.struct(F.lit(n).alias("n"), ngrams("toks", n).alias("grams"))
                      for n in range(1, max_n + 1)])
    return (toks.select(*keys, F.explode(per_n).alias("g"))
            .select(*keys, "g.n", F.posexplode("g.grams").alias("pos", "term"))
            .select(*keys, (F.col("pos") + 1).alias("pos"), "n", "term"))


def upload_revisions(script_files: DataFrame) -> DataFrame:
    """What changed between consecutive uploads of the same screenplay.

    Every upload with content (see :func:`latest_uploads`) is segmented on its own; an upload is compared with the previous
    upload of its screenplay (by ``uploaded_at``, then ``file_id``) as two multisets of
    ``(speaker, text)`` lines, so moved lines count as kept and an edited line as one removed
    and one added. Output, one row per upload that has a predecessor: ``script_id, file_id,
    previous_file_id, n_lines, n_previous_lines, n_added, n_removed``.

    Each upload is segmented in its own task (a body is one row); the comparison groups by
    upload pair and line, so no screenplay's uploads are gathered in one place.
    """
    uploads = script_files.filter(~blank("body"))
    order = Window.partitionBy("script_id").orderBy("uploaded_at", "file_id")
    pairs = (uploads.select("script_id", "file_id", "uploaded_at")
             .withColumn("previous_file_id", F.lag("file_id").over(order))
             .filter(F.col("previous_file_id").isNotNull())
             .select("script_id", "file_id", "previous_file_id"))
    # Segment each upload under its own key, then count identical lines per upload.
    lines = (segment_scripts(uploads.select(F.col("file_id").alias("script_id"), "body"))
             .withColumnRenamed("script_id", "file_id"))
    # A cleaned speaker is never empty, so '' can stand for narration and keep the join keys
    # non-NULL (NULL never equals NULL in a join).
    counts = (lines.groupBy("file_id", F.coalesce("speaker", F.lit("")).alias("speaker"), "text")
              .agg(F.count(F.lit(1)).alias("n")))
    current = pairs.join(counts, "file_id")
    previous = (pairs.join(counts.withColumnRenamed("file_id", "previous_file_id")
                           .withColumnRenamed("n", "n_prev"), "previous_file_id"))
    both = current.join(previous, ["script_id", "file_id", "previous_file_id", "speaker", "text"],
                        "full_outer")
    diff = (both.groupBy("script_id", "file_id", "previous_file_id")
            .agg(F.sum(F.coalesce("n", F.lit(0))).alias("n_lines"),
                 F.sum(F.coalesce("n_prev", F.lit(0))).alias("n_previous_lines"),
                 F.sum(F.greatest(F.coalesce("n", F.lit(0)) - F.coalesce("n_prev", F.lit(0)),
                                  F.lit(0))).alias("n_added"),
                 F.sum(F.greatest(F.coalesce("n_prev", F.lit(0)) - F.coalesce("n", F.lit(0)),
                                  F.lit(0))).alias("n_removed")))
    # Pairs whose uploads both segment to nothing still get a row.
    return (pairs.join(diff, ["script_id", "file_id", "previous_file_id"], "left")
            .select("script_id", "file_id", "previous_file_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_lines", "n_previous_lines", "n_added", "n_removed")]))
