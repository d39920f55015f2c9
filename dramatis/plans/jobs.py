"""End-to-end jobs over a corpus folder.

Each job takes a session and the folder that holds the corpus tables (``<folder>/<table>.parquet``)
and returns a DataFrame; only small tables, such as the lexicon's emotions, are read while a plan
is built. They compose the operators in :mod:`dramatis.operators` the way a scheduled pipeline
would.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dramatis.operators import (candidates, characters, corpus, ingest, labels, layout, reliability, scoring,
                                smoothing)
from dramatis.session import checkpoint_root, materialize
from dramatis.sources.tables import read_table, table_path
from dramatis.streaming.arrivals import daily_arrivals_stream, source_key
from dramatis.streaming.profiles import live_profiles_stream


UPLOAD_COLUMNS = ["file_id", "script_id", "uploaded_at", "body"]


# --- ingestion -------------------------------------------------------------------------------

def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts per landing batch of the utterance change log."""
    return ingest.batch_quality_report(read_table(spark, folder, "utterances"))


def daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Line changes per UTC day of edit time, computed by a restartable stream.

    Checkpoint and result live under ``spark.checkpoint.dir``, in a folder named after the
    source, so running the job again resumes the same stream. A table that is a single file
    starts anew when the file is replaced; in a folder, files are only ever added.
    """
    source = table_path(folder, "utterances")
    schema = spark.read.parquet(source).schema
    base = f"{checkpoint_root(spark)}/daily_arrivals/{source_key(spark, source)}"
    return daily_arrivals_stream(spark, source, schema, f"{base}/checkpoint", f"{base}/result")


def current_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The latest live version of every line, mapped to the common ``lines`` shape."""
    live = ingest.current_lines(read_table(spark, folder, "utterances"),
                                ["script_id", "scene_no", "line_no", "speaker", "text"])
    return corpus.dialogue_lines(live, "script_id", "line_no", "speaker", "text",
                                 scene="scene_no", line_id="line_id")


def screenplay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every screenplay, whichever way its text arrives.

    Lines of the change log win: they are edited and labelled. Uploads are segmented only for
    screenplays without any current line.
    """
    delivered = current_lines(spark, folder)
    uploads = corpus.latest_uploads(read_table(spark, folder, "script_files", UPLOAD_COLUMNS))
    only_uploaded = uploads.join(delivered.select("script_id").distinct(), "script_id", "left_anti")
    names = characters.cast_names(read_table(spark, folder, "cast_members"))
    return delivered.unionByName(corpus.segment_scripts(only_uploaded, names=names))


# --- labels ----------------------------------------------------------------------------------

def _clean(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    leaves = labels.leaf_emotions(read_table(spark, folder, "emotions"))
    return labels.clean_annotations(read_table(spark, folder, "annotations"), leaves), leaves


def clean_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, current rater labels."""
    return _clean(spark, folder)[0]


def annotator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise rater agreement per leaf emotion."""
    clean, leaves = _clean(spark, folder)
    return labels.annotator_agreement(clean, leaves, read_table(spark, folder, "emotions"))


def annotator_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each rater against the consensus of the others."""
    clean, leaves = _clean(spark, folder)
    return labels.annotator_quality(clean, leaves, read_table(spark, folder, "annotators"))


def stale_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Clean labels whose line changed after labelling."""
    clean, _ = _clean(spark, folder)
    return labels.stale_labels(clean, read_table(spark, folder, "utterances"))


def reliable_labels(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each labelled target shows each emotion, raters trusted by how reliable they prove.

    Each rater's rates are written to ``tables/rater_rates-*`` under the checkpoint folder.
    """
    shown, rates = reliability.reliable_labels(*_clean(spark, folder))
    materialize(rates, "rater_rates")
    return shown.withColumnRenamed("script_id", "screenplay_id").select(
        "screenplay_id", "line_no", "character", "emotion", "n_raters", "p_shown")


# --- lexicon scoring -------------------------------------------------------------------------

def normalized_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The emotion lexicon, one weighted entry per normalized term and emotion."""
    return scoring.normalized_lexicon(read_table(spark, folder, "emotion_terms"))


def line_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets of all screenplay lines: speakers resolved to cast names, plus named characters."""
    cast = read_table(spark, folder, "cast_members")
    lines = characters.resolve_speakers(screenplay_lines(spark, folder), cast)
    return characters.character_targets(lines, characters.cast_names(cast))


def target_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse lexicon scores of every target, with the immediate negator/intensifier rule."""
    terms = read_table(spark, folder, "emotion_terms")
    return scoring.lexicon_scores(line_targets(spark, folder), scoring.normalized_lexicon(terms),
                                  scoring.modifier_terms(terms))


def character_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per screenplay, character and emotion: targets, mean and maximum lexicon score."""
    terms = read_table(spark, folder, "emotion_terms")
    lexicon = scoring.normalized_lexicon(terms)
    targets = line_targets(spark, folder)
    scores = scoring.lexicon_scores(targets, lexicon, scoring.modifier_terms(terms))
    return scoring.character_profile(targets, scores, scoring.lexicon_emotions(lexicon))


def _content_key(table: DataFrame) -> str:
    """A short text that changes with the rows of a table, whatever their order."""
    total = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))
    return hashlib.sha1(str(tuple(table.agg(F.count(F.lit(1)), total).first())).encode()).hexdigest()[:12]


def live_character_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles like :func:`character_profile`, kept current by a restartable stream of line changes.

    Only the change log counts, not uploads. State and counts live under ``spark.checkpoint.dir``,
    in a folder named after the source, the cast and the lexicon: running the job again reads only
    what landed since, and a changed cast or lexicon starts it anew.
    """
    source = table_path(folder, "utterances")
    cast = read_table(spark, folder, "cast_members", ["script_id", "name", "aliases"])
    terms = read_table(spark, folder, "emotion_terms", ["term", "kind", "emotion", "weight"])
    key = "-".join([source_key(spark, source), _content_key(cast), _content_key(terms)])
    base = f"{checkpoint_root(spark)}/live_character_profiles/{key}"
    profiles = live_profiles_stream(spark, source, spark.read.parquet(source).schema, cast, terms,
                                    f"{base}/checkpoint", f"{base}/counts")
    return profiles.withColumnRenamed("script_id", "screenplay_id")


def dominant_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """One emotion label per target (``neutral`` below the threshold)."""
    terms = read_table(spark, folder, "emotion_terms")
    targets = line_targets(spark, folder)
    scores = scoring.lexicon_scores(targets, scoring.normalized_lexicon(terms),
                                    scoring.modifier_terms(terms))
    return scoring.dominant_emotion(targets, scores)


def scene_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """The emotional make-up of every scene of the current lines, from lexicon scores."""
    terms = read_table(spark, folder, "emotion_terms")
    lexicon = scoring.normalized_lexicon(terms)
    targets = line_targets(spark, folder)
    scores = scoring.lexicon_scores(targets, lexicon, scoring.modifier_terms(terms), ["scene_no"])
    return scoring.scene_emotions(targets, scores, scoring.lexicon_emotions(lexicon))


def emotion_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Each character's lexicon emotions across ten equal parts of their screenplay."""
    terms = read_table(spark, folder, "emotion_terms")
    lexicon = scoring.normalized_lexicon(terms)
    targets = scoring.add_segments(line_targets(spark, folder), screenplay_lines(spark, folder))
    scores = scoring.lexicon_scores(targets, lexicon, scoring.modifier_terms(terms), ["segment"])
    return scoring.emotion_arcs(targets, scores, scoring.lexicon_emotions(lexicon))


def smoothed_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest emotion of every target given the character's lines before and after."""
    terms = read_table(spark, folder, "emotion_terms")
    lexicon = scoring.normalized_lexicon(terms)
    targets = materialize(line_targets(spark, folder), "line_targets")
    scores = scoring.lexicon_scores(targets, lexicon, scoring.modifier_terms(terms))
    return smoothing.smoothed_emotions(targets, scores, scoring.lexicon_emotions(lexicon))


# --- characters ------------------------------------------------------------------------------

def resolved_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Screenplay lines with speakers resolved to credited cast names."""
    cast = read_table(spark, folder, "cast_members")
    return characters.resolve_speakers(screenplay_lines(spark, folder), cast)


def character_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Characters of each screenplay with their line counts; silent cast members included."""
    return characters.character_roster(resolved_lines(spark, folder),
                                       read_table(spark, folder, "cast_members"))


def character_context(spark: SparkSession, folder: str) -> DataFrame:
    """Targets with the texts of the character's two previous targets."""
    return characters.character_context(line_targets(spark, folder), k=2)


def segmented_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw screenplay uploads (latest revision each) split into scenes, speakers and lines."""
    uploads = corpus.latest_uploads(read_table(spark, folder, "script_files",
                                               UPLOAD_COLUMNS))
    return corpus.segment_scripts(uploads, names=characters.cast_names(read_table(spark, folder, "cast_members")))


def screenplay_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the newest uploads by a layout model that adapts to all of them."""
    uploads = corpus.latest_uploads(read_table(spark, folder, "script_files", UPLOAD_COLUMNS))
    return layout.lay_out(uploads, layout.fit_layout(uploads))


def upload_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines added and removed between consecutive uploads of each screenplay."""
    return corpus.upload_revisions(read_table(spark, folder, "script_files",
                                              UPLOAD_COLUMNS))


def uploaded_line_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets of the segmented uploads, speakers resolved against the cast list."""
    cast = read_table(spark, folder, "cast_members")
    lines = characters.resolve_speakers(segmented_lines(spark, folder), cast)
    return characters.character_targets(lines, characters.cast_names(cast))


def line_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Every token n-gram (up to the longest lexicon term) of every current line."""
    lexicon = normalized_lexicon(spark, folder)
    longest = lexicon.agg(F.max("n_tokens")).first()[0] or 1
    return corpus.line_terms(current_lines(spark, folder), max_n=int(longest),
                             keys=["script_id", "line_id", "line_no"])


# --- learning --------------------------------------------------------------------------------

def _current_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Consensus of the labels that were given to the text as it stands now."""
    clean, leaves = _clean(spark, folder)
    stale = labels.stale_labels(clean, read_table(spark, folder, "utterances")).select("line_id", "ann_id")
    return labels.consensus_labels(clean.join(stale, ["line_id", "ann_id"], "left_anti"), leaves)


def _gold_for(spark: SparkSession, folder: str, targets: DataFrame) -> DataFrame:
    consensus = _current_consensus(spark, folder)
    keys = targets.select("line_id", "script_id", "line_no", "character").distinct()
    return (consensus.join(keys, ["line_id", "character"])
            .select("script_id", "line_no", "character", "emotion", "intensity"))


def gold_intensities(spark: SparkSession, folder: str) -> DataFrame:
    """Consensus intensity per current target and leaf emotion, keyed like the scores."""
    return _gold_for(spark, folder, line_targets(spark, folder))


def lexicon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that raters' labels tie to an emotion where the lexicon sees none."""
    terms = read_table(spark, folder, "emotion_terms")
    lexicon = scoring.normalized_lexicon(terms)
    targets = materialize(line_targets(spark, folder), "line_targets")
    scores = scoring.lexicon_scores(targets, lexicon, scoring.modifier_terms(terms))
    return candidates.lexicon_candidates(targets, _gold_for(spark, folder, targets), scores, lexicon)


def emotion_recognition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of the lexicon scorer and of learned models, per emotion.

    Screenplays are split 80/20 by id; the model is fit on the training screenplays' labelled
    targets and both methods are scored on the test screenplays' consensus labels. The model
    starts from the lexicon score (one weight per emotion) and learns corrections from line
    and context n-grams; the lexicon scorer reads the line alone.
    """
    from dramatis.operators import learning

    terms = read_table(spark, folder, "emotion_terms")
    # Targets with context feed training, both test scorings and the gold keys: write them
    # once to the shared checkpoint folder instead of recomputing the line pipeline four times.
    targets = materialize(learning.split_by_script(
        characters.character_context(line_targets(spark, folder))), "split_targets")
    gold = learning.split_by_script(_gold_for(spark, folder, targets))
    train, test = (targets.filter(F.col("split") == "train"),
                   targets.filter(F.col("split") == "test"))
    test_gold = gold.filter(F.col("split") == "test")
    # Sparse lexicon scores feed the training prior, the test prior and the lexicon evaluation.
    lexicon_scores = materialize(learning.split_by_script(scoring.lexicon_scores(
        targets, scoring.normalized_lexicon(terms), scoring.modifier_terms(terms))),
        "lexicon_scores")
    train_prior = lexicon_scores.filter(F.col("split") == "train")
    test_prior = lexicon_scores.filter(F.col("split") == "test")
    models = learning.fit_emotions(train, gold.filter(F.col("split") == "train"), train_prior)
    model_scores = learning.predict_emotions(models, test, test_prior)
    return (learning.evaluate(test_prior, test_gold).withColumn("method", F.lit("lexicon"))
            .unionByName(learning.evaluate(model_scores, test_gold)
                         .withColumn("method", F.lit("model")))
            .select("method", "emotion", "n_gold", "rmse", "mae", "precision", "recall", "f1"))


def _model_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Targets with context and their lexicon scores, written once for training and prediction."""
    terms = read_table(spark, folder, "emotion_terms")
    targets = materialize(characters.character_context(line_targets(spark, folder)), "model_targets")
    scores = scoring.lexicon_scores(targets, scoring.normalized_lexicon(terms), scoring.modifier_terms(terms))
    return targets, materialize(scores, "model_scores")


def train_emotion_model(spark: SparkSession, folder: str, path: str,
                        inputs: tuple[DataFrame, DataFrame] | None = None) -> None:
    """Fit the emotion model on every labelled target and save it in the new folder ``path``."""
    from dramatis.operators import learning

    targets, scores = inputs or _model_inputs(spark, folder)
    learning.fit_emotions(targets, _gold_for(spark, folder, targets), scores).write().save(path)


def predicted_emotions(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """One learned emotion label and score per target, ``neutral`` below the threshold.

    ``model`` is the folder of a saved model; left out, one is trained on the folder's own labels
    and saved under the checkpoint folder first.
    """
    from pyspark.ml import PipelineModel

    from dramatis.operators import learning

    targets, scores = inputs = _model_inputs(spark, folder)
    if model is None:
        model = f"{checkpoint_root(spark)}/models/{uuid.uuid4().hex}"
        train_emotion_model(spark, folder, model, inputs)
    return scoring.dominant_emotion(targets, learning.predict_emotions(PipelineModel.load(model), targets, scores))


def negation_scope_learning(spark: SparkSession, folder: str) -> DataFrame:
    """Contexts that reverse or weaken emotion words, learned from rater labels."""
    from dramatis.operators import negation

    terms = read_table(spark, folder, "emotion_terms")
    consensus = _current_consensus(spark, folder)
    lines = current_lines(spark, folder).select("line_id", "text")
    return negation.negation_scope(lines, consensus, scoring.normalized_lexicon(terms),
                                   scoring.modifier_terms(terms))
