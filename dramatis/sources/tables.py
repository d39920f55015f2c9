"""Parquet tables of a screenplay corpus.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Readers select only the
columns a job needs so Parquet prunes the rest at the scan, and leave filters to the callers so
Catalyst can push them into the scan as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The tables a corpus consists of, with the columns each one carries.
TABLES = {
    "scripts": ["script_id", "title", "series_id", "episode_no", "genre", "lang",
                "release_year", "origin", "added_at"],
    "script_files": ["file_id", "script_id", "file_name", "uploaded_at", "body"],
    "utterances": ["line_id", "script_id", "scene_no", "line_no", "speaker", "text", "lang",
                   "version", "is_deleted", "written_at", "ingested_at", "source_file"],
    "cast_members": ["char_id", "script_id", "name", "aliases", "billing", "gender"],
    "emotion_terms": ["term_id", "term", "lang", "kind", "emotion", "weight"],
    "emotions": ["emotion", "parent", "valence", "arousal", "label_zh"],
    "annotators": ["annotator_id", "handle", "native_lang", "joined_at", "is_expert"],
    "annotations": ["ann_id", "line_id", "script_id", "line_no", "character", "emotion",
                    "intensity", "annotator_id", "annotated_at"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``name`` from ``folder``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    return df
