"""Screenplay character emotion recognition on Spark.

The library turns screenplays (raw uploads or segmented line logs), cast lists, an emotion
lexicon and rater labels into per-character emotion scores, label-quality reports and learned
models. Every step is a DataFrame transformation, so the same code runs on a laptop and on a
cluster; see ``README.md`` for the jobs and how to run them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
