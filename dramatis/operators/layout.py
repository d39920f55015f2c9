"""Recognising the layout of raw screenplays: which line is a heading, a cue, speech or narration.

Rules that look at one line fail where a line means what its neighbours make of it: a line in capitals
is a speaker's cue before speech, but a shout inside it. Here every line first gets a shape (blank,
capitals, in brackets, indented and so on), and a hidden Markov model finds the likeliest kinds behind
the shapes of a whole screenplay. The model starts from how screenplays are usually laid out and adapts
to the corpus: in each round every screenplay adds its expected counts of kinds and of steps between
them, and only those sums leave the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramatis.functions.text import strip_space
from dramatis.operators.corpus import SCENE_PATTERN, SKIP_PATTERN, SPEAKER_PATTERN, clean_speaker
from dramatis.session import materialize

KINDS = ("blank", "heading", "dialogue", "cue", "speech", "direction", "narration")
SHAPES = ("blank", "heading", "dialogue", "brackets", "capitals", "text")
ROUNDS = 8
# How many lines the usual layout counts for against what is seen in the corpus.
PRIOR_LINES = 200.0
# A cue is not longer than this.
CUE_CHARS = 50

# How often one kind follows another in the usual layout, in hundredths. Where nothing is said a step is
# rare, but a speech or a direction never comes without a cue before it.
_FOLLOWS = {
    "start": {"heading": 50, "narration": 20, "blank": 20, "dialogue": 10},
    "blank": {"blank": 10, "heading": 15, "dialogue": 20, "cue": 30, "narration": 25},
    "heading": {"blank": 50, "narration": 25, "dialogue": 20, "cue": 5},
    "dialogue": {"dialogue": 50, "narration": 20, "blank": 20, "heading": 10},
    "cue": {"speech": 85, "direction": 15},
    "speech": {"speech": 25, "direction": 5, "blank": 40, "cue": 10, "narration": 10, "heading": 5, "dialogue": 5},
    "direction": {"speech": 90, "blank": 10},
    "narration": {"narration": 25, "blank": 30, "dialogue": 25, "cue": 10, "heading": 10},
}
# What each kind looks like.
_LOOKS = {
    "blank": {"blank": 100}, "heading": {"heading": 100}, "dialogue": {"dialogue": 100}, "cue": {"capitals": 100},
    "speech": {"text": 94, "capitals": 4, "dialogue": 2}, "direction": {"brackets": 100},
    "narration": {"text": 85, "brackets": 12, "capitals": 2, "dialogue": 1},
}
# Of lines of a kind, how many are flush, indented, and indented less than the line before. By definition
# the last ends a speech.
_INDENTS = {"cue": (0.1, 0.8, 0.1), "speech": (0.1, 0.9, 0.0), "direction": (0.1, 0.9, 0.0)}
_HEADING, _SKIP, _SPEAKER = re.compile(SCENE_PATTERN), re.compile(SKIP_PATTERN), re.compile(SPEAKER_PATTERN)
_BRACKETS = re.compile(r"\s*[(（][^()（）]*[)）]\s*$")
_BRACKETS_AT_END = re.compile(r"\s*[(（][^()（）]*[)）]$")


@dataclass
class LayoutModel:
    """Chances of the first kind, of each step between kinds, and of each shape for a kind."""

    start: np.ndarray
    steps: np.ndarray
    shapes: np.ndarray


def _usual_counts() -> np.ndarray:
    """Prior counts, one row per kind and a first one for the start: steps to each kind, then shapes."""
    counts = np.zeros((len(KINDS) + 1, len(KINDS) + 3 * len(SHAPES)))
    for i, kind in enumerate(("start", *KINDS)):
        for after in KINDS if kind in ("cue", "speech", "direction") else set(KINDS) - {"speech", "direction"}:
            counts[i, KINDS.index(after)] += 0.01
        for after, share in _FOLLOWS[kind].items():
            counts[i, KINDS.index(after)] += share
        for shape, share in _LOOKS.get(kind, {}).items():
            at = len(KINDS) + 3 * SHAPES.index(shape)
            counts[i, at:at + 3] += share * np.array(_INDENTS.get(kind, (0.8, 0.1, 0.1)))
    return counts * PRIOR_LINES / 100


def _model(counts: np.ndarray) -> LayoutModel:
    steps, shapes = counts[:, :len(KINDS)], counts[1:, len(KINDS):]
    steps = steps / steps.sum(axis=1, keepdims=True)
    return LayoutModel(steps[0], steps[1:], shapes / shapes.sum(axis=1, keepdims=True))


def body_lines(body: str) -> list[tuple[int, str]]:
    """Numbered lines of a body without its byte-order mark, transitions and page numbers.

    What is left out does not interrupt a speech.
    """
    lines = re.split(r"\r\n|\r|\n", body.removeprefix("\ufeff"))
    return [(i, line) for i, line in enumerate(lines) if not _SKIP.match(line)] or [(0, "")]


def _shape(line: str) -> str:
    text = line.strip()
    if not text:
        return "blank"
    if _HEADING.match(line):
        return "heading"
    if _BRACKETS.match(line):
        return "brackets"
    name = _BRACKETS_AT_END.sub("", text)
    if len(text) <= CUE_CHARS and name.upper() == name != name.lower() and not re.search(r"[:：,，。;!?]", text):
        return "capitals"
    return "dialogue" if _SPEAKER.match(line) else "text"


def line_shapes(lines: list[tuple[int, str]]) -> list[int]:
    """The shape of each line: three times its place in ``SHAPES``, plus 1 if it is indented.

    Plus 2 instead if it is indented less than the line before it, unless that one was in capitals.
    """
    shapes, before = [], 0
    for _, line in lines:
        shape = _shape(line)
        if shape == "blank":
            shapes.append(0)
            continue
        indent = len(line) - len(line.lstrip())
        shapes.append(3 * SHAPES.index(shape) + (2 if indent < before else int(indent >= 2)))
        before = 0 if shape == "capitals" else indent
    return shapes


def expected_counts(model: LayoutModel, shapes: np.ndarray) -> np.ndarray:
    """Expected steps and shapes by kind in one screenplay, laid out like the prior counts."""
    seen = model.shapes[:, shapes].T
    forward, scale, now = np.empty_like(seen), np.empty(len(shapes)), model.start
    for t, likely in enumerate(seen):
        now = now * likely if t == 0 else (now @ model.steps) * likely
        scale[t] = now.sum()
        now = forward[t] = now / scale[t]
    later = np.empty_like(seen)
    later[-1] = back = np.ones(len(KINDS))
    for t in range(len(shapes) - 2, -1, -1):
        back = later[t] = model.steps @ (seen[t + 1] * back) / scale[t + 1]
    kinds = forward * later
    counts = np.zeros((len(KINDS) + 1, len(KINDS) + 3 * len(SHAPES)))
    counts[0, :len(KINDS)] = kinds[0]
    counts[1:, :len(KINDS)] = model.steps * (forward[:-1].T @ (seen[1:] * later[1:] / scale[1:, None]))
    np.add.at(counts[1:, len(KINDS):].T, shapes, kinds)
    return counts


def likeliest_kinds(model: LayoutModel, shapes: np.ndarray) -> list[int]:
    """The likeliest kinds of all lines together."""
    with np.errstate(divide="ignore"):
        steps, seen = np.log(model.steps), np.log(model.shapes[:, shapes].T)
        best = np.log(model.start) + seen[0]
    came = np.zeros((len(shapes), len(KINDS)), np.int8)
    for t in range(1, len(shapes)):
        reach = best[:, None] + steps
        came[t] = reach.argmax(axis=0)
        best = reach.max(axis=0) + seen[t]
    kinds = [int(best.argmax())]
    for t in range(len(shapes) - 1, 0, -1):
        kinds.append(int(came[t, kinds[-1]]))
    return kinds[::-1]


def fit_layout(scripts: DataFrame, rounds: int = ROUNDS) -> LayoutModel:
    """Adapt the usual layout to the bodies of ``scripts``; without any, it is returned as it is."""
    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([line_shapes(body_lines(b.as_py())) for b in batch.column(0)],
                                            pa.list_(pa.int8()))], ["shapes"])

    sequences = materialize(scripts.filter(F.col("body").isNotNull()).select("body")
                            .mapInArrow(shapes, "shapes array<tinyint>"), "line_shapes")
    usual = _usual_counts()
    model = _model(usual)
    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], model: LayoutModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(usual.shape)
            for batch in batches:
                for sequence in batch.column(0):
                    total += expected_counts(model, sequence.values.to_numpy())
            cells = np.flatnonzero(total)
            yield pa.record_batch([pa.array(cells, pa.int32()), pa.array(total.reshape(-1)[cells])], ["cell", "n"])

        counts = usual.copy().reshape(-1)
        for r in sequences.mapInArrow(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect():
            counts[r.cell] += r.n
        model = _model(counts.reshape(usual.shape))
    return model


def lay_out(scripts: DataFrame, model: LayoutModel) -> DataFrame:
    """Lines of raw screenplays ``(script_id, body)`` with their kind and speaker.

    Returns ``script_id, line_no, scene_no, kind, speaker, text``. ``kind`` is ``speech``, ``direction``
    (in brackets, within a speech) or ``narration``. A speech keeps its speaker over all its lines, whether
    the name stands before it (``NAME: text``) or on a line of its own. ``line_no`` counts physical lines
    from 0 and ``scene_no`` the headings so far; blank lines, headings, cues, transitions and page numbers are
    left out.
    A body that is NULL or empty has no lines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for script, body in zip(batch.column(0), batch.column(1)):
                rows, scene, speaker = [], 0, None
                lines = body_lines(body.as_py())
                kinds = likeliest_kinds(model, np.array(line_shapes(lines)))
                for (i, text), name in zip(lines, (KINDS[kind] for kind in kinds)):
                    said = _SPEAKER.match(text) if name == "dialogue" else None
                    scene += name == "heading"
                    if name == "cue":
                        speaker = text
                    elif said:
                        rows.append((i, scene, "speech", said[1] or "", said[2]))
                    elif name in ("speech", "direction"):
                        rows.append((i, scene, name, speaker, text))
                    elif name in ("narration", "dialogue"):
                        rows.append((i, scene, "narration", None, text))
                numbers, scenes, kinds, speakers, texts = zip(*rows) if rows else [()] * 5
                yield pa.record_batch([
                    pa.array([script.as_py()] * len(rows), pa.int64()), pa.array(numbers, pa.int64()),
                    pa.array(scenes, pa.int64()), pa.array(kinds, pa.string()), pa.array(speakers, pa.string()),
                    pa.array(texts, pa.string())], ["script_id", "line_no", "scene_no", "kind", "speaker", "text"])

    found = (scripts.filter(F.col("body").isNotNull()).select(F.col("script_id").cast("bigint"), "body").mapInArrow(
        run, "script_id bigint, line_no bigint, scene_no bigint, kind string, speaker string, text string"))
    return (found.withColumn("speaker", clean_speaker(F.col("speaker"))).withColumn("text", strip_space("text"))
            .filter(F.col("text") != ""))
