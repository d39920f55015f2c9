"""Layout recognition on hand-made screenplays."""

from __future__ import annotations

import itertools

import numpy as np

from dramatis.operators import layout
from tests.helpers import rows_of

SCREENPLAY = """\
INT. PALACE - NIGHT

The hall is dark.

    GUARD 1
  Halt! Who goes there?
  Speak up,
- 3 -
  STOP!
  or I call the others.

    JOSÉ (V.O.)
  (whispering)
  It is only me.

He steps forward.
CUT TO:
EXT. YARD
Ann: Did you hear that?
(A dog barks.)
阿梅：听见了。
"""

EXPECTED = [
    (1, 2, 1, "narration", None, "The hall is dark."),
    (1, 5, 1, "speech", "GUARD 1", "Halt! Who goes there?"),
    (1, 6, 1, "speech", "GUARD 1", "Speak up,"),
    (1, 8, 1, "speech", "GUARD 1", "STOP!"),
    (1, 9, 1, "speech", "GUARD 1", "or I call the others."),
    (1, 12, 1, "direction", "JOSÉ", "(whispering)"),
    (1, 13, 1, "speech", "JOSÉ", "It is only me."),
    (1, 15, 1, "narration", None, "He steps forward."),
    (1, 18, 2, "speech", "Ann", "Did you hear that?"),
    (1, 19, 2, "narration", None, "(A dog barks.)"),
    (1, 20, 2, "speech", "阿梅", "听见了。"),
]


def test_speeches_keep_their_speaker(spark):
    scripts = spark.createDataFrame([(1, SCREENPLAY), (2, None), (3, ""), (4, "﻿Ann: Hi.\r\n\r\nBob: Yo.")],
                                    "script_id bigint, body string")
    model = layout.fit_layout(scripts)
    found = rows_of(layout.lay_out(scripts, model))
    assert found[:len(EXPECTED)] == EXPECTED
    assert found[len(EXPECTED):] == [(4, 0, 0, "speech", "Ann", "Hi."), (4, 2, 0, "speech", "Bob", "Yo.")]


def test_usual_layout_without_a_corpus(spark):
    empty = spark.createDataFrame([], "script_id bigint, body string")
    model = layout.fit_layout(empty, rounds=2)
    assert layout.lay_out(empty, model).collect() == []
    assert rows_of(layout.lay_out(spark.createDataFrame([(1, SCREENPLAY)], "script_id bigint, body string"), model)) == EXPECTED


def test_expected_counts_equal_a_sum_over_all_paths():
    model = layout._model(layout._usual_counts())
    shapes = np.array([3, 13, 16, 17])
    n = len(layout.KINDS)
    total, chance = np.zeros((n + 1, n + 3 * len(layout.SHAPES))), 0.0
    best = (0.0, None)
    for path in itertools.product(range(n), repeat=len(shapes)):
        p = model.start[path[0]] * np.prod([model.steps[a, b] for a, b in zip(path, path[1:])]) \
            * np.prod([model.shapes[k, s] for k, s in zip(path, shapes)])
        chance += p
        best = max(best, (p, path), key=lambda b: b[0])
        total[0, path[0]] += p
        for a, b in zip(path, path[1:]):
            total[a + 1, b] += p
        for k, s in zip(path, shapes):
            total[k + 1, n + s] += p
    assert np.allclose(layout.expected_counts(model, shapes), total / chance)
    assert tuple(layout.likeliest_kinds(model, shapes)) == best[1]
