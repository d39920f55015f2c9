"""Labels weighted by how reliable raters prove, against a plain loop and against planted raters."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from dramatis.operators import reliability

SCHEMA = "script_id bigint, line_no bigint, character string, emotion string, intensity double, annotator_id bigint"


def plain_em(rows, leaves, rounds=50):
    """The same rounds, one target and rater at a time."""
    result = {}
    for leaf in leaves:
        answers = defaultdict(dict)
        for *target, emotion, intensity, rater in rows:
            said = answers[tuple(target)]
            said[rater] = said.get(rater, False) or (emotion == leaf and intensity >= 0.5)
        shown = {t: sum(a.values()) / len(a) for t, a in answers.items()}
        for _ in range(rounds):
            sums = defaultdict(lambda: [0.0] * 4)
            for target, said in answers.items():
                p = shown[target]
                for rater, yes in said.items():
                    for i, v in enumerate((p * yes, p, (1 - p) * yes, 1 - p)):
                        sums[rater][i] += v
            rates = {r: ((a + 1) / (b + 2), (c + 1) / (d + 2)) for r, (a, b, c, d) in sums.items()}
            prior = sum(shown.values()) / len(shown)
            for target, said in answers.items():
                yes, no = prior, 1 - prior
                for rater, answer in said.items():
                    yes *= rates[rater][0] if answer else 1 - rates[rater][0]
                    no *= rates[rater][1] if answer else 1 - rates[rater][1]
                shown[target] = yes / (yes + no)
        result |= {(*t, leaf): (len(answers[t]), p) for t, p in shown.items()}
    return result


def planted_labels(seed=1, n_targets=400):
    """Made-up labels: three careful raters and three who say joy about everything."""
    rng = random.Random(seed)
    rows, truth = [], {}
    for line in range(n_targets):
        truth[line] = rng.random() < 0.3
        for rater in rng.sample(range(6), 4):
            joy = rng.random() < ((0.95 if truth[line] else 0.03) if rater < 3 else 0.9)
            rows.append((1, line, "Ann", "joy" if joy else "neutral", 2.0 if joy else 0.0, rater))
    return rows, truth


def test_equals_plain_loop(spark):
    rows, _ = planted_labels(n_targets=80)
    rows += [(1, 3, "Ann", "fear", 0.5, 0), (1, 4, "Bo", "fear", 0.4, 9), (2, 4, "Bo", "fear", 3.0, 9)]
    shown, _ = reliability.reliable_labels(spark.createDataFrame(rows, SCHEMA), ["fear", "joy"])
    expected = plain_em(rows, ["fear", "joy"])
    found = {tuple(r)[:4]: (r.n_raters, r.p_shown) for r in shown.collect()}
    assert found.keys() == expected.keys()
    for key, (n, p) in expected.items():
        assert found[key][0] == n and math.isclose(found[key][1], p, abs_tol=1e-9)


def test_closer_to_the_truth_than_the_mean(spark):
    rows, truth = planted_labels()
    shown, rates = reliability.reliable_labels(spark.createDataFrame(rows, SCHEMA), ["joy"], rounds=12)
    votes = defaultdict(list)
    for _, line, _, emotion, _, _ in rows:
        votes[line].append(emotion == "joy")
    off = sum(abs(r.p_shown - truth[r.line_no]) for r in shown.collect()) / len(truth)
    mean_off = sum(abs(sum(v) / len(v) - truth[line]) for line, v in votes.items()) / len(truth)
    assert off < mean_off / 4
    careful = {r.annotator_id: r.yes_if_shown - r.yes_if_not for r in rates.collect()}
    assert min(careful[r] for r in range(3)) > 0.7 > 0.2 > max(careful[r] for r in range(3, 6))


def test_names_of_raters_do_not_matter(spark):
    rows, _ = planted_labels(n_targets=60)
    renamed = [(*r[:5], 1000 - 7 * r[5]) for r in rows]
    results = [{tuple(r)[:4]: round(r.p_shown, 9) for r in
                reliability.reliable_labels(spark.createDataFrame(x, SCHEMA), ["joy"], rounds=5)[0].collect()} for x in (rows, renamed)]
    assert results[0] == results[1]


def test_no_labels(spark):
    shown, rates = reliability.reliable_labels(spark.createDataFrame([], SCHEMA), ["joy"])
    assert shown.collect() == [] and rates.collect() == []
