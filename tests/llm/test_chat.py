"""Snapshots of conversations against a comparison of all pairs; the chat turns are made up."""

import random
from collections import defaultdict

from dramatis.llm import chat

SCHEMA = "conv_id bigint, turn int, role string, text string, place string"


def made_up_turns():
    rng = random.Random(8)
    logs = []
    for _ in range(25):
        log = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "hello", None, "why?", "<|im_end|>"])) for _ in range(rng.randint(1, 12))]
        logs += [log[:k] for k in rng.sample(range(1, len(log) + 1), min(3, len(log)))]
    rng.shuffle(logs)
    return {i: log for i, log in enumerate(logs)}


def test_only_maximal_conversations_stay(spark):
    logs = made_up_turns()
    rows = [(i, 2 * k, role, text, "clash") for i, log in logs.items() for k, (role, text) in enumerate(log)]
    random.Random(1).shuffle(rows)
    kept = {i for i, log in logs.items() if not any(
        other[:len(log)] == log and (len(other) > len(log) or j < i) for j, other in logs.items() if j != i)}
    texts = defaultdict(str)
    for r in sorted(chat.format_conversations(spark.createDataFrame(rows, SCHEMA), part_turns=4).collect()):
        texts[r.conv_id] += r.text
        assert r.n_turns <= 4
    assert texts == {i: "".join(f"<|im_start|>{role or 'user'}\n{(text or '').replace('<|im_end|>', '< |im_end| >')}<|im_end|>\n"
                                for role, text in logs[i]) for i in kept}


def test_odd_rows(spark):
    rows = [(None, 0, "user", "lost", ""), (1, None, "user", "a", ""), (1, None, "user", "a", ""), (2, 0, None, None, "")]
    got = {r.conv_id: r.n_turns for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 2, 2: 1}
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
