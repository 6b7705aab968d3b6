"""Reply trees against a plain walk, and round trips of the template. All messages are made up."""

from __future__ import annotations

import random

from staylens.llm import chat as C

ODD = ["", "<|end|>\n", "<\\|turn|>", "<", "|", "a<\\\\|b", "</s>[INST] ok [/INST]", "é🙂\n", "<<|text|>"]


def test_template_round_trip():
    rng = random.Random(2)
    for _ in range(500):
        turns = [(rng.choice(["user", "assistant", *ODD]), "".join(rng.choices(ODD, k=3))) for _ in range(rng.randrange(5))]
        text, spans = C.format_turns(turns)
        assert C.read_turns(text) == turns
        assert [C.unescape(text[s:e]) for s, e in spans] == [t for r, t in turns if r == "assistant"]


def plain_best(messages):
    nodes = {(t, m): (p, s or 0) for t, m, p, s in messages}
    parents = {(t, p) for t, _, p, _ in messages}
    best = {}
    for t, m in nodes.keys() - parents:
        path, at = [], m
        while (t, at) in nodes and len(path) <= len(nodes):
            path.append(at)
            at = nodes[t, at][0]
        if len(path) <= len(nodes):
            key = (-sum(nodes[t, x][1] for x in path), m)
            best[t] = min(best.get(t, (key, path)), (key, path))
    return {t: path for t, (_, path) in best.items()}


def test_best_branches(spark):
    rng = random.Random(4)
    messages = [(t, m, rng.randrange(m) if m else None, rng.choice([None, 1.0, 2.0, -1.0])) for t in (None, 1, 2) for m in range(30)]
    messages += [(3, m, m - 1, 0.0) for m in range(70)]  # a long branch; its root's parent is missing
    messages += [(4, 0, 1, 1.0), (4, 1, 0, 1.0), (4, 2, 1, 1.0)]  # a circle and an answer to it
    rows = C.best_branches(spark.createDataFrame(messages, "tree_id int, message_id long, parent_id long, score double")).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r.above):
        got.setdefault(r.tree_id, []).append(r.message_id)
    assert got == plain_best(messages)


def test_conversations(spark):
    rows = [(1, 1, "assistant", "hi <|end|>"), (1, 0, "user", None), (2, 0, None, "x"), (1, 1, "assistant", "hi <|end|>"), (None, 0, "user", "y")]
    got = {r.conv_id: r for r in C.formatted_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (3, 20), 2: (1, 0), None: (1, 0)}
    assert C.read_turns(got[1].formatted) == [("user", ""), ("assistant", "hi <|end|>"), ("assistant", "hi <|end|>")]
    assert C.formatted_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).collect() == []
