"""Entities against plain regular expressions, learned identifiers, and redaction. All personal data here is made up."""

from __future__ import annotations

import random
import re

from staylens.llm import personal_data as P
from pyspark.sql import functions as F

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if is_valid(k, m[0])]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))


def made_up_texts():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "x@y.z", ".", "-", " ", "_", "1", "25", "300", "4111 1111 1111 1111", "+1 (017) 555-7713", "é", "🙂", "\n", "10.0.0.7", "+", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(40)) for _ in range(400)]
    return texts + [None, "", "9" * 30_000, "a" * 30_000 + "@", "a@b" + ".c" * 20_000, "1.2.3.4 " * 1_700, texts[0]]


def test_entities_match_plain_expressions(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    rows = P.find_personal_data(docs).select("doc_id", "text", P.span_list(F.col("base_spans")).alias("found")).collect()
    assert {r.doc_id: r.found for r in rows} == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert all(r.text == texts[r.doc_id] for r in rows)


def test_context_leads_to_unseen_identifiers(spark):
    texts = [f"Member: user{i}@example.org said hello to the crowd" for i in range(8)]
    texts += ["member: QX-48213-77 left the room 48213", "In the year 20151 the member went"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = {r.doc_id: r for r in P.find_personal_data(docs).select("*", P.redacted(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert rows[8].clean == "member: [ID] left the room 48213"
    assert rows[9].clean == texts[9]
    assert rows[0].clean == "Member: [EMAIL] said hello to the crowd"


def test_a_chain_of_contexts_is_followed_to_its_end(spark):
    # Made-up identifiers: those of a level follow the word of their own and, once each, that of the level before.
    words = ["anna", "bob", "carl", "dora", "emil", "fritz"]
    texts = [f"anna user{i}@example.org went" for i in range(90)]
    for level in range(1, 6):
        for i in range(3):
            texts += [f"{words[level - 1]} id-{level}000{i} went"] + [f"{words[level]} id-{level}000{i} went"] * 30
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = P.find_personal_data(docs).collect()
    assert len(rows) == len(texts) and all(len(r.spans) == 1 for r in rows)


def test_empty_table(spark):
    assert P.find_personal_data(spark.createDataFrame([], "doc_id int, text string")).collect() == []
