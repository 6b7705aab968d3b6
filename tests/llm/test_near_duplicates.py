"""Links and classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from staylens.llm import near_duplicates as N


def made_up_documents(seed):
    """Random texts, chains of edited copies, exact copies and odd rows."""
    rng = random.Random(seed)
    line = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = []
    for _ in range(60):
        words = line(rng.choice([3, 60, 150, 400]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = "new" + str(rng.randrange(99))
    hot = line(100)
    for _ in range(90):
        hot[rng.randrange(20)] = f"n{rng.randrange(9)}"
        texts.append(" ".join(hot))
    return list(enumerate(texts + [None, None, "", "--", "one", "one", "One.", texts[-1]]))


def plain_links(docs):
    def grams(text):
        words = [w.decode() for w in N.words_of(text)]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t in docs}
    links = {i: {j for j in sets if i != j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            if (j := todo.pop()) not in classes:
                classes[j] = i
                todo += links[j]
    return {i: (classes[i], len(links[i])) for i in sets}


@pytest.mark.parametrize("small,block", [(200, 500), (10, 30)])
def test_links_equal_all_pairs(spark, monkeypatch, small, block):
    monkeypatch.setattr(N, "SMALL_BUCKET", small)
    monkeypatch.setattr(N, "BLOCK", block)
    docs = made_up_documents(small)
    rows = N.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == plain_links(docs)


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text, 1), (7, text, 2), (5, text, 3), (8, text + " more", 4), (None, "other words", 5), (9, None, 6), (9, None, 7)]
    kept = N.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n_links int")).collect()
    assert sorted(r.n_links for r in kept if r.doc_id != 5) == [5, 6, 7]
    assert [r.text for r in kept if r.doc_id == 5] == [text]


def test_documents_are_shuffled_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (2, "two")], "doc_id long, text string")
    N.without_near_duplicates(docs).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("text#" in re.sub(r"\w+_text#", "", columns) for columns in shuffled) == 1


def test_one_of_repeated_documents_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text, 1), (None, text, 2), (None, "other words", 3), (None, "other words", 4), (6, "other words", 5), (6, "other words", 6)]
    kept = N.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row int")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("other words", 6), (text, None)]


def test_null_ids_are_compared(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(80)) for c in "ab")
    rows = [(None, one), (None, one + " more"), (None, two), (4, two + " more"), (3, two + " less")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.text: (r.class_id, r.n_links) for r in N.near_duplicates(docs).collect()}
    assert found == {t: (None, 1) if t.startswith(one) else (3, 2) for _, t in rows}
    kept = [r.text for r in N.without_near_duplicates(docs).collect()]
    assert len(kept) == 2 and two + " less" in kept


def test_empty_table(spark):
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string, node string")).collect() == []
