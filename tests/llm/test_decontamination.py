import random

import numpy as np

from starload.llm import decontamination as d
from tests.llm.helpers import documents

ITEMS = "item_id string, question string, answer string"


def vocabulary(rng, n=3000):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def test_search_finds_all_that_full_scoring_finds():
    rng = random.Random(1)
    known = vocabulary(rng, 60)
    pick = lambda n: " ".join(known[int(60 * rng.random() ** 2)] for _ in range(n))
    items = [(f"{i:03}", pick(rng.randint(1, 12)), pick(2)) for i in range(300)]
    frequency = {w: sum(w in d.words(q + " " + a) for _, q, a in items) for w in known}
    index = d.Index(items, frequency, 300, 9.0, 8)
    for _ in range(300):
        terms = sorted({index.numbers[w] for w in pick(rng.randint(1, 20)).split() if w in index.numbers})
        scores = np.array([sum(own.get(t, 0) for t in terms) for own in index.weights])
        threshold = rng.choice([0.2, 0.5, 0.9])
        found = dict(index.search(terms, threshold))
        near = {i for i in range(300) if abs(scores[i] - threshold) < 1e-9}
        assert set(found) - near == {i for i in range(300) if scores[i] >= threshold} - near
        assert all(abs(found[i] - scores[i]) < 1e-9 for i in found)


def test_finds_planted_items_only(spark):
    rng = random.Random(2)
    known = vocabulary(rng)
    pick = lambda n: " ".join(rng.choice(known) for _ in range(n))
    items = [(str(i), pick(rng.choice([5, 30, 300])), pick(5)) for i in range(40)]
    texts, planted = [], set()
    for i in range(60):
        text = pick(rng.randint(0, 400))
        if i % 3 == 0:
            item = items[i % 40]
            own = f"{item[1]}! {item[2]}".upper().split()
            if len(own) > 20:
                own[7] = "changed"
            text = f"{text} {' '.join(own)}\n{pick(50)}"
            planted.add((i, item[0]))
        elif i % 3 == 1:  # a question without its answer is no leak
            text += " " + items[i % 40][1]
        texts.append(text)
    docs = documents(spark, texts, item_id="x", question=1)
    table = spark.createDataFrame(items, ITEMS)
    for parts in (50_000, 15):
        rows = d.find_leaks(docs, table, index_items=parts).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == planted and len(rows) == len(planted)
    left = d.without_leaks(docs, table)
    assert left.columns == docs.columns and left.count() == 40


def test_odd_rows(spark):
    items = spark.createDataFrame([("1", None, None), ("2", "", "!!"), (None, "alpha beta gamma delta", "omega"),
                                   ("3", "alpha", None), ("3", "alpha", None)], ITEMS)
    texts = [None, "", "?", "alpha beta gamma delta omega", "alpha beta gamma delta omega", "x " * 90_000]
    rows = d.find_leaks(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id or "") for r in rows) == [(3, ""), (3, "3"), (4, ""), (4, "3")]
    assert d.find_leaks(documents(spark, texts), items.limit(0)).count() == 0
    assert d.find_leaks(documents(spark, texts).limit(0), items).count() == 0


def test_split_item():
    assert d.split_item("What is it? A cat.") == ("What is it? ", "A cat.")
    assert d.split_item("one two three four") == ("one two three", "four")
    assert d.split_item(None) == ("", "") and d.split_item(" word. ") == ("word.", "")
