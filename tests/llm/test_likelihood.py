import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import likelihood
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_sums_all_segmentations():
    weights = {b" a": -1.0, b" ab": -2.0, b"b": -1.5, b"a": -2.5, b"ba": -3.0, b" ": -4.0, b"c": -9.0}
    lattice = likelihood.Lattice(weights)
    p = dict(zip(lattice.pieces, np.exp(lattice.weights)))
    assert math.isclose(sum(p.values()), 1)

    def ways(word):
        return [[]] if not word else [[word[:i], *rest] for i in range(1, len(word) + 1)
                                      if word[:i] in p for rest in ways(word[i:])]

    words = [b"ab", b"aba", b"babab", b"abcab"]
    for places, data in likelihood.by_length(words):
        got = lattice.forward(data)[-1]
        used = lattice.expected(data, np.ones(len(places)))
        want = Counter()
        for i, log_p in zip(places, got):
            all_ways = ways(b" " + words[i])
            total = sum(math.prod(p[x] for x in w) for w in all_ways)
            assert math.isclose(math.exp(log_p), total)
            for w in all_ways:
                for x in w:
                    want[x] += math.prod(p[y] for y in w) / total
        assert np.allclose(used, [want[x] for x in lattice.pieces])


def test_counts_and_base_scores(spark, vocabulary):
    rng = random.Random(7)
    texts = [rng.choice([" ", "\n", "\t\t"]).join(rng.choice(["The", "the", "été", "É", "x", "rare%d" % i])
                                                  for _ in range(rng.randint(0, 40))) for i in range(80)]
    texts += [None, "", " \n", "q" * 70_000, "a b c", texts[0]]
    docs = documents(spark, texts, score="x").withColumn("train", F.col("doc_id") % 3 > 0)
    rows = likelihood.score(docs, "train", vocabulary).collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 3 for w in t)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert math.isclose(r.base_score, base) and math.isfinite(r.score) and r.score < 0


def test_shards_change_nothing(spark, vocabulary, monkeypatch):
    docs = documents(spark, ["a b c d e f g", "b c the", "the the zz"]).withColumn("train", F.lit(True))
    rows = lambda: sorted((r.doc_id, r.n_known, round(r.score, 9))
                          for r in likelihood.score(docs, "train", vocabulary).collect())
    whole = rows()
    monkeypatch.setattr(likelihood, "shards", lambda packed: 5)
    assert rows() == whole


def test_likely_words_score_higher(spark, vocabulary):
    docs = documents(spark, ["the cat sat on the mat"] * 20 + ["the mat sat", "qzx jjv wkq"])
    rows = likelihood.score(docs.withColumn("train", F.col("doc_id") < 20), "train", vocabulary).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert scores[20] > scores[21]


@pytest.mark.parametrize("texts", [["a b a", "the the cat", "b"], ["", None], ["x" * 30, "y"], []])
def test_probabilities_of_one_token_add_up_to_at_most_one(spark, vocabulary, texts):
    words = ["a", "b", "the", "cat", "e", "t", "x" * 30, "y", "unseen", "an"]
    docs = documents(spark, [*texts, "", *words]).withColumn("train", F.col("doc_id") < len(texts))
    p = {r.doc_id - len(texts): 10 ** r.score for r in likelihood.score(docs, "train", vocabulary).collect()}
    end = p[0]  # an empty text is an end only, and a word's text is the word and an end
    assert 0 < end and end + sum(p[i + 1] / end for i in range(len(words))) <= 1 + 1e-6


def test_nothing_to_learn_from_and_empty_table(spark, vocabulary):
    docs = documents(spark, ["a b", None]).withColumn("train", F.lit(None).cast("boolean"))
    rows = likelihood.score(docs, "train", vocabulary).collect()
    assert [r.n_known + r.train_tokens for r in rows] == [0, 0]
    assert all(math.isfinite(r.score) for r in rows)
    assert likelihood.score(docs.limit(0), "train", vocabulary).count() == 0
