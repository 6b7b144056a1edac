import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.llm import boosted_trees, quality_rules
from tests.llm.helpers import documents


def plain_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, written out."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside)]


@settings(deadline=None, max_examples=300)
@given(st.text(alphabet="ab \n\r\t#|é  🙂", max_size=60))
def test_counts_equal_those_of_a_plain_version(text):
    assert quality_rules.statistics(text.encode())[:5] == plain_counts(text)


def test_many_different_words():
    words = np.arange(3_000_000) % 2_999_990
    assert quality_rules.repeated_words(words, 2_999_990) == 20


def clean(rng, n=80):
    return "\n".join(" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) + str(rng.randint(1, 99)) for _ in range(20))
                     + "." for _ in range(n // 20))


def test_trees_never_break_a_direction():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 30, size=(3000, 4)) / 30
    yes = rng.random(3000) < (0.5 - 0.4 * x[:, 0] + 0.4 * np.sin(9 * x[:, 1]) * x[:, 2] + 0.3 * (x[:, 0] > 0.8))
    trees = boosted_trees.train(x, yes, np.array([-1, 0, 1, 0]), trees=80, depth=4)
    rows = rng.random((400, 4))
    at = [trees.probability(np.column_stack([np.full(400, v), rows[:, 1:]])) for v in np.linspace(-0.1, 1.1, 40)]
    assert (np.diff(at, axis=0) <= 1e-12).all() and (at[0] - at[-1]).max() > 0.2
    at = [trees.probability(np.column_stack([rows[:, :2], np.full(400, v), rows[:, 3]])) for v in np.linspace(0, 1, 40)]
    assert (np.diff(at, axis=0) >= -1e-12).all()
    free = boosted_trees.train(x, yes, np.zeros(4), trees=80, depth=4)
    loss = lambda t: -np.log(np.where(yes, t.probability(x), 1 - t.probability(x))).mean()
    assert loss(free) <= loss(trees) < 0.65


def one_by_one(trees, row):
    """The score of one row, walking down each tree."""
    score = trees.start
    for node in trees.roots:
        while trees.left[node] != node:
            node = trees.left[node] if row[trees.feature[node]] <= trees.threshold[node] else trees.right[node]
        score += trees.value[node]
    return 1 / (1 + np.exp(-score))


def test_all_rows_at_once_score_as_one_by_one():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 3)).round(1)
    trees = boosted_trees.train(x, x[:, 0] * x[:, 1] > 0, np.zeros(3), trees=20)
    assert np.allclose(trees.probability(x), [one_by_one(trees, r) for r in x])
    assert ((trees.probability(x) > 0.5) == (x[:, 0] * x[:, 1] > 0)).mean() > 0.95


def test_learns_what_the_limits_miss(spark):
    rng = random.Random(2)
    texts = [clean(rng) for _ in range(300)]
    texts += [re.sub(r"\b ", rng.choice("#*$%") * 2 + " ", clean(rng)) for _ in range(60)]
    texts += [None, "", "few words", "again and again " * 60, clean(rng) + " long" * 10 + "x" * 2_000_000]
    docs = documents(spark, [*enumerate(texts), (1, texts[1]), (None, texts[2]), (None, texts[320])], n_words=3, good=1, kept=0)
    labels = [(i, i < 300) for i in range(0, 360, 2)] + [(None, True), (1, None), (0, True), (5000, False)]
    labels = spark.createDataFrame(labels, "doc_id long, good boolean")
    rows = quality_rules.judged(docs, labels).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        if r.doc_id is not None and r.doc_id != len(texts) - 1:
            assert list(r[1:6]) == plain_counts(texts[r.doc_id] or "")
            assert r.base_failed == (r.doc_id >= 360)
            if r.doc_id < 360:
                assert r.kept == (r.doc_id < 300)
    assert sorted(r.kept for r in rows if r.doc_id is None) == [False, True]
    assert sum(r.doc_id == 1 and r.kept for r in rows) == 2

    only_good = quality_rules.judged(docs, labels.where("good"))
    assert only_good.where("kept = base_failed or good is not null").count() == 0
    assert quality_rules.judged(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("data_set", ["sf0.1"])
def test_held_out_documents(spark, data_root, data_set):
    """Learned from a half of the labels, the rules tell the other half's bad documents."""
    read = lambda name: spark.read.parquet(f"{data_root}/{data_set}/{name}.parquet")
    labels = read("labels").select("doc_id", (F.col("quality") == 1).alias("is_good"), (F.xxhash64("doc_id") % 2 == 0).alias("seen"))
    found = quality_rules.judged(read("documents"), labels.where("seen").select("doc_id", F.col("is_good").alias("good")))
    kept = {r.is_good: r.share for r in found.where("not base_failed").join(labels.where("not seen"), "doc_id")
            .groupBy("is_good").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[True] > 0.99 and kept[False] < 0.05, kept
