import os
from itertools import product
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from starload.llm import language_id
from tests.llm.helpers import documents

# Sentences made up for the test.
TEXT = {"en": "the river and the house are near the old town where they live",
        "de": "der Fluss und das Haus sind nahe bei der alten Stadt wo sie wohnen",
        "ru": "река и дом рядом со старым городом где они живут"}


def model(spark):
    rows = [(f"{t} {i}", k) for k, t in TEXT.items() for i in range(5)] + [("x", None), (None, "en")]
    return language_id.train(spark.createDataFrame(rows, "text string, lang string"), penalty=3.0)


def test_spans_of_a_mixed_text(spark):
    text = f"{TEXT['en']}. {TEXT['ru']}! {TEXT['de']}"
    row = language_id.identify(documents(spark, [text]), model(spark)).first()
    assert [s.language for s in row.spans] == ["en", "ru", "de"]
    assert text[row.spans[1].first:][:row.spans[1].length] == TEXT["ru"]
    assert row.lang_pred in ("en", "de") and 0.3 < row.score < 0.7


def test_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(7)
    sizes = np.array([4, 0, 1, 6, 3])
    first = np.cumsum(sizes) - sizes
    for penalty in (0.0, 0.7, 3.0):
        scores = rng.normal(size=(sizes.sum(), 3)).astype(np.float32)
        found = language_id.Model.viterbi(SimpleNamespace(penalty=penalty), scores, first, sizes)
        for at, n in zip(first, sizes):
            def total(path):
                return sum(scores[at + i, x] for i, x in enumerate(path)) - penalty * sum(
                    a != b for a, b in zip(path, path[1:]))
            best = max(total(path) for path in product(range(3), repeat=int(n)))
            assert abs(total(found[at:at + n].tolist()) - best) < 1e-4


def test_odd_texts(spark):
    texts = [None, "", "12 34 !!", "漢字", TEXT["de"], TEXT["de"], "the " * 300_000]
    rows = sorted(language_id.identify(documents(spark, texts, lang_pred="x"), model(spark)).collect())
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3
    assert rows[3].lang_pred in TEXT and rows[3].score == 0
    assert [r.lang_pred for r in rows[4:]] == ["de", "de", "en"] and rows[6].score == 1


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert language_id.train(none) is None
    docs = documents(spark, ["a"])
    assert language_id.identify(docs, None).first().lang_pred == "und"
    assert language_id.identify(docs.limit(0), model(spark)).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = language_id.document_languages(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select(
        "doc_id", "lang")
    right = found.where("held_out and lang_pred <> 'und'").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
