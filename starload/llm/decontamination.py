"""Finds passages of benchmark items in training documents.

An inverted index holds the benchmark's words with their BM25 weights.  Every passage
of every document queries it by block-max WAND, which skips items that can't reach the
threshold.  What it retrieves is verified: both the item's question and its answer must
stand near the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.storage import written

#: Neighbouring items of a posting list that share one upper bound.
BLOCK = 16
#: Items of one index.  Each task holds one index at a time, so larger benchmarks take several.
INDEX_ITEMS = 20_000
WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def split_item(text: str | None) -> tuple[str, str]:
    """Question and answer of an item that has both in one text: the answer is its last
    sentence, or the last quarter of its words if there is but one."""
    text = (text or "").strip()
    ends = [m.end() for m in re.finditer(r"[.?!:]\s+|\n+", text)]
    if ends:
        return text[:ends[-1]], text[ends[-1]:]
    own = text.split()
    cut = len(own) - len(own) // 4
    return " ".join(own[:cut]), " ".join(own[cut:])


class Index:
    """Inverted index of items.  An item's weights add up to 1 over its own words, or over
    as many of them as a passage has if the item is longer."""

    def __init__(self, items: list[tuple], frequency: dict[str, int], n_items: int,
                 mean_words: float, passage: int, k1: float = 1.2, b: float = 0.75):
        self.items = sorted(items)
        postings: dict[str, list[tuple[int, float]]] = {}
        for i, (_, question, answer) in enumerate(self.items):
            own = words(question) + words(answer)
            counts = {w: own.count(w) for w in own}
            norm = k1 * (1 - b + b * len(own) / max(1.0, mean_words))
            weights = {w: log(1 + (n_items - frequency[w] + 0.5) / (frequency[w] + 0.5))
                       * n * (k1 + 1) / (n + norm) for w, n in counts.items()}
            total = sum(weights.values()) * min(1, passage / max(1, len(own)))
            for w, x in weights.items():
                postings.setdefault(w, []).append((i, x / total))
        self.numbers = {w: n for n, w in enumerate(postings)}
        self.bounds = np.zeros((len(postings) + 1, -(-len(self.items) // BLOCK)), np.float32)
        self.weights: list[dict[int, float]] = [{} for _ in self.items]
        for t, own in enumerate(postings.values()):
            for i, x in own:
                self.weights[i][t] = x
                self.bounds[t, i // BLOCK] = max(x, self.bounds[t, i // BLOCK])

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Items with a score of ``threshold`` or more for a passage of distinct ``terms``.

        Each block of items has the largest weight of each term in it.  Only blocks
        where these add up to the threshold are looked into.
        """
        found = []
        for block in np.flatnonzero(self.bounds[terms].sum(axis=0) >= threshold - 1e-6).tolist():
            for i in range(block * BLOCK, min((block + 1) * BLOCK, len(self.items))):
                own = self.weights[i]
                score = sum([own[t] for t in terms if t in own])
                if score >= threshold:
                    found.append((i, score))
        return found


def share(part: list[str], text: list[str], size: int = 3) -> float:
    """The share of a part's strings of three words (or all, if it has fewer) that a text holds."""
    size = min(size, len(part))
    strings = lambda own: {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
    return len(strings(part) & strings(text)) / len(strings(part)) if part else 1.0


def leaks(text: str | None, index: Index, passage: int, threshold: float,
          overlap: float) -> list[tuple[int, float, float, float, int]]:
    """(item, score, share of question, share of answer, first word of the passage), one per
    item that a text holds."""
    own = words(text)
    numbers = [index.numbers.get(w, -1) for w in own]
    found: dict[int, tuple] = {}
    for start in range(0, max(1, len(own) - passage // 2), passage // 2):
        terms = sorted({*numbers[start:start + passage]} - {-1})
        for item, score in index.search(terms, threshold):
            if score <= found.get(item, (0, 0.0))[1]:
                continue
            reach = sum(len(words(x)) for x in index.items[item][1:]) + passage
            near = own[max(0, start - reach):start + reach]
            shares = [share(words(x), near) for x in index.items[item][1:]]
            if min(shares) >= overlap:
                found[item] = item, score, *shares, start
    return list(found.values())


def find_leaks(docs: DataFrame, items: DataFrame, passage: int = 64, threshold: float = 0.6,
               overlap: float = 0.6, index_items: int = INDEX_ITEMS) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has doc_id and text, ``items`` item_id, question and answer; other columns
    are ignored.  Passages of ``passage`` words, each half over the next, query the
    index.  An item is retrieved if the passage scores ``threshold`` of what the whole
    item would, and stays if ``overlap`` of its question's and of its answer's three-word
    strings stand near the passage.

    Returns doc_id, item_id, score, question_overlap, answer_overlap and first_word,
    once per row of ``docs`` and item.  Null and empty texts hold nothing, and an item
    without words is in no text; an empty question or answer counts as found.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("string"), F.coalesce("question", F.lit("")).alias("question"),
                         F.coalesce("answer", F.lit("")).alias("answer"))
    items = written(items.where(F.concat("question", "answer").rlike(r"(?U)\w")).distinct(), "benchmark")
    n_items = items.count()
    parts = -(-n_items // index_items)
    schema = ("doc_id long, item_id string, score double, question_overlap double, "
              "answer_overlap double, first_word long")
    if not parts:
        return docs.sparkSession.createDataFrame([], schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, q, a in zip(*(c.to_pylist() for c in batch.columns)):
                own = words(q) + words(a)
                yield pa.RecordBatch.from_pydict({"word": [None, *sorted(set(own))],
                                                  "n": [len(own), *[1] * len(set(own))]})

    counts = written(items.mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "benchmark-words")
    mean_words = counts.where("word is null").first()["n"] / n_items
    out = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)) == part)
        own = [tuple(r) for r in own.collect()]
        needed = {w for _, q, a in own for w in words(q) + words(a)}
        frequency = {r["word"]: r["n"] for r in counts.where("word is not null").toLocalIterator()
                     if r["word"] in needed}
        index = docs.sparkSession.sparkContext.broadcast(
            Index([(i or "", q, a) for i, q, a in own], frequency, n_items, mean_words, passage))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc_id, *leak) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                         for leak in leaks(text.as_py(), index.value, passage, threshold, overlap)]
                if found:
                    ids, at, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array([index.value.items[i][0] for i in at]),
                         *map(pa.array, rest)],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])

        out.append(docs.mapInArrow(search, schema))
    found = out[0]
    for more in out[1:]:
        found = found.union(more)
    return found


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items (item_id, question, answer) of a benchmark that has them as one ``text``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_item(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([q for q, _ in parts], pa.string()),
                 pa.array([a for _, a in parts], pa.string())], ["item_id", "question", "answer"])

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(split, "item_id string, question string, answer string")


def leaked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of ``documents`` hold which items of ``benchmark``."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    found = find_leaks(read("documents"), benchmark_items(read("benchmark")))
    return found.withColumn("item_id", F.col("item_id").cast("long"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold an item."""
    leaked = written(find_leaks(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
