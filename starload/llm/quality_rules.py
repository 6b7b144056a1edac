"""Quality rules: fixed limits on what a document's words and lines look like, then boosted trees
over the same statistics for what single limits miss."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.boosted_trees import Trees, train
from starload.llm.storage import written

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Further statistics that the trees see, with what more of it may do: -1 can only make a document worse.
SHARES = {"symbols": -1, "dup_lines": -1, "repeats": -1, "doubled": -1, "capitals": -1, "distinct": 0, "digits": 0,
          "marks": 0, "word_length": 0, "line_words": 0}
SYMBOLS, SPACES = np.frombuffer(b"#*$%&|<>", np.uint8), np.frombuffer(b" \t\n\v\f\r", np.uint8)
MARKS = np.frombuffer(b".,;:!?'\"()-", np.uint8)


def repeated_words(words: np.ndarray, kinds: int) -> int:
    """How many words lie in a window of three that occurs at least twice."""
    if words.size < 3:
        return 0
    pairs = words[:-2] * kinds + words[1:-1]
    if kinds > 1 << 20:  # three numbers wouldn't fit into one
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs * kinds + words[2:], return_inverse=True, return_counts=True)
    again, inside = times[which] > 1, np.zeros(words.size, bool)
    for i in range(3):
        inside[i:words.size - 2 + i] |= again
    return int(inside.sum())


def statistics(text: bytes) -> list[float]:
    """The values of COUNTS and of SHARES for one text in UTF-8."""
    words, numbers = text.split(), {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(of.sum() - of[0x80:0xC0].sum() - of[SPACES].sum())  # without bytes that continue a code point
    n, symbols, dup = len(words), int(of[SYMBOLS].sum()), len(lines) - len(set(lines))
    repeats, capitals, small = repeated_words(ids, len(numbers)), of[65:91].sum(), of[97:123].sum()
    per_word, per_char = max(n, 1), max(chars, 1)
    return [n, chars, symbols, dup, repeats, symbols / per_char, dup / max(len(lines), 1), repeats / per_word,
            (ids[1:] == ids[:-1]).sum() / per_word, capitals / max(capitals + small, 1), len(numbers) / per_word,
            of[48:58].sum() / per_char, of[MARKS].sum() / per_char, chars / per_word, n / max(len(lines), 1)]


def measured(docs: DataFrame) -> DataFrame:
    """The statistics of each row of ``docs`` (doc_id, text): doc_id, COUNTS, and SHARES as an array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(t.as_py() or b"") for t in batch["text"]]).reshape(-1, len(COUNTS) + len(SHARES))
            counts = [pa.array(c.astype(np.int64)) for c in found[:, :len(COUNTS)].T]
            shares = pa.array(list(found[:, len(COUNTS):]), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, shares], ["doc_id", *COUNTS, "shares"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        run, "doc_id long, " + "".join(f"{c} long, " for c in COUNTS) + "shares array<double>")


def learned(found: DataFrame, labels: DataFrame, sample_docs: int) -> Trees | None:
    """Trees that tell good documents from bad ones, or None where not both are labelled."""
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("good").cast("boolean"))
              .where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
              .orderBy(*order).limit(sample_docs))
    rows = (found.join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("shares").alias("shares"), F.min("good").alias("good"))
            .orderBy(*order).toArrow())
    good = rows["good"].to_numpy().astype(bool)
    if good.all() or not good.any():
        return None
    x = rows["shares"].combine_chunks().flatten().to_numpy().reshape(-1, len(SHARES))
    return train(x, good, np.array(list(SHARES.values())))


def judged(docs: DataFrame, labels: DataFrame, least_words: int = 50, most_repeats: int = 50,
           least: float = 0.5, sample_docs: int = 20_000) -> DataFrame:
    """Judges each row of ``docs`` (doc_id, text): doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, good, kept.

    ``base_failed`` is true for a text of fewer than ``least_words`` words, or with more
    than ``most_repeats`` percent of them in repeated windows of three.  For the others
    boosted trees give ``good``, how likely the text is good; ``kept`` needs ``least``.
    The trees learn from ``labels`` (doc_id, good), of which at most ``sample_docs`` are
    used, chosen by a hash.  More symbols, capitals, repeated lines or words never
    raise ``good``.

    A null text counts as empty.  Repeated rows are judged one by one; of a repeated
    doc_id one row is learned from, as bad if any of its labels says so.  Rows without
    doc_id are judged too.  Without labels of both kinds ``good`` is null and only the
    fixed limits decide.  Other columns are ignored.
    """
    found = written(measured(docs), "document-statistics")
    trees = learned(found, labels, sample_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["shares"].flatten().to_numpy().reshape(-1, len(SHARES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(trees.probability(x))],
                                             [*batch.schema.names[:-1], "good"])

    scored = (found.withColumn("good", F.lit(None).cast("double")).drop("shares") if trees is None else
              found.mapInArrow(run, "doc_id long, " + "".join(f"{c} long, " for c in COUNTS) + "good double"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(F.col("good") >= least, F.lit(True)))
            .select("doc_id", *COUNTS, "base_failed", "good", "kept"))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statistics of each of ``documents`` and whether its quality is good enough, learned from ``labels``."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return judged(spark.read.parquet(f"{source_dir}/documents.parquet"),
                  labels.select("doc_id", (F.col("quality") == 1).alias("good")))
