"""Turns ``documents`` into packed training sequences, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is written
as Parquet and read again as the next one's ``docs``.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import decontamination, packing, quality, repeats, simhash
from starload.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that don't read like those labelled good, or do like toxic ones."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality.good_documents(docs, quality.trusted_ids(labels), quality.toxic_ids(labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts strings that an earlier document holds out of the texts; every document stays."""
    left = repeats.without_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return decontamination.without_leaks(docs, decontamination.benchmark_items(benchmark))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs what is left into sequences of at most 2048 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [("quality classifier", keep_good), ("SimHash near-dedup", keep_one_of_each),
          ("suffix-array dedup", cut_repeats), ("benchmark decontamination", drop_leaks),
          ("best-fit packing", pack)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages applied to ``documents``: a row per packed piece."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-").lower())
    return docs
