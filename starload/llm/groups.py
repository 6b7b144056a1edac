"""Groups of linked rows: links within bounded cells, then components on Spark."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.storage import written


def forest(size: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray],
           step: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected among ``size`` things, without cycles.

    ``near(some, rest)`` says which of ``rest`` link with any of ``some``.  A
    group of k linked things gives k - 1 links, not all its pairs.
    """
    rest, roots, found = np.arange(size), [], []
    while rest.size:
        root, rest, queue = rest[0], rest[1:], rest[:1]
        while queue.size and rest.size:
            hit = near(queue[:step], rest)
            queue = np.concatenate([queue[step:], rest[hit]])
            if hit.any():
                found.append(rest[hit])
                roots.append(np.full(found[-1].size, root))
                rest = rest[~hit]
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate(roots), np.concatenate(found)


def bounded(members: DataFrame, keys: list[str], row: str, limit: int) -> DataFrame:
    """Splits cells of more than ``limit`` rows so that every pair still meets.

    A cell of n parts becomes a task for each pair of parts (``part_a`` <=
    ``part_b``); a row goes to the n tasks of its own part, ``part``.  ``row``
    names the column that deals rows to parts.
    """
    large = (members.groupBy(*keys).count().where(F.col("count") > limit)
             .select(*(F.col(k).alias(f"large_{k}") for k in keys),
                     F.ceil(F.col("count") / limit).cast("int").alias("parts")))
    same = [F.col(k).eqNullSafe(F.col(f"large_{k}")) for k in keys]
    parts = F.coalesce("parts", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    return (members.join(large, same, "left").withColumn("part", F.pmod(F.xxhash64(row), parts))
            .select(*members.columns, F.col("part").cast("int"), other.alias("other"))
            .select(*members.columns, "part", F.least("part", "other").alias("part_a"),
                    F.greatest("part", "other").alias("part_b")))


def components(links: DataFrame) -> DataFrame:
    """Components of the graph with links (a, b): returns (id, component).

    ``component`` is the smallest id that can be reached.  Only ids that are not
    their own component are returned.  Links with a null end are ignored.

    Alternates two steps until nothing changes: every node first hands its larger
    neighbours, then its smaller ones, to the smallest node that it knows (large
    star and small star).  No step needs the neighbours of a node together.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                 F.least("a", "b").alias("v")).distinct(), "links")
    digest = F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")
    before = edges.agg(*digest).first()
    while before["n"]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"),
                                                           F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.union(low).where("u <> v").distinct(), "links")
        after = edges.agg(*digest).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
