"""Scores from 1 to n by rank, over any number of rows, without sorting them in one task.

A score only depends on the values at n - 1 ranks.  They are found exactly: rows are
counted per distinct value, the values dealt to tasks by range, and each task adds up
its own counts on top of what the tasks before it hold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.session import written

VALUE = "decimal(38,2)"


def values_at_ranks(rows: DataFrame, measures: Sequence[str], shares: Sequence[tuple[int, int]]
                    ) -> dict[str, list]:
    """Per measure the value at rank ceil(rows * a / b), counting from 1 in ascending order,
    for each share (a, b).  Measures are numbers with at most two decimals and no NULL."""
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(VALUE).alias("value"))
                               for m in measures])).alias("m")
    counted = rows.select(each).groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
    # Written, as a second sampling of the ranges could cut them elsewhere.
    parts = written(counted.repartitionByRange("measure", "value")
                    .withColumn("part", F.spark_partition_id()), "ranked-values")
    before, sizes = {}, defaultdict(int)
    for r in parts.groupBy("measure", "part").agg(F.sum("n").alias("n")).orderBy("measure", "part").collect():
        before[r.measure, r.part] = sizes[r.measure]  # one row for each task and measure
        sizes[r.measure] += r.n
    if not before:
        return {m: [] for m in measures}
    spark = rows.sparkSession
    offsets = spark.createDataFrame([(m, p, n) for (m, p), n in before.items()],
                                    "measure string, part int, before long")
    wanted = spark.createDataFrame([(m, i, -(-sizes[m] * a // b)) for m in measures for i, (a, b) in enumerate(shares)],
                                   "measure string, share int, rank long")
    upto = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value")) + F.col("before")
    found = (parts.join(F.broadcast(offsets), ["measure", "part"]).withColumn("upto", upto)
             .join(F.broadcast(wanted), "measure").where("rank <= upto and rank > upto - n")
             .select("measure", "share", "value").collect())
    at = {(r.measure, r.share): r.value for r in found}
    return {m: [at[m, i] for i in range(len(shares))] for m in measures}


def with_scores(rows: DataFrame, measures: dict[str, str], groups: int = 5) -> DataFrame:
    """``rows`` with a score for each measure: 1 + floor(groups * w / rows), where w rows have a
    smaller value.  ``measures`` maps a measure to its score's name; equal values score alike."""
    limits = values_at_ranks(rows, list(measures), [(s, groups) for s in range(1, groups)])

    def score(measure: str) -> F.Column:
        # More than s/groups of the rows are smaller exactly if the value at that rank is.
        return sum(((F.col(measure).cast(VALUE) > F.lit(v).cast(VALUE)).cast("int") for v in limits[measure]), F.lit(1))
    return rows.withColumns({name: score(m) for m, name in measures.items()})
