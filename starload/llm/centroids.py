"""Clusters vectors around centroids in whole numbers, so that results are exact.

Each vector keeps its dot products with all centroids.  When a centroid moves, only
the components that changed are multiplied again; distances follow from the dot
products and the squared lengths.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.storage import Rewritten


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """(vec_id, x) of the vectors that can be clustered, with floor(scale * component) in x."""
    v = F.col("embedding").cast("array<double>")
    # Four times the square of the largest component, summed over all, still fits a long.
    most = float(math.isqrt((1 << 61) // dims))
    fits = F.forall(v, lambda c: c.isNotNull() & (F.abs(c * scale) < most))
    return vectors.where((F.size(v) == dims) & F.coalesce(fits, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.transform(v, lambda c: F.floor(c * scale).cast("int")).alias("x"))


def first_centroids(vectors: DataFrame, k: int, dims: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where("vec_id is not null").orderBy(key, "x").limit(k).collect()
    return np.array([r.x for r in chosen], np.int64).reshape(-1, dims)


def rows_of(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, -1)


def assigned(vectors: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, x, squares, dots) after centroids moved: with the new dot
    products, the nearest centroid and the squared distance to it."""
    changes = [(j, np.flatnonzero(step), step[step != 0]) for j, step in enumerate(after - before)]
    lengths = (after * after).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x, dots = rows_of(batch["x"], n), rows_of(batch["dots"], n)
            for j, moved, step in changes:
                if moved.size:
                    dots[:, j] += x[:, moved] @ step
            far = lengths - 2 * dots  # what the squared distance is besides the vector's own length
            cluster = far.argmin(axis=1)
            distance = batch["squares"].to_numpy() + far[np.arange(n), cluster]
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * dots.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["x"], batch["squares"], pa.ListArray.from_arrays(ends, pa.array(dots.ravel())),
                 pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "x", "squares", "dots", "cluster", "distance"])

    return vectors.select("vec_id", "x", "squares", "dots").mapInArrow(
        run, "vec_id long, x array<int>, squares long, dots array<long>, cluster int, distance long")


def means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; a centroid without vectors stays where it is."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, cluster = rows_of(batch["x"], batch.num_rows), batch["cluster"].to_numpy()
                held, counts = np.unique(cluster, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "cluster": pa.array(held), "n": pa.array(counts),
                    "sums": pa.array([x[cluster == c].sum(axis=0) for c in held], pa.list_(pa.int64()))})

    added = (vectors.select("cluster", "x").mapInArrow(sums, "cluster int, n long, sums array<long>")
             .select("cluster", "n", F.posexplode("sums").alias("at", "part"))
             .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("part").alias("total")))
    new = centroids.copy()
    for r in added.collect():  # one row for each component of each centroid
        new[r.cluster, r["at"]] = r.total // r.n
    return new


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
              seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Clusters ``vectors`` (vec_id, embedding): (vec_id, cluster, distance) and the centroids.

    A component x counts as the whole number floor(scale * x).  Centroids start as the
    vectors whose ids have the smallest hashes.  In each round every vector goes to the
    nearest centroid, the one with the smaller number if several are as near; then each
    centroid moves to the floor of its vectors' mean.  Vectors are assigned once more at
    the end.  ``distance`` is the squared distance.

    Left out are vectors that are null, have other than ``dims`` components, or hold a
    component that is null, not finite or so large that squared distances wouldn't fit
    a long.  Repeated rows each count.  A row without vec_id is clustered but no centroid
    starts there.  With fewer vectors than ``k`` there are fewer centroids.  Other columns
    are ignored.
    """
    state = Rewritten(vectors.sparkSession, "clusters")
    whole = whole_vectors(vectors, dims, scale)
    squares = F.aggregate("x", F.lit(0).cast("long"), lambda s, c: s + c.cast("long") * c)
    rows = state.write(whole.withColumn("squares", squares))
    after = first_centroids(rows, k, dims, seed)
    if not len(after):
        # Only rows without id are left, if any: nothing can start a cluster.
        return rows.limit(0).select("vec_id", F.lit(0).alias("cluster"), F.col("squares").alias("distance")), after
    before = np.zeros_like(after)
    rows = rows.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(after)))
    for _ in range(rounds):
        rows = state.write(assigned(rows, before, after))
        before, after = after, means(rows, after)
    rows = state.write(assigned(rows, before, after))
    return rows.select("vec_id", "cluster", "distance"), after


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of each of ``embeddings``, how tight clusters are, and a digest of each centroid."""
    rows, centroids = clustered(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    exact = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = {r.cluster: int(r.total) for r in rows.groupBy("cluster").agg(exact.alias("total")).collect()}
    each = [(j, inertia.get(j, 0), sum(inertia.values()),
             hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for j, c in enumerate(centroids)]
    about = spark.createDataFrame(each, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                           "inertia", "centroid_sha256")
