"""Near-duplicate vectors by an exact metric range join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.groups import bounded, components, forest
from starload.llm.storage import written

CELL_ROWS = 4_000
#: Pivots go to every task, so their number has a bound; beyond it cells are split.
MAX_PIVOTS = 4_000
#: Pairs compared at once, and links kept for each vector of a cell before groups are thinned out.
BLOCK_PAIRS = 1 << 22
PAIRS_PER_ROW = 8
HASHES = 1 << 30


def unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def to_cells(vectors: DataFrame, pivots: dict, radius: float) -> DataFrame:
    """Each vector in the cell of its nearest pivot, and in each cell it may link into.

    With distances i and j to its own and another pivot, a vector within
    ``radius`` of one in the other cell has j <= i + 2 * radius by the triangle
    inequality, and lies within ``radius`` of the plane halfway between the pivots.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = list(zip(batch["label"].to_pylist(), batch["dims"].to_pylist()))
            for kind in dict.fromkeys(kinds):
                rows = batch.take(pa.array([i for i, k in enumerate(kinds) if k == kind]))
                own, cell = np.arange(rows.num_rows), np.zeros(rows.num_rows, np.int64)
                home = np.ones(rows.num_rows, bool)
                if kind in pivots:
                    p = pivots[kind]
                    far = np.sqrt(np.maximum(0, 2 - 2 * unit(rows["embedding"]) @ p.T))
                    nearest = far.argmin(axis=1)
                    own, cell = np.nonzero(entered(p, far, nearest, radius))
                    home = cell == nearest[own]
                out = rows.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(cell), pa.array(home)],
                    [*out.schema.names, "cell", "home"])

    schema = ("label string, dims int, embedding array<double>, first long, copies long, "
              "cell long, home boolean")
    return vectors.select("label", "dims", "embedding", "first", "copies").mapInArrow(run, schema)


def entered(p: np.ndarray, far: np.ndarray, nearest: np.ndarray, radius: float) -> np.ndarray:
    """For vectors at distances ``far`` from pivots ``p``: the cells that each may link into."""
    apart = np.sqrt(np.maximum(0, 2 - 2 * p @ p.T))
    own, slack = np.arange(len(far)), 1e-6
    i = far[own, nearest][:, None]
    enters = (far <= i + 2 * radius + slack) & (
        far ** 2 - i ** 2 <= 2 * (radius + slack) * apart[nearest] + slack)
    enters[own, nearest] = True
    return enters


def worthwhile(p: np.ndarray, radius: float) -> bool:
    """Whether cells around pivots ``p`` save comparisons.

    If vectors enter m of k cells on average, the cells hold m * m / k times the pairs of one
    large cell.  Directions spread evenly over many dimensions enter most of them.  The pivots
    themselves stand in for the vectors, each as if it were no pivot."""
    far = np.sqrt(np.maximum(0, 2 - 2 * p @ p.T))
    np.fill_diagonal(far, np.inf)
    enters = entered(p, far, far.argmin(axis=1), radius) if len(p) > 1 else np.ones((1, 1))
    return enters.sum(axis=1).mean() ** 2 < len(p)


def join_cell(similarity: float):
    """Links within one cell: a row per vector with the number of links, and links that
    connect what is linked.

    Products in single precision decide all pairs but those too near to ``similarity``,
    which are computed again in double precision."""
    def run(cell: pa.Table) -> pa.Table:
        x, first = unit(cell["embedding"]), cell["first"].to_numpy()
        copies = cell["copies"].to_numpy()
        home = cell["home"].to_numpy(zero_copy_only=False)
        part = cell["part"].to_numpy()
        part_a, part_b = cell["part_a"][0].as_py(), cell["part_b"][0].as_py()
        left, right = np.flatnonzero(part == part_a), np.flatnonzero(part == part_b)
        low, slack = x.astype(np.float32), 1e-6 + 2e-7 * x.shape[1]
        n, pairs, held = np.zeros(len(first), np.int64), [], 0
        step = max(1, BLOCK_PAIRS // max(1, len(right)))
        for at in range(0, len(left), step):
            some = left[at:at + step]
            rest = left[at:] if part_a == part_b else right  # each pair once
            cosine = low[some] @ low[rest].T
            i, j = np.nonzero(cosine >= similarity - slack)
            if part_a == part_b:
                i, j = i[i < j], j[i < j]
            near = cosine[i, j] >= similarity + slack
            close = np.flatnonzero(~near)
            for k in range(0, close.size, 1 << 15):
                c = close[k:k + (1 << 15)]
                near[c] = (x[some[i[c]]] * x[rest[j[c]]]).sum(axis=1) >= similarity
            i, j = some[i[near]], rest[j[near]]
            if i.size:
                np.add.at(n, i, copies[j])
                np.add.at(n, j, copies[i])
                held += i.size
                if held <= PAIRS_PER_ROW * len(first):
                    pairs.append((i, j))
        if held <= PAIRS_PER_ROW * len(first):
            a, b = (np.concatenate(ends) for ends in zip(*pairs)) if pairs else (n[:0], n[:0])
        else:  # large groups: a few links connect each
            linked = np.flatnonzero(n)
            y = x[linked]
            a, b = (linked[ends] for ends in forest(
                len(linked), lambda some, rest: (y[some] @ y[rest].T >= similarity).any(axis=0)))
        own = home & (n > 0)
        return pa.table({"a": np.concatenate([first[own], first[a]]),
                         "b": pa.array(np.concatenate([first[own], first[b]])),
                         "n_links": np.concatenate([n[own], np.zeros(a.size, np.int64)])})

    return run


def near_duplicates(vectors: DataFrame, similarity: float = 0.98,
                    cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links vectors of equal label whose cosine is at least ``similarity``.

    ``vectors`` has vec_id, embedding and label.  Returns a row for each of its
    rows: vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable) and kept (vec_id = component_id).  A vector that is null,
    empty, zero or holds null or non-finite components links with nothing, nor
    does one without label or vec_id, or with another number of components.
    Other columns are ignored.

    On the unit sphere the cosine is a distance, so cells around pivots can be
    joined on their own once vectors near a border are copied across it.  Labels whose
    vectors lie too evenly for that are one cell each.  Equal vectors are joined once,
    with their number.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                          F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda v: v != 0))
    rows = written(rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    distinct = written(rows.where("usable").groupBy("label", "embedding")
                       .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                       .withColumn("dims", F.size("embedding")), "distinct-vectors")

    share = min(1 / cell_rows, MAX_PIVOTS / max(1, distinct.count()))
    chosen = distinct.where(F.pmod(F.xxhash64("embedding"), F.lit(HASHES)) < int(share * HASHES))
    pivots: dict = {}
    for r in chosen.select("label", "dims", "embedding").toLocalIterator():
        pivots.setdefault((r.label, r.dims), []).append(r.embedding)
    radius = float(np.sqrt(max(0, 2 - 2 * similarity)))
    pivots = {k: p for k, v in pivots.items() if worthwhile(p := unit(pa.array(v)), radius)}

    members = written(to_cells(distinct, pivots, radius), "vector-cells")
    split = bounded(members, ["label", "dims", "cell"], "first", 8 * cell_rows)
    found = written(split.groupBy("label", "dims", "cell", "part_a", "part_b")
                    .applyInArrow(join_cell(similarity), "a long, b long, n_links long"), "vector-links")
    groups = components(found.select("a", "b"))
    linked = found.where("n_links > 0").groupBy(F.col("a").alias("first")).agg(
        F.sum("n_links").alias("others"))
    each = (distinct.join(linked, "first", "left")
            .join(groups, F.col("first") == F.col("id"), "left")
            .select("label", "embedding", F.lit(True).alias("usable"),
                    (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "first").alias("component_id")))
    return (rows.join(each, ["label", "embedding", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings``: vec_id, n_links, component_id, kept."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
