"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.groups import bounded, components, forest
from starload.llm.storage import written

#: Even bits of a word: where the count of each two-bit segment starts.
PAIRS = 0x5555555555555555
SEGMENTS = 32
#: How often two random segments hold equally many ones.
EQUAL_COUNTS = 3 / 8
CELL_COST = 500
CELL_ROWS = 20_000
#: Cells of up to this many rows are compared together.
SHORT_RUN = 64


def fingerprint(text: str | None, words: int) -> int:
    """64 bits, each 1 if it is set in over half the shingles' XXH64 (seed 42).

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count
    each time.  A text of fewer words is one shingle; one without words gives 0.
    """
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    shingles = zip(*(w[i:] for i in range(words))) if len(w) > words else [w]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, shingles)),
                         np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, hashes.size, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, bits long) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             ["doc_id", "bits"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, bits long")


def grid_sets(n: int, distance: int) -> int:
    """Into how many sets of segments the grid over ``n`` fingerprints splits them.

    More sets mean more cells for each fingerprint and fewer others that meet it there
    by chance.  Taken is the number that costs least, where one more cell costs as much
    as comparing with ``CELL_COST`` others.  Results don't depend on it.
    """
    def cost(sets: int) -> float:
        shared = SEGMENTS * (sets - distance) / sets
        return comb(sets, distance) * (CELL_COST + n * EQUAL_COUNTS ** shared)
    return min(range(distance + 1, max(SEGMENTS, distance + 1) + 1), key=cost)


def cells(bits: DataFrame, distance: int, sets: int) -> DataFrame:
    """The grid cells of each fingerprint, one for each choice of ``sets - distance`` sets.

    A fingerprint's point holds the number of ones in each of its 32 two-bit
    segments.  Points are at most as far apart in Manhattan distance as the
    fingerprints in bits, so two fingerprints within ``distance`` have equal
    coordinates in all but ``distance`` of the disjoint sets of segments.
    """
    low = F.col("bits").bitwiseAND(F.lit(PAIRS))
    high = F.shiftrightunsigned("bits", 1).bitwiseAND(F.lit(PAIRS))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    masks = [sum(3 << (2 * s) for s in range(SEGMENTS) if s % sets in equal)
             for equal in combinations(range(sets), sets - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cell = F.explode(F.array(*(F.struct(F.lit(i).alias("side"),
                                        counts.bitwiseAND(F.lit(m)).alias("cell"))
                               for i, m in enumerate(signed))))
    return bits.select("*", cell.alias("c")).select(*bits.columns, "c.side", "c.cell")


def linked(run: np.ndarray, value: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows that connect what is within ``distance`` inside each run of equal
    numbers in ``run``; no run gives more links than rows."""
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    sizes = np.diff(starts, append=run.size)
    # Short runs: all of them at once, each row with the next one, the one after that, ...
    at, step, found = np.flatnonzero(np.repeat(sizes <= SHORT_RUN, sizes)), 1, []
    while at.size:
        at = at[at < run.size - step]
        at = at[run[at] == run[at + step]]
        hit = at[np.bitwise_count(value[at] ^ value[at + step]) <= distance]
        found.append((hit, hit + step))
        step += 1
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 2
    root = np.arange(run.size)
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
    a = np.flatnonzero(root != np.arange(run.size))
    links = [(a, root[a])]
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        mine = value[start:start + size]

        def near(some: np.ndarray, rest: np.ndarray) -> np.ndarray:
            hit = np.zeros(rest.size, bool)
            for x in mine[some]:
                hit |= np.bitwise_count(mine[rest] ^ x) <= distance
            return hit

        links.append(tuple(start + x for x in forest(size, near)))
    return tuple(np.concatenate(x) for x in zip(*links))


def links(bits: DataFrame, distance: int, limit: int = CELL_ROWS, sets: int | None = None) -> DataFrame:
    """Links (a, b) that connect all ``first`` ids whose ``bits`` differ in at most
    ``distance`` places; each cell gives a forest, not all pairs."""
    keys = ["side", "cell", "part_a", "part_b"]

    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        first = rows["first"].to_numpy()
        a, b = linked(rows["run"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), distance)
        yield pa.RecordBatch.from_pydict({"a": first[a], "b": first[b]})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by cell.  The last cell of a batch may go on in the next one.
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows])
            new = np.zeros(rows.num_rows, bool)
            for k in keys:
                column = rows[k].to_numpy()
                new[1:] |= column[1:] != column[:-1]
            last = int(np.flatnonzero(new)[-1]) if new.any() else 0
            if last:
                yield from found(rows.slice(0, last).append_column("run", pa.array(np.cumsum(new)[:last])))
            held = rows.slice(last)
        if held is not None:
            yield from found(held.append_column("run", pa.array(np.zeros(held.num_rows, int))))

    placed = cells(bits, distance, sets or grid_sets(bits.count(), distance))
    return (bounded(placed, ["side", "cell"], "first", limit).select(*keys, "bits", "first")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(join, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4,
                    limit: int = CELL_ROWS, sets: int | None = None) -> DataFrame:
    """Groups documents whose SimHash fingerprints differ in at most ``distance`` bits.

    Returns one row per row of ``docs``: doc_id, bits (the fingerprint as long) and
    component_id, the smallest doc_id that can be reached over such links.  Copies
    share a fingerprint and are compared once.  A null text counts as empty; texts
    without words all have fingerprint 0.  Rows without a doc_id get a fingerprint,
    but no component, and link with nothing.  Other columns are ignored.  ``limit`` and
    ``sets`` (see ``grid_sets``) change the cost only.
    """
    prints = written(fingerprints(docs, words), "fingerprints")
    distinct = prints.where("doc_id is not null").groupBy("bits").agg(
        F.min("doc_id").alias("first"))
    distinct = written(distinct, "distinct-fingerprints")
    groups = components(links(distinct, distance, limit, sets))
    found = distinct.join(groups, F.col("first") == F.col("id"), "left").select(
        "bits", F.coalesce("component", "first").alias("component_id"))
    return prints.join(found, "bits", "left").select(
        "doc_id", "bits", F.when(F.col("doc_id").isNotNull(),
                                 F.col("component_id")).alias("component_id"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: doc_id, fingerprint (16 hex digits), component_id."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of smallest doc_id.

    Of rows that repeat both doc_id and text one stays, too.  Rows that share a doc_id but
    not the text go together, if any of them has a near duplicate of smaller doc_id.  Rows
    without a doc_id all stay.
    """
    found = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("later"), F.count("*").alias("n"))
    found = written(found.where("later or n > 1"), "later-copies")
    repeated = found.where("not later").select("doc_id")
    once = docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    again = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns)
    return once.union(again.dropDuplicates(["doc_id", "text"]))
