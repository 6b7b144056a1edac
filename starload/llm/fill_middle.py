"""Turns texts into fill-in-middle examples: a text is cut at two places, and its middle moves to the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: How many links of a lane the next lane's links span.
STRIDE = 16
BATCH_CHARS = 8 << 20


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit: a run of the letters A-Z and a-z, or any other code point."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = (codes | 32) - np.uint32(97) < 26
    starts = ~letter
    starts[:1] = True
    starts[1:] |= ~letter[:-1]
    return np.diff(np.flatnonzero(starts), append=codes.size)


def skip_list(widths: np.ndarray) -> list[np.ndarray]:
    """Lanes of links from the widest to single units; a link has the number of units
    and of code points that it spans."""
    lanes = [np.stack([np.ones_like(widths), widths])]
    while lanes[-1].shape[1] > STRIDE:
        lanes.append(np.add.reduceat(lanes[-1], np.arange(0, lanes[-1].shape[1], STRIDE), axis=1))
    return lanes[::-1]


def code_points_before(lanes: list[np.ndarray], rank: int) -> int:
    """Where unit ``rank`` starts: takes each lane's links while they end at or before it,
    then goes on from there in the lane below."""
    at = units = points = 0
    for lane in lanes:
        at *= STRIDE
        while at < lane.shape[1] and units + lane[0, at] <= rank:
            units, points, at = units + lane[0, at], points + lane[1, at], at + 1
    return int(points)


def rearranged(text: str, chance: tuple[int, int, int, int], percent: int, suffix_first: int) -> tuple:
    """(units, form, prefix code points, middle code points, output) of one text."""
    widths = unit_widths(text)
    n = widths.size
    cut, other, use, order = chance
    if not text or use % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    lanes = skip_list(widths)
    a, b = (code_points_before(lanes, r) for r in sorted((cut % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return n, "spm", a, b - a, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", a, b - a, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Rearranges the text of each row of ``docs`` (doc_id, text).

    Returns a row for each: doc_id, n (units of the text), form, prefix_chars and
    middle_chars (code points), output.  Cuts fall between units, at two places that a
    hash of ``seed`` and doc_id chooses.  Of 100 texts about ``percent`` are rearranged:
    ``psm`` is prefix, suffix, middle, and in ``suffix_first`` of 100 of them ``spm`` is
    suffix, prefix, middle, each part after its marker.  The others are ``plain`` and
    stay as they are, and so do empty texts and those that hold a marker themselves.

    A null text counts as empty, a null doc_id as an id without digits.  Rows that share
    a doc_id are cut at the same chances.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chances = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]

    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, held = [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(values, f.type) for values, f in zip(zip(*made), schema)], schema=schema)

        for batch in batches:
            for doc_id, text, *chances in zip(*batch.columns):
                text = text.as_py() or ""
                made.append((doc_id.as_py(), *rearranged(text, [c.as_py() for c in chances], percent, suffix_first)))
                held += len(text)
                if held >= BATCH_CHARS:
                    yield flush()
                    made, held = [], 0
        if made:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *chances).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    between = lambda a, b: F.split_part(F.split_part(output, F.lit(b), F.lit(1)), F.lit(a), F.lit(2))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in-middle examples of ``documents``, as digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
