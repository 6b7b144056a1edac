"""Packs tokenized documents into as few training sequences as it can."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm.storage import written

#: How a text is split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                   ("length", pa.int64()), ("ids_crc32", pa.int64())])
BINS = "sequence_id long, used int, full boolean, items array<struct<doc_id:long,piece:int," \
       "start:long,length:long,ids_crc32:long>>"
#: Underfull sequences that one task packs again.
TASK_BINS = 50_000
#: White-space characters in a row from which tiktoken isn't used: its stack ends at about a million.
LONG_SPACE = 1 << 18


def encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level encoder of ``byte_bpe_50k``; its ranks are the ids of the JSON file."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def ordinary_ids(folder: str) -> Callable[[str], list[int]]:
    """Gives the ids of a text.  Names of special tokens in it are ordinary text.

    tiktoken and tokenizers give the same ids; tiktoken takes about a quarter of the time, but
    fails on very long white space.
    """
    quick, whole = encoder(folder).encode_ordinary, None

    def encode(text: str) -> list[int]:
        nonlocal whole
        if len(text) < LONG_SPACE or all(m.end() - m.start() < LONG_SPACE for m in re.finditer(r"\s+", text)):
            return quick(text)
        if whole is None:
            whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
            whole.encode_special_tokens = True
        return whole.encode(text, add_special_tokens=False).ids

    return encode


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each size, largest sizes first, each in the fullest bin that has room."""
    bins = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # bit r of ``rooms`` is set where a bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[i] = chosen
        if room := room - size:
            by_room[room].append(chosen)
            rooms |= 1 << room
    return bins


def merged(ids: np.ndarray, used: np.ndarray, items: pa.ListArray, capacity: int,
           slack: int) -> pa.RecordBatch:
    """Rows (each a sequence so far) put together by best fit, under the id of one of them."""
    bins = best_fit(used, capacity)
    order = np.argsort(bins, kind="stable")
    starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
    items = items.take(pa.array(order))
    ends = items.offsets.to_numpy()
    total = np.add.reduceat(used[order], starts) if starts.size else np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[order[starts]]), pa.array(total.astype(np.int32)),
         pa.array(total >= capacity - slack),
         pa.ListArray.from_arrays(pa.array(np.append(ends[starts], ends[-1]).astype(np.int32)),
                                  items.values)],
        ["sequence_id", "used", "full", "items"])


def pieces(text: str | None, encode, end_id: int, capacity: int) -> list[tuple[int, int, int]]:
    """(start, length, crc32 of the ids) of each piece of a text; only the first is shorter."""
    ids = np.array([*encode(text or ""), end_id], "<u4")
    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [(a, b - a, zlib.crc32(ids[a:b].tobytes())) for a, b in zip(cuts, cuts[1:])]


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 0,
         slack: int = 8, task_bins: int = TASK_BINS) -> DataFrame:
    """Packs every row of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset.  ``end_id`` follows each text; a null text counts as empty, so it
    is a piece of that one token.  Only documents of more than ``capacity`` tokens
    are cut.  Repeated rows and null doc_ids are packed like others; further
    columns are ignored.

    Each task packs its own documents by best fit and sets nearly full sequences
    (at most ``slack`` tokens free) aside.  The others are items of the next round,
    in which one task packs those of many, until one task holds all or a round
    saves next to nothing.
    """
    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ids, cut = ordinary_ids(tokenizer_dir), [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for n, piece in enumerate(pieces(text.as_py(), encode, end_id, capacity)):
                    ids.append(doc_id)
                    cut.append((n, *piece))
        if not cut:
            return
        n, start, length, crc = np.array(cut, np.int64).T
        fields = [pa.array(ids, pa.int64()), pa.array(n.astype(np.int32)), pa.array(start),
                  pa.array(length), pa.array(crc)]
        items = pa.ListArray.from_arrays(pa.array(np.arange(len(cut) + 1, dtype=np.int32)),
                                         pa.StructArray.from_arrays(fields, fields=list(PIECE)))
        own_ids = (TaskContext.get().partitionId() << 32) + np.arange(len(cut))
        yield merged(own_ids, length, items, capacity, slack)

    def next_round(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("sequence_id")
        used = bins["used"].to_numpy().astype(np.int64)
        return pa.Table.from_batches([merged(bins["sequence_id"].to_numpy(), used,
                                             bins["items"].combine_chunks(), capacity, slack)])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch["items"]
            each, counts = items.flatten(), items.value_lengths().to_numpy()
            length = each.field("length").to_numpy()
            before = np.cumsum(length) - length
            offset = before - np.repeat(before[np.cumsum(counts) - counts], counts)
            yield pa.RecordBatch.from_arrays(
                [*each.flatten(), pa.array(np.repeat(batch["sequence_id"].to_numpy(), counts)),
                 pa.array(offset)], [*(f.name for f in PIECE), "sequence_id", "offset"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bins = written(docs.mapInArrow(first_round, BINS), "packed")
    done, rest = bins.where("full"), bins.where("not full")
    left = rest.count()
    while left:
        tasks = ceil(left / task_bins)
        again = (rest.withColumn("task", F.pmod(F.xxhash64("sequence_id"), F.lit(tasks)))
                 .groupBy("task").applyInArrow(next_round, BINS))
        bins = written(again, "packed")
        rest, before = bins.where("not full"), left
        left = rest.count()
        if tasks == 1 or left > 0.99 * before:
            done = done.union(bins)
            break
        done = done.union(bins.where("full"))
    return done.mapInArrow(placed, "doc_id long, piece int, start long, length long, "
                                   "ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens, a row per piece."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
