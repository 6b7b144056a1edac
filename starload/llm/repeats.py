"""Removes strings that an earlier document holds already, over a whole corpus.

Two documents that share a string of ``LEAST`` bytes also share the smallest
hash among the short strings within it.  So every place of a text is filed under
that hash; neighbouring places with the same one form a run.  Only runs whose hash
stands in two documents or more are gathered, and in each shard suffix order brings
equal strings together and shows which document holds them first.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.storage import (blocks, restored, shards, squeezed, unpack, with_replies,
                                  written)

#: Bytes of a string that counts as repeated, and of those whose hashes are compared.
LEAST, GRAM = 50, 20
#: Places worked on at once.
CHUNK = 1 << 18
#: Rows without a doc_id come after all others.
LAST = np.iinfo(np.int64).max
REPLY = "block long, shard int, step int, sizes array<long>, data binary, more binary"


class Texts:
    """The texts of one block, in order of doc_id, and the runs of places in them."""

    def __init__(self, data: bytes):
        table = unpack(data)
        ids = table["doc_id"].combine_chunks().fill_null(LAST).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.table = table.take(pa.array(self.order))
        texts = [(t.as_py() or "").encode() for t in self.table["text"]]
        self.ids = ids[self.order]
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = self.ends - [len(t) for t in texts]
        self.bytes = b"".join(texts)
        del texts
        found = [self._runs(at) for at in range(0, max(0, len(self.bytes) - LEAST + 1), CHUNK)]
        empty = np.empty(0, np.int64)
        self.at, self.places, keys = map(np.concatenate, zip(*found)) if found else (empty,) * 3
        self.key = keys.astype(np.uint64)
        self.doc = self.ids[np.searchsorted(self.ends, self.at, side="right")] if found else empty

    def _runs(self, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First place, number of places and common hash of each run in one chunk."""
        n = min(CHUNK, len(self.bytes) - LEAST + 1 - first)
        part = self.bytes[first:first + n + LEAST - 1] + bytes(8)
        grams = n + LEAST - GRAM
        key = np.zeros(grams, np.uint64)
        for at in [*range(0, GRAM - 8, 8), GRAM - 8]:
            key ^= np.ndarray((grams,), "<u8", part, at, (1,))
            key *= np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        width, window = 1, LEAST - GRAM + 1
        while 2 * width <= window:  # the smallest of 2, 4, 8 ... neighbours
            key = np.minimum(key[:-width], key[width:])
            width *= 2
        key = np.minimum(key[:n], key[window - width:window - width + n])

        inside = np.ones(n, bool)
        a, b = np.searchsorted(self.ends, [first, first + n + LEAST], side="right")
        for start, end in zip(self.starts[a:b + 1].tolist(), self.ends[a:b + 1].tolist()):
            inside[max(0, max(start, end - LEAST + 1) - first):max(0, end - first)] = False
        new = inside.copy()
        new[1:] &= (key[1:] != key[:-1]) | ~inside[:-1]
        at = np.flatnonzero(new)
        stop = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
        end = np.minimum(np.append(at[1:], n), stop[np.searchsorted(stop, at, side="right")]
                         if stop.size else n)
        return at + first, end - at, key[at]

    def filed(self, n_shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct hashes in order of shard, with the run's place among them, and the
        first of each shard."""
        shard = self.key % np.uint64(n_shards)
        hashes, place = np.unique(shard << np.uint64(32) | self.key >> np.uint64(32),
                                  return_inverse=True)
        edges = np.searchsorted(hashes, np.arange(n_shards + 1, dtype=np.uint64) << np.uint64(32))
        return hashes, place, edges

    def repeated(self, replies: list[dict], n_shards: int) -> tuple[list[bytes], np.ndarray,
                                                                    np.ndarray, np.ndarray]:
        """The distinct strings of runs whose hash other documents hold as well: the strings,
        their hashes in order of shard, and for each such run its number and its string's."""
        hashes, place, edges = self.filed(n_shards)
        held = np.zeros(hashes.size, bool)
        for r in replies:
            a, b = edges[r["shard"]:r["shard"] + 2]
            held[a:b] = np.unpackbits(restored(r["data"], -(-(b - a) // 8), "u1"), count=b - a)
        runs = np.flatnonzero(held[place])
        runs = runs[np.argsort(place[runs], kind="stable")]
        at, end = self.at[runs], self.at[runs] + self.places[runs] + LEAST - 1
        numbers: dict[bytes, int] = {}
        text = np.fromiter((numbers.setdefault(self.bytes[a:b], len(numbers))
                            for a, b in zip(at.tolist(), end.tolist())), np.int64, runs.size)
        first = np.unique(text, return_index=True)[1]
        return list(numbers), hashes[place[runs[first]]], runs, text


def send_hashes(n_shards: int):
    """Tells each shard which hashes a block holds, and which of them in two documents."""
    def run(batches):
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                texts = Texts(data.as_py())
                hashes, place, edges = texts.filed(n_shards)
                order = np.argsort(place, kind="stable")
                starts = np.flatnonzero(np.diff(place[order], prepend=-1))
                doc = texts.doc[order]
                several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts) \
                    if starts.size else np.empty(0, bool)
                yield rows([(block, s, 0, [b - a], (hashes[a:b]).astype(np.uint32), several[a:b])
                            for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a])
    return run


def rows(found: list[tuple]) -> pa.RecordBatch:
    block, shard, step, sizes, data, more = zip(*found) if found else ((),) * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(block, pa.int64()), pa.array(shard, pa.int32()), pa.array(step, pa.int32()),
         pa.array([[int(x) for x in s] for s in sizes], pa.list_(pa.int64())),
         pa.array([squeezed(x) for x in data], pa.binary()),
         pa.array([squeezed(x) for x in more], pa.binary())],
        ["block", "shard", "step", "sizes", "data", "more"])


def answer_hashes(shard: pa.Table) -> pa.Table:
    """Tells each block which of its hashes stand in two documents or more."""
    sent = shard.to_pylist()
    hashes = [restored(r["data"], r["sizes"][0], "u4") for r in sent]
    several = np.concatenate([restored(r["more"], r["sizes"][0], "?") for r in sent])
    _, place, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    held = count > 1
    held[place[several]] = True
    out, at = [], 0
    for r, own in zip(sent, hashes):
        out.append((r["block"], r["shard"], 1, [own.size],
                    np.packbits(held[place[at:at + own.size]]), b""))
        at += own.size
    return pa.Table.from_batches([rows(out)])


def send_strings(n_shards: int):
    """Sends each distinct string of the runs in question to the shard of its hash, with the
    first document of the block that holds it."""
    def run(block: pa.Table, replies: pa.Table) -> pa.Table:
        out = []
        for number, data in zip(block["block"].to_pylist(), block["data"]):
            texts = Texts(data.as_py())
            strings, hashes, runs, text = texts.repeated(replies.to_pylist(), n_shards)
            first = np.full(len(strings), LAST)
            np.minimum.at(first, text, texts.doc[runs])
            edges = np.searchsorted(hashes, np.arange(n_shards + 1, dtype=np.uint64) << np.uint64(32))
            for s, (a, b) in enumerate(zip(edges, edges[1:])):
                if b > a:
                    sizes = np.array([len(t) for t in strings[a:b]], np.int64)
                    numbers = np.concatenate([sizes, first[a:b],
                                              hashes[a:b].astype(np.uint32).astype(np.int64)])
                    out.append((number, s, 2, [b - a, sizes.sum()], b"".join(strings[a:b]), numbers))
        return pa.Table.from_batches([rows(out)])
    return run


def earliest(strings: list[bytes], first: np.ndarray) -> np.ndarray:
    """For each place in ``strings``, the first document that holds the ``LEAST`` bytes there.

    Suffix order brings suffixes that share so many bytes together as one group, and
    the smallest document of the group is the first.
    """
    sizes = np.array([len(s) - LEAST + 1 for s in strings])
    skipped = np.repeat(np.arange(len(strings)) * (LEAST - 1), sizes)
    at = np.arange(sizes.sum()) + skipped
    text = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    words = np.ndarray((text.size - 7,), ">u8", text, 0, (1,))
    keys = [words[at + i].astype(np.uint64) for i in [*range(0, LEAST - 8, 8), LEAST - 8]]
    order = np.lexsort(keys[::-1])
    longer = np.ones(at.size, bool)  # the common prefix with the suffix before is shorter
    longer[1:] = False
    for k in keys:
        longer[1:] |= k[order[1:]] != k[order[:-1]]
    starts = np.flatnonzero(longer)
    least = np.minimum.reduceat(np.repeat(first, sizes)[order], starts)
    out = np.empty(at.size, np.int64)
    out[order] = np.repeat(least, np.diff(np.append(starts, at.size)))
    return out


def answer_strings(shard: pa.Table) -> pa.Table:
    """Tells each block which document holds each of its strings first: one number where it
    is the same for the whole string, else one for each place."""
    numbers: dict[bytes, int] = {}
    firsts, hashes, sent = [], [], []
    for r in shard.select(["block", "shard", "sizes", "data", "more"]).to_pylist():
        n, size = r["sizes"]
        data, more = restored(r["data"], size), restored(r["more"], 3 * n, "i8")
        ends = np.cumsum(more[:n]).tolist()
        own = np.fromiter((numbers.setdefault(data[a:b], len(numbers))
                           for a, b in zip([0, *ends], ends)), np.int64, n)
        sent.append((r["block"], r["shard"], own))
        firsts.append(more[n:2 * n])
        hashes.append(more[2 * n:])
    strings, own = list(numbers), np.concatenate([x for *_, x in sent])
    first = np.full(len(strings), LAST)
    np.minimum.at(first, own, np.concatenate(firsts))
    filed = np.empty(len(strings), np.int64)
    filed[own] = np.concatenate(hashes)
    _, place, count = np.unique(filed, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(count[place] > 1)  # different strings under one hash share parts
    mixed = mixed[np.argsort(place[mixed], kind="stable")]
    ends = np.cumsum([len(strings[i]) - LEAST + 1 for i in mixed])
    last = np.flatnonzero(np.diff(place[mixed], append=-1)) + 1  # where a hash's strings end
    parts = last[np.flatnonzero(np.diff(ends[last - 1] // CHUNK, append=-1))].tolist()
    places = {}
    for start, stop in zip([0, *parts], parts):
        own_strings = mixed[start:stop]
        found = earliest([strings[i] for i in own_strings], first[own_strings])
        ends = np.cumsum([len(strings[i]) - LEAST + 1 for i in own_strings])
        for i, a, b in zip(own_strings.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
            if (found[a:b] == found[a]).all():
                first[i] = found[a]
            else:
                first[i], places[i] = -1, found[a:b]
    out = []
    for block, number, own in sent:
        each = [places[i] for i in own[first[own] < 0].tolist() if i in places]
        more = np.concatenate(each) if each else np.empty(0, np.int64)
        out.append((block, number, 3, [own.size, more.size], np.where(
            np.isin(own, list(places)), LAST - 1, first[own]), more))
    return pa.Table.from_batches([rows(out)])


def removed(texts: Texts, replies: list[dict], n_shards: int) -> np.ndarray:
    """Which bytes of a block's texts an earlier document holds."""
    strings, hashes, runs, text = texts.repeated([r for r in replies if r["step"] == 1], n_shards)
    edges = np.searchsorted(hashes, np.arange(n_shards + 1, dtype=np.uint64) << np.uint64(32))
    first = np.full(len(strings), LAST)
    places: dict[int, np.ndarray] = {}
    for r in replies:
        if r["step"] == 3:
            a = int(edges[r["shard"]])
            own = restored(r["data"], r["sizes"][0], "i8")
            more = restored(r["more"], r["sizes"][1], "i8")
            first[a:a + own.size] = own
            at = 0
            for i in (a + np.flatnonzero(own == LAST - 1)).tolist():
                n = len(strings[i]) - LEAST + 1
                places[i] = more[at:at + n]
                at += n
    doc, at = texts.doc[runs], texts.at[runs]
    whole = (first[text] < doc) & (first[text] != LAST - 1)  # those have a document for each place
    single = [a + np.flatnonzero(places[t] < d) for a, t, d in zip(
        at.tolist(), text.tolist(), doc.tolist()) if t in places] if places else []
    starts = np.concatenate([at[whole], *single])
    ends = np.concatenate([at[whole] + texts.places[runs][whole] + LEAST - 1,
                           *(x + LEAST for x in single)])
    change = np.zeros(len(texts.bytes) + 1, np.int32)  # strings that start less those that end
    np.add.at(change, starts, np.int32(1))
    np.subtract.at(change, ends, np.int32(1))
    return np.cumsum(change[:-1], dtype=np.int32, out=change[:-1]) > 0


def without_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Removes each byte that lies in a string of 50 bytes which also starts in a document
    of smaller doc_id.

    Returns the rows of ``docs`` with n_bytes (of the UTF-8 text), n_removed, n_spans
    (unbroken removed stretches) and kept_sha256 (of the bytes left).  With
    ``keep_text`` all columns of ``docs`` stay, ``text`` being what is left (parts of
    a cut character are dropped, a null text stays null); else only doc_id does.
    Columns that have the names of the added ones are replaced.  Strings are judged
    on the input, overlaps count, and the first copy stays.  Rows of equal doc_id
    don't count as earlier than each other, and rows without one come last.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    docs = docs.drop(*added) if keep_text else docs.select("doc_id", "text")
    packed = blocks(docs, "texts")
    n_shards = shards(packed)
    sent = packed.select("block", "data").mapInArrow(send_hashes(n_shards), REPLY)
    held = written(sent.groupBy("shard").applyInArrow(answer_hashes, REPLY), "repeated-hashes")
    sent = with_replies(packed, held, send_strings(n_shards), REPLY)
    found = written(sent.groupBy("shard").applyInArrow(answer_strings, REPLY), "repeated-strings")

    kept_columns = [c for c in docs.columns if keep_text or c != "text"]
    schema = docs.select(*kept_columns).schema
    for name in added:
        schema = schema.add(name, "string" if name == "kept_sha256" else "long")

    def cut(block: pa.Table, replies: pa.Table) -> pa.Table:
        out = []
        for data in block["data"]:
            texts = Texts(data.as_py())
            gone = removed(texts, replies.to_pylist(), n_shards)
            left, digests = [], []
            for a, b in zip(texts.starts.tolist(), texts.ends.tolist()):
                own = gone[a:b]
                kept = texts.bytes[a:b]
                if own.any():
                    kept = np.frombuffer(kept, np.uint8)[~own].tobytes()
                edges = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[:1].sum())
                digests.append((b - a, b - a - len(kept), edges, hashlib.sha256(kept).hexdigest()))
                left.append(kept.decode(errors="ignore") if keep_text else None)
            table = texts.table
            if keep_text:
                left = [new if valid else None
                        for valid, new in zip(table["text"].is_valid().to_pylist(), left)]
                at = table.schema.get_field_index("text")
                table = table.set_column(at, "text", pa.array(left, pa.string()))
            table = table.select(kept_columns)
            for name, values in zip(added, zip(*digests)):
                table = table.append_column(name, pa.array(values))
            out.append(table)
        return pa.concat_tables(out)

    return with_replies(packed, held.union(found), cut, schema)


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each of ``documents`` once earlier ones' strings are removed: its digest."""
    return without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"), keep_text=False)
