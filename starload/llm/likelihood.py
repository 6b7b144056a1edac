"""Scores texts by a unigram language model over subword pieces.

The pieces come from an existing vocabulary.  A word's probability is the sum over
all ways to put it together from pieces, found by a forward recursion over its
bytes in log space.  A word that training texts hold is a way of its own, besides
those through its pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.storage import (blocks, restored, shards, squeezed, unpack, with_replies,
                                  written)

SPACE = re.compile(rb"[\x20\x09-\x0D]")
CHUNK = 1 << 20
#: Words of equal length that are scored at once.
BATCH = 20_000
MIX = np.uint64(0x9E3779B97F4A7C15)
SENT = {"block": pa.int64(), "shard": pa.int32(), "n": pa.int64(), "size": pa.int64(),
        "words": pa.binary(), "counts": pa.binary()}


def vocabulary(path: str) -> dict[bytes, float]:
    """Pieces of a SentencePiece vocabulary with their scores as log weights.

    A piece that begins a word starts with a space.  All single bytes are added, so
    that every word can be put together.  Where scores are merge ranks, not
    log probabilities, a piece of rank r weighs 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces: dict[bytes, float] = {}
    ranks = any(model.get_score(i) < -1000 for i in range(model.get_piece_size()))
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode().lower()
            score = model.get_score(i)
            score = -np.log(1 - score) if ranks else score
            if piece.rfind(b" ") <= 0 and piece != b" ":
                pieces[piece] = max(score, pieces.get(piece, -np.inf))
    least = min(pieces.values(), default=0.0)
    return {bytes([i]): least for i in range(256)} | pieces


class Lattice:
    """All segmentations of words into weighted pieces."""

    def __init__(self, weights: dict[bytes, float]):
        self.pieces = sorted(weights)
        self.longest = max(map(len, self.pieces))
        # Beginnings of pieces are filed too, as piece -1: no piece goes on where none is found.
        filed = {p[:i]: -1 for p in self.pieces for i in range(1, len(p))}
        filed |= {p: i for i, p in enumerate(self.pieces)}
        hashes = np.array([self._hash(p) for p in filed], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.filed = hashes[order], np.array(list(filed.values()))[order]
        self.weights = np.array([weights[p] for p in self.pieces])
        self.weights -= np.logaddexp.reduce(self.weights)

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for b in piece:
            value = (value + b + 1) * int(MIX) % (1 << 64)
        return value

    def edges(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, words, piece) of all pieces in words of one length, a row each."""
        n, length = words.shape
        for start in range(length):
            value = np.zeros(n, np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                value = (value + words[:, end - 1] + np.uint64(1)) * MIX
                at = np.minimum(np.searchsorted(self.hashes, value), self.hashes.size - 1)
                found = self.hashes[at] == value
                if not found.any():
                    break
                hit = np.flatnonzero(found & (self.filed[at] >= 0))
                if hit.size:
                    yield start, end, hit, self.filed[at[hit]]

    def forward(self, words: np.ndarray) -> np.ndarray:
        """Log probability of all ways to reach each place of each word."""
        sums = np.full((words.shape[1] + 1, len(words)), -np.inf)
        sums[0] = 0
        for start, end, hit, piece in self.edges(words):
            sums[end, hit] = np.logaddexp(sums[end, hit], sums[start, hit] + self.weights[piece])
        return sums

    def expected(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` of each word, over all segmentations."""
        before = self.forward(words)
        after = np.full_like(before, -np.inf)
        after[-1] = 0
        used = np.zeros(len(self.pieces))
        for start, end, hit, piece in reversed(list(self.edges(words))):
            rest = self.weights[piece] + after[end, hit]
            after[start, hit] = np.logaddexp(after[start, hit], rest)
            share = np.exp(before[start, hit] + rest - before[-1, hit])
            used += np.bincount(piece, share * counts[hit], used.size)
        return used


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, bytes) of words of equal length, each after a space."""
    places = defaultdict(list)
    for i, w in enumerate(words):
        places[len(w)].append(i)
    for length, own in places.items():
        for at in range(0, len(own), BATCH):
            part = own[at:at + BATCH]
            data = b"".join(b" " + words[i] for i in part)
            yield np.array(part), np.frombuffer(data, np.uint8).reshape(-1, length + 1)


class Words:
    """The words of a block's texts as numbers: in ``ids`` text by text, ``ends`` after each."""

    def __init__(self, data: bytes):
        self.table = unpack(data)
        numbers: dict[bytes, int] = {}
        ids, sizes = [], []
        for text in self.table["text"]:
            own = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in part), np.int32, len(part))
                   for part in self.split((text.as_py() or "").encode().lower())]
            ids += own
            sizes.append(sum(map(len, own)))
        self.words = list(numbers)
        self.ids = np.concatenate(ids) if ids else np.empty(0, np.int32)
        self.sizes = np.array(sizes, np.int64)

    @staticmethod
    def split(text: bytes) -> Iterator[list[bytes]]:
        at = 0
        while at < len(text):
            space = SPACE.search(text, at + CHUNK)
            end = space.start() if space else len(text)
            yield text[at:end].split()
            at = end

    def dealt(self, n_shards: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard with the numbers of its words."""
        shard = np.fromiter(map(zlib.crc32, self.words), np.int64, len(self.words)) % n_shards
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(n_shards + 1))
        return ((s, order[a:b]) for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of a value for each word."""
        out = np.zeros(self.sizes.size, values.dtype)
        full = np.flatnonzero(self.sizes)
        if full.size:
            starts = np.cumsum(self.sizes) - self.sizes
            out[full] = np.add.reduceat(values[self.ids], starts[full])
        return out


def send_words(n_shards: int):
    """Sends each distinct word of a block to its shard, with its number in training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                words = Words(data.as_py())
                learn = np.repeat(words.table["train"].to_numpy(), words.sizes)
                counts = np.bincount(words.ids[learn], minlength=len(words.words))
                out = []
                for shard, own in words.dealt(n_shards):
                    text = b" ".join(words.words[i] for i in own.tolist())
                    out.append((block, shard, own.size, len(text), squeezed(text), squeezed(counts[own])))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), SENT.values())], list(SENT))
    return run


def merged(shard: pa.Table) -> tuple[list[bytes], np.ndarray, list[tuple[int, np.ndarray]]]:
    """A shard's distinct words, their counts, and each block with the numbers of its words."""
    numbers: dict[bytes, int] = {}
    sent, counts = [], []
    for r in shard.to_pylist():
        own = restored(r["words"], r["size"]).split(b" ")
        sent.append((r["block"], np.fromiter((numbers.setdefault(w, len(numbers)) for w in own),
                                             np.int64, len(own))))
        counts.append(restored(r["counts"], r["n"], "i8"))
    total = np.zeros(len(numbers), np.int64)
    for (_, own), n in zip(sent, counts):
        total[own] += n
    return list(numbers), total, sent


def count_pieces(lattice: Lattice):
    """Per shard: expected uses of pieces in the words that occur once, which are most like
    unseen ones; as piece -1, -2 and -3 the tokens, the distinct ones and those that occur once."""
    def run(shard: pa.Table) -> pa.Table:
        words, counts, _ = merged(shard)
        once = np.flatnonzero(counts == 1)
        used = np.zeros(len(lattice.pieces))
        for _, data in by_length([words[i] for i in once.tolist()]):
            used += lattice.expected(data, np.ones(len(data)))
        at = np.flatnonzero(used)
        totals = [counts.sum(), np.count_nonzero(counts), once.size]
        return pa.table({"piece": np.concatenate([at, [-1, -2, -3]]).astype(np.int32),
                         "n": np.concatenate([used[at], totals])})
    return run


def answer_words(lattice: Lattice, n_train: int, new: float):
    """Tells each block the count and log10 probability of its words; ``new`` is the
    probability that a token is put together from pieces."""
    def run(shard: pa.Table) -> pa.Table:
        words, counts, sent = merged(shard)
        scores = np.empty(len(words))
        for places, data in by_length(words):
            with np.errstate(divide="ignore"):
                seen = np.log((1 - new) * counts[places] / max(1, n_train))
            scores[places] = np.logaddexp(seen, np.log(new) + lattice.forward(data)[-1]) / np.log(10)
        number = shard["shard"][0].as_py()
        return pa.table({"block": [b for b, _ in sent], "shard": pa.array([number] * len(sent), pa.int32()),
                         "counts": [squeezed(counts[own]) for _, own in sent],
                         "scores": [squeezed(scores[own].astype("f4")) for _, own in sent]})
    return run


def score(docs: DataFrame, train: str, vocabulary_path: str) -> DataFrame:
    """Log10 probabilities of every row's text, learned from the rows where ``train`` holds.

    ``train`` names a boolean column of ``docs`` beside doc_id and text; other columns
    are ignored.  Returns doc_id, n_tokens, n_known (tokens that occur in training
    texts), train_tokens (all tokens of these), base_score (of single words with half
    a count added to each) and score (of the subword model).

    A-Z count as a-z.  Tokens are the words between ASCII white space, then one end.
    A null text counts as empty, so it is an end only.  Without training texts the
    vocabulary's own weights hold.  Rows are scored one by one, also where they
    repeat or have no doc_id.

    The vocabulary's scores weigh all segmentations of the training words that occur
    once; how often each piece is used in them gives its probability in an unseen word.
    The share of such words among all tokens is the probability of an unseen one.
    Every distinct word of a block of texts is looked up once, whatever its number.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(F.col(train), F.lit(False)).alias("train"))
    packed = blocks(rows, "texts")
    n_shards = shards(packed)
    sent = packed.select("block", "data").mapInArrow(
        send_words(n_shards), "block long, shard int, n long, size long, words binary, counts binary")
    sent = written(sent, "words")

    lattice = Lattice(vocabulary(vocabulary_path))
    found = dict(sent.groupBy("shard").applyInArrow(count_pieces(lattice), "piece int, n double")
                 .groupBy("piece").agg(F.sum("n")).collect())
    ends = rows.where("train").count()
    n_train, distinct = int(found.pop(-1, 0)) + ends, int(found.pop(-2, 0)) + (ends > 0)
    new = (found.pop(-3, 0) + 1) / (n_train + 2)
    if found:
        used = np.array([found.get(i, 0.0) for i in range(len(lattice.pieces))]) + 0.1
        lattice.weights = np.log(used / used.sum())
    # Words seen in training and the end share what unseen words leave.
    end_score = np.log10((1 - new) * (ends / n_train if ends else 1))
    replies = written(sent.groupBy("shard").applyInArrow(
        answer_words(lattice, n_train, new), "block long, shard int, counts binary, scores binary"), "word-scores")

    def run(block: pa.Table, replies: pa.Table) -> pa.Table:
        out = []
        replies = {r["shard"]: r for r in replies.to_pylist()}
        for data in block["data"]:
            words = Words(data.as_py())
            counts, scores = np.zeros(len(words.words), np.int64), np.zeros(len(words.words))
            for shard, own in words.dealt(n_shards):
                counts[own] = restored(replies[shard]["counts"], own.size, "i8")
                scores[own] = restored(replies[shard]["scores"], own.size, "f4")
            base = lambda c: np.log10((c + 0.5) / (n_train + 0.5 * (distinct + 1)))
            n = len(words.sizes)
            out.append(pa.table({
                "doc_id": words.table["doc_id"], "n_tokens": words.sizes + 1,
                "n_known": words.sums((counts > 0).astype(np.int64)) + (ends > 0),
                "train_tokens": np.full(n, n_train), "base_score": words.sums(base(counts)) + base(ends),
                "score": words.sums(scores) + end_score}))
        return pa.concat_tables(out)

    return with_replies(packed, replies, run, "doc_id long, n_tokens long, n_known long, "
                                              "train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of ``documents``, learned from all but a fifth of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score(docs.withColumn("train", ~held_out), "train", path).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
