"""Labels the language of each word of mixed-language texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.storage import written

#: First and last character of the ranges in which scripts lie.
SCRIPTS = {
    "latin": ["A-ɏ", "Ḁ-ỿ"],
    "greek": ["Ͱ-Ͽ", "ἀ-῿"],
    "cyrillic": ["Ѐ-ԯ"],
    "armenian": ["԰-֏"],
    "hebrew": ["֐-׿"],
    "arabic": ["؀-ۿ", "ݐ-ݿ"],
    "devanagari": ["ऀ-ॿ"],
    "bengali": ["ঀ-৿"],
    "tamil": ["஀-௿"],
    "thai": ["฀-๿"],
    "georgian": ["Ⴀ-ჿ"],
    "hangul": ["ᄀ-ᇿ", "가-힯"],
    "kana": ["぀-ヿ"],
    "han": ["㐀-䶿", "一-鿿"],
}
#: Hashed letter triples that a language's profile tells apart.
SLOTS = 1 << 17
#: Characters worked on at once.
CHUNK = 1 << 20


@cache
def characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: its lower-case letter (0 if it is no letter), and its script from 1 (else 0)."""
    lower = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            lower[i] = ord(c.lower()[0])
    script = np.zeros(0x110000, np.uint8)
    for n, ranges in enumerate(SCRIPTS.values(), 1):
        for first, _, last in ranges:
            script[ord(first):ord(last) + 1] = n
    return lower, script


def split_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words are runs of letters: place and length of each, its script, and the slot of the
    triple that ends at each of its letters or just after it."""
    lower, script = characters()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0, 0], lower[points], [0]]).astype(np.uint32)
    triple = (letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B)
              ^ letters[2:] * np.uint32(0xC2B2AE35))
    slots = ((triple ^ triple >> 15) * np.uint32(0x2C1B3C6D) >> np.uint32(15)) % SLOTS
    edges = np.flatnonzero(np.diff(letters[1:] > 0))  # a word's first letter, and the place after it
    starts, ends = edges[::2], edges[1::2]
    return starts, ends - starts, script[points[starts]], slots


def word_sums(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (a row per character) over each word and the place after it."""
    edges = np.stack([starts, starts + lengths + 1], axis=1).ravel()
    padded = np.concatenate([values, np.zeros((1, values.shape[1]), values.dtype)])
    return np.add.reduceat(padded, edges)[::2]


class Model:
    """Languages, their letter-triple log probabilities and the scripts that each is written in."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray,
                 penalty: float):
        self.languages, self.penalty = languages, penalty
        self.usual = int(counts.sum(axis=0).argmax())
        self.scores = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * SLOTS)).astype(np.float32)
        written_in = scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0))
        self.known = written_in.any(axis=1)
        self.outside = np.where(written_in | ~self.known[:, None], 0, -1e4).astype(np.float32)

    def spans(self, texts: list[str]) -> list[list[dict]]:
        """Spans of one language in each text: language, first (character), length, letters.

        Words in a script of none of the languages are spans of ``und``.
        """
        joined, found = "\n".join(texts), []
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        at = 0
        while at < len(joined):
            end = min(len(joined), at + CHUNK)
            while end < len(joined) and joined[end - 1].isalpha() and end - at < 2 * CHUNK:
                end += 1
            starts, lengths, scripts, slots = split_words(joined[at:end])
            if starts.size:
                scores = word_sums(self.scores[slots], starts, lengths) + self.outside[scripts]
                found.append((starts + at, lengths, scripts, scores))
            at = end
        out: list[list[dict]] = [[] for _ in texts]
        if not found:
            return out
        starts, lengths, scripts, scores = map(np.concatenate, zip(*found))
        first_word = np.searchsorted(starts, offsets)
        path = self.viterbi(scores, first_word[:-1], np.diff(first_word))
        path[~self.known[scripts]] = -1
        text = np.searchsorted(offsets, starts, side="right") - 1
        a = np.flatnonzero(np.diff(path, prepend=-2) | np.diff(text, prepend=-1))
        b = np.append(a[1:], len(path)) - 1
        for n, lang, first, last, letters in zip(
                text[a].tolist(), path[a].tolist(), starts[a].tolist(),
                (starts[b] + lengths[b]).tolist(), np.add.reduceat(lengths, a).tolist()):
            out[n].append({"language": self.languages[lang] if lang >= 0 else "und",
                           "first": first - int(offsets[n]), "length": last - first,
                           "letters": letters})
        return out

    def viterbi(self, scores: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The best language of each word of many texts at once, word by word.

        A language either goes on or takes over from the best one before it, which
        costs ``penalty``.  Of equally good languages the first in text order is taken.
        """
        longest = np.argsort(-sizes, kind="stable")
        first, sizes = first[longest], sizes[longest]
        alive = np.searchsorted(-sizes, -np.arange(sizes[0] if sizes.size else 0))
        sums = np.zeros((sizes.size, scores.shape[1]))
        stays, best = np.empty(scores.shape, bool), np.empty(len(scores), np.int16)
        path = np.empty(len(scores), np.int16)
        for i, n in enumerate(alive):
            at, now = first[:n] + i, sums[:n]
            best[at] = now.argmax(axis=1)
            moved = now.max(axis=1, keepdims=True) - self.penalty
            stays[at] = now >= moved
            sums[:n] = np.maximum(now, moved) + scores[at]
        state = sums.argmax(axis=1).astype(np.int16)
        for i in range(len(alive) - 1, -1, -1):
            at, now = first[:alive[i]] + i, state[:alive[i]]
            path[at] = now
            state[:alive[i]] = np.where(stays[at, now], now, best[at])
        return path


def train(docs: DataFrame, sample_docs: int = 2000, penalty: float = 8.0) -> Model | None:
    """Learns from the rows of ``docs`` (text, lang) whose ``lang`` is not null.

    About ``sample_docs`` documents of each language are read, chosen by a hash of
    their text.  Returns None where there is nothing to learn from.
    """
    docs = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text is not null and lang is not null")
    share = F.least(F.lit(1.0), F.lit(sample_docs) / F.count("*")).alias("share")
    shares = written(docs.groupBy("lang").agg(share), "language-shares")  # small, so texts stay put
    sample = docs.join(shares, "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                own = sums.setdefault(lang, np.zeros(SLOTS + len(SCRIPTS) + 1, np.int64))
                text = text.as_py()
                for at in range(0, len(text), CHUNK):
                    starts, lengths, scripts, slots = split_words(text[at:at + CHUNK])
                    inside = np.repeat(starts, lengths + 1) + np.arange(
                        (lengths + 1).sum()) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
                    own[:SLOTS] += np.bincount(np.append(slots, 0)[inside], minlength=SLOTS)
                    own[SLOTS:] += np.bincount(scripts, lengths, len(SCRIPTS) + 1).astype(np.int64)
        for lang, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * at.size, "slot": at.astype(np.int32),
                                              "n": own[at]})

    rows = (sample.select("text", "lang").mapInArrow(count, "lang string, slot int, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    if not rows.num_rows:
        return None
    languages = sorted(set(rows["lang"].to_pylist()))
    table = np.zeros((SLOTS + len(SCRIPTS) + 1, len(languages)))
    place = {lang: i for i, lang in enumerate(languages)}
    table[rows["slot"].to_numpy(), [place[lang] for lang in rows["lang"].to_pylist()]] = rows["n"]
    return Model(languages, table[:SLOTS], table[SLOTS:], penalty)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Labels every row of ``docs`` (doc_id, text): doc_id, lang_pred, score and spans.

    ``lang_pred`` is the language with most letters, ``score`` its share of all
    letters.  A null text, or one without letters, is ``und`` with score 0.  Where
    no learned language is written in the text's scripts, ``lang_pred`` is the one
    with most training text, with score 0.  Without a model all is ``und``.
    """
    span = pa.struct([("language", pa.string()), ("first", pa.int64()), ("length", pa.int64()),
                      ("letters", pa.int64())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(spans: list[dict]) -> tuple[str, float]:
        letters: dict[str, int] = {}
        for s in spans:
            letters[s["language"]] = letters.get(s["language"], 0) + s["letters"]
        total = sum(letters.values())
        letters.pop("und", None)
        if not total:
            return "und", 0.0
        if not letters:
            return shared.value.languages[shared.value.usual], 0.0
        best = max(sorted(letters), key=letters.get)
        return best, letters[best] / total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, size = [], 0
                while at + len(texts) < batch.num_rows and size < 8 * CHUNK:
                    texts.append(batch.column(1)[at + len(texts)].as_py() or "")
                    size += len(texts[-1])
                spans = shared.value.spans(texts) if shared.value else [[] for _ in texts]
                labels = [label(s) for s in spans]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([x for x, _ in labels], pa.string()),
                     pa.array([x for _, x in labels], pa.float64()), pa.array(spans, pa.list_(span))],
                    ["doc_id", "lang_pred", "score", "spans"])
                at += len(texts)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double, spans array<struct<"
                                "language:string,first:long,length:long,letters:long>>")


def fold() -> F.Column:
    """Deals documents to five folds by the CRC-32 of their id's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each of ``documents``, learned from those outside fold 0."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = fold() == 0
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                        "spans")
