"""Finds licence texts in documents with a suffix automaton of licence words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a licence on their own, wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
           "cc by nc": "cc-by-nc"}
#: Notices by which files state their licence.
TEMPLATES = [
    ("apache-2", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
                 "this file except in compliance with the License. You may obtain a copy of the "
                 "License at"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the '
            "Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the "
              "terms of the GNU General Public License as published by the Free Software "
              "Foundation, either version 3 of the License"),
    ("gpl-2", "This program is free software; you can redistribute it and/or modify it under the "
              "terms of the GNU General Public License as published by the Free Software "
              "Foundation; either version 2 of the License"),
    ("agpl-3", "This program is free software: you can redistribute it and/or modify it under the "
               "terms of the GNU Affero General Public License as published by the Free Software "
               "Foundation, either version 3 of the License"),
    ("lgpl-2.1", "This library is free software; you can redistribute it and/or modify it under the "
                 "terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation; either version 2.1 of the License"),
    ("lgpl-3", "This library is free software: you can redistribute it and/or modify it under the "
               "terms of the GNU Lesser General Public License as published by the Free Software "
               "Foundation, either version 3 of the License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 "
                 "International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 "
                 "International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution NoDerivatives 4.0 "
                 "International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution NonCommercial "
                    "ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution NonCommercial "
                    "NoDerivatives 4.0 International License"),
]
#: Words that tell licences of nearly the same text apart, besides their versions.
MARKS = {b"lesser", b"affero", b"noncommercial", b"sharealike", b"noderivatives", b"noderivs"}
#: A-Z as a-z; other ASCII characters than letters and digits end a word.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()


def marks(text: list[bytes]) -> set[bytes]:
    """The ``MARKS`` and version numbers (2.0 as 2) among the words of a text."""
    found = MARKS.intersection(text)
    for i, word in enumerate(text):
        if word in (b"version", b"v"):
            number = list(takewhile(bytes.isdigit, text[i + 1:i + 4]))
            if number:
                found.add(b".".join(number).removesuffix(b".0"))
    return found


RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
    ("score", pa.float64()), ("spans", pa.list_(pa.struct([
        ("label", pa.string()), ("first", pa.int64()), ("words", pa.int64()),
        ("share", pa.float64())])))])


class Automaton:
    """Generalised suffix automaton: its states are the word strings that occur in the
    licence texts, and the longest of them that ends at a word of a file is found by
    following one edge a word (matching statistics)."""

    def __init__(self, texts: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        for n, text in enumerate(texts):
            last = 0
            for i, word in enumerate(text):
                last = self._add(last, word)
                state = last
                while state > 0:  # licence texts are short, so all places are kept
                    self.ends[state].add((n, i))
                    state = self.link[state]
        self.texts = texts

    def _new(self, length: int, edges: dict, link: int, ends: set) -> int:
        self.next.append(dict(edges))
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set(ends))
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to from ``state``, holding nothing longer than that."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._new(self.length[state] + 1, self.next[to], self.link[to], self.ends[to])
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, {}, 0, set())
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = self._split(last, word) if last >= 0 else 0
        return new

    def matches(self, text: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(place, length, state) of the longest string ending at each word, where there is one."""
        state = length = 0
        for i, word in enumerate(text):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
                yield i, length, state
            else:
                length = 0


class Scanner:
    """Labels the licences of one text after another."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]],
                 least_words: int, least_share: float, gap: int):
        self.phrases = [(words(p), label) for p, label in phrases.items()]
        self.templates = [(words(t), label) for label, t in templates]
        texts = [t for t, _ in self.phrases + self.templates]
        self.automaton, self.known = Automaton(texts), set().union(*texts)
        self.shortest = min([least_words, *(len(p) for p, _ in self.phrases)])
        self.least_words, self.least_share, self.gap = least_words, least_share, gap

    def __call__(self, text: str | None) -> dict:
        text = words(text)
        base, long = [], []
        known = np.fromiter(map(self.known.__contains__, text), bool, len(text))
        runs = np.flatnonzero(np.diff(known, prepend=False, append=False)).reshape(-1, 2)
        for a, b in runs[runs[:, 1] - runs[:, 0] >= self.shortest].tolist():
            found = [(a + i + 1, n, state) for i, n, state in self.automaton.matches(text[a:b])]
            length = {end: n for end, n, _ in found}
            for end, n, _ in found:
                base += [(end - len(p), label) for p, label in self.phrases
                         if n >= len(p) and text[end - len(p):end] == p]
            longer = {end - 1 for end, n, _ in found if n > 1 and length.get(end - 1) == n - 1}
            long += [(end - n, end, state) for end, n, state in found
                     if n >= self.least_words and end not in longer]
        spans = self.chain(long, text)
        labels = {label for _, label in base}
        return {"n_words": len(text), "n_base": len(base),
                "first_word": min((i for i, _ in base), default=None),
                "last_word": max((i for i, _ in base), default=None),
                "base_labels": ",".join(sorted(labels)),
                "labels": ",".join(sorted(labels | {s["label"] for s in spans})),
                "score": 1.0 if base else max((s["share"] for s in spans), default=0.0),
                "spans": spans}

    def chain(self, matches: list[tuple[int, int, int]], text: list[bytes]) -> list[dict]:
        """Spans (label, first word, words, share of the template that they cover).

        Matches of one template follow each other in its order, with at most ``gap``
        words between them, and hold the same marks as the template.  Where spans overlap, the fullest one stays.
        """
        open_, closed = {}, []
        for start, end, state in matches:
            for n in {n for n, _ in self.automaton.ends[state] if n >= len(self.phrases)}:
                places = sorted(i + 1 for m, i in self.automaton.ends[state] if m == n)
                if n in open_:
                    first, last, place, count = open_[n]
                    new = end - max(start, last)
                    ahead = [p for p in places if p - new >= place]
                    if start <= last + self.gap and ahead:
                        open_[n] = first, end, ahead[0], count + new
                        continue
                    closed.append((n, *open_[n]))
                open_[n] = start, end, places[0], end - start
        closed += [(n, *chain) for n, chain in open_.items()]
        spans: list[dict] = []
        size = lambda n: len(self.automaton.texts[n])
        for n, first, end, _, count in sorted(closed, key=lambda c: (-c[4] / size(c[0]), c)):
            if count < self.least_share * size(n):
                break
            if marks(text[first:end]) == marks(self.automaton.texts[n]) and all(
                    end <= s["first"] or first >= s["first"] + s["words"] for s in spans):
                spans.append({"label": self.templates[n - len(self.phrases)][1], "first": first,
                              "words": end - first, "share": count / size(n)})
        return sorted(spans, key=lambda s: s["first"])


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES,
         templates: list[tuple[str, str]] = TEMPLATES, least_words: int = 4,
         least_share: float = 0.8, gap: int = 8) -> DataFrame:
    """Scans every row of ``docs`` (doc_id, text) for licences.

    Returns doc_id, n_words, n_base (places where a phrase stands), first_word and
    last_word (smallest and largest of these, null without any), base_labels (of
    phrases), labels (of templates too), score (1 with a phrase, else the largest
    share of a template that a span covers) and spans.  Labels are distinct, sorted
    and joined by commas.  A null text counts as empty; other columns are ignored.

    ``least_words`` is the length from which a match counts towards a template,
    ``least_share`` the share of it that a span must cover, and ``gap`` the most
    words between two matches of a span.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates, least_words, least_share, gap)
        for batch in batches:
            found = pa.array([scanner(t.as_py()) for t in batch.column(1)], RESULT)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.flatten()],
                                             ["doc_id", *(f.name for f in RESULT)])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, "
                                "last_word long, base_labels string, labels string, score double, "
                                "spans array<struct<label:string,first:long,words:long,share:double>>")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in each of ``documents``."""
    return scan(spark.read.parquet(f"{source_dir}/documents.parquet"))
