import random
import re

from starload.llm import licences
from tests.llm.helpers import documents


def plain(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                   re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    at = [(i, label) for p, label in licences.PHRASES.items() for i in range(len(w))
          if w[i:i + len(p.split())] == p.split()]
    places = [i for i, _ in at]
    return (len(w), len(at), min(places, default=None), max(places, default=None),
            ",".join(sorted({x for _, x in at})))


def test_phrases_equal_those_of_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["under the mit license", "UNDER THE", "apache license, version 2", "apache", "license",
             "version", "2", "cc-by-nc", "cc by", "nc", "mit", "étude", "the", "\n", "x_y", "under"]
    texts = [rng.choice([" ", ", "]).join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
             for _ in range(300)] + [None, "", "cc by nc " * 30_000, "!!!"]
    rows = licences.scan(documents(spark, texts, labels=1)).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
               for r in rows)


def test_templates(spark):
    texts = ["Intro. This work is licensed under the GNU General Public License, version 3.\nEnd",
             "This program is free software: you can redistribute it and/or modify it under these "
             "terms of the GNU General Public License as published by the Free Software Foundation, "
             "either version 3 of the License",
             "the software and the license of the work",
             "This work is licensed under the GNU General Public License, version 2, and "
             "Redistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that the following conditions are met"]
    rows = sorted(licences.scan(documents(spark, texts)).collect())
    assert [r.labels for r in rows] == ["gpl-3", "gpl-3", "", "bsd,gpl-2"]
    assert (rows[0].spans[0].first, rows[0].spans[0].words, rows[0].score) == (1, 12, 1.0)
    assert 0.8 <= rows[1].score < 1 and rows[2].score == 0


def test_licences_of_nearly_the_same_text(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the "
           "GNU {}General Public License as published by the Free Software Foundation; either version "
           "{} of the License, or (at your option) any later version.")
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    expected = {gnu.format("program", "", "2"): "gpl-2", gnu.format("program", "", "3"): "gpl-3",
                gnu.format("program", "Affero ", "3"): "agpl-3", gnu.format("library", "Lesser ", "2.1"): "lgpl-2.1",
                gnu.format("program", "Lesser ", "3"): "lgpl-3", gnu.format("program", "", "9"): "",
                cc.format(""): "cc-by", cc.format("-ShareAlike"): "cc-by-sa", cc.format("-NoDerivatives"): "cc-by-nd",
                cc.format("-NonCommercial"): "cc-by-nc", cc.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
                cc.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd"}
    rows = licences.scan(documents(spark, list(expected))).collect()
    assert {list(expected)[r.doc_id]: r.labels for r in rows} == expected


def test_automaton_gives_the_longest_match():
    texts = [t.split() for t in ("a b c b c a", "b c a b", "c c")]
    known = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    rng = random.Random(8)
    text = [rng.choice("abcd") for _ in range(500)]
    found = {i: n for i, n, _ in licences.Automaton(texts).matches(text)}
    for i in range(len(text)):
        longest = max((n for n in range(1, i + 2) if tuple(text[i + 1 - n:i + 1]) in known), default=0)
        assert found.get(i, 0) == longest


def test_empty_table(spark):
    assert licences.scan(documents(spark, ["a"]).limit(0)).count() == 0
