import random

import numpy as np
import xxhash

from starload.llm import simhash
from tests.llm.helpers import documents, labels_of


def plain(text, k=4):
    w = [x for x in (text or "").encode().lower().split()]
    if not w:
        return 0
    s = [b" ".join(w[i:i + k]) for i in range(len(w) - k + 1)] or [b" ".join(w)]
    h = [xxhash.xxh64_intdigest(x, 42) for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def check(spark, texts, **options):
    docs = documents(spark, texts, component_id=7, bits="x")
    rows = simhash.near_duplicates(docs, **options).collect()
    prints = {i: plain(t) for i, t in (x if isinstance(x, tuple) else (n, x)
                                       for n, x in enumerate(texts)) if i is not None}
    ids = sorted(prints)
    pairs = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = labels_of(pairs, ids)
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert r.bits % (1 << 64) == prints[r.doc_id] and r.component_id == groups[r.doc_id]
    return groups


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(3, 400))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    groups = check(spark, texts)
    assert 25 <= len(set(groups.values())) < len(texts)
    assert check(spark, texts, limit=3) == groups  # cells split into parts
    for sets in (6, 8):
        assert check(spark, texts, sets=sets) == groups


def test_links_in_long_and_short_cells_connect_all_near_pairs():
    rng = np.random.default_rng(5)
    run = np.repeat(np.arange(60), rng.integers(1, 9, 60))
    run = np.concatenate([run, np.full(300, 60), np.full(2, 61)])
    value = rng.integers(0, 1 << 12, run.size).astype(np.uint64)
    a, b = simhash.linked(run, value, 2)
    assert (run[a] == run[b]).all() and len(a) < len(run)
    n = range(len(run))
    near = [(i, j) for i in n for j in n
            if i < j and run[i] == run[j] and (int(value[i]) ^ int(value[j])).bit_count() <= 2]
    assert labels_of(near, n) == labels_of(list(zip(a.tolist(), b.tolist())), n)


def test_large_tables_get_finer_cells(spark):
    """Pairs that meet by chance: 1% with five sets, one in 100,000 with eight."""
    sizes = [simhash.grid_sets(n, 4) for n in (0, 100_000, 15_000_000, 1_000_000_000, 10**11)]
    assert sizes == sorted(sizes) and sizes[0] == 5 and sizes[2] == 6 and sizes[3] >= 8
    rng = random.Random(1)
    bits = spark.createDataFrame([(rng.getrandbits(64) - (1 << 63),) for _ in range(3000)], "bits long")
    meet = [simhash.cells(bits, 4, sets).groupBy("side", "cell").count()
            .selectExpr("sum(count * (count - 1)) / 2").first()[0] for sets in (5, 6, 8)]
    pairs = 3000 * 2999 / 2
    assert meet[0] < 0.015 * pairs and meet[1] < 0.001 * pairs and meet[2] < 0.00005 * pairs


def test_odd_texts(spark):
    check(spark, [None, "", " \n", "One", "one", "a b c", "A\tb\nC d", "x " * 70_000, "é É é ü",
                  (None, "a b c"), (None, None)])


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_filter_keeps_one_document_of_each_group(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", None, "p q r s t u v", "a b c d e f"])
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3]


def test_filter_keeps_one_of_repeated_rows(spark):
    docs = documents(spark, [(4, "a b c d e"), (4, "a b c d e"), (5, "p q r s t u"), (5, "v w x y z"),
                             (None, "a b c d e"), (None, "a b c d e"), (6, "A b c d e"), (7, None), (7, None)])
    left = simhash.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [
        (0, "a b c d e"), (0, "a b c d e"), (4, "a b c d e"), (5, "p q r s t u"), (5, "v w x y z"), (7, "")]
