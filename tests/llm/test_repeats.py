import hashlib
import random

from starload.llm import repeats
from tests.llm.helpers import documents


def plain(texts):
    first = {}
    data = {i: (t or "").encode() for i, t in texts}
    for i in sorted(data):
        for p in range(len(data[i]) - 49):
            first.setdefault(data[i][p:p + 50], i)
    out = {}
    for i, b in data.items():
        gone = [False] * len(b)
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone[p:p + 50] = [True] * 50
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)
    return out


def check(spark, texts, **options):
    rows = repeats.without_repeats(documents(spark, texts, n_removed="x"), **options).collect()
    want = plain(texts)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == {
        i: v[:4] for i, v in want.items()}
    for r in rows:
        text = dict(texts)[r.doc_id]
        assert r.text == (None if text is None else want[r.doc_id][4].decode(errors="ignore"))
        assert r.source == "src"
    return want


def test_removed_bytes_equal_those_of_a_plain_search(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.randint(1, 9)))
    shared = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    texts = []
    for i in range(150):
        parts = [rng.choice(shared)[rng.randint(0, 30):][:rng.choice([40, 49, 50, 51, 200])]
                 if rng.random() < 0.5 else word() for _ in range(rng.randint(0, 12))]
        texts.append((i, "".join(parts)))
    texts += [(200 + i, t) for i, (_, t) in enumerate(texts[:20])]
    texts += [(300, None), (301, ""), (302, "ab" * 400), (303, "ab" * 300), (304, "b" + "ab" * 60),
              (305, "x" * 49), (306, "x" * 50), (307, "x" * 51), (308, "\0" * 60), (309, "\0" * 70)]
    want = check(spark, texts)
    assert sum(v[1] for v in want.values()) > 5000
    monkeypatch.setattr(repeats, "shards", lambda packed: 7)
    check(spark, texts)


def test_rows_without_id_lose_only_what_others_hold(spark):
    rng = random.Random(7)
    some = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    shared = [some(120) for _ in range(20)]
    texts = [(i, f"{some(90)}<{s}>{some(90)}") for i, s in enumerate(shared)]
    texts += [(None, f"{some(90)}[{s}]{some(90)}") for s in shared]
    rows = repeats.without_repeats(documents(spark, texts)).collect()
    assert sorted(r.n_removed for r in rows) == [0] * 20 + [120] * 20


def test_chunks_and_shards_change_nothing():
    rng = random.Random(9)
    text = "".join(rng.choice("abc ") for _ in range(3000))
    docs = [text[:2000], text[500:], text[:100], text]
    import pyarrow as pa
    sink = pa.BufferOutputStream()
    table = pa.table({"doc_id": [1, 2, None, 0], "text": docs})
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    data = sink.getvalue().to_pybytes()
    whole = repeats.Texts(data)
    old, repeats.CHUNK = repeats.CHUNK, 70
    try:
        cut = repeats.Texts(data)
    finally:
        repeats.CHUNK = old
    spread = lambda t: {p: k for a, n, k in zip(t.at, t.places, t.key) for p in range(a, a + n)}
    assert spread(whole) == spread(cut)
    assert len(spread(whole)) == sum(len(t) - 49 for t in docs)


def test_empty_table_repeated_and_null_ids(spark):
    assert repeats.without_repeats(documents(spark, ["a"]).limit(0)).count() == 0
    text = "the same text of more than fifty bytes in every one of these rows"
    rows = repeats.without_repeats(documents(spark, [(5, text), (5, text), (None, text)])).collect()
    assert sorted((r.doc_id or 99, r.n_removed) for r in rows) == [(5, 0), (5, 0), (99, len(text))]
