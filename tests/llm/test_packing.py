import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starload.llm import packing
from tests.llm.helpers import documents


def check(spark, texts, capacity=64, **options):
    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    rows = packing.pack(documents(spark, texts, piece="x"), folder, capacity, **options).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(by_doc.pop(i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // capacity)))
        assert all(r.length == capacity for r in own[1:])
        at = 0
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
        total += at
    assert not by_doc
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    return len(by_sequence), total


def test_every_token_is_packed_once(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["the", "Fox's", "日本", "x9", "\n\n", "été", "aaaaaaa"])
                      for _ in range(rng.choice([1, 3, 20, 200]))) for _ in range(300)]
    texts += [None, "", " ", "<|endoftext|>", "a" * 5000, " 　 \t x", "🙂" * 50]
    sequences, total = check(spark, texts)
    assert sequences <= 1.03 * total / 64 + 1
    assert check(spark, texts, task_bins=5)[0] <= 1.1 * total / 64 + 1


def test_very_long_white_space(spark):
    texts = ["a" + " " * 1_100_000 + "b<|endoftext|>", "\n" * 1_100_000, "a b"]
    check(spark, texts, capacity=2048)


def test_documents_that_cannot_share_a_sequence(spark):
    assert check(spark, ["the " * 40] * 30, task_bins=4)[0] == 30


def test_best_fit_takes_the_fullest_bin():
    assert packing.best_fit(np.array([6, 5, 4, 5]), 10).tolist() == [0, 1, 0, 1]


def test_empty_table_and_null_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    assert packing.pack(documents(spark, ["a"]).limit(0), folder).count() == 0
    rows = packing.pack(documents(spark, [(None, "a"), (None, "a")]), folder).collect()
    assert [r.doc_id for r in rows] == [None, None] and {r.offset for r in rows} == {0, 2}
