import numpy as np
import pyarrow as pa
import pytest

from starload.llm import vectors
from tests.llm.helpers import labels_of

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def expected(rows):
    def usable(v, label):
        return v is not None and label is not None and len(v) > 0 and \
            all(x is not None and np.isfinite(x) for x in v) and any(v)
    good = [(i, np.float32(v).astype(float), k) for i, v, k, _ in rows if usable(v, k)]
    pairs = [(i, j) for i, v, k in good for j, w, m in good if i < j and k == m and len(v) == len(w)
             and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98]
    groups = labels_of(pairs, [r[0] for r in rows])
    links = {r[0]: sum(r[0] in p for p in pairs) for r in rows}
    return {i: (links[i], groups[i], groups[i] == i) for i in groups}


@pytest.mark.parametrize("cell_rows", [4000, 10])
def test_links_equal_those_of_all_pairs(spark, cell_rows):
    rng = np.random.default_rng(5)
    rows = []
    for label in (1, 2, 3):
        for _ in range(12):
            centre = rng.normal(size=6)
            for _ in range(rng.integers(1, 12)):
                v = (centre + rng.normal(size=6) * rng.choice([0, 0.05, 0.2])) * rng.uniform(0.1, 9)
                rows.append((len(rows), v.astype(float).tolist(), label, "x"))
    rows += [(900, None, 1, ""), (901, [], 1, ""), (902, [0.0] * 6, 1, ""), (903, [1.0] * 6, None, ""),
             (904, [1.0, None] * 3, 1, ""), (905, [float("nan")] * 6, 1, ""), (906, [1.0] * 3, 1, ""),
             (907, [float("inf")] * 6, 1, ""), (908, [2.0] * 3, 1, ""), (909, [1.0] * 6, None, "")]
    found = vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA), cell_rows=cell_rows).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected(rows)


def test_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pivots_are_left_out_where_they_save_nothing():
    rng = np.random.default_rng(3)
    even, line = rng.normal(size=(40, 64)), rng.normal(size=(40, 2))
    assert not vectors.worthwhile(even / np.linalg.norm(even, axis=1)[:, None], 0.2)
    assert vectors.worthwhile(line / np.linalg.norm(line, axis=1)[:, None], 0.05)


@pytest.mark.parametrize("spread", [0.01, 0.06, 0.5])
@pytest.mark.parametrize("parts", [1, 2])
def test_cell_links_equal_those_of_all_pairs(spread, parts):
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(8, 16)), 25, axis=0) + spread * rng.normal(size=(200, 16))
    part, copies = np.arange(200) % parts, rng.integers(1, 4, 200)
    got = vectors.join_cell(0.98)(pa.table({
        "embedding": pa.array(x.tolist()), "first": np.arange(200), "copies": copies, "part": part,
        "home": pa.array([True] * 200), "part_a": np.zeros(200, int), "part_b": np.full(200, parts - 1)}))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hit = unit @ unit.T >= 0.98
    np.fill_diagonal(hit, False)
    if parts > 1:
        hit &= part[:, None] != part
    a, b, n = (got[c].to_numpy() for c in ("a", "b", "n_links"))
    assert dict(zip(a[n > 0], n[n > 0])) == {i: k for i, k in enumerate(hit @ copies) if k}
    pairs = list(zip(*np.nonzero(hit)))
    assert labels_of(list(zip(a, b)), range(200)) == labels_of(pairs, range(200))
