import hashlib
import math
import os

import numpy as np
import pytest

from starload.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, x int"


def usable(v, dims):
    return v is not None and len(v) == dims and all(c is not None and math.isfinite(c) for c in v)


def expected(rows, k, rounds, dims, scale):
    """The same clustering with whole numbers of any size, all distances computed each time."""
    kept = [(i, [math.floor(scale * float(np.float32(c))) for c in v]) for i, v, *_ in rows if usable(v, dims)]
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), x) for i, x in kept if i is not None)
    middle = [x for _, x in order[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), j) for j, c in enumerate(middle))
    for _ in range(rounds):
        of = [nearest(x)[1] for _, x in kept]
        for j in range(len(middle)):
            own = [x for (_, x), at in zip(kept, of) if at == j]
            if own:
                middle[j] = [sum(c) // len(own) for c in zip(*own)]
    return sorted(((i, nearest(x)[1], nearest(x)[0]) for i, x in kept), key=repr), middle


@pytest.mark.parametrize("k,rounds", [(5, 3), (40, 2), (3, 0)])
def test_clusters_equal_those_of_a_plain_version(spark, k, rounds):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(6, 4))
    rows = [(i, (middles[i % 6] + rng.normal(size=4) / 4).tolist(), 1, "a", i) for i in range(90)]
    rows += [(100 + i, rows[7][1], 1, "copy", 0) for i in range(60)]
    rows += [(7, rows[7][1], 1, "repeated id", 0), (None, rows[3][1], 1, "no id", 0), (200, [0.0] * 4, None, None, None)]
    rows += [(300, None, 1, "", 0), (301, [], 1, "", 0), (302, [1.0] * 5, 1, "", 0), (303, [1.0, None, 1.0, 1.0], 1, "", 0),
             (304, [float("nan")] * 4, 1, "", 0), (305, [float("inf")] * 4, 1, "", 0)]
    found, middle = centroids.clustered(spark.createDataFrame(rows, SCHEMA).repartition(5), k, rounds, 4, 16)
    want, want_middle = expected(rows, k, rounds, 4, 16)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == want
    assert middle.tolist() == want_middle


def test_too_large_components_are_left_out(spark):
    rows = [(1, [1e30] * 4, 1, "", 0), (2, [3e6] * 4, 1, "", 0), (3, [-3e6] * 4, 1, "", 0)]
    found, _ = centroids.clustered(spark.createDataFrame(rows, SCHEMA), 1, 0, 4, 64)
    assert {r.vec_id for r in found.collect()} == {2, 3}
    assert max(r.distance for r in found.collect()) == 4 * (2 * 64 * 3_000_000) ** 2


def test_nothing_to_cluster(spark):
    for rows in ([], [(1, None, 1, "", 0)], [(None, [1.0] * 64, 1, "", 0)]):
        found, middle = centroids.clustered(spark.createDataFrame(rows, SCHEMA))
        assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == len(middle) == 0


def test_only_the_last_copy_of_the_vectors_is_kept(spark):
    rows = [(i, [float(i)] * 4, 1, "", 0) for i in range(9)]
    found, _ = centroids.clustered(spark.createDataFrame(rows, SCHEMA), 2, 3, 4, 1)
    folder = os.path.dirname(os.path.dirname(found.inputFiles()[0].removeprefix("file://")))
    assert len(os.listdir(folder)) == 1
