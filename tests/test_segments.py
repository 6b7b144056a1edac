"""Buyer scores, product pairs and customer versions on hand-made rows."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.operators import baskets, ranks, reports


@pytest.mark.parametrize("n", [0, 1, 4, 5, 11, 300])
def test_scores_count_what_is_strictly_worse(spark, n):
    rng = random.Random(n)
    rows = [(i, rng.choice([1, 1, 1, 2, 9]), Decimal(rng.randint(-500, 5000)) / 100) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, a long, b decimal(18,2)").repartition(7)
    got = {r.id: (r.sa, r.sb) for r in ranks.with_scores(df, {"a": "sa", "b": "sb"}).collect()}
    score = lambda value, column: 1 + 5 * sum(r[column] < value for r in rows) // n
    assert got == {r[0]: (score(r[1], 1), score(r[2], 2)) for r in rows}


def test_ranks_over_many_tasks_have_no_window_over_all_rows(spark, capsys):
    df = spark.range(20_000).select((F.col("id") * 7919 % 10_007).alias("v"))
    at = ranks.values_at_ranks(df, ["v"], [(1, 5), (1, 2), (1, 1)])["v"]
    want = sorted(i * 7919 % 10_007 for i in range(20_000))
    assert at == [want[3_999], want[9_999], want[-1]]
    ranks.with_scores(df, {"v": "s"}).explain()
    assert "Window" not in capsys.readouterr().out


def test_buyers(spark):
    day = lambda d: dt.datetime(2023, 5, d, 23, 59)
    rows = [("a", 1, "10.00", day(1)), ("b", 3, "10.00", day(31)), ("c", 1, "99.00", day(30)),
            ("d", 2, "0.00", day(1)), ("e", 1, "50.00", day(2)), ("never", 1, "5.00", None)]
    lifetime = spark.createDataFrame(rows, "customer_unique_id string, orders long, total_sum string, last_purchase timestamp_ntz")
    got = reports.customer_rfm(lifetime.withColumn("total_sum", F.col("total_sum").cast("decimal(18,2)"))).collect()
    assert {r[0]: (r.recency_days, r.r_score, r.f_score, r.m_score) for r in got} == {
        "a": (30, 1, 1, 2), "b": (0, 5, 5, 2), "c": (1, 4, 1, 5), "d": (30, 1, 4, 1), "e": (29, 3, 1, 4)}


@pytest.mark.parametrize("block", [64, 3])
def test_product_pairs_equal_those_of_all_products(spark, block):
    rng = random.Random(block)
    orders = {f"o{i}": {rng.choice("abcdefghijkl") for _ in range(rng.randint(1, 9))} for i in range(60)}
    orders["large"] = {f"p{i:03}" for i in range(70)}
    rows = [(o, p) for o, products in orders.items() for p in [*products, *sorted(products)[:1]]]
    rows += [("o1", None), ("only nothing", None), (None, "a")]
    got = baskets.bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), block).collect()
    both = Counter(pair for p in orders.values() for pair in itertools.combinations(sorted(p), 2))
    one = Counter(x for p in orders.values() for x in p)
    assert {(r[0], r[1]): tuple(r[2:5]) for r in got} == {(a, b): (n, one[a], one[b]) for (a, b), n in both.items()}
    assert len(got) == len(both)
    r = got[0]
    assert r.lift == pytest.approx(r.orders_both * len(orders) / r.orders_a / r.orders_b)


def test_a_large_basket_is_dealt_to_many_tasks(spark):
    one = spark.createDataFrame([([f"p{i:04}" for i in range(2000)],)], "products array<string>")
    per_task = [r[0] for r in baskets.product_pairs(one).groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(per_task) == 2000 * 1999 // 2 and max(per_task) < sum(per_task) / 2
