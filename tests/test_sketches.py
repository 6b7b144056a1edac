"""Estimates against exact answers computed by brute force."""

import pandas as pd
from pyspark.sql import functions as F

from starload.operators import sketches as SK
from starload.plans import audit, prepare, reports


def test_heavy_hitters_meet_their_bounds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        items = prepare.clean_order_items(spark, f"{data_root}/{folder}")
        exact = {r.product_id: r["count"] for r in
                 items.where("product_id is not null").groupBy("product_id").count().collect()}
        n = sum(exact.values())
        got = {r.product_id: r.count_estimate for r in
               reports.approx_top_products(spark, f"{data_root}/{folder}").collect()}
        assert {p for p, c in exact.items() if c > 0.01 * n} <= set(got)
        assert all(exact[p] > 0.005 * n for p in got)
        assert all(exact[p] - 0.001 * n <= c <= exact[p] for p, c in got.items())


def test_misra_gries_on_a_skewed_partition():
    # One item holds a third of the rows; many singletons overflow the counters.
    values = ["hot"] * 3000 + [f"x{i}" for i in range(6000)] + ["warm"] * 500
    batches = [pd.DataFrame({"v": values[i:i + 700]}) for i in range(0, len(values), 700)]
    out = next(SK.misra_gries("v", 50)(iter(batches)))
    counts = dict(zip(out["item"], out["n"]))
    n = counts.pop(None)
    assert n == len(values)
    assert len(counts) <= 50
    assert 3000 - n / 51 <= counts["hot"] <= 3000
    assert 500 - n / 51 <= counts.get("warm", 0) <= 500


def test_quantiles_are_data_values_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = {r.customer_state: r for r in reports.approx_delivery_days_quantiles(spark, folder)
           .collect()}
    orders = audit.current_orders(spark, folder).where(
        "order_purchase_timestamp is not null and order_delivered_customer_date is not null")
    cust = audit.current_customers(spark, folder).select("customer_id", "customer_state")
    from starload.operators.reports import delivery_days
    d = orders.join(cust, "customer_id", "left").select(
        "customer_state", delivery_days(F.col("order_delivered_customer_date"),
                                        F.col("order_purchase_timestamp")).alias("d"))
    groups = d.toPandas().groupby("customer_state", dropna=False)["d"]
    for state, values in groups:
        s = sorted(values)
        row = est[None if pd.isna(state) else state]
        assert row.orders == len(s)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(s) if abs(x - v) < 1e-9]
            assert ranks, "estimate is not a value of the data"
            assert min(abs(r - q * len(s)) for r in ranks) <= 0.01 * len(s) + 1


def test_distinct_buyers_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    clean = prepare.clean_layer_frame(spark, folder).where(
        "customer_unique_id is not null and order_purchase_timestamp is not null")
    exact = {r[0]: r[1] for r in clean.groupBy(
        F.date_format("order_purchase_timestamp", "yyyy-MM")).agg(
        F.countDistinct("customer_unique_id")).collect()}
    for r in reports.approx_distinct_buyers_by_month(spark, folder).collect():
        assert abs(r.buyers_estimate - exact[r.purchase_month]) <= 0.05 * exact[r.purchase_month]
