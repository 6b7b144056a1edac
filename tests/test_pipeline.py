"""The whole load on a hand-made fixture over three runs, and its laws."""

import datetime as dt
from decimal import Decimal

import pytest

from starload import schemas as S
from starload.plans import pipeline as PL

T0 = dt.datetime(2018, 4, 1, 0, 0, 0)
T1 = dt.datetime(2018, 5, 1, 0, 0, 0)


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def write_inputs(spark, folder, orders, items, customers, products):
    spark.createDataFrame(
        [(o, c, s, ts(p), None, None, None, None, b, t) for o, c, s, p, b, t in orders],
        S.ORDERS.schema).write.mode("overwrite").parquet(f"{folder}/shop_orders.parquet")
    spark.createDataFrame(
        [(o, i, p, "s1", None, Decimal(pr), Decimal(f) if f else None, b, t)
         for o, i, p, pr, f, b, t in items],
        S.ITEMS.schema).write.mode("overwrite").parquet(f"{folder}/order_items.parquet")
    spark.createDataFrame(customers, S.CUSTOMERS.schema) \
        .write.mode("overwrite").parquet(f"{folder}/shop_customers.parquet")
    spark.createDataFrame(products, S.PRODUCTS.schema) \
        .write.mode("overwrite").parquet(f"{folder}/shop_products.parquet")


# Order headers: an exact repeat, an order without items, a NULL customer and a NULL time.
ORDERS = [("o1", "c1", "delivered", "2018-01-05 10:00:00", 1, T0),
          ("o1", "c1", "delivered", "2018-01-05 10:00:00", 1, T0),
          ("o2", "c2", "shipped", "2018-02-10 12:30:00", 1, T0),
          ("o3", "c3", "canceled", "2018-02-11 09:00:00", 1, T0),
          ("o4", None, "created", "2018-03-01 08:00:00", 1, T0),
          ("o5", "c1", "delivered", None, 1, T0)]
# Items: one product twice in an order, a NULL freight, an unknown product and order.
ITEMS = [("o1", 1, "p1", "10.00", "2.50", 1, T0), ("o1", 2, "p1", "10.00", "2.50", 1, T0),
         ("o2", 1, "p2", "20.00", None, 1, T0), ("o4", 1, "p1", "5.00", "1.00", 1, T0),
         ("o5", 1, "p9", "7.25", "0.75", 1, T0), ("o9", 1, "p1", "1.00", "1.00", 1, T0)]
CUSTOMERS = [("c1", "u1", "01310", "sao paulo", "SP", 1),
             ("c2", "u2", "20040", "rio, centro", "RJ", 1),
             ("c3", "u3", "30110", "belo horizonte", "MG", 1)]
PRODUCTS = [("p1", "toys", None, None, None, 225.0, 16.0, 10.5, 14.0, 1),
            ("p2", "NA", None, None, None, None, 20.0, 5.0, 10.0, 1),
            ("p3", "books", None, None, None, 300.0, 21.0, 2.0, 15.0, 1)]


def test_restart_after_stop_between_appends(spark, scratch):
    write_inputs(spark, f"{scratch}/in", ORDERS, ITEMS, CUSTOMERS, PRODUCTS)
    t = PL.Targets(f"{scratch}/targets")
    with pytest.raises(PL.StoppedForTest):
        PL.etl_run(spark, f"{scratch}/in", t, label="1", stop_before_fact=True)
    assert PL.read_fact(spark, t).count() == 0
    assert PL.read_dim_customers(spark, t).count() == 2
    PL.etl_run(spark, f"{scratch}/in", t, label="again")
    assert PL.read_dim_customers(spark, t).count() == 2
    assert PL.read_dim_products(spark, t).count() == 3
    assert PL.read_fact(spark, t).count() == 4
