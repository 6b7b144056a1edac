"""Keyed upserts of deliveries without numbers or with other columns, and the account of items."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload import schemas as S
from starload.operators import checks as K
from starload.plans import pipeline as PL
from starload.sources.delimited import as_text, write_csv
from starload.sources.inputs import read_csv_input
from tests.test_pipeline import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, T0, T1

ITEM_FIELDS = "order_id string, order_item_id int, product_id string, seller_id string, " \
              "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)"


def test_the_last_of_several_csv_deliveries_counts(spark, scratch):
    path = f"{scratch}/order_items_raw"

    def deliver(n, *prices):
        rows = [("o1", i, "p1", "s1", None, Decimal(p), None) for i, p in enumerate(prices, start=1)]
        write_csv(as_text(spark.createDataFrame(rows, ITEM_FIELDS)), f"{scratch}/{n}.csv")
        batch = read_csv_input(spark, f"{scratch}/{n}.csv", S.ITEMS)
        PL.upsert_table(spark, path, batch, S.ITEMS.key, S.ITEMS.landing_columns, PL.raw_schema(S.ITEMS), numbered=False)
        now = PL.read_raw(spark, PL.Targets(scratch), "order_items_raw").collect()
        return {r.order_item_id: (str(r.price), r.load_batch) for r in now}

    assert deliver(1, "12.00", "5.00") == {1: ("12.00", 1), 2: ("5.00", 1)}
    assert deliver(2, "11.00", "5.00") == {1: ("11.00", 2), 2: ("5.00", 1)}
    assert deliver(3, "12.00") == {1: ("12.00", 3), 2: ("5.00", 1)}
    assert deliver(3, "12.00") == {1: ("12.00", 3), 2: ("5.00", 1)}  # nothing new


def test_a_delivery_without_some_columns_is_stored_as_it_came(spark, scratch):
    """Invented customers: filling the columns would shuffle the whole table for each delivery."""
    path, c = f"{scratch}/customers_raw", S.CUSTOMERS
    rows = spark.createDataFrame([("a", "ua", "01", "rio", "RJ", 1)], c.schema)
    for delivery in (rows, rows.drop("customer_city").withColumn("load_batch", F.lit(2))):
        PL.upsert_table(spark, path, delivery, c.key, c.landing_columns, PL.raw_schema(c))
    stored = PL.stored_versions(spark, path, PL.raw_schema(c)).orderBy("load_batch").collect()
    assert [(r.customer_city, r._lacks) for r in stored] == [("rio", None), (None, ["customer_city"])]
    assert PL.read_raw(spark, PL.Targets(scratch), "customers_raw").first().customer_city == "rio"


def test_csv_fields_are_null_where_nothing_is_meant(spark, scratch):
    # File content made up for the test.
    with open(f"{scratch}/c.csv", "w") as f:
        f.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n'
                'c1,"",01310,"rio, ""centro""\nsul",NA\nnull,u2,"",,RJ\n')
    got = read_csv_input(spark, f"{scratch}/c.csv", S.CUSTOMERS).select(*S.CUSTOMERS.columns).collect()
    assert [tuple(r) for r in got] == [("c1", None, "01310", 'rio, "centro"\nsul', None), (None, "u2", None, None, "RJ")]


def test_every_item_has_one_outcome(spark):
    item = lambda o, i, p, f, b: (o, i, "p", "s", None, Decimal(p), f and Decimal(f), b, T0 if b == 1 else T1)
    items = [item("sold", 1, "10.00", "1.00", 1), item("sold", 1, "8.00", None, 2), item("sold", None, "1.00", "1.00", 1),
             item("ghost", 1, "2.00", "0.50", 1), item("nobody", 1, "3.00", None, 2), item(None, 1, "4.00", None, 1),
             item(None, 1, "4.00", None, 1), item("NA", 2, "4.00", None, 1), item("", 1, "4.00", None, 2)]
    orders = [("sold", None, 1), ("sold", "c1", 3), ("nobody", "", 1), ("nobody", None, 2), (None, "c1", 1), ("NA", "c1", 1)]
    got = K.load_reconciliation(spark.createDataFrame(items, S.ITEMS.schema),
                                spark.createDataFrame(orders, "order_id string, customer_id string, load_batch int"))
    assert {(r.load_batch, r.outcome): (r["items"], str(r.value)) for r in got.collect()} == {
        (1, "in_fact"): (1, "2.00"), (2, "in_fact"): (1, "8.00"), (1, "no_header"): (1, "2.50"),
        (2, "no_customer"): (1, "3.00"), (1, "no_order_id"): (2, "8.00"), (2, "no_order_id"): (1, "4.00")}
