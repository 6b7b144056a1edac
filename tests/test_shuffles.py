import glob
import os

from pyspark.sql import functions as F

from starload import schemas as S
from starload.operators.picks import clean_layer_rows, first_per_key, latest_per_key
from starload.operators.upsert import new_keys_only, unseen_drops, unseen_versions
from starload.operators.warehouse import orphan_references
from starload.plans import prepare
from starload.plans.prepare import cleaned

VERSION = "id string, a string, b string, load_batch int"


def test_clean_layer_shuffles_each_input_and_no_wide_row(spark, data_root):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = clean_layer_rows(cleaned(spark, f"{data_root}/sf0.001").wide_with_landing())
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Orders, items and customers once; products to drop repeats, then for their join; items
    # for that join; and both sides of the last join.
    assert len(shuffles) == 8
    assert not any("order_item_id" in line and "total_price" in line for line in shuffles)


def test_only_new_versions_are_upserted(spark):
    held = [(None, "x", None, 1), ("k", "x", None, 1), ("k", "y", "z", 2), ("m", "x", "x", 1)]
    batch = [(None, "x", None, 1), ("k", None, "x", 1), ("m", "x", "x", 1), ("n", None, None, 1)]
    rows = latest_per_key(spark.createDataFrame(batch, VERSION).withColumn("_key", F.struct("id")), ["_key"],
                          ["load_batch"])
    new = unseen_versions(rows, spark.createDataFrame(held, VERSION), ["id"])
    assert {tuple(r) for r in new.collect()} == {("k", None, "x", 1), ("n", None, None, 1)}


def test_new_drops_are_stored_without_a_shuffle(spark):
    held = spark.createDataFrame([("k", "x", None, 1), ("m", "x", None, 1), ("k", "y", None, 2)], VERSION)
    sent = [("m", "x", None, 1), ("k", "x", None, 1), ("k", "y", None, 2), ("k", "z", "1", 3), ("k", "z", "2", 3)]
    new, n = unseen_drops(spark.createDataFrame(sent, VERSION), held, ["id"], ["load_batch"])
    assert n == 5 and {tuple(r) for r in new.collect()} == set(sent[3:])
    assert "Exchange" not in new._jdf.queryExecution().executedPlan().toString()


def test_a_changed_drop_adds_its_new_rows_only(spark):
    held = spark.createDataFrame([("k", "x", None, 1), ("m", "x", None, 1), ("u", "x", None, None)], VERSION)
    sent = [("k", "x", None, 1), ("m", None, "x", 1), (None, "a", "a", 1), ("u", "x", None, None), ("v", "x", None, None)]
    new, _ = unseen_drops(spark.createDataFrame(sent, VERSION), held, ["id"], ["load_batch"])
    assert {tuple(r) for r in new.collect()} == {sent[1], sent[2], sent[4]}


def test_missing_references_are_counted_by_id(spark):
    fact = spark.createDataFrame([("c1", "p1"), ("c2", "p1"), ("c2", "p2"), (None, "p1")], "customer_id string, product_id string")
    known = spark.createDataFrame([("c1", "p2")], "customer_id string, product_id string")
    found = orphan_references(fact, known, known)
    assert {tuple(r) for r in found.collect()} == {("customer", "c2", 2), ("customer", None, 1), ("product", "p1", 3)}


def test_first_rows_are_not_shuffled_again_to_find_new_keys(spark, data_root):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        customers = prepare.clean_customers(spark, f"{data_root}/sf0.001")
        first = first_per_key(customers.select(*S.CUSTOMER_COLS), ["customer_id"], S.CUSTOMER_COLS[1:])
        new = new_keys_only(first, customers, ["customer_id"], null_safe=False)
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert plan.count("Exchange hashpartitioning") == 2
