"""Loads that must not depend on how often or in what order drops arrive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload import schemas as S
from starload.plans import feeds, prepare
from starload.plans import pipeline as PL
from starload.sources.delimited import as_text, write_csv
from starload.sources.inputs import read_csv_input, read_input
from tests.test_pipeline import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, T0, T1, write_inputs

CORRECTED = [("o1", 1, "p1", "11.00", None, 2, T1), ("o7", 1, "p1", "3.00", "0.10", 2, T1)]


def test_only_readable_lines_of_accepted_files_are_loaded(spark, scratch):
    # Feed lines made up for the test.
    names = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state"
    files = {1: [names, "c1,u1,01310,rio,RJ", "c2,u2,01310-000,rio,RJ", "c3,u3,01310,rio"],
             2: [names + ", Customer Id ", "c4,u4,1,rio,RJ,c5"],
             3: ["customer_id,shoe_size", "c6,42"]}
    rows = [(10 * f + n, f, "customers", n, line) for f, own in files.items() for n, line in enumerate(own)]
    spark.createDataFrame(rows, "line_id long, feed_id long, file_kind string, line_no int, line string") \
        .write.parquet(f"{scratch}/feed_lines.parquet")
    report = feeds.schema_checked_load(spark, scratch, f"{scratch}/out").collect()
    assert {r.feed_id: r.accepted for r in report} == {1: True, 2: True, 3: False}
    read = lambda name: spark.read.parquet(f"{scratch}/out/{name}").collect()
    assert [(r.customer_id, r.customer_zip_code_prefix) for r in read("customers")] == [("c1", 1310)]
    assert {(r.feed_id, r.line_no, r.reason) for r in read("quarantine")} == {
        (1, 2, "bad_number"), (1, 3, "field_count"), (2, 1, "header")}
    assert "shoe_size" in read("refused_files")[0].error
    headers = feeds.normalize_columns(spark, scratch).where("collides").collect()
    assert {(r.feed_id, r.position, r.name) for r in headers} == {(2, 1, "customer_id"), (2, 6, "customer_id")}


def test_clean_table_writes_each_cleaned_table(spark, scratch):
    write_inputs(spark, scratch, ORDERS, ITEMS + CORRECTED, CUSTOMERS, PRODUCTS)
    kept = {r.table_name: r.rows_out for r in prepare.clean_table(spark, scratch, f"{scratch}/out").collect()}
    jobs = {S.ORDERS: prepare.clean_orders, S.ITEMS: prepare.clean_order_items,
            S.CUSTOMERS: prepare.clean_customers, S.PRODUCTS: prepare.clean_products}
    for table, job in jobs.items():
        expected = job(spark, scratch)
        stored = spark.read.parquet(f"{scratch}/out/{table.name}").select(*expected.columns)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect()))
        assert kept[table.name] == expected.count()


def test_delivered_csv_files_load_like_parquet(spark, scratch):
    write_inputs(spark, f"{scratch}/in", ORDERS, ITEMS + CORRECTED, CUSTOMERS, PRODUCTS)
    for table in S.INPUTS:
        text = as_text(read_input(spark, f"{scratch}/in", table))
        mixed = text.select(*[F.col(c).alias(f" {c.upper().replace('_', ' ')}") for c in reversed(text.columns)])
        write_csv(mixed, f"{scratch}/csv/{table.name}.csv")
    facts = []
    for source, kind in (("in", "parquet"), ("csv", "csv")):
        t = PL.Targets(f"{scratch}/out-{kind}")
        PL.etl_run(spark, f"{scratch}/{source}", t, source_format=kind)
        facts.append(sorted(map(repr, PL.read_fact(spark, t).collect())))
    assert facts[0] == facts[1] and len(facts[0]) == 4


def test_a_csv_file_of_other_columns_is_refused(spark, scratch):
    write_csv(spark.createDataFrame([("c1", "42")], "customer_id string, shoe_size string"), f"{scratch}/c.csv")
    with pytest.raises(ValueError, match="shoe_size.*customer_city"):
        read_csv_input(spark, f"{scratch}/c.csv", S.CUSTOMERS)
