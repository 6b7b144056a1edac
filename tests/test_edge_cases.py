"""Decisions of the load on small rows built here, odd rows included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.functions import casts as X
from starload.functions.text import business_key, normalize_name_py
from starload.operators import cleaning as C
from starload.operators import feeds as FD
from starload.operators.joins import join_order_items, with_total_price
from starload.operators.picks import latest_per_key
from starload.operators.upsert import merge_upsert, new_keys_only
from starload.sources.delimited import as_text, csv_lines, read_csv_text, write_csv


def test_header_names_normalise_and_collisions_raise(spark):
    assert normalize_name_py(" Order ID ") == "order_id"
    assert normalize_name_py("a  b") == "a__b"
    df = spark.createDataFrame([(1, 2)], "`A b` int, a_b int")
    with pytest.raises(ValueError, match="a_b"):
        C.normalize_columns(df)


def test_repeats_collapse_before_zero_fill(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", 0, 1), ("k", None, 2)],
                               "order_id string, n int, load_batch int")
    out = C.clean_table(df, ["load_batch"]).collect()
    assert sorted((r.order_id, r.n, r.load_batch) for r in out) == [("k", 0, 1), ("k", 0, 2)]


def test_tokens_become_null_only_where_the_rule_says(spark):
    rows = [("NA", "c1", " Delivered ", None, None, None, None, None, 1, None),
            ("o1", "null", "x", None, None, None, None, None, 1, None),
            ("o2", "c2", "N/A", None, None, None, None, None, 1, None)]
    schema = ("order_id string, customer_id string, order_status string, "
              "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
              "order_delivered_carrier_date timestamp_ntz, "
              "order_delivered_customer_date timestamp_ntz, "
              "order_estimated_delivery_date timestamp_ntz, load_batch int, "
              "ingested_at timestamp_ntz")
    out = C.clean_orders(spark.createDataFrame(rows, schema)).collect()
    assert [(r.order_id, r.order_status) for r in out] == [("o2", None)]


def test_zip_text_parses_and_bad_zip_fails(spark):
    ok = spark.createDataFrame([("c1", "u", "01310", "x", "SP", 1), ("c2", "u", "", "y", "RJ", 1)],
                               "customer_id string, customer_unique_id string, "
                               "customer_zip_code_prefix string, customer_city string, "
                               "customer_state string, load_batch int")
    got = {r.customer_id: r.customer_zip_code_prefix for r in C.clean_customers(ok).collect()}
    assert got == {"c1": 1310, "c2": 0}
    bad = ok.withColumn("customer_zip_code_prefix", F.lit("01310-000"))
    with pytest.raises(Exception, match="zip is not digits"):
        C.clean_customers(bad).collect()


def test_money_is_exact(spark):
    df = spark.createDataFrame([(Decimal("0.10"), Decimal("0.20"))],
                               "price decimal(18,2), freight_value decimal(18,2)")
    assert with_total_price(df).first().total_price == Decimal("0.30")
    with pytest.raises(ValueError, match="freight_value"):
        with_total_price(df.drop("freight_value"))


def test_shared_columns_get_suffixes(spark):
    o = spark.createDataFrame([("o1", "a")], "order_id string, note string")
    i = spark.createDataFrame([("o1", "b")], "order_id string, note string")
    assert join_order_items(o, i).columns == ["order_id", "note_x", "note_y"]


def test_business_key_text(spark):
    df = spark.createDataFrame([("a_b", "c"), ("a", "b_c"), ("a", None)], "k1 string, k2 string")
    ids = [r[0] for r in df.select(business_key("k1", "k2")).collect()]
    assert ids == ["a_b_c", "a_b_c", "a_nan"]


def test_upsert_keeps_omitted_fields_and_overwrites_with_null(spark):
    target = spark.createDataFrame([("k", 1, "old", "keep")], "id string, v int, s string, t string")
    batch = spark.createDataFrame([("k", None, "new"), ("j", 2, "x")], "id string, v int, s string")
    got = {r.id: (r.v, r.s, r.t) for r in merge_upsert(target, batch, ["id"]).collect()}
    assert got == {"k": (None, "new", "keep"), "j": (2, "x", None)}


def test_colliding_record_ids_stay_two_rows(spark):
    target = spark.createDataFrame([], "a string, b string, v int")
    batch = spark.createDataFrame([("a_b", "c", 1), ("a", "b_c", 2)], "a string, b string, v int")
    assert merge_upsert(target, batch, ["a", "b"]).count() == 2


def test_winner_does_not_depend_on_partitioning(spark):
    rows = [("k", 1, f"v{i}", i % 3) for i in range(40)] + [("k", 2, None, 0), ("k", 2, "z", 0)]
    df = spark.createDataFrame(rows, "id string, load_batch int, s string, x int")
    picks = {tuple(latest_per_key(df.repartition(n), ["id"], ["load_batch"]).first())
             for n in (1, 3, 7)}
    # NULLs sort last, so among the two latest rows the NULL one wins.
    assert picks == {("k", 2, None, 0)}


def test_first_write_wins_insert(spark):
    target = spark.createDataFrame([("c1", "old")], "customer_id string, city string")
    rows = spark.createDataFrame([("c1", "new"), ("c2", "x")], "customer_id string, city string")
    assert [r.customer_id for r in new_keys_only(rows, target, ["customer_id"]).collect()] == ["c2"]


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(225.0,), (2.5,), (-2.5,), (10.49,), (None,)], "x double")
    got = [r[0] for r in df.select(X.rounded_int(F.col("x"), "x")).collect()]
    assert got == [225, 3, -3, 10, None]
    text = spark.createDataFrame([("225.0",), ("10.5",), ("",)], "x string")
    assert [r[0] for r in text.select(X.rounded_int_text(F.col("x"), "x")).collect()] == \
        [225, 11, None]
    huge = spark.createDataFrame([(3e10,)], "x double")
    with pytest.raises(Exception, match="out of integer range"):
        huge.select(X.rounded_int(F.col("x"), "x")).collect()


def test_strict_casts(spark):
    df = spark.createDataFrame([("12", "2018-01-05 10:00:00", "12.50"), ("", "", "")],
                               "i string, t string, d string")
    out = df.select(X.strict(F.col("i"), X.parse_int(F.col("i")), "i"),
                    X.strict(F.col("t"), X.parse_timestamp(F.col("t")), "t"),
                    X.strict(F.col("d"), X.parse_decimal(F.col("d")), "d")).collect()
    assert out[0][0] == 12 and str(out[0][1]) == "2018-01-05 10:00:00" and \
        out[0][2] == Decimal("12.50")
    assert tuple(out[1]) == (None, None, None)
    for bad in ("abc", "1.5", "12a"):
        col = F.lit(bad)
        with pytest.raises(Exception, match="cannot cast"):
            spark.range(1).select(X.strict(col, X.parse_int(col), "i")).collect()
    ts = F.lit("2017")
    with pytest.raises(Exception, match="cannot cast"):
        spark.range(1).select(X.strict(ts, X.parse_timestamp(ts), "t")).collect()


def test_csv_round_trip_keeps_nulls_empties_quotes_and_tokens(spark, scratch):
    rows = [("a \"b\", c", "", None, "NA", " lead", 225.0, Decimal("12.50")),
            ("é", "x", "y", "null", "trail ", 10.5, Decimal("0.30"))]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, "
                                     "w double, m decimal(18,2)")
    text = as_text(df)
    write_csv(text, f"{scratch}/csv")
    back = read_csv_text(spark, f"{scratch}/csv")
    assert sorted(back.collect(), key=repr) == sorted(text.collect(), key=repr)
    assert {r.w for r in back.collect()} == {"225.0", "10.5"}
    lines = [r.line for r in csv_lines(text).collect()]
    assert lines[0] == "a,b,c,d,e,w,m"
    assert '"a ""b"", c","",,NA, lead,225.0,12.50' in lines


def test_header_check_names_both_differences():
    with pytest.raises(ValueError, match=r"\['a'\].*\['c'\]"):
        FD.check_header(["a", "b"], ["b", "c"])
    FD.check_header(["b", "c"], ["c", "b"])


def test_line_splitting_and_binding_by_name(spark):
    # Feed lines made up for the test.
    lines = spark.createDataFrame([
        (1, 10, "customers", 0, 'customer_city," Customer Id ",customer_state,'
                                'customer_zip_code_prefix,customer_unique_id'),
        (2, 10, "customers", 1, '"rio, ""centro""",c1,RJ,01310,NA'),
        (3, 11, "customers", 0, "customer_id,customer_id"),
        (4, 11, "customers", 1, "a,b"),
        (5, 12, "customers", 0, "customer_id,customer_zip_code_prefix"),
        (6, 12, "customers", 1, "c9,01310-000"),
    ], "line_id long, feed_id long, file_kind string, line_no int, line string")
    from starload.plans.feeds import scan
    got = scan(lines, "customers").collect()
    assert [(r.feed_id, r.customer_id, r.customer_city, r.customer_zip_code_prefix,
             r.customer_unique_id) for r in got] == [(10, "c1", 'rio, "centro"', 1310, None)]
    bad = {(r.feed_id, r.reason) for r in
           FD.judged_lines(lines, FD.files(lines)).where("reason is not null").collect()}
    assert bad == {(11, "header"), (12, "bad_number")}
