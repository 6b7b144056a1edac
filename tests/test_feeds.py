"""Delivered files: every line is accounted for, and each is split once."""

import csv
import re

import pytest

from starload.functions.text import MISSING_TOKENS
from starload.operators import feeds as FD
from starload.plans import feeds

LINES = "line_id long, feed_id long, file_kind string, line_no int, line string"
CUSTOMERS = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state"
PRODUCTS = ",".join(FD.TARGET_COLUMNS["products"])


def save(spark, folder, files):
    """``files`` maps (feed_id, kind) to the file's lines by number."""
    rows = [(1000 * feed + n, feed, kind, n, line) for (feed, kind), own in files.items() for n, line in own.items()]
    spark.createDataFrame(rows, LINES).repartition(3).write.parquet(f"{folder}/feed_lines.parquet")


def by_number(*lines):
    return dict(enumerate(lines))


def test_every_line_of_every_file_is_accounted_for(spark, scratch):
    # Feed lines made up for the test.
    save(spark, scratch, {
        (1, "customers"): by_number(CUSTOMERS, "c1,u1,01310,rio,RJ", "c2,,NA,,", "NA,u3,1,rio,RJ", "c4,u4,01310-000,rio,RJ",
                                    "c5,u5", "c6,u6,12345678901,rio,RJ"),
        (2, "customers"): by_number(" Customer State ,CUSTOMER_CITY,customer_zip_code_prefix,customer_unique_id,customer id",
                                    'RJ,"rio, ""centro""",7,u7,c7'),
        (3, "products"): by_number(PRODUCTS, "p1,toys,1,2,3,4,5.0,6.5,7", "p2,toys,1.5,2,3,4,5,6,7", "p3,,,,,,,,"),
        (4, "customers"): {1: "c8,u8,1,rio,RJ", 2: "c9,u9,1,rio,RJ"},
        (5, "customers"): by_number(CUSTOMERS + ", Customer Id ", "c1,u1,1,rio,RJ,c2"),
        (6, "customers"): by_number("customer_id,shoe_size", "c6,42", "c7,43"),
        (7, "products"): by_number(PRODUCTS), (8, "sellers"): by_number("seller_id", "s1")})
    got = feeds.delivered_files_load(spark, scratch, f"{scratch}/out").collect()
    assert {r.feed_id: tuple(r[1:]) for r in got} == {
        1: ("customers", True, 6, 3, 3, 5), 2: ("customers", True, 1, 1, 0, 0), 3: ("products", True, 3, 2, 1, 8),
        4: ("customers", False, 2, 0, 0, 0), 5: ("customers", False, 1, 0, 0, 0), 6: ("customers", False, 2, 0, 0, 0),
        7: ("products", True, 0, 0, 0, 0), 8: ("sellers", False, 1, 0, 0, 0)}

    read = lambda name: spark.read.parquet(f"{scratch}/out/{name}").drop("part").collect()
    assert sorted(tuple(r)[2:] for r in read("customers") if r.customer_id) == [
        ("c1", "u1", 1310, "rio", "RJ"), ("c2", None, None, None, None), ("c7", "u7", 7, 'rio, "centro"', "RJ")]
    assert sorted(tuple(r)[2:6] for r in read("products")) == [("p1", "toys", 1, 2), ("p3", None, None, None)]
    assert {(r.feed_id, r.line_no, r.reason, r.line) for r in read("quarantine")} == {
        (1, 4, "bad_number", "c4,u4,01310-000,rio,RJ"), (1, 5, "field_count", "c5,u5"),
        (1, 6, "bad_number", "c6,u6,12345678901,rio,RJ"), (3, 2, "bad_number", "p2,toys,1.5,2,3,4,5,6,7")}
    refused = {r.feed_id: r for r in read("refused_files")}
    assert refused[4].error == "no header line" and refused[5].error == "two columns have one name"
    assert refused[6].missing_in_table == ["shoe_size"] and "customer_city" in refused[6].missing_in_file
    assert set(refused) == {4, 5, 6, 8}


def account_of(lines):
    """What the load should report for one file, read with the csv module."""
    kind, text = lines[0].file_kind, {r.line_no: r.line for r in lines}
    n = sum(k >= 1 for k in text)
    names = [re.sub(" ", "_", x.strip().lower()) for x in next(csv.reader([text[0]]))]
    target = FD.TARGET_COLUMNS[kind]
    if sorted(names) != sorted(target):
        return kind, False, n, 0, 0, 0
    loaded = nulls = 0
    for k, line in text.items():
        fields = next(csv.reader([line]))
        row = {c: None if v in ("", *MISSING_TOKENS) else v for c, v in zip(names, fields)}
        if k and len(fields) == len(names) and all(
                row[c] is None or re.match(p, row[c]) for c, p in FD.NUMERIC_RULES[kind].items()):
            loaded, nulls = loaded + 1, nulls + sum(v is None for v in row.values())
    return kind, True, n, loaded, n - loaded, nulls


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_files_load_like_with_a_csv_reader(spark, data_root, data_set):
    files = {}
    for r in feeds.read_feed_lines(spark, f"{data_root}/{data_set}").collect():
        files.setdefault(r.feed_id, []).append(r)
    got = feeds.delivered_files_load(spark, f"{data_root}/{data_set}").collect()
    assert {r.feed_id: tuple(r[1:]) for r in got} == {f: account_of(own) for f, own in files.items()}


def test_data_lines_are_read_once(spark, data_root, capsys):
    lines = feeds.read_feed_lines(spark, f"{data_root}/sf0.01")
    known = spark.createDataFrame(FD.files(lines).toPandas(), FD.files(lines).schema)
    FD.judged_lines(lines, known).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Python" not in plan
