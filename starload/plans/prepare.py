"""Jobs over the delivered inputs: cleaning, joins, the wide fact and its pieces.

Every job reads ``<source_dir>/<table>.parquet``; ``upto_batch`` restricts a
run to the drops delivered so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions.text import business_key as business_key_expr
from starload.operators import cleaning as C
from starload.operators import joins as J
from starload.operators.picks import clean_layer_rows
from starload.plans.pipeline import concurrently
from starload.session import new_work_dir
from starload.sources import store
from starload.sources.inputs import Inputs, read_input, read_inputs


class Cleaned:
    """The four cleaned inputs of one run (lazy DataFrames)."""

    def __init__(self, raw: Inputs):
        self.raw = raw
        self.orders = C.clean_orders(raw.orders)
        self.items = C.clean_order_items(raw.items)
        self.customers = C.clean_customers(raw.customers)
        self.products = C.clean_products(raw.products)

    def wide_with_landing(self) -> DataFrame:
        return J.wide_fact_from_raw(self.raw.orders, self.raw.items, self.raw.customers, self.raw.products)

    def wide(self) -> DataFrame:
        return J.build_fact(self.orders, self.items, self.customers, self.products)


def cleaned(spark: SparkSession, source_dir: str, upto_batch: int | None = None) -> Cleaned:
    return Cleaned(read_inputs(spark, source_dir, upto_batch))


def clean_orders(spark: SparkSession, source_dir: str, upto_batch: int | None = None):
    """Cleaned order headers, with their landing."""
    return C.clean_orders(read_input(spark, source_dir, S.ORDERS, upto_batch))


def clean_order_items(spark: SparkSession, source_dir: str, upto_batch: int | None = None):
    """Cleaned order items, with their landing."""
    return C.clean_order_items(read_input(spark, source_dir, S.ITEMS, upto_batch))


def clean_customers(spark: SparkSession, source_dir: str, upto_batch: int | None = None):
    """Cleaned customer records, zip as integer, with their drop."""
    return C.clean_customers(read_input(spark, source_dir, S.CUSTOMERS, upto_batch))


def clean_products(spark: SparkSession, source_dir: str, upto_batch: int | None = None):
    """Cleaned catalogue records, with their drop."""
    return C.clean_products(read_input(spark, source_dir, S.PRODUCTS, upto_batch))


def drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-item rows equal in every column (landing included) kept once."""
    return C.drop_duplicate_rows(read_input(spark, source_dir, S.ITEMS))


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with both order_id and customer_id present, repeats kept."""
    return C.drop_null_keys(read_input(spark, source_dir, S.ORDERS))


def fill_numeric_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue rows with every numeric NULL set to 0, text untouched."""
    return C.fill_numeric_nulls(read_input(spark, source_dir, S.PRODUCTS))


def clean_table(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the four cleaned tables under ``target_dir``; rows in and out of the cleaning of each."""
    root = target_dir or new_work_dir(spark, "clean_table")
    raw = read_inputs(spark, source_dir)
    clean = Cleaned(raw)
    tables = {S.ORDERS: (clean.orders, raw.orders, C.prepare_orders),
              S.ITEMS: (clean.items, raw.items, C.prepare_items),
              S.CUSTOMERS: (clean.customers, raw.customers, C.prepare_customers),
              S.PRODUCTS: (clean.products, raw.products, C.prepare_products)}
    kept = concurrently({t.name: lambda t=t: store.replace(spark, tables[t][0], f"{root}/{t.name}")
                         for t in tables})
    out = None
    for t, (_, rows, prepared) in tables.items():
        report = C.cleaning_report(t.name, rows, prepared(rows), t.landing_columns).withColumn(
            "rows_out", F.lit(kept[t.name]).cast("long"))
        out = report if out is None else out.unionByName(report)
    return out


def join_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned headers inner-joined with cleaned items: the order-item grain."""
    c = cleaned(spark, source_dir)
    df = J.join_order_items(c.orders, c.items)
    return df.select(*J.JOIN_ORDER_ITEMS_COLS)


def join_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-item rows with customer attributes (NULL when no record)."""
    c = cleaned(spark, source_dir)
    df = J.join_customers(J.join_order_items(c.orders, c.items), c.customers)
    return df.select(*J.JOIN_CUSTOMERS_COLS)


def join_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-item rows with customer and product attributes."""
    c = cleaned(spark, source_dir)
    df = J.join_products(J.join_customers(J.join_order_items(c.orders, c.items), c.customers),
                         c.products)
    return df.select(*J.JOIN_PRODUCTS_COLS)


def total_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned item priced with its freight, exactly in cents."""
    items = C.clean_order_items(read_input(spark, source_dir, S.ITEMS))
    return J.with_total_price(items).select("order_id", "order_item_id", "price",
                                            "freight_value", "total_price")


def build_fact(spark: SparkSession, source_dir: str, upto_batch: int | None = None) -> DataFrame:
    """The 27-column wide order-item fact of a run."""
    return cleaned(spark, source_dir, upto_batch).wide()


def clean_layer_frame(spark: SparkSession, source_dir: str,
                      upto_batch: int | None = None) -> DataFrame:
    """What the cumulative clean table holds after a run over empty targets:
    one current row per order item (computed without writing)."""
    return clean_layer_rows(cleaned(spark, source_dir, upto_batch).wide_with_landing())


def business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record id of each distinct raw order-item key."""
    items = read_input(spark, source_dir, S.ITEMS).select("order_id", "order_item_id").distinct()
    return items.withColumn("_id", business_key_expr("order_id", "order_item_id"))


