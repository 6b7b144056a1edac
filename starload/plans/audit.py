"""Jobs that audit the delivered inputs: keys, references, versions and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload import schemas as S
from starload.operators import checks as K
from starload.operators import cleaning as C
from starload.operators import history as H
from starload.operators import joins as J
from starload.operators import reports as R
from starload.plans.prepare import cleaned
from starload.plans.prepare import clean_customers as clean_customers_job
from starload.plans.prepare import clean_orders as clean_orders_job
from starload.sources.inputs import read_input, read_inputs


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys of the raw inputs that repeat or have a missing part."""
    return K.primary_key_check(read_inputs(spark, source_dir).as_dict())


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids referenced by raw orders and items that the referenced input lacks."""
    return K.foreign_key_check(read_inputs(spark, source_dir).as_dict())


def batch_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys arriving with different contents inside one drop."""
    return K.batch_key_conflicts(read_inputs(spark, source_dir).as_dict())


def input_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, missing-value tokens and distinct values of every input column."""
    raw = read_inputs(spark, source_dir).as_dict()
    out = None
    for name, df in raw.items():
        part = K.input_quality_report(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def drop_volume_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, keys, new keys and exact repeats per input and drop."""
    raw = read_inputs(spark, source_dir).as_dict()
    out = None
    for t in S.INPUTS:
        part = K.drop_volume_report(raw[t.name], t)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with items but no header in any drop."""
    return K.orphan_items(read_input(spark, source_dir, S.ITEMS),
                          read_input(spark, source_dir, S.ORDERS))


def unmatched_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and product ids of the wide fact with no record to look up."""
    c = cleaned(spark, source_dir)
    return K.unmatched_lookups(c.wide(), c.customers, c.products)


def items_before_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items delivered before any version of their order header."""
    return K.items_before_header(read_input(spark, source_dir, S.ITEMS),
                                 read_input(spark, source_dir, S.ORDERS))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many delivered order items reach the clean fact, and why the others do not."""
    return K.load_reconciliation(read_input(spark, source_dir, S.ITEMS),
                                 read_input(spark, source_dir, S.ORDERS))


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records no order refers to."""
    return K.customers_without_orders(read_input(spark, source_dir, S.CUSTOMERS),
                                      read_input(spark, source_dir, S.ORDERS))


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue products no order item refers to."""
    return K.products_never_sold(read_input(spark, source_dir, S.PRODUCTS),
                                 read_input(spark, source_dir, S.ITEMS))


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest clean version of every order header."""
    return H.current_orders(clean_orders_job(spark, source_dir))


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest clean record of every customer."""
    return H.current_customers(clean_customers_job(spark, source_dir))


def dim_customers_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer attribute history as versions valid from one drop to the next."""
    return H.customer_history(clean_customers_job(spark, source_dir))


def correction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items whose price changed between deliveries."""
    return H.correction_audit(read_input(spark, source_dir, S.ITEMS))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders first delivered more than a calendar month after purchase."""
    return H.late_arrivals(read_input(spark, source_dir, S.ORDERS))


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders per normalised status."""
    return H.order_status_summary(current_orders(spark, source_dir))


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, late share and mean days to deliver per region."""
    return R.delivery_performance_by_state(current_orders(spark, source_dir),
                                           current_customers(spark, source_dir))


def clean_layer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each monthly run added to the clean layer or changed there, for systems that follow it."""
    raw = read_inputs(spark, source_dir)
    # Cleaned drop by drop: the drop is part of a row here, so each delivery stays.
    orders = C.clean_table(C.prepare_orders(raw.orders), ["ingested_at"])
    items = C.clean_table(C.prepare_items(raw.items), ["ingested_at"])
    customers = H.with_unmatched(C.clean_table(C.prepare_customers(raw.customers)), "customer_id")
    products = H.with_unmatched(C.clean_table(C.prepare_products(raw.products)), "product_id")
    return H.clean_layer_changes(J.wide_fact_with_landing(orders, items, customers, products))
