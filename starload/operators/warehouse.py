"""Star-schema rows from staged text: typed casts, dimensions, fact, validation.

Staging holds the wide fact as text.  The warehouse takes from it

* ``dim_customers``: one row per customer id seen in sales,
* ``dim_products``: one row per product sold, sizes rounded to integers,
* ``fact_orders``: one row per order item with six typed columns,

each "first version wins": when a key has several candidates, the first in a
fixed column order (NULLs last) is chosen, and keys already loaded are never
updated.  Everything is validated with one aggregate before any write.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import casts as X
from starload.functions.text import packed_id, unpacked_id
from starload.operators.picks import first_per_key, latest_per_key
from starload.operators.upsert import new_keys_only


def typed_fact_columns(staging: DataFrame) -> DataFrame:
    """The six fact columns, strictly cast: blank is NULL, bad text fails the job."""
    return staging.select(
        F.col("order_id"),
        X.strict(F.col("order_item_id"), X.parse_int(F.col("order_item_id")),
                 "order_item_id").alias("order_item_id"),
        F.col("customer_id"),
        F.col("product_id"),
        X.strict(F.col("order_purchase_timestamp"),
                 X.parse_timestamp(F.col("order_purchase_timestamp")),
                 "order_purchase_timestamp").alias("order_purchase_timestamp"),
        X.strict(F.col("total_price"), X.parse_decimal(F.col("total_price")),
                 "total_price").alias("total_price"),
    )


def customer_candidates(staging: DataFrame) -> DataFrame:
    return staging.select(
        "customer_id", "customer_unique_id",
        X.strict(F.col("customer_zip_code_prefix"), X.parse_int(F.col("customer_zip_code_prefix")),
                 "customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        "customer_city", "customer_state")


def product_candidates(staging: DataFrame) -> DataFrame:
    sizes = [X.rounded_int_text(F.col(c), c).alias(c) for c in S.PRODUCT_SIZE_COLS]
    return staging.select("product_id", "product_category_name", *sizes)


def dim_customer_rows(staging: DataFrame) -> DataFrame:
    cols = S.CUSTOMER_COLS
    return first_per_key(customer_candidates(staging), ["customer_id"], cols[1:]).select(*cols)


def dim_product_rows(staging: DataFrame) -> DataFrame:
    cols = S.names(S.DIM_PRODUCT_FIELDS)
    # A product is staged with each of its sales: only its distinct versions are cast.
    return first_per_key(product_candidates(staging.select(*cols).distinct()), ["product_id"], cols[1:]).select(*cols)


def late_records(dimension: DataFrame, records: DataFrame) -> DataFrame:
    """The stubs of ``dimension`` that ``records`` can fill, with their new values.

    A stub has NULL in all columns but the first, its id: no record had arrived when the id
    was first sold.  ``records`` holds the cleaned records with ``load_batch``, their drop;
    the latest one counts, and of several in one drop the last by the other columns."""
    key, *values = dimension.columns
    stubs = dimension.where(F.coalesce(*[F.col(c).cast("string") for c in values]).isNull())
    known = records.select(*dimension.columns, "load_batch").join(stubs.select(key), key, "left_semi")
    return latest_per_key(known, [key], ["load_batch"]).select(*dimension.columns)


def fact_rows(staging: DataFrame) -> DataFrame:
    typed = typed_fact_columns(staging)
    order = ["customer_id", "product_id", "order_purchase_timestamp", "total_price"]
    return first_per_key(typed, S.FACT_KEY, order).select(*S.FACT_COLS)


def _bad(text: F.Column, parsed: F.Column) -> F.Column:
    return X.is_bad(text, parsed).cast("long")


def validation_counts(staging: DataFrame) -> DataFrame:
    """One row of violation counts over the staged rows (casts and key parts)."""
    t = {c: F.col(c) for c in staging.columns}
    size_bad = sum((_bad(t[c], F.when(t[c].rlike(X.SIZE_TEXT), t[c].try_cast("decimal(38,18)")))
                    for c in S.PRODUCT_SIZE_COLS), F.lit(0).cast("long"))
    return staging.agg(
        F.sum(_bad(t["order_item_id"], X.parse_int(t["order_item_id"]))).alias("bad_item_id"),
        F.sum(_bad(t["order_purchase_timestamp"],
                   X.parse_timestamp(t["order_purchase_timestamp"]))).alias("bad_timestamp"),
        F.sum(_bad(t["total_price"], X.parse_decimal(t["total_price"]))).alias("bad_total"),
        F.sum(_bad(t["customer_zip_code_prefix"],
                   X.parse_int(t["customer_zip_code_prefix"]))).alias("bad_zip"),
        F.sum(size_bad).alias("bad_size"),
        F.sum((t["order_id"].isNull() | (X.parse_int(t["order_item_id"]).isNull()))
              .cast("long")).alias("null_fact_key"),
        F.sum(t["customer_id"].isNull().cast("long")).alias("null_customer_id"),
        F.sum(t["product_id"].isNull().cast("long")).alias("null_product_id"),
    )


def orphan_references(new_fact: DataFrame, dim_customers: DataFrame,
                      dim_products: DataFrame) -> DataFrame:
    """Customers and products of new fact rows that would not resolve, each with its ``rows``.

    Rows are counted by id first, as the fact's layout keeps equal ids together: few are shuffled."""
    def missing(kind: str, dimension: DataFrame) -> DataFrame:
        key = packed_id(F.col(f"{kind}_id")).alias("id")
        sold = new_fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        return (sold.join(dimension.select(key), "id", "left_anti")
                .select(F.lit(kind).alias("kind"), unpacked_id(F.col("id")).alias("id"), "rows"))
    return missing("customer", dim_customers).unionByName(missing("product", dim_products))


def new_rows(staging: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
             fact: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows each warehouse table would gain from ``staging`` (first write wins).

    Keys are taken as never NULL, since staging with such keys fails validation."""
    def new(rows: Callable[[DataFrame], DataFrame], stored: DataFrame, keys: Sequence[str]) -> DataFrame:
        packed = {keys[0]: packed_id(F.col(keys[0]))}
        found = new_keys_only(rows(staging.withColumns(packed)), stored.select(*keys).withColumns(packed), keys,
                              null_safe=False)
        return found.withColumn(keys[0], unpacked_id(F.col(keys[0])))
    return (new(dim_customer_rows, dim_customers, ["customer_id"]), new(dim_product_rows, dim_products, ["product_id"]),
            new(fact_rows, fact, S.FACT_KEY))
