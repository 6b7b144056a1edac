"""The order-item grain: three equi-joins and the total.

orders x items (inner, on order_id) sets the grain; customers and products
are left-joined as lookups, so an unmatched lookup leaves NULL attributes (a
stub, not zeros).  Repeated keys on any side multiply rows, exactly as the
load defines; lookups are never deduplicated here.

Scale: the lookups grow with the data, so no side is forced to broadcast.  The
whole fact joins each lookup to the narrow side that has its id, and headers with
items last: wide rows aren't shuffled, and come out dealt by ``order_id``.
Adaptive execution picks a broadcast when a side is measured small at run
time and splits skewed partitions of the item side (one product holds about a
tenth of all items) in the sort-merge join.  ``product_id`` is matched
null-safely; Spark still plans ``<=>`` as an equi-join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions.text import unpacked_id
from starload.operators import cleaning as C
from starload.operators.picks import ORDER_KEY

ORDER_LANDING = {"load_batch": "_order_batch", "ingested_at": "_order_ingested"}
ITEM_LANDING = {"load_batch": "_item_batch", "ingested_at": "_item_ingested"}
CUSTOMER_LANDING = {"load_batch": "_customer_batch"}
PRODUCT_LANDING = {"load_batch": "_product_batch"}

JOIN_ORDER_ITEMS_COLS = S.ORDER_COLS + S.ITEM_COLS[1:]
JOIN_CUSTOMERS_COLS = JOIN_ORDER_ITEMS_COLS + S.CUSTOMER_COLS[1:]
JOIN_PRODUCTS_COLS = JOIN_CUSTOMERS_COLS + S.PRODUCT_COLS[1:]


def _landing(df: DataFrame, mapping: dict[str, str]) -> list:
    return [F.col(k).alias(v) for k, v in mapping.items() if k in df.columns]


def _carried(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_")]


def _suffix_shared(left: DataFrame, right: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Columns present on both sides (other than the key) get ``_x`` and ``_y``."""
    shared = [c for c in left.columns if c in right.columns and c != key]
    if shared:
        left = left.withColumnsRenamed({c: f"{c}_x" for c in shared})
        right = right.withColumnsRenamed({c: f"{c}_y" for c in shared})
    return left, right


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join of cleaned headers and items on order_id (exact match).

    Landing columns of both sides travel along as ``_order_*`` / ``_item_*``."""
    o = orders.select(*[c for c in orders.columns if c not in ORDER_LANDING],
                      *_landing(orders, ORDER_LANDING))
    i = items.select(*[c for c in items.columns if c not in ITEM_LANDING],
                     *_landing(items, ITEM_LANDING))
    o, i = _suffix_shared(o, i, "order_id")
    joined = o.join(i, "order_id", "inner")
    left = [c for c in o.columns if not c.startswith("_")]
    right = [c for c in i.columns if c != "order_id" and not c.startswith("_")]
    return joined.select(*left, *right, *_carried(o), *_carried(i))


def join_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of customer attributes on customer_id."""
    c = customers.select(*[x for x in customers.columns if x not in CUSTOMER_LANDING],
                         *_landing(customers, CUSTOMER_LANDING))
    df, c = _suffix_shared(df, c, "customer_id")
    joined = df.join(c, "customer_id", "left")
    left = [x for x in df.columns if not x.startswith("_")]
    right = [x for x in c.columns if x != "customer_id" and not x.startswith("_")]
    return joined.select(*left, *right, *_carried(df), *_carried(c))


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left join of product attributes on product_id, NULL matching NULL."""
    p = products.select(*[x for x in products.columns if x not in PRODUCT_LANDING],
                        *_landing(products, PRODUCT_LANDING))
    df, p = _suffix_shared(df, p, "product_id")
    p = p.withColumnRenamed("product_id", "_p_product_id")
    joined = df.join(p, df["product_id"].eqNullSafe(p["_p_product_id"]), "left")
    left = [x for x in df.columns if not x.startswith("_")]
    right = [x for x in p.columns if not x.startswith("_")]
    return joined.select(*left, *right, *_carried(df),
                         *[x for x in _carried(p) if x != "_p_product_id"])


def with_total_price(df: DataFrame) -> DataFrame:
    """``total_price = price + freight_value`` as an exact ``decimal(18,2)``."""
    missing = [c for c in ("price", "freight_value") if c not in df.columns]
    if missing:
        raise ValueError(f"missing pricing columns: {missing}")
    return df.withColumn("total_price",
                         (F.col("price") + F.col("freight_value")).cast(S.MONEY))


def wide_fact_with_landing(orders: DataFrame, items: DataFrame, customers: DataFrame,
                           products: DataFrame) -> DataFrame:
    """The 27-column wide fact plus the landing of the rows each wide row came from.

    Where the inputs' ids are packed, the result has their text, and the packed ``order_id``
    by which the rows are dealt as ``ORDER_KEY``."""
    o = orders.withColumnsRenamed(ORDER_LANDING)
    i = items.withColumnsRenamed(ITEM_LANDING)
    df = join_customers(o, customers).join(join_products(i, products), "order_id")
    df = with_total_price(df)
    packed = [c for c in C.ID_COLS if df.schema[c].dataType == S.T.BinaryType()]
    key = [F.col("order_id").alias(ORDER_KEY)] if packed else []
    return df.select(*[unpacked_id(F.col(c)).alias(c) if c in packed else c for c in S.WIDE_COLS],
                     *[c for c in S.WIDE_LANDING if c in df.columns], *key)


def wide_fact_from_raw(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``wide_fact_with_landing`` of the four inputs as delivered; ids are packed while rows are shuffled."""
    return wide_fact_with_landing(C.clean_orders(orders, packed=True), C.clean_order_items(items, packed=True),
                                  C.clean_customers(customers, packed=True), C.clean_products(products, packed=True))


def build_fact(orders: DataFrame, items: DataFrame, customers: DataFrame,
               products: DataFrame) -> DataFrame:
    """The wide order-item fact from the four cleaned inputs."""
    df = wide_fact_with_landing(orders, items, customers, products)
    return df.select(*[c for c in df.columns if not c.startswith("_")])
