"""Which version of a record wins: the load's two conflict rules as pure functions.

* Last write wins (raw layer, clean layer): per key the latest delivery.
* First write wins (warehouse): per key the first candidate in a fixed order.

Both are deterministic under any partitioning (see ``functions.ordering``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions.ordering import (all_columns_asc_nulls_last, asc_nulls_first,
                                         pick_first, pick_last)
from starload.functions.text import business_key


def asc_nulls_first_all(columns: Sequence[str]) -> list:
    out = []
    for c in columns:
        out += asc_nulls_first(c)
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], landing: Sequence[str]) -> DataFrame:
    """One row per key (NULL parts equal): the last by ``landing`` then by all
    other columns ascending, NULLs last."""
    others = [c for c in df.columns if c not in keys and c not in landing]
    order = asc_nulls_first_all(landing) + all_columns_asc_nulls_last(others)
    return pick_last(df, keys, order).select(*df.columns)


#: Names the columns that the delivery of a stored row lacked; NULL where it had all.
LACKS = "_lacks"


def latest_values(versions: DataFrame, keys: Sequence[str], landing: Sequence[str]) -> DataFrame:
    """One row per key as in ``latest_per_key``, but each column as the last version holds it
    that doesn't name the column in ``LACKS``."""
    values = [c for c in versions.columns if c not in (*keys, *landing, LACKS)]
    order = asc_nulls_first_all(landing) + all_columns_asc_nulls_last(values)
    latest_first = Window.partitionBy(*keys).orderBy(*[o.descending() for o in order])
    every = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def held(c: str) -> F.Column:
        lacking = F.coalesce(F.array_contains(LACKS, c), F.lit(False))
        return F.first(F.when(~lacking, F.struct(c)), ignorenulls=True).over(every)[c].alias(c)

    return (versions.select(*keys, *landing, *[held(c) for c in values], F.row_number().over(latest_first).alias("_pick"))
            .where(F.col("_pick") == 1).select(*[c for c in versions.columns if c != LACKS]))


#: The packed ``order_id`` by which rows of the wide fact are dealt already, where it is there.
ORDER_KEY = "_order_key"


def fact_key(wide_with_landing: DataFrame) -> list[str]:
    """The key of an order item, as the rows are dealt."""
    return [ORDER_KEY, *S.FACT_KEY[1:]] if ORDER_KEY in wide_with_landing.columns else S.FACT_KEY


def clean_layer_order() -> list:
    """Ascending order in which the last wide row of an order item is the one the clean layer keeps."""
    return asc_nulls_first_all(["_item_batch", "_item_ingested", "_order_batch",
                                "_order_ingested", "_customer_batch", "_product_batch"]) \
        + all_columns_asc_nulls_last([c for c in S.WIDE_COLS if c not in S.FACT_KEY])


def with_current(wide_with_landing: DataFrame) -> DataFrame:
    """The wide fact with ``_current``: whether the clean layer keeps this row of its order item."""
    order = [k.descending() for k in clean_layer_order()]
    first = F.row_number().over(Window.partitionBy(*fact_key(wide_with_landing)).orderBy(*order)) == 1
    return wide_with_landing.withColumn("_current", first)


def clean_layer_rows(wide_with_landing: DataFrame) -> DataFrame:
    """One row per order item of the wide fact, the latest delivery winning.

    Order: item landing, order landing, customer drop, product drop (an
    unmatched lookup counts lowest), then the 27 columns ascending, NULLs last.
    Output: ``_id`` then the 27 wide-fact columns."""
    if "_current" in wide_with_landing.columns:
        picked = wide_with_landing.where("_current")
    else:
        picked = pick_last(wide_with_landing, fact_key(wide_with_landing), clean_layer_order(), carry=S.WIDE_COLS)
    return picked.select(business_key("order_id", "order_item_id").alias("_id"), *S.WIDE_COLS)


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                  carry: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first in ascending order of ``order_cols``, NULLs last."""
    return pick_first(df, keys, all_columns_asc_nulls_last(order_cols), carry)
