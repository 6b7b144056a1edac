"""Checks on the delivered inputs: keys, references, conflicts and profiles.

They stand in for the warehouse's constraints (primary and foreign keys) and
report offending keys instead of refusing a load.  Each is a grouped
aggregate or an anti join; distinct counts treat NULL as equal to NULL by
counting distinct structs, whose NULL fields compare equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas as S
from starload.functions.text import business_key, is_missing_token, null_if_missing
from starload.operators.picks import latest_per_key


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def primary_key_violations(df: DataFrame, table: S.InputTable) -> DataFrame:
    """Keys occurring in more than one row or having a NULL part."""
    keys = table.key
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    per = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*table.columns)).alias("distinct_rows"),
        F.countDistinct("load_batch").alias("batches"))
    return (per.where((F.col("rows") > 1) | null_part)
            .select(F.lit(table.name).alias("table_name"),
                    business_key(*keys).alias("key_text"), "rows", "distinct_rows", "batches"))


def primary_key_check(inputs: dict[str, DataFrame]) -> DataFrame:
    return _union([primary_key_violations(inputs[t.name], t) for t in S.INPUTS])


def batch_key_conflicts(inputs: dict[str, DataFrame]) -> DataFrame:
    """Keys whose rows inside one drop carry more than one distinct content."""
    parts = []
    for t in S.INPUTS:
        per = inputs[t.name].groupBy("load_batch", *t.key).agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.struct(*t.columns)).alias("versions"))
        parts.append(per.where(F.col("versions") > 1).select(
            F.lit(t.name).alias("table_name"), F.col("load_batch").cast("int"),
            business_key(*t.key).alias("key_text"), "rows", "versions"))
    return _union(parts)


def _anti_ids(refs: DataFrame, ref_col: str, target: DataFrame, target_col: str,
              relation: str) -> DataFrame:
    ids = refs.where(F.col(ref_col).isNotNull()).select(F.col(ref_col).alias("id"))
    known = target.where(F.col(target_col).isNotNull()).select(F.col(target_col).alias("id"))
    # Counted first, so an id that many rows name is one row in the join.
    counts = ids.groupBy("id").agg(F.count(F.lit(1)).alias("referencing_rows"))
    return (counts.join(known, "id", "left_anti")
            .select(F.lit(relation).alias("relation"), "id", "referencing_rows"))


def foreign_key_check(inputs: dict[str, DataFrame]) -> DataFrame:
    o, i = inputs["shop_orders"], inputs["order_items"]
    c, p = inputs["shop_customers"], inputs["shop_products"]
    return _union([
        _anti_ids(o, "customer_id", c, "customer_id", "orders.customer_id"),
        _anti_ids(i, "order_id", o, "order_id", "items.order_id"),
        _anti_ids(i, "product_id", p, "product_id", "items.product_id"),
    ])


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids with items but no header in any drop."""
    known = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    orphans = items.where(F.col("order_id").isNotNull()).join(known, "order_id", "left_anti")
    return orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.countDistinct("order_item_id").alias("distinct_items"),
        F.sum("price").cast(S.MONEY).alias("price_sum"),
        F.min("load_batch").alias("first_batch"),
        F.max("load_batch").alias("last_batch"))


def unmatched_lookups(wide: DataFrame, clean_customers: DataFrame,
                      clean_products: DataFrame) -> DataFrame:
    """Ids used by the wide fact that have no record to look up."""
    cust_ids = clean_customers.select("customer_id").distinct()
    cust = (wide.join(cust_ids, "customer_id", "left_anti")
            .groupBy(F.col("customer_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.sum("total_price").cast(S.MONEY).alias("total_price_sum"))
            .withColumn("kind", F.lit("customer")))
    prod_ids = clean_products.select(F.col("product_id").alias("_pid")).distinct()
    prod = (wide.join(prod_ids, wide["product_id"].eqNullSafe(prod_ids["_pid"]), "left_anti")
            .groupBy(F.col("product_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.sum("total_price").cast(S.MONEY).alias("total_price_sum"))
            .withColumn("kind", F.lit("product")))
    return cust.unionByName(prod).select("kind", "id", "fact_rows", "total_price_sum")


def items_before_header(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items delivered in an earlier drop than any version of their header."""
    header = (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.min("load_batch").alias("header_batch")))
    early = (items.where(F.col("order_id").isNotNull())
             .select("order_id", "order_item_id", F.col("load_batch").alias("item_batch"))
             .distinct()
             .join(header, "order_id")
             .where(F.col("item_batch") < F.col("header_batch")))
    return early.select("order_id", "order_item_id", "item_batch", "header_batch",
                        (F.col("header_batch") - F.col("item_batch")).alias("lag"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    used = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (customers.join(used, "customer_id", "left_anti").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("records"), F.min("load_batch").alias("first_batch")))


def products_never_sold(products: DataFrame, items: DataFrame) -> DataFrame:
    sold = items.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    latest = F.max(F.struct("load_batch", "product_category_name"))
    return (products.join(sold, "product_id", "left_anti").groupBy("product_id")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("records"))
            .select("product_id", F.col("_l.product_category_name").alias("category"),
                    "records"))


def input_quality_report(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: NULLs, missing-value tokens, distinct values; per table:
    exact repeated rows.  One aggregate pass plus one distinct-row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.sum(F.coalesce(is_missing_token(c), F.lit(False)).cast("long"))
                        .alias(f"_t{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_t{i}"))
        aggs.append(F.countDistinct(c).alias(f"_d{i}"))
    stats = df.agg(*aggs).withColumn("_one", F.lit(1))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct")) \
        .withColumn("_one", F.lit(1))
    both = stats.join(distinct_rows, "_one")
    cols = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.col(f"_n{i}").alias("null_count"),
                              F.col(f"_t{i}").alias("token_count"),
                              F.col(f"_d{i}").alias("distinct_count"))
                     for i, f in enumerate(df.schema.fields)])
    return (both.select(F.col("_rows").alias("rows"),
                        (F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
                        F.explode(cols).alias("c"))
            .select(F.lit(table_name).alias("table_name"), "c.column_name", "rows",
                    F.coalesce("c.null_count", F.lit(0)).cast("long").alias("null_count"),
                    F.coalesce("c.token_count", F.lit(0)).cast("long").alias("token_count"),
                    F.col("c.distinct_count").cast("long").alias("distinct_count"),
                    "repeated_rows"))


def drop_volume_report(df: DataFrame, table: S.InputTable) -> DataFrame:
    """Per drop: rows, distinct keys, keys never seen in an earlier drop, repeats."""
    keys = table.key
    per_key = df.groupBy(*keys).agg(F.min("load_batch").alias("_first"))
    new_keys = (per_key.groupBy(F.col("_first").alias("load_batch"))
                .agg(F.count(F.lit(1)).alias("new_keys")))
    distinct_rows = (df.distinct().groupBy("load_batch")
                     .agg(F.count(F.lit(1)).alias("_distinct")))
    per_drop = df.groupBy("load_batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*keys)).alias("keys"))
    return (per_drop.join(distinct_rows, "load_batch").join(new_keys, "load_batch", "left")
            .select(F.lit(table.name).alias("table_name"), F.col("load_batch").cast("int"),
                    "rows", "keys", F.coalesce("new_keys", F.lit(0)).cast("long")
                    .alias("new_keys"),
                    (F.col("rows") - F.col("_distinct")).alias("repeated_rows")))


def load_reconciliation(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Where each delivered order item ends up: items and their value per drop and outcome.

    An item is the latest delivered row of its (order_id, order_item_id); each distinct row
    without order_id is an item of its own.  Outcomes: no_order_id, no_header (no order of
    that id was ever delivered), no_customer (none of its headers names a customer), or
    in_fact.  Items are added up per order before they meet the headers, of which one row
    per order is left."""
    items = items.withColumn("order_id", null_if_missing(F.col("order_id")))
    landing = S.ITEMS.landing_columns
    known = latest_per_key(items.where(F.col("order_id").isNotNull()), S.ITEMS.key, landing)
    unknown = items.where(F.col("order_id").isNull()).distinct()
    zero = F.lit(0).cast(S.MONEY)
    value = F.sum(F.coalesce("price", zero) + F.coalesce("freight_value", zero)).alias("value")
    count = F.count(F.lit(1)).alias("items")
    has_customer = F.max(null_if_missing(F.col("customer_id")).isNotNull()).alias("has_customer")
    headers = (orders.select(null_if_missing(F.col("order_id")).alias("order_id"), "customer_id")
               .where(F.col("order_id").isNotNull()).groupBy("order_id").agg(has_customer))
    outcome = (F.when(F.col("has_customer").isNull(), "no_header")
               .when(F.col("has_customer"), "in_fact").otherwise("no_customer"))
    found = (known.groupBy("order_id", "load_batch").agg(count, value).join(headers, "order_id", "left")
             .select("load_batch", outcome.alias("outcome"), "items", "value"))
    lost = unknown.groupBy("load_batch").agg(count, value).select(
        "load_batch", F.lit("no_order_id").alias("outcome"), "items", "value")
    return (found.unionByName(lost).groupBy("load_batch", "outcome")
            .agg(F.sum("items").alias("items"), F.sum("value").cast(S.MONEY).alias("value")))
