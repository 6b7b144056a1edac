"""Sales reports over the clean layer (one current row per order item).

All are grouped aggregates; partial aggregation runs map-side, so a hot group
(the product holding a tenth of sales, the seller holding 8% of items) is
combined in every partition before the shuffle.  Distinct counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions.text import packed_id
from starload.operators.ranks import with_scores
from starload.session import written

MONTH = "yyyy-MM"


def month_text(ts: F.Column) -> F.Column:
    """'yyyy-MM' of a TIMESTAMP_NTZ without any time-zone conversion."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def purchase_month(col: str = "order_purchase_timestamp") -> F.Column:
    return month_text(F.col(col))


def _money_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(S.MONEY)


def monthly_revenue(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(purchase_month().alias("purchase_month"))
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("items"),
                 _money_sum("price").alias("price_sum"),
                 _money_sum("freight_value").alias("freight_sum"),
                 _money_sum("total_price").alias("total_sum")))


def revenue_by_category(clean: DataFrame) -> DataFrame:
    per = (clean.groupBy("product_category_name")
           .agg(F.count(F.lit(1)).alias("items"),
                F.countDistinct("product_id").alias("products"),
                _money_sum("total_price").alias("total_sum")))
    # The grand total is one more aggregate over the per-category rows; it is a
    # single row, so broadcasting it to the per-category rows is size-bounded.
    grand = per.agg(F.sum("total_sum").alias("_grand")).withColumn("_one", F.lit(1))
    return (per.withColumn("_one", F.lit(1)).join(F.broadcast(grand), "_one").drop("_one")
            .withColumn("share", F.when(F.col("_grand") == 0, F.lit(0.0))
                        .otherwise(F.col("total_sum").cast("double")
                                   / F.col("_grand").cast("double")))
            .drop("_grand"))


def revenue_by_state(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("customer_state")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.countDistinct("customer_unique_id").alias("buyers"),
                 F.count(F.lit(1)).alias("items"),
                 _money_sum("total_price").alias("total_sum")))


def top_products_by_revenue(clean: DataFrame, n: int = 10) -> DataFrame:
    per = (clean.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("items"), _money_sum("total_price").alias("total_sum")))
    # A top-n report: the limit is the feature.  orderBy+limit plans as a
    # TakeOrderedAndProject, which keeps n rows per partition, never a full sort.
    top = per.orderBy(F.col("total_sum").desc(), F.col("product_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_sum").desc(), F.col("product_id")))
    return top.select(rank.cast("int").alias("rank"), "product_id", "items", "total_sum")


def seller_revenue(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.countDistinct("order_id").alias("orders"),
                 _money_sum("total_price").alias("total_sum"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase")))


def order_totals(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.countDistinct("product_id").alias("products"),
                 _money_sum("price").alias("price_sum"),
                 _money_sum("freight_value").alias("freight_sum"),
                 _money_sum("total_price").alias("total_sum")))


def basket_size_distribution(clean: DataFrame) -> DataFrame:
    per_order = clean.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.sum("total_price").alias("t"))
    return (per_order.groupBy(F.col("n").alias("items_per_order"))
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum("t").alias("total_sum")))


def customer_lifetime(clean: DataFrame) -> DataFrame:
    df = clean.where(F.col("customer_unique_id").isNotNull())
    return (df.groupBy("customer_unique_id")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("items"),
                 _money_sum("total_price").alias("total_sum"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"))
            .withColumn("repeat", F.col("orders") >= 2))


def customer_rfm(lifetime: DataFrame) -> DataFrame:
    """Each buyer's recency, frequency and spend, scored from 1 (worst) to 5 by rank.

    ``lifetime`` is ``customer_lifetime``'s; people without a purchase time are left out."""
    day = F.datediff(F.to_date("last_purchase"), F.lit("1970-01-01").cast("date"))
    people = written(lifetime.where(F.col("last_purchase").isNotNull())
                     .select("customer_unique_id", day.alias("day"), "orders", "total_sum"), "buyers")
    latest = people.agg(F.max("day")).first()[0]
    scored = with_scores(people, {"day": "r_score", "orders": "f_score", "total_sum": "m_score"})
    return scored.select("customer_unique_id", (F.lit(latest) - F.col("day")).cast("int").alias("recency_days"),
                         "orders", "total_sum", "r_score", "f_score", "m_score")


def at_every_level(cells: F.Column, columns: Sequence[str]) -> F.Column:
    """The distinct cells of a cube over ``columns`` that an array of finest ones (structs) lies in.

    ``by_<column>`` tells whether a cell's level groups by the column, which is NULL otherwise."""
    def level(kept: tuple[str, ...]) -> F.Column:
        return F.transform(cells, lambda x: F.struct(
            *[F.lit(c in kept).alias(f"by_{c}") for c in columns],
            *[(x[c] if c in kept else F.lit(None).cast("string")).alias(c) for c in columns]))
    kept = [k for n in range(len(columns) + 1) for k in combinations(columns, n)]
    return F.concat(*[F.array_distinct(level(k)) for k in kept])


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of the star schema by every subset of month, region and category.

    ``by_month``, ``by_state`` and ``by_category`` tell a level's own columns from those it
    adds up over, which are NULL like a missing value.

    No sale is repeated for each level: an order's or a buyer's cells are found where its sales
    are together, and sums are added up from the finest level."""
    levels = {"by_month": "purchase_month", "by_state": "customer_state", "by_category": "product_category_name"}
    columns = list(levels.values())
    buyers = customers.select(packed_id(F.col("customer_id")).alias("customer_id"),
                              packed_id(F.col("customer_unique_id")).alias("customer_unique_id"), "customer_state")
    sales = written(
        fact.select(*[packed_id(F.col(c)).alias(c) for c in ("order_id", "customer_id", "product_id")],
                    purchase_month().alias("purchase_month"), "total_price")
        .join(products.select(packed_id(F.col("product_id")).alias("product_id"), "product_category_name"),
              "product_id", "left").drop("product_id")
        .join(buyers, "customer_id", "left").drop("customer_id"), "sales")
    cell, measures = F.struct(*columns), ["orders", "buyers", "items", "total_sum"]

    def cells(groups: DataFrame, found: F.Column, **values: F.Column) -> DataFrame:
        return (groups.select(F.explode(at_every_level(found, columns)).alias("cell"),
                              *[values.get(m, F.lit(0)).cast(S.MONEY if m == "total_sum" else "long").alias(m)
                                for m in measures])
                .groupBy("cell").agg(*[F.sum(m).alias(m) for m in measures]))

    def members(key: str) -> DataFrame:
        return sales.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(cell).alias("cells"))

    sums = sales.groupBy(*columns).agg(F.count(F.lit(1)).alias("items"), F.sum("total_price").alias("total_sum"))
    parts = [cells(members("order_id"), F.col("cells"), orders=F.lit(1)),
             cells(members("customer_unique_id"), F.col("cells"), buyers=F.lit(1)),
             cells(sums, F.array(cell), items=F.col("items"), total_sum=F.coalesce("total_sum", F.lit(0)))]
    return (reduce(DataFrame.unionByName, parts).groupBy("cell").agg(*[F.sum(m).alias(m) for m in measures])
            .select(*[F.col("cell")[f"by_{c}"].alias(by) for by, c in levels.items()],
                    *[F.col("cell")[c].alias(c) for c in columns], "orders", "buyers", "items",
                    F.col("total_sum").cast(S.MONEY).alias("total_sum")))


def _month_index(ts: F.Column) -> F.Column:
    return F.year(ts) * 12 + F.month(ts)


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Buyers per (first-purchase month, months since).  Built from the distinct
    (person, month) pairs, so a heavy buyer is one row per month, not per item."""
    df = (clean.where(F.col("customer_unique_id").isNotNull()
                      & F.col("order_purchase_timestamp").isNotNull())
          .select("customer_unique_id",
                  _month_index(F.col("order_purchase_timestamp")).alias("m"))
          .distinct())
    first = df.groupBy("customer_unique_id").agg(F.min("m").alias("c"))
    pairs = df.join(first, "customer_unique_id")
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (pairs.groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("buyers")))
    cohort_month = F.format_string("%04d-%02d", F.floor((F.col("c") - 1) / 12).cast("int"),
                                   ((F.col("c") - 1) % 12 + 1).cast("int"))
    return (counts.join(sizes, "c")
            .select(cohort_month.alias("cohort_month"), "month_offset", "buyers", "cohort_size"))


def freight_share_by_category(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("product_category_name")
            .agg(_money_sum("price").alias("price_sum"),
                 _money_sum("freight_value").alias("freight_sum"),
                 F.avg("product_weight_g").alias("avg_weight_g"))
            .withColumn("freight_ratio",
                        F.when(F.col("price_sum") == 0, F.lit(None).cast("double"))
                        .otherwise(F.col("freight_sum").cast("double")
                                   / F.col("price_sum").cast("double")))
            .select("product_category_name", "price_sum", "freight_sum", "freight_ratio",
                    "avg_weight_g"))


def shipping_limit_breach(clean: DataFrame) -> DataFrame:
    df = clean.where(F.col("shipping_limit_date").isNotNull()
                     & F.col("order_delivered_carrier_date").isNotNull())
    breached = (F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).cast("long")
    return (df.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("checked"), F.sum(breached).alias("breached"))
            .withColumn("breach_rate", F.col("breached").cast("double") / F.col("checked")))


def _second_of_day(ts: F.Column) -> F.Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def delivery_days(later: F.Column, earlier: F.Column) -> F.Column:
    """Fractional days between two TIMESTAMP_NTZ values, free of any time zone."""
    whole = F.datediff(F.to_date(later), F.to_date(earlier))
    return whole + (_second_of_day(later) - _second_of_day(earlier)) / F.lit(86400.0)


def delivery_performance_by_state(current_orders: DataFrame,
                                  current_customers: DataFrame) -> DataFrame:
    o = current_orders.where(F.col("order_delivered_customer_date").isNotNull())
    c = current_customers.select("customer_id", "customer_state")
    df = o.join(c, "customer_id", "left")
    late = (F.to_date(F.col("order_delivered_customer_date"))
            > F.to_date(F.col("order_estimated_delivery_date"))).cast("long")
    days = delivery_days(F.col("order_delivered_customer_date"),
                         F.col("order_purchase_timestamp"))
    return (df.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.coalesce(F.sum(late), F.lit(0)).alias("late"),
                 F.avg(days).alias("avg_days"))
            .withColumn("late_rate", F.col("late").cast("double") / F.col("delivered"))
            .select("customer_state", "delivered", "late", "late_rate", "avg_days"))
