"""Which products meet in the same order.

Pairs are made inside each basket from its list of products, so items are never joined
with items.  A large basket is cut into blocks, and each pair of blocks is a row of its
own that any task can take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import written

BLOCK = 64


def baskets(items: DataFrame) -> DataFrame:
    """The distinct products of each order, ascending; items without product are left out."""
    return (items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")))


def product_pairs(found: DataFrame, block: int = BLOCK) -> DataFrame:
    """A row (product_a, product_b) for each pair of each basket, product_a being the smaller id."""
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    cut = found.where(F.size("products") > 1).select(
        F.transform(starts, lambda at: F.slice("products", at, block)).alias("blocks"))
    rows = cut.select("blocks", F.posexplode("blocks").alias("at", "left"))
    rows = rows.select(F.size("blocks").alias("n"), "left",
                       F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("right"))
    # A given number of tasks is kept: by its few bytes, adaptive execution would merge this work.
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small, large = rows.where("n = 1"), rows.where("n > 1").repartition(tasks, "left", "right")
    both = small.unionByName(large).select(F.explode("left").alias("product_a"), "right")
    return (both.select("product_a", F.explode("right").alias("product_b"))
            .where("product_a < product_b"))


def bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per pair of products that share an order: orders with both and with each, and the lift,
    how many times more often they meet than if orders were filled at random."""
    found = written(baskets(items).select("products"), "baskets")
    n = found.count()
    # Written, as adaptive execution can only split a best-seller's pairs between tasks if the
    # join's other side comes straight from a shuffle, not from this count.
    alone = written(found.select(F.explode("products").alias("product")).groupBy("product").count(), "products_sold")
    a = alone.select(F.col("product").alias("product_a"), F.col("count").alias("orders_a"))
    b = alone.select(F.col("product").alias("product_b"), F.col("count").alias("orders_b"))
    pairs = product_pairs(found, block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    lift = F.col("orders_both").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")))
