"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

* Distinct buyers use Spark's HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation, which keeps estimates well inside 5%.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary per
  group, merged across partitions); accuracy 10000 bounds the rank error at
  0.01% of the group size.  Each estimate is a value that occurs in the data.
* Heavy hitters use Misra-Gries summaries: each partition keeps at most
  ``k`` counters, reducing them whenever they overflow; summaries are merged by
  summing counters in an ordinary Spark aggregation.  An estimate never
  exceeds the true count and is below it by at most N/(k+1), so with
  k = 1000 every item above 1% of N is reported and none at or below 0.5%.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.reports import delivery_days, month_text

HLL_RSD = 0.01
QUANTILE_ACCURACY = 10000
MG_COUNTERS = 1000


def distinct_buyers_by_month(clean: DataFrame) -> DataFrame:
    df = clean.where(F.col("customer_unique_id").isNotNull()
                     & F.col("order_purchase_timestamp").isNotNull())
    return (df.groupBy(month_text(F.col("order_purchase_timestamp")).alias("purchase_month"))
            .agg(F.approx_count_distinct("customer_unique_id", HLL_RSD).cast("double")
                 .alias("buyers_estimate"),
                 F.count(F.lit(1)).alias("exact_items")))


def delivery_days_quantiles(current_orders: DataFrame, current_customers: DataFrame) -> DataFrame:
    o = current_orders.where(F.col("order_purchase_timestamp").isNotNull()
                             & F.col("order_delivered_customer_date").isNotNull())
    df = o.join(current_customers.select("customer_id", "customer_state"), "customer_id", "left")
    d = delivery_days(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"))
    q = F.percentile_approx(d, [0.5, 0.9], QUANTILE_ACCURACY)
    return (df.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("customer_state", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def misra_gries(column: str, k: int):
    """Per-partition summary: at most k (item, count) rows plus one (NULL, n) row
    carrying the number of non-NULL items seen.

    Each Arrow batch is counted with pandas, merged into the running counters,
    and, when more than k counters exist, the (k+1)-th largest count is
    subtracted from all of them and non-positive ones are dropped.  The
    function is self-contained so it ships to executors by value."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            vc = pdf[column].value_counts(dropna=True)
            n += int(vc.sum())
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > k:
                t = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > t] - t
        items = counts.index.astype(object).tolist() + [None]
        yield pd.DataFrame({"item": items, "n": counts.tolist() + [n]})
    return summarize


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01,
                  k: int = MG_COUNTERS) -> DataFrame:
    """Items in more than ``share`` of the non-NULL rows, with lower-bound counts."""
    summaries = df.select(column).mapInPandas(misra_gries(column, k), "item string, n long")
    merged = summaries.groupBy("item").agg(F.sum("n").alias("n"))
    total = merged.where(F.col("item").isNull()).select(F.col("n").alias("_total"),
                                                        F.lit(1).alias("_one"))
    est = merged.where(F.col("item").isNotNull()).withColumn("_one", F.lit(1))
    # Report anything whose lower bound clears share*N minus the largest possible
    # undercount N/(k+1); the single-row total is broadcast.
    slack = 1.0 / (k + 1)
    return (est.join(F.broadcast(total), "_one")
            .where(F.col("n") > (share - slack) * F.col("_total"))
            .select(F.col("item").alias(column), F.col("n").alias("count_estimate")))
