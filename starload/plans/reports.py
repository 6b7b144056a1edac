"""Sales reports over the clean layer of a full run.

The clean layer is what ``fact_orders_clean`` holds after a run over all
drops against empty targets; it is computed here as one lazy plan, so a
report reads only the input columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload import schemas as S
from starload.operators import history as H
from starload.operators import reports as R
from starload.operators import sketches as SK
from starload.operators.baskets import bought_together
from starload.operators.cleaning import prepare_orders
from starload.plans.audit import current_customers, current_orders, dim_customers_scd2
from starload.plans.prepare import clean_layer_frame, clean_order_items
from starload.sources.inputs import read_input


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_layer_frame(spark, source_dir)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items, price, freight and total per purchase month."""
    return R.monthly_revenue(_clean(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product category with each category's share."""
    return R.revenue_by_category(_clean(spark, source_dir))


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, buyers, items and sales per customer region."""
    return R.revenue_by_state(_clean(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n products with the highest sales."""
    return R.top_products_by_revenue(_clean(spark, source_dir), n)


def seller_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, orders, sales and purchase-time span per seller."""
    return R.seller_revenue(_clean(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, distinct products and money per order."""
    return R.order_totals(_clean(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of orders (and their sales) per number of items."""
    return R.basket_size_distribution(_clean(spark, source_dir))


def customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items, spend and purchase span per person."""
    return R.customer_lifetime(_clean(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on recency, frequency and spend."""
    return R.customer_rfm(customer_lifetime(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance."""
    return bought_together(_clean(spark, source_dir))


def fact_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sold item with its customer's city and state as of the order's arrival."""
    orders = prepare_orders(read_input(spark, source_dir, S.ORDERS))
    return H.at_customer_version(_clean(spark, source_dir), H.first_drops(orders),
                                 dim_customers_scd2(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per first-purchase cohort and month offset."""
    return R.cohort_retention(_clean(spark, source_dir))


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight as a share of goods value, and mean weight, per category."""
    return R.freight_share_by_category(_clean(spark, source_dir))


def shipping_limit_breach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items handed to the carrier after the seller's deadline, per seller."""
    return R.shipping_limit_breach(_clean(spark, source_dir))


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying people per purchase month (HyperLogLog++)."""
    return SK.distinct_buyers_by_month(_clean(spark, source_dir))


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of days to deliver per region."""
    return SK.delivery_days_quantiles(current_orders(spark, source_dir),
                                      current_customers(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in more than 1% of cleaned order items, from mergeable summaries."""
    return SK.heavy_hitters(clean_order_items(spark, source_dir), "product_id")
