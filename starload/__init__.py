"""starload: an incremental order-item star-schema load, written as Spark jobs.

Raw order, item, customer and product deliveries are landed in keyed tables,
cleaned, joined into one wide row per order item, published as CSV, staged as
text and loaded into a star schema (two dimensions and a fact) whose keys are
never updated once written.  Every step is a DataFrame transformation; the
writes use plain Parquet with a small atomic-commit convention
(``starload.sources.store``).
"""

__all__ = ["schemas"]
