"""Cleaning: header normalisation, exact-repeat collapse, NULL-key drop, zero fill.

The sequence per input is normalise names -> collapse exact repeats -> drop rows
missing a required key -> fill numeric NULLs with 0.  Collapsing runs before the
fill, so rows ``(k, NULL)`` and ``(k, 0)`` both survive and end up identical;
that is the load's documented behaviour and is kept.

Collapsing exact repeats is a ``groupBy`` over all source columns (NULLs equal)
that keeps the latest landing of each distinct row.  Rows are first dealt by the id
that the table is joined on: equal rows meet there too, and the join that follows
doesn't shuffle them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas as S
from starload.functions.text import normalize_name_py, null_if_missing, packed_id

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)
REQUIRED_KEYS = ("order_id", "customer_id")
ID_COLS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names and turn each space into ``_``.

    Raises ``ValueError`` when two names collide after normalisation."""
    new = [normalize_name_py(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column (NULLs equal)."""
    return df.dropDuplicates()


def collapse_repeats(df: DataFrame, source_cols: Sequence[str],
                     landing_cols: Sequence[str]) -> DataFrame:
    """One row per distinct ``source_cols`` content, keeping the greatest landing."""
    if not landing_cols:
        return df.select(*source_cols).distinct()
    latest = F.max(F.struct(*[F.col(c) for c in landing_cols])).alias("_landing")
    return (df.groupBy(*source_cols).agg(latest)
            .select(*source_cols, *[F.col(f"_landing.{c}").alias(c) for c in landing_cols]))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in whichever of order_id and customer_id the table has."""
    present = [c for c in REQUIRED_KEYS if c in df.columns]
    return df.dropna(subset=present) if present else df


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def fill_numeric_nulls(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Replace NULL (and NaN) by 0 in numeric columns; text is left alone."""
    cols = numeric_columns(df, exclude)
    return df.fillna(0, subset=cols) if cols else df


def clean_table(df: DataFrame, landing_cols: Sequence[str] = (), joined_on: str | None = None,
                packed: bool = False) -> DataFrame:
    """The generic cleaning sequence for any delivered table.

    ``landing_cols`` (drop number, landing time) are not part of a row's
    content: repeats differing only there collapse to the latest landing, and
    they are never zero-filled.  ``joined_on`` names a required id that few rows share
    and that the result is joined on next.  ``packed`` packs the ids (``packed_id``), so that
    less is shuffled."""
    df = normalize_columns(df)
    if packed:
        df = df.withColumns({c: packed_id(F.col(c)) for c in ID_COLS if c in df.columns})
    if joined_on:
        df = df.where(F.col(joined_on).isNotNull()).repartition(joined_on)
    source = [c for c in df.columns if c not in landing_cols]
    df = collapse_repeats(df, source, list(landing_cols))
    df = drop_null_keys(df)
    return fill_numeric_nulls(df, exclude=landing_cols)


def _tokens_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: null_if_missing(F.col(c)) for c in cols})


ZIP_DIGITS = r"^[0-9]{1,9}$"


def parse_zip(c):
    """Zip text to INT ('01310' gives 1310); NULL stays NULL; other text fails the job."""
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(c.rlike(ZIP_DIGITS), c.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("zip is not digits: '"), c, F.lit("'")))))


def prepare_orders(orders: DataFrame) -> DataFrame:
    """Missing-value tokens in order text become NULL."""
    return _tokens_to_null(orders, ["order_id", "customer_id", "order_status"])


def prepare_items(items: DataFrame) -> DataFrame:
    return items


def prepare_customers(customers: DataFrame) -> DataFrame:
    """Missing-value tokens in customer text become NULL and the zip is parsed."""
    df = _tokens_to_null(customers, list(S.CUSTOMERS.columns))
    return df.withColumn("customer_zip_code_prefix", parse_zip(F.col("customer_zip_code_prefix")))


def prepare_products(products: DataFrame) -> DataFrame:
    """A missing-value token as category becomes NULL."""
    return _tokens_to_null(products, ["product_category_name"])


def clean_orders(orders: DataFrame, packed: bool = False) -> DataFrame:
    """Order headers: tokens to NULL, then the cleaning sequence."""
    return clean_table(prepare_orders(orders), S.ORDERS.landing_columns, "customer_id", packed)


def clean_order_items(items: DataFrame, packed: bool = False) -> DataFrame:
    """Order items: the sequence; item number, price and freight default to 0."""
    return clean_table(prepare_items(items), S.ITEMS.landing_columns, "order_id", packed)


def clean_customers(customers: DataFrame, packed: bool = False) -> DataFrame:
    """Customers: tokens to NULL, zip parsed to an integer, then the sequence."""
    return clean_table(prepare_customers(customers), S.CUSTOMERS.landing_columns, "customer_id", packed)


def clean_products(products: DataFrame, packed: bool = False) -> DataFrame:
    """Catalogue: a missing-value token as category is NULL, then the sequence."""
    return clean_table(prepare_products(products), S.PRODUCTS.landing_columns, packed=packed)


def cleaning_report(table_name: str, raw: DataFrame, prepared: DataFrame,
                    landing_cols: Sequence[str]) -> DataFrame:
    """Rows in and out of the cleaning sequence for one table, in one aggregate pass.

    ``prepared`` is the table after token/zip normalisation (before collapse)."""
    source = [c for c in prepared.columns if c not in landing_cols]
    distinct = prepared.groupBy(*source).agg(F.count(F.lit(1)).alias("_n"))
    present = [c for c in REQUIRED_KEYS if c in source]
    null_key = F.lit(False)
    for k in present:
        null_key = null_key | F.col(k).isNull()
    nums = numeric_columns(prepared.select(*source))
    filled = sum((F.col(c).isNull().cast("long") for c in nums), F.lit(0).cast("long"))
    if nums:
        nan_fill = sum((F.isnan(F.col(c)).cast("long") for c in nums
                        if isinstance(prepared.schema[c].dataType, T.DoubleType | T.FloatType)),
                       F.lit(0).cast("long"))
        filled = filled + F.coalesce(nan_fill, F.lit(0).cast("long"))
    stats = distinct.agg(
        F.sum("_n").alias("rows_in"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(null_key.cast("long")).alias("null_key_rows"),
        F.sum(F.when(~null_key, filled)).alias("filled_values"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("long").alias("rows_in"),
        (F.col("distinct_rows") - F.coalesce(F.col("null_key_rows"), F.lit(0))).cast("long")
        .alias("rows_out"),
        (F.coalesce(F.col("rows_in"), F.lit(0)) - F.col("distinct_rows")).cast("long")
        .alias("repeated_rows"),
        F.coalesce(F.col("null_key_rows"), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.col("filled_values"), F.lit(0)).cast("long").alias("filled_values"),
    )
