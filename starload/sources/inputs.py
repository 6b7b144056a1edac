"""Read the four delivered inputs with their declared types.

Inputs live as ``<source_dir>/<table>.parquet``, or as delivered CSV files in
``<source_dir>/<table>.csv``.  Columns are selected and cast by name, so an
input with reordered columns still binds correctly, and money is widened to
``decimal(18,2)``.  ``upto_batch`` keeps the drops a run has seen so far; the
filter reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import casts as X
from starload.functions.text import null_if_missing
from starload.operators.cleaning import normalize_columns
from starload.operators.feeds import check_header
from starload.sources.delimited import read_csv_text


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def typed_field(name: str, dtype: S.T.DataType) -> F.Column:
    """One CSV field as its declared type.  An empty field or a missing-value token is NULL,
    ids included; any other text must parse."""
    if isinstance(dtype, S.T.StringType):
        return null_if_missing(F.col(name))
    text = null_if_missing(F.trim(F.col(name)))
    if isinstance(dtype, S.T.IntegerType):
        parsed = X.parse_int(text)
    elif isinstance(dtype, S.T.DecimalType):
        parsed = X.parse_decimal(text)
    elif isinstance(dtype, S.T.DoubleType):
        parsed = F.when(text.rlike(X.SIZE_TEXT), text.try_cast("double"))
    else:
        parsed = X.parse_timestamp(text)
    return X.strict(text, parsed, name)


def read_csv_input(spark: SparkSession, path: str, table: S.InputTable) -> DataFrame:
    """A delivered CSV file, or a folder of them, as typed rows of ``table``.

    Fields are bound by normalised header name.  A file whose names are not exactly
    the table's is refused.  The landing columns may be left out and are NULL then."""
    text = normalize_columns(read_csv_text(spark, path))
    check_header([c for c in text.columns if c not in table.landing_columns], table.columns)
    return text.select(*[(typed_field(n, t) if n in text.columns else F.lit(None).cast(t)).alias(n)
                         for n, t in table.fields + table.landing])


def read_input(spark: SparkSession, source_dir: str, table: S.InputTable,
               upto_batch: int | None = None, source_format: str = "parquet") -> DataFrame:
    if source_format == "csv":
        df = read_csv_input(spark, f"{source_dir.rstrip('/')}/{table.name}.csv", table)
    else:
        df = spark.read.parquet(table_path(source_dir, table.name))
    missing = [c for c in table.columns + table.landing_columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table.name}: missing columns {missing}")
    df = df.select(*[F.col(n).cast(t).alias(n) for n, t in table.fields + table.landing])
    if upto_batch is not None:
        df = df.where(F.col("load_batch") <= F.lit(upto_batch))
    return df


@dataclass
class Inputs:
    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    products: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"shop_orders": self.orders, "order_items": self.items,
                "shop_customers": self.customers, "shop_products": self.products}


def read_inputs(spark: SparkSession, source_dir: str, upto_batch: int | None = None,
                source_format: str = "parquet") -> Inputs:
    return Inputs(*(read_input(spark, source_dir, t, upto_batch, source_format)
                    for t in (S.ORDERS, S.ITEMS, S.CUSTOMERS, S.PRODUCTS)))


def read_csv_inputs(spark: SparkSession, orders: str, items: str, customers: str, products: str) -> Inputs:
    """The four inputs from delivered CSV files at these paths; a missing one fails."""
    return Inputs(read_csv_input(spark, orders, S.ORDERS), read_csv_input(spark, items, S.ITEMS),
                  read_csv_input(spark, customers, S.CUSTOMERS), read_csv_input(spark, products, S.PRODUCTS))


def drops(df: DataFrame) -> list[int]:
    """The drop numbers present in an input, ascending (one small row per drop)."""
    return [r[0] for r in df.select("load_batch").distinct().orderBy("load_batch").collect()]
