"""Delivered CSV files held as raw lines: split, bind by header name, check.

Each file is the set of ``feed_lines`` rows sharing a ``feed_id``; line 0 is
its header.  Splitting is a regular-expression split on commas outside double
quotes, then each field is unquoted (a doubled quote inside quotes is one
quote).  Everything stays in JVM-side array expressions.  Lines meet their file's
header in an equi-join on ``feed_id`` whose other side has one row per file, so
neither a large file nor many files pass through one task or the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas as S
from starload.functions.text import normalize_name, null_if_missing

# Comma followed by an even number of quotes up to the end of the line.
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
DIGITS = r"^[0-9]+$"
WHOLE = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

TARGET_COLUMNS = {
    "customers": [n for n, _ in S.CUSTOMER_FIELDS],
    "products": [n for n, _ in S.PRODUCT_FIELDS],
}
# Numeric fields per file kind and the text each must match.
NUMERIC_RULES = {
    "customers": {"customer_zip_code_prefix": DIGITS},
    "products": {
        "product_name_lenght": WHOLE, "product_description_lenght": WHOLE,
        "product_photos_qty": WHOLE, "product_weight_g": PLAIN_DECIMAL,
        "product_length_cm": PLAIN_DECIMAL, "product_height_cm": PLAIN_DECIMAL,
        "product_width_cm": PLAIN_DECIMAL,
    },
}
TYPES = {
    "customers": dict(S.CUSTOMER_FIELDS),
    "products": dict(S.PRODUCT_FIELDS),
}


def unquote(x: Column) -> Column:
    """A field without its enclosing quotes, doubled quotes made single."""
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = x.substr(F.lit(2), F.length(x) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, unquoted."""
    return F.transform(F.split(line, SPLIT_OUTSIDE_QUOTES, -1), unquote)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: feed_id, file_kind, raw and normalised names, collision flag."""
    h = lines.where(F.col("line_no") == 0).select(
        "feed_id", "file_kind", split_fields(F.col("line")).alias("raw_names"))
    h = h.withColumn("names", F.transform("raw_names", lambda x: normalize_name(x)))
    return h.withColumn("collides", F.size(F.array_distinct("names")) < F.size("names"))


def normalized_columns(lines: DataFrame) -> DataFrame:
    """One row per (file, header position): raw name, normalised name, collision."""
    h = headers(lines)
    pos = h.select("feed_id", F.posexplode(F.arrays_zip("raw_names", "names")).alias("p", "n"))
    pos = pos.select("feed_id", (F.col("p") + 1).cast("int").alias("position"),
                     F.col("n.raw_names").alias("raw_name"), F.col("n.names").alias("name"))
    dup = pos.groupBy("feed_id", "name").agg((F.count(F.lit(1)) > 1).alias("collides"))
    return pos.join(dup, ["feed_id", "name"]).select("feed_id", "position", "raw_name", "name",
                                                     "collides")


def files(lines: DataFrame) -> DataFrame:
    """One row per file, judged by its header.

    names: the normalised names, NULL without a header line; collides: two are equal;
    positions: where each column of the file's target table stands (0: nowhere);
    missing_in_table and missing_in_file: both differences to the target, sorted;
    data_lines: how many lines follow the header."""
    header = F.min(F.when(F.col("line_no") == 0, F.struct("line_id", "line")))["line"]
    each = lines.groupBy("feed_id").agg(
        F.min("file_kind").alias("file_kind"), header.alias("header"),
        F.count_if(F.col("line_no") >= 1).alias("data_lines"))
    each = each.withColumn("names", F.transform(split_fields(F.col("header")), normalize_name))
    target = _by_kind(lambda kind: F.array(*[F.lit(c) for c in TARGET_COLUMNS[kind]]))
    names = F.col("names")
    return each.select(
        "feed_id", "file_kind", "names", "data_lines",
        (F.size(F.array_distinct(names)) < F.size(names)).alias("collides"),
        F.transform(target, lambda c: F.array_position(names, c).cast("int")).alias("positions"),
        F.array_sort(F.array_except(names, target)).alias("missing_in_table"),
        F.array_sort(F.array_except(target, names)).alias("missing_in_file"))


def _by_kind(expression) -> Column:
    """``expression(kind)`` of the row's file kind; NULL for kinds without a target table."""
    chosen = None
    for kind in TARGET_COLUMNS:
        is_kind = F.col("file_kind") == kind
        chosen = F.when(is_kind, expression(kind)) if chosen is None else chosen.when(is_kind, expression(kind))
    return chosen


def typed(kind: str) -> list[Column]:
    """The target columns of ``kind`` from ``values``; NULL where a text isn't a value of the type."""
    out = []
    for i, name in enumerate(TARGET_COLUMNS[kind]):
        text = F.get("values", F.lit(i))
        if not isinstance(TYPES[kind][name], T.StringType):
            text = F.when(text.rlike(NUMERIC_RULES[kind][name]), text.try_cast(TYPES[kind][name]))
        out.append(text.alias(name))
    return out


def judged_lines(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Data lines of the files in ``known`` (rows of ``files``), each split once.

    values: the text for each column of the target table, bound by header name, with the
    empty field and missing-value tokens as NULL; reason: header (its names collide),
    field_count, bad_number (also a number too large for its column), or NULL if good."""
    about = known.where(F.col("names").isNotNull()).select(
        "feed_id", "positions", "collides", F.size("names").alias("expected_fields"))
    d = (lines.where(F.col("line_no") >= 1)
         .select("feed_id", "file_kind", "line_no", "line", split_fields(F.col("line")).alias("fields"))
         .join(about, "feed_id"))
    bound = F.transform("positions", lambda at: F.when(at > 0, F.get("fields", at - 1)))
    d = d.select("feed_id", "file_kind", "line_no", "line", "collides", "expected_fields",
                 F.size("fields").alias("actual_fields"), F.transform(bound, null_if_missing).alias("values"))

    def bad_number(kind: str) -> Column:
        found = [F.get("values", F.lit(i)).isNotNull() & c.isNull()
                 for i, (name, c) in enumerate(zip(TARGET_COLUMNS[kind], typed(kind))) if name in NUMERIC_RULES[kind]]
        return F.array_contains(F.array(*found), True)
    reason = (F.when(F.col("collides"), F.lit("header"))
              .when(F.col("actual_fields") != F.col("expected_fields"), F.lit("field_count"))
              .when(_by_kind(bad_number), F.lit("bad_number")))
    return d.withColumn("reason", reason).drop("collides")


def typed_rows(judged: DataFrame, kind: str) -> DataFrame:
    """The good lines of one file kind as rows of its target table."""
    return (judged.where(F.col("reason").isNull() & (F.col("file_kind") == kind))
            .select("feed_id", "line_no", *typed(kind)))


def check_header(file_columns: Sequence[str], table_columns: Sequence[str]) -> None:
    """Refuse a file whose column names differ from the table's (as sets)."""
    extra = sorted(set(file_columns) - set(table_columns))
    missing = sorted(set(table_columns) - set(file_columns))
    if extra or missing:
        raise ValueError(f"file columns not in table: {extra}; table columns not in file: "
                         f"{missing}")
