"""Typed text: rendering values as staged text and strict casts back.

Staged text follows one fixed rendering (so a CSV round trip is exact), and
the casts back are strict: blank text becomes NULL, anything else must parse,
or the job fails.  Failures are raised from inside the plan with
``raise_error`` so they stay JVM-side; ``bad_value_count`` gives the same test
as an explicit aggregate for validating before a write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_TEXT = r"^[+-]?[0-9]+$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: Sizes are staged as text of doubles, which very small and very large ones write with an exponent.
SIZE_TEXT = DECIMAL_TEXT[:-1] + r"([eE][+-]?[0-9]+)?$"
INT_MIN, INT_MAX = -2147483648, 2147483647


def render(c: Column, dtype: T.DataType) -> Column:
    """Text of one value as staged: NULL stays NULL, strings unchanged,
    timestamps ``yyyy-MM-dd HH:mm:ss``, decimals with their scale (``12.50``),
    integers plain, doubles shortest with at least one fraction digit."""
    if isinstance(dtype, T.DoubleType | T.FloatType):
        plain = c.cast("string")
        long_form = F.regexp_replace(
            F.regexp_replace(c.cast("decimal(38,9)").cast("string"), "0+$", ""), r"\.$", ".0")
        return (F.when(c.isNull(), F.lit(None).cast("string"))
                .when(F.isnan(c) | (F.abs(c) < F.lit(1e7)), plain)
                .when(F.abs(c) < F.lit(1e29), long_form)
                .otherwise(plain))
    return c.cast("string")


def _blank_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def parse_int(c: Column) -> Column:
    """Whole integer text to INT; NULL when blank or not parsable (see ``strict``)."""
    t = _blank_to_null(c)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def parse_timestamp(c: Column) -> Column:
    """Full ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; NULL when blank or not parsable."""
    t = _blank_to_null(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def parse_decimal(c: Column, dtype: str = "decimal(18,2)") -> Column:
    """Plain decimal text to ``dtype``; NULL when blank or not parsable."""
    t = _blank_to_null(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))


def is_bad(text: Column, parsed: Column) -> Column:
    """A non-blank text whose strict parse failed."""
    return text.isNotNull() & (text != F.lit("")) & parsed.isNull()


def strict(text: Column, parsed: Column, what: str) -> Column:
    """``parsed``, failing the job on any non-blank ``text`` that did not parse."""
    return F.when(is_bad(text, parsed),
                  F.raise_error(F.concat(F.lit(f"cannot cast {what}: '"), text, F.lit("'")))
                  ).otherwise(parsed)


def round_half_away(c: Column) -> Column:
    """Round a number (or numeric text) to the nearest whole number, halves away
    from zero, as an exact decimal; NULL when blank or not a number."""
    return F.round(c.cast("decimal(38,18)"), 0)


def rounded_int(c: Column, what: str) -> Column:
    """Nearest INT with halves away from zero; a value beyond the INT range fails the job."""
    r = round_half_away(c)
    out_of_range = (r < F.lit(INT_MIN)) | (r > F.lit(INT_MAX)) | (c.isNotNull() & r.isNull())
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(out_of_range, F.raise_error(F.concat(F.lit(f"{what} out of integer range: "),
                                                       c.cast("string"))))
            .otherwise(r.cast("int")))


def rounded_int_text(c: Column, what: str) -> Column:
    """``rounded_int`` for staged text: blank is NULL, non-numeric text fails the job."""
    t = _blank_to_null(c)
    num = F.when(t.rlike(SIZE_TEXT), t.try_cast("decimal(38,18)"))
    bad = t.isNotNull() & num.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"cannot cast {what}: '"), t, F.lit("'")))
                  ).otherwise(rounded_int(num, what))
