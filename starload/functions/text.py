"""Text expressions: missing-value tokens, header names, record ids and packed ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that delivered files use for "no value" (besides the empty field).
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "#NA", "<NA>"]


def is_missing_token(c: Column) -> Column:
    """True when ``c`` is the empty string or one of ``MISSING_TOKENS`` (exact match)."""
    return (c == F.lit("")) | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    """``c`` with the empty string and missing-value tokens turned into NULL."""
    return F.when(is_missing_token(c), F.lit(None).cast("string")).otherwise(c)


def normalize_name(c: Column) -> Column:
    """Header name normalisation: trim white space, lower-case, each space to ``_``."""
    return F.translate(F.lower(F.trim(c, F.lit(" \t\r\n"))), " ", "_")


def normalize_name_py(name: str) -> str:
    """The same normalisation for a Python string (used on ``df.columns``)."""
    return name.strip(" \t\r\n").lower().replace(" ", "_")


def key_part_text(c: Column) -> Column:
    """Text of one key part for a record id; a missing part prints as ``nan``."""
    return F.coalesce(c.cast("string"), F.lit("nan"))


def business_key(*parts: Column | str) -> Column:
    """Record id: the key parts' text joined by ``_`` without escaping."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("_", *[key_part_text(c) for c in cols])


HEX_ID = r"^[0-9a-f]{32}\z"


def packed_id(c: Column) -> Column:
    """An id in fewer bytes, for shuffles: 32 hexadecimal digits become 16 bytes, other text stays.

    The first byte tells which it is, so different ids stay different.  NULL stays NULL."""
    return (F.when(c.rlike(HEX_ID), F.concat(F.unhex(F.lit("01")), F.unhex(c)))
            .otherwise(F.concat(F.unhex(F.lit("00")), c.cast("binary"))))


def unpacked_id(c: Column) -> Column:
    """The text of an id that ``packed_id`` packed."""
    rest = F.substring(c, 2, 2**31 - 1)
    return (F.when(F.substring(c, 1, 1) == F.unhex(F.lit("01")), F.lower(F.hex(rest)))
            .otherwise(rest.cast("string")))
