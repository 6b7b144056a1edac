"""Deterministic "one row per key" picks.

A keyed load must choose one row per key, and the choice must not depend on
how rows are partitioned, so every pick orders by a total order ending in all
of the row's columns.  The pick is ``row_number() = 1`` over a window on the
key: Spark plans it with a partial ``WindowGroupLimit`` before the shuffle,
which keeps at most one row per key in every map partition, so a key holding
a third of all rows is reduced where it lies and never lands whole in one
task.

Orders are lists of ``SortKey`` (ascending, with an explicit NULL placement).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    """One ascending sort key; ``nulls_last`` places NULL after every value."""
    col: Column
    nulls_last: bool

    def ascending(self) -> Column:
        return self.col.asc_nulls_last() if self.nulls_last else self.col.asc_nulls_first()

    def descending(self) -> Column:
        return self.col.desc_nulls_first() if self.nulls_last else self.col.desc_nulls_last()


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(c: Column | str) -> list[SortKey]:
    return [SortKey(_c(c), True)]


def asc_nulls_first(c: Column | str) -> list[SortKey]:
    """Ascending with NULL lowest (e.g. an unmatched lookup counts lowest)."""
    return [SortKey(_c(c), False)]


def all_columns_asc_nulls_last(columns: Sequence[str]) -> list[SortKey]:
    """Sort keys for "all these columns ascending, NULLs last"."""
    return [SortKey(F.col(c), True) for c in columns]


def _keys(order: Sequence[SortKey | Column | str]) -> list[SortKey]:
    return [o if isinstance(o, SortKey) else SortKey(_c(o), False) for o in order]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[SortKey], last: bool,
          carry: Sequence[str] | None) -> DataFrame:
    cols = list(keys) + [c for c in (carry if carry is not None else df.columns)
                         if c not in keys]
    spec = [o.descending() if last else o.ascending() for o in _keys(order)]
    w = Window.partitionBy(*keys).orderBy(*spec)
    return (df.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).select(*cols))


def pick_last(df: DataFrame, keys: Sequence[str], order: Sequence[SortKey | Column | str],
              carry: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the greatest under ``order``.
    ``carry`` names the columns kept besides the keys (default: all)."""
    return _pick(df, keys, order, True, carry)


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[SortKey | Column | str],
               carry: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the least under ``order``."""
    return _pick(df, keys, order, False, carry)


def struct_order_fields(order: Sequence[SortKey | Column | str]) -> list[Column]:
    """The order as leading fields of a struct compared by ``max``/``min``
    (for streaming aggregations, where windows are not available).  Struct
    comparison puts NULL lowest, so a NULLs-last key is preceded by its
    NULL flag."""
    out: list[Column] = []
    for k in _keys(order):
        out += [k.col.isNull(), k.col] if k.nulls_last else [k.col]
    return out
