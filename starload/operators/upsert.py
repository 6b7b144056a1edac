"""Keyed merges: last-write-wins upsert and first-write-wins insert.

``merge_upsert`` is the document-store upsert: new keys are inserted; an
existing key takes every field the batch supplies (a NULL in the batch does
overwrite), fields the batch does not carry keep their stored value, and no
row is deleted.  It is one null-safe full outer join on the key, which Spark
plans as a sort-merge join; both sides hold at most one row per key, so a hot
key cannot skew it.

``new_keys_only`` is ``INSERT ... ON CONFLICT DO NOTHING``: a left-anti join
against the target's key columns only (the scan reads nothing else).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.picks import latest_per_key


def _key_on(left: DataFrame, right: DataFrame, keys: Sequence[str], rprefix: str,
            null_safe: bool) -> F.Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{rprefix}{k}"]) if null_safe \
            else left[k] == right[f"{rprefix}{k}"]
        cond = c if cond is None else cond & c
    return cond


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 null_safe: bool = True) -> DataFrame:
    """Target after applying ``batch`` (one row per key) field by field.

    ``null_safe=False`` is for keys that can never be NULL: the plain equi-join
    then reuses the batch's partitioning by key (from its per-key pick) instead
    of shuffling the batch a second time."""
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns],
                     F.lit(True).alias("_b_in"))
    joined = target.join(b, _key_on(target, b, keys, "_b_", null_safe), "full")
    in_batch = F.col("_b_in").isNotNull()
    cols = list(target.columns) + [c for c in batch.columns if c not in target.columns]
    out = []
    for c in cols:
        if c in batch.columns and c in target.columns:
            out.append(F.when(in_batch, F.col(f"_b_{c}")).otherwise(target[c]).alias(c))
        elif c in batch.columns:
            out.append(F.col(f"_b_{c}").alias(c))
        else:
            out.append(target[c].alias(c))
    return joined.select(*out)


def with_stored_values(batch: DataFrame, target: DataFrame, keys: Sequence[str],
                       columns: Sequence[str]) -> DataFrame:
    """``batch`` with ``columns`` that it lacks, as ``target`` (one row per key) holds them."""
    held = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys], *columns)
    return batch.join(held, _key_on(batch, held, keys, "_t_", True), "left").select(*batch.columns, *columns)


def new_keys_only(rows: DataFrame, target: DataFrame, keys: Sequence[str],
                  null_safe: bool = True) -> DataFrame:
    """Rows whose key is not yet in ``target`` (NULL key parts equal).

    ``null_safe=False`` is for keys that can never be NULL, as in ``merge_upsert``."""
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    return rows.join(t, _key_on(rows, t, keys, "_t_", null_safe), "left_anti")


def row_digest(columns: Sequence[str]) -> F.Column:
    """A 64-bit hash of a row's content; a NULL counts where it stands."""
    return F.xxhash64(*[F.col(c).isNull() for c in columns], *columns)


def unseen_versions(rows: DataFrame, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Those of ``rows`` (one per key, with ``_key``, the struct of its parts) that equal none
    of ``versions`` of their key.

    Only keys and hashes of the versions are shuffled.  A struct equals another one that has
    NULL in the same places, so ``_key`` needs no special care and keeps its partitioning."""
    digest = row_digest(versions.columns)
    seen = (versions.select(F.struct(*keys).alias("_t_key"), digest.alias("_t_row"))
            .groupBy("_t_key").agg(F.collect_set("_t_row").alias("_t_rows")))
    known = F.coalesce(F.array_contains("_t_rows", digest), F.lit(False))
    return rows.join(seen, F.col("_key") == F.col("_t_key"), "left").where(~known).select(*versions.columns)


def content_sums(columns: Sequence[str]) -> list[F.Column]:
    """Aggregates that are equal for rows with the same content equally often, in any order:
    their number, and sums over two hashes of each.  Nothing but the sums is shuffled."""
    nulls = [F.col(c).isNull() for c in columns]
    return [F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(salt), *nulls, *columns).cast("decimal(20,0)"))
                                 for salt in (1, 2)]]


def unseen_drops(rows: DataFrame, versions: DataFrame, keys: Sequence[str],
                 landing: Sequence[str]) -> tuple[DataFrame, int]:
    """What ``rows`` (with ``load_batch``, their drop) add to the stored ``versions``, and the number of ``rows``.

    Drops that aren't stored come as they are and those stored with the same content not at
    all, so neither is shuffled.  Of the others, the latest row of each key comes if no
    version of the key equals it."""
    def contents(df: DataFrame) -> dict[int | None, tuple]:
        found = df.groupBy("load_batch").agg(*content_sums(rows.columns)).collect()  # a row per drop
        return {r[0]: tuple(r)[1:] for r in found}

    sent = contents(rows)
    drop = F.col("load_batch")
    held = contents(versions.where(drop.isNull() | drop.isin([k for k in sent if k is not None])))
    new = rows.where(F.col("load_batch").isin([k for k in sent if k is not None and k not in held]))
    differ = [k for k in sent if k is None or held.get(k, sent[k]) != sent[k]]
    if differ:
        in_them = drop.isin([k for k in differ if k is not None]) | (drop.isNull() if None in differ else F.lit(False))
        changed = latest_per_key(rows.where(in_them).withColumn("_key", F.struct(*keys)), ["_key"], landing)
        new = new.unionByName(unseen_versions(changed, versions, keys))
    return new, sum(n for n, *_ in sent.values())
