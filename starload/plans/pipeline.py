"""The end-to-end load: raw layer, cleaning, wide fact, clean layer, CSV,
staging and star schema, against targets under one root folder.

Targets under ``root``::

    orders_raw, order_items_raw, customers_raw, products_raw   keyed, last write wins
    fact_orders_clean                                          keyed, last write wins
    export/fact_orders_csv                                     CSV folder, replaced
    staging_fact_orders                                        all text, replaced
    dim_customers, dim_products, fact_orders                   keys never updated

A run reads the drops delivered so far (``upto_batch``), so replaying the
monthly runs in order reproduces the incremental load.  A second run on the
same input changes no table's content.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import casts as X
from starload.functions.text import business_key, packed_id, unpacked_id
from starload.operators import cleaning as C
from starload.operators import warehouse as W
from starload.operators.joins import wide_fact_from_raw
from starload.operators.picks import LACKS, latest_per_key, latest_values, with_current
from starload.operators.reports import month_text
from starload.operators.upsert import merge_upsert, new_keys_only, unseen_drops, with_stored_values
from starload.session import written
from starload.sources import store
from starload.sources.delimited import as_text, read_csv_text, write_csv
from starload.sources.inputs import Inputs, read_inputs

T = TypeVar("T")
RAW_TABLES = {t.raw_name: t for t in S.INPUTS}
LACKS_TYPE = S.T.ArrayType(S.T.StringType())
FACT_PARTITION = "purchase_month"
#: ``loaded_by`` is the label of the run that added the row.
FACT_STORED_SCHEMA = S.struct(S.FACT_FIELDS + [("loaded_by", S.T.StringType()), (FACT_PARTITION, S.T.StringType())])
#: ``_current`` is false for versions that the clean layer doesn't show; where it is missing, all rows are shown.
#: Record ids (``_id``) aren't stored, here and in the raw tables: readers make them from the key.
CLEAN_STORED_SCHEMA = S.struct(S.WIDE_FIELDS + [("_current", S.T.BooleanType())])
#: Each run adds a piece to a table; with more pieces than this it is written as one copy again.
MOST_PIECES = 12
# Parquet bloom filter on product_id: a product lookup skips row groups whose
# min/max range covers the id but which do not hold it.
FACT_WRITE_OPTIONS = {"parquet.bloom.filter.enabled#product_id": "true"}


class LoadError(ValueError):
    """The staged data failed validation; no warehouse table was changed."""


class StoppedForTest(RuntimeError):
    """Raised when a run is asked to stop between the dimension and fact appends."""


def raw_schema(table: S.InputTable) -> S.T.StructType:
    return S.struct(table.fields + table.landing + [("_id", S.T.StringType())])


@dataclass
class Targets:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def csv_folder(self) -> str:
        return self.path("export/fact_orders_csv")


@dataclass
class RunReport:
    raw_rows_processed: dict[str, int] = field(default_factory=dict)
    clean_rows: int = 0
    staged_rows: int = 0
    added: dict[str, int] = field(default_factory=dict)


# ---------------------------------------------------------------- raw layer

def upsert_table(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                 landing: list[str], schema: S.T.StructType, label: str | None = None,
                 drops: Sequence[int] | None = None, numbered: bool = True) -> int:
    """Set the fields that ``batch`` carries for each of its keys; returns the number of
    batch rows processed.

    Of several rows with one key the latest counts.  Its NULLs are stored too, while columns
    that the batch lacks keep their stored values.  ``schema`` may name columns that the
    stored table doesn't have yet.

    Rows are appended as they come; superseded ones stay until ``compact_table``, and readers
    take the latest per key (``current_rows``), or per key and column where deliveries lack some.  Rows carry the number of their drop in
    ``load_batch``, so delivering an old drop again changes nothing; only stored rows of
    ``drops``, where given, are read to find out.  Rows of a delivery that isn't ``numbered``
    count as the next drop after all stored ones, unless they equal the current rows."""
    stored = stored_versions(spark, path, schema)
    first = not store.live_parts(store.commits(spark, path))
    source = [c for c in schema.fieldNames() if c not in landing]
    absent = [c for c in source if c not in (*batch.columns, "_id")]
    if numbered:
        lacks = F.array(*map(F.lit, absent)) if absent else F.lit(None)
        rows = batch.withColumns({c: F.lit(None).cast(schema[c].dataType) for c in absent} | {
            LACKS: lacks.cast(LACKS_TYPE)}).select(*stored.columns)
        kind = "partial" if absent else "append"
        if first:
            return store.stage(spark, rows, path, kind, label=label).commit()
        known = stored if drops is None else stored.where(F.col("load_batch").isin(*drops))
        new, n = unseen_drops(rows, known, keys, landing)
        store.stage(spark, new, path, kind, label=label).commit()
        return n
    obs = Observation(f"processed_{uuid.uuid4().hex}")
    counted = batch.observe(obs, F.count(F.lit(1)).alias("rows"))
    rows = latest_per_key(counted, keys, [c for c in landing if c in batch.columns]).withColumn(
        "_id", business_key(*keys))
    current = current_rows(spark, path, keys, landing, schema)
    if absent:
        rows = with_stored_values(rows, current, keys, absent)
    last = 0 if first else stored.agg(F.max("load_batch")).first()[0] or 0
    landed = {c: F.lit(last + 1 if c == "load_batch" else None).cast(schema[c].dataType) for c in landing}
    new = rows.select(*source)
    if not first:
        new = new.subtract(current.select(*source))
    store.append(spark, new.withColumns(landed).select(*schema.fieldNames()).drop("_id"), path, label=label)
    return store.observed_count(obs, batch)


def stored_versions(spark: SparkSession, path: str, schema: S.T.StructType) -> DataFrame:
    """All rows of a table that ``upsert_table`` fills, with the columns that each one's delivery lacked."""
    fields = [f for f in schema.fields if f.name != "_id"]
    return store.read(spark, path, S.T.StructType([*fields, S.T.StructField(LACKS, LACKS_TYPE)]))


def current_rows(spark: SparkSession, path: str, keys: list[str], landing: list[str],
                 schema: S.T.StructType) -> DataFrame:
    """The latest version of each key in a table that ``upsert_table`` fills."""
    versions = stored_versions(spark, path, schema)
    if any(c.kind == "partial" for c in store.commits(spark, path)):
        rows = latest_values(versions, keys, landing)
    else:
        rows = latest_per_key(versions.drop(LACKS), keys, landing)
    return rows.withColumn("_id", business_key(*keys)).select(*schema.fieldNames())


def compact_table(spark: SparkSession, path: str, current: DataFrame, label: str | None = None) -> int:
    """Make ``current`` one new copy of the table, so reads no longer meet older versions."""
    return store.replace(spark, current.drop("_id"), path, label=label)


def tidy(spark: SparkSession, path: str, rows: Callable[[], DataFrame], label: str | None = None,
         partition_cols: Sequence[str] = (), options: dict[str, str] | None = None) -> None:
    """Make ``rows``, from which the table's readers see what they saw, its one copy if it has many pieces."""
    if len(store.live_parts(store.commits(spark, path))) > MOST_PIECES:
        store.stage(spark, rows(), path, "replace", partition_cols, label, options).commit()


def concurrently(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions as concurrent jobs (one driver thread each),
    so small tables do not leave the cluster idle while each waits its turn."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def load_raw_layer(spark: SparkSession, raw: Inputs, targets: Targets,
                   label: str | None = None, numbered: bool = True) -> dict[str, int]:
    """Upsert the four raw inputs, uncleaned, each on its business key."""
    frames = {"orders_raw": raw.orders, "order_items_raw": raw.items,
              "customers_raw": raw.customers, "products_raw": raw.products}

    def task(name: str, df: DataFrame) -> Callable[[], int]:
        def upsert() -> int:
            t = RAW_TABLES[name]
            n = upsert_table(spark, targets.path(name), C.normalize_columns(df), t.key,
                             t.landing_columns, raw_schema(t), label, numbered=numbered)
            tidy(spark, targets.path(name), lambda: stored_versions(spark, targets.path(name), raw_schema(t)), label)
            return n
        return upsert
    return concurrently({name: task(name, df) for name, df in frames.items()})


def read_raw(spark: SparkSession, targets: Targets, name: str) -> DataFrame:
    t = RAW_TABLES[name]
    return current_rows(spark, targets.path(name), t.key, t.landing_columns, raw_schema(t))


# -------------------------------------------------------------- clean layer

def read_clean_layer(spark: SparkSession, targets: Targets) -> DataFrame:
    stored = store.read(spark, targets.path("fact_orders_clean"), CLEAN_STORED_SCHEMA)
    return stored.where(F.coalesce("_current", F.lit(True))).select(business_key(*S.FACT_KEY).alias("_id"), *S.WIDE_COLS)


def stage_clean_layer(spark: SparkSession, wide_with_landing: DataFrame, targets: Targets,
                      label: str | None = None) -> store.PendingWrite:
    """Write the whole wide fact of a run as the clean layer's next copy, not visible yet.

    Versions of an order item that the layer doesn't show are marked, not left out: the
    run's other sinks need them, and so the wide fact is written only once."""
    rows = with_current(wide_with_landing).select(*S.WIDE_COLS, "_current")
    return store.stage(spark, rows, targets.path("fact_orders_clean"), "replace", label=label)


def commit_clean_layer(spark: SparkSession, staged: store.PendingWrite, targets: Targets) -> int:
    """Show the staged rows, and keep those of all order items that the run doesn't have;
    returns the number of order items."""
    if store.live_parts(store.commits(spark, staged.path)):
        # Few items, if any, are missing from a later run: they are found by key, so that
        # no wide row is shuffled.  Keys are never NULL (order_id is required, item numbers are filled).
        current = read_clean_layer(spark, targets)
        others = written(new_keys_only(current.select(*S.FACT_KEY), staged.read(CLEAN_STORED_SCHEMA), S.FACT_KEY,
                                       null_safe=False), "kept-items")
        if not others.isEmpty():
            staged.add(current.join(others, S.FACT_KEY, "left_semi")
                       .select(*S.WIDE_COLS, F.lit(True).alias("_current")))
    staged.commit()
    return read_clean_layer(spark, targets).count()


def load_clean_layer(spark: SparkSession, wide_with_landing: DataFrame, targets: Targets,
                     label: str | None = None) -> int:
    """Replace the clean layer's rows of all order items in the wide fact; others stay."""
    return commit_clean_layer(spark, stage_clean_layer(spark, wide_with_landing, targets, label), targets)


# ------------------------------------------------------------ CSV + staging

def export_csv(wide: DataFrame, targets: Targets) -> None:
    write_csv(as_text(wide.select(*S.WIDE_COLS)), targets.csv_folder)


def read_staging(spark: SparkSession, targets: Targets) -> DataFrame:
    return store.read(spark, targets.path("staging_fact_orders"), S.STAGING_SCHEMA)


def load_staging(spark: SparkSession, targets: Targets, label: str | None = None) -> int:
    """Replace staging with the exported CSV's rows, every column text, named by
    the CSV header."""
    text = read_csv_text(spark, targets.csv_folder)
    if [c for c in text.columns] != S.WIDE_COLS:
        raise LoadError(f"exported header does not match the wide fact: {text.columns}")
    return store.replace(spark, text, targets.path("staging_fact_orders"), label=label)


# ---------------------------------------------------------------- warehouse

def read_dim_customers(spark: SparkSession, targets: Targets) -> DataFrame:
    return store.read(spark, targets.path("dim_customers"), S.DIM_CUSTOMER_SCHEMA)


def read_dim_products(spark: SparkSession, targets: Targets) -> DataFrame:
    return store.read(spark, targets.path("dim_products"), S.DIM_PRODUCT_SCHEMA)


def read_fact(spark: SparkSession, targets: Targets, with_month: bool = False,
              with_run: bool = False) -> DataFrame:
    df = store.read(spark, targets.path("fact_orders"), FACT_STORED_SCHEMA)
    return df.drop(*[] if with_month else [FACT_PARTITION], *[] if with_run else ["loaded_by"])


def laid_out_fact(rows: DataFrame) -> DataFrame:
    """Fact rows arranged for the three lookups: one folder per purchase month,
    rows clustered by customer then product inside it.  Range partitioning on
    (month, customer, product, order) splits even a hot month or customer over
    several tasks and keeps files few and sorted."""
    df = rows.withColumn(FACT_PARTITION, month_text(F.col("order_purchase_timestamp")))
    ids = ["customer_id", "product_id", "order_id"]
    packed = df.withColumns({c: packed_id(F.col(c)) for c in ids})  # less to shuffle
    dealt = packed.repartitionByRange(FACT_PARTITION, *ids).sortWithinPartitions(FACT_PARTITION, *ids)
    return dealt.withColumns({c: unpacked_id(F.col(c)) for c in ids})


def validate_staging(staging: DataFrame) -> None:
    counts = W.validation_counts(staging).first().asDict()
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise LoadError(f"staging failed validation, nothing loaded: {bad}")


def load_warehouse(spark: SparkSession, targets: Targets, label: str | None = None,
                   stop_before_fact: bool = False, staging: DataFrame | None = None) -> dict[str, int]:
    """Validate staging, and append new dimension and fact keys (first write wins).
    ``staging`` is what the table holds now unless given."""
    if staging is None:
        staging = read_staging(spark, targets)
    dim_c, dim_p = read_dim_customers(spark, targets), read_dim_products(spark, targets)
    fact = read_fact(spark, targets)
    new_c, new_p, new_f = W.new_rows(staging, dim_c, dim_p, fact)
    labelled = new_f.withColumn("loaded_by", F.lit(label).cast("string"))
    # New rows are written first, invisible until committed.  Reads above are
    # pinned to the parts live when they were built, so recomputation is stable.
    pending = concurrently({
        "valid": lambda: validate_staging(staging),  # the first error is the one raised
        "dim_customers": lambda: store.stage(spark, new_c, targets.path("dim_customers"),
                                             "append", label=label),
        "dim_products": lambda: store.stage(spark, new_p, targets.path("dim_products"),
                                            "append", label=label),
        "fact_orders": lambda: store.stage(spark, laid_out_fact(labelled),
                                           targets.path("fact_orders"), "append",
                                           partition_cols=[FACT_PARTITION], label=label,
                                           options=FACT_WRITE_OPTIONS),
    })
    pending.pop("valid")
    # References are checked against the written (still invisible) rows, so the
    # check reads small new parts instead of recomputing them.
    staged = {name: p.read(schema) for (name, p), schema in zip(
        pending.items(), (S.DIM_CUSTOMER_SCHEMA, S.DIM_PRODUCT_SCHEMA, FACT_STORED_SCHEMA))}
    orphans = W.orphan_references(staged["fact_orders"],
                                  dim_c.unionByName(staged["dim_customers"]),
                                  dim_p.unionByName(staged["dim_products"]))
    missing = orphans.groupBy("kind").agg(F.sum("rows").alias("rows"), F.min("id").alias("first")).collect()
    if missing:
        raise LoadError(f"fact rows would reference unknown keys, nothing loaded: {missing}")
    added = {"dim_customers": pending["dim_customers"].commit(),
             "dim_products": pending["dim_products"].commit()}
    if stop_before_fact:
        raise StoppedForTest("stopped after the dimension appends")
    added["fact_orders"] = pending["fact_orders"].commit()
    concurrently({
        "dim_customers": lambda: tidy(spark, targets.path("dim_customers"),
                                      lambda: read_dim_customers(spark, targets), label),
        "dim_products": lambda: tidy(spark, targets.path("dim_products"),
                                     lambda: read_dim_products(spark, targets), label),
        "fact_orders": lambda: tidy(spark, targets.path("fact_orders"),
                                    lambda: laid_out_fact(read_fact(spark, targets, with_run=True)), label,
                                    [FACT_PARTITION], FACT_WRITE_OPTIONS)})
    return added


def repair_stubs(spark: SparkSession, targets: Targets, customers: DataFrame, products: DataFrame,
                 label: str | None = None) -> dict[str, DataFrame]:
    """Fill dimension rows that hold only an id from cleaned records that arrived after the sale.

    Returns the filled rows of each dimension.  No other row changes, no id comes or goes, and
    the fact isn't touched.  A dimension without such rows isn't written."""
    sizes = {c: X.rounded_int(F.col(c), c) for c in S.PRODUCT_SIZE_COLS}
    work = {"dim_customers": (read_dim_customers, customers, S.DIM_CUSTOMER_SCHEMA),
            "dim_products": (read_dim_products, products.withColumns(sizes), S.DIM_PRODUCT_SCHEMA)}

    def repair(name: str) -> DataFrame:
        read, records, schema = work[name]
        dimension = read(spark, targets)
        filled = written(W.late_records(dimension, records), f"late-{name}")
        if not filled.isEmpty():
            store.replace(spark, merge_upsert(dimension, filled, schema.fieldNames()[:1], null_safe=False),
                          targets.path(name), label=label)
        return filled
    return concurrently({name: lambda name=name: repair(name) for name in work})


def reset_warehouse(spark: SparkSession, targets: Targets, label: str | None = None) -> None:
    """Empty staging, both dimensions and the fact (their types stay declared)."""
    for name in ("staging_fact_orders", "dim_customers", "dim_products", "fact_orders"):
        store.drop(spark, targets.path(name), label=label)


# ---------------------------------------------------------------------- run

class Lanes:
    """One thread for each step of a load, so that successive runs overlap.

    Steps of one lane happen in the order they are given, and none starts after one
    before it in its lane has failed.  A table that only one lane writes thus sees the
    runs one after the other."""

    def __init__(self) -> None:
        self.pools: dict[str, ThreadPoolExecutor] = {}
        self.last: dict[str, Future] = {}

    def step(self, lane: str, work: Callable[..., T], *needs: Future) -> Future:
        """Calls ``work`` with the results of ``needs`` once they and the lane's last step are done."""
        before = self.last.get(lane)

        def run() -> T:
            if before is not None:
                before.result()
            return work(*[n.result() for n in needs])
        pool = self.pools.setdefault(lane, ThreadPoolExecutor(max_workers=1))
        self.last[lane] = pool.submit(run)
        return self.last[lane]

    def __enter__(self) -> Lanes:
        return self

    def __exit__(self, *_) -> None:
        for pool in self.pools.values():
            pool.shutdown(wait=True)


def start_run(spark: SparkSession, read: Callable[[], Inputs], targets: Targets, lanes: Lanes,
              label: str | None = None, stop_before_fact: bool = False, numbered: bool = True) -> Future:
    """Start one run over the inputs that ``read`` gives; its result is the ``RunReport``.

    The warehouse load waits for all other layers of the run, so a run that fails there
    leaves them complete.  ``numbered`` is false for inputs that don't name their drops."""
    def plan() -> tuple[Inputs, DataFrame]:
        raw = read()
        return raw, wide_fact_from_raw(raw.orders, raw.items, raw.customers, raw.products)

    def write_clean(planned: tuple[Inputs, DataFrame]) -> tuple[store.PendingWrite, DataFrame]:
        staged = stage_clean_layer(spark, planned[1], targets, label)
        # This read is pinned to the run's own files; kept rows of other items come later.
        return staged, staged.read(S.WIDE_SCHEMA)

    def publish(clean: tuple[store.PendingWrite, DataFrame]) -> tuple[int, DataFrame]:
        export_csv(clean[1], targets)
        return load_staging(spark, targets, label), read_staging(spark, targets)

    def load(raw: dict[str, int], clean: int, staged: tuple[int, DataFrame]) -> RunReport:
        return RunReport(raw, clean, staged[0],
                         load_warehouse(spark, targets, label, stop_before_fact, staged[1]))

    planned = lanes.step("plan", plan)
    raw = lanes.step("raw", lambda p: load_raw_layer(spark, p[0], targets, label, numbered), planned)
    wide = lanes.step("clean", write_clean, planned)
    clean = lanes.step("clean", lambda w: commit_clean_layer(spark, w[0], targets), wide)
    staged = lanes.step("staging", publish, wide)
    return lanes.step("warehouse", load, raw, clean, staged)


def etl_run(spark: SparkSession, source_dir: str, targets: Targets,
            upto_batch: int | None = None, label: str | None = None,
            stop_before_fact: bool = False, source_format: str = "parquet") -> RunReport:
    """One complete run over the drops delivered so far: raw layer, cleaning,
    wide fact, clean layer, CSV, staging and the validated warehouse load.
    ``source_format`` csv reads delivered CSV files."""
    return run_inputs(spark, lambda: read_inputs(spark, source_dir, upto_batch, source_format), targets,
                      label, stop_before_fact, numbered=source_format != "csv")


def run_inputs(spark: SparkSession, read: Callable[[], Inputs], targets: Targets, label: str | None = None,
               stop_before_fact: bool = False, numbered: bool = True) -> RunReport:
    """One complete run over the inputs that ``read`` gives."""
    with Lanes() as lanes:
        return start_run(spark, read, targets, lanes, label, stop_before_fact, numbered).result()


def etl_runs(spark: SparkSession, source_dir: str, targets: Targets, drops: Sequence[int],
             ahead: int = 3) -> None:
    """A run for each of ``drops``, in order, over what was delivered up to it.

    While one run loads the warehouse, up to ``ahead`` later ones already fill the layers
    before it; each table still sees all runs in order.  After a failed run no later one
    loads the warehouse."""
    with Lanes() as lanes:
        started: list[Future] = []
        for k in drops:
            if len(started) > ahead:
                started[-1 - ahead].result()
            started.append(start_run(spark, lambda k=k: read_inputs(spark, source_dir, k), targets, lanes, str(k)))
        for run in started:
            run.result()
