"""Keyed and append-only tables on plain Parquet, with atomic commits.

Parquet has no ``MERGE`` and overwriting a path that the same plan reads
deletes its input.  A table here is a folder::

    <table>/part=<n>/...      data written by commit n (optionally partitioned)
    <table>/_commits/         one empty marker file per commit: seq.kind.rows.label

A writer first writes its data under a new ``part=<n>`` folder, then creates
one commit marker.  Readers see only committed parts: the parts from the last
``replace`` (or ``drop``) commit onward.  A job that dies before its commit
marker leaves an invisible folder that the next writer overwrites, so every write
is all-or-nothing and a rerun is safe.  One writer per table is assumed.

``replace`` rewrites the whole table (used by the clean layer and by compaction);
``append`` adds rows without touching earlier parts (used by raw upserts, whose
readers take the latest version, and by first-write-wins warehouse loads);
``partial`` is an ``append`` of rows that lack some of the table's columns.
Earlier parts are kept, never deleted, so a table can be read as of any commit.
"""

from __future__ import annotations

from collections.abc import Sequence
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"


@dataclass(frozen=True)
class Commit:
    seq: int
    kind: str
    rows: int | None
    label: str | None


def _fs(spark: SparkSession, path: str):
    """Hadoop FileSystem handle for ``path`` (HDFS, object stores or local)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _marker_name(c: Commit) -> str:
    rows = "" if c.rows is None else str(c.rows)
    return f"{c.seq:012d}.{c.kind}.{rows}.{quote(c.label or '', safe='')}"


def _parse_marker(name: str) -> Commit | None:
    bits = name.split(".", 3)
    if len(bits) != 4 or not bits[0].isdigit():
        return None
    seq, kind, rows, label = bits
    return Commit(int(seq), kind, int(rows) if rows else None, unquote(label) or None)


def commits(spark: SparkSession, path: str) -> list[Commit]:
    """The table's commits in order, listed from its ``_commits`` folder.

    A commit is one empty marker file whose name carries (seq, kind, rows,
    label); creating a file is atomic on HDFS and object stores."""
    fs, p = _fs(spark, f"{path}/_commits")
    if not fs.exists(p):
        return []
    found = [_parse_marker(st.getPath().getName()) for st in fs.listStatus(p)]
    return sorted((c for c in found if c is not None), key=lambda c: c.seq)


def live_parts(log: Sequence[Commit]) -> list[int]:
    live: list[int] = []
    for c in log:
        if c.kind in ("replace", "drop"):
            live = []
        if c.kind in ("replace", "append", "partial"):
            live.append(c.seq)
    return live


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The committed content of a table.  ``schema`` lists the data columns in
    order, partition columns included (their values come from the folder
    names); missing columns read as NULL.  The set of parts is fixed when the
    DataFrame is built, so later commits never change what it reads."""
    parts = live_parts(commits(spark, path))
    full = T.StructType(list(schema.fields) + [T.StructField(PART, T.LongType(), True)])
    cols = schema.fieldNames()
    if not parts:
        return spark.createDataFrame([], full).select(*cols)
    folders = [f"{path}/{PART}={n}" for n in parts]
    return spark.read.schema(full).option("basePath", path).parquet(*folders).select(*cols)


def _next_seq(log: Sequence[Commit]) -> int:
    return (log[-1].seq + 1) if log else 1


def _commit(spark: SparkSession, path: str, seq: int, kind: str, rows: int | None,
            label: str | None) -> None:
    fs, p = _fs(spark, f"{path}/_commits/{_marker_name(Commit(seq, kind, rows, label))}")
    fs.create(p, False).close()


def write_part(df: DataFrame, path: str, seq: int, partition_cols: Sequence[str] = (),
               options: dict[str, str] | None = None, mode: str = "overwrite") -> int:
    """Write ``df`` as the (not yet committed) data of commit ``seq``; returns its row count."""
    # Observation names must be unique among concurrently running queries.
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    # Ids are most of a row, and random hexadecimal text packs to half with zstd only.
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("compression", "zstd")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(f"{path}/{PART}={seq}")
    return observed_count(obs, df)


def observed_count(obs: Observation, df: DataFrame) -> int:
    """The row count observed during the write, or an explicit count when the
    metrics did not arrive (the optimizer can drop the observed subtree, for
    example when its input turns out empty at run time).  ``df``'s inputs are
    immutable or snapshot-pinned, so counting again gives the same number."""
    try:
        return int(obs.get.get("rows", 0))
    except Exception:
        return df.count()


@dataclass
class PendingWrite:
    """Data written but not yet visible; ``commit`` makes it visible atomically."""
    spark: SparkSession
    path: str
    seq: int
    kind: str
    rows: int
    label: str | None

    def commit(self) -> int:
        _commit(self.spark, self.path, self.seq, self.kind, self.rows, self.label)
        return self.rows

    def add(self, df: DataFrame) -> None:
        """Write more rows, which the same commit makes visible."""
        self.rows += write_part(df, self.path, self.seq, mode="append")

    def read(self, schema: T.StructType) -> DataFrame:
        """The rows written so far, before they are committed."""
        full = T.StructType(list(schema.fields) + [T.StructField(PART, T.LongType(), True)])
        return (self.spark.read.schema(full).option("basePath", self.path)
                .parquet(f"{self.path}/{PART}={self.seq}").select(*schema.fieldNames()))


def stage(spark: SparkSession, df: DataFrame, path: str, kind: str,
          partition_cols: Sequence[str] = (), label: str | None = None,
          options: dict[str, str] | None = None) -> PendingWrite:
    seq = _next_seq(commits(spark, path))
    rows = write_part(df, path, seq, partition_cols, options)
    return PendingWrite(spark, path, seq, kind, rows, label)


def replace(spark: SparkSession, df: DataFrame, path: str, partition_cols: Sequence[str] = (),
            label: str | None = None) -> int:
    """Make ``df`` the whole content of the table; returns the rows written."""
    return stage(spark, df, path, "replace", partition_cols, label).commit()


def append(spark: SparkSession, df: DataFrame, path: str, partition_cols: Sequence[str] = (),
           label: str | None = None) -> int:
    """Add ``df``'s rows to the table; returns the rows written."""
    return stage(spark, df, path, "append", partition_cols, label).commit()


def drop(spark: SparkSession, path: str, label: str | None = None) -> None:
    """Empty the table (earlier parts stay on disk but are no longer visible)."""
    log = commits(spark, path)
    _commit(spark, path, _next_seq(log), "drop", 0, label)
