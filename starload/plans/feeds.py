"""Jobs over delivered CSV files kept as raw lines (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import feeds as FD
from starload.plans.pipeline import concurrently
from starload.schemas import T, struct
from starload.session import new_work_dir, written
from starload.sources import store
from starload.sources.inputs import table_path

QUARANTINE_COLS = ["feed_id", "line_no", "reason", "expected_fields", "actual_fields"]
QUARANTINE_SCHEMA = struct([("feed_id", T.LongType()), ("line_no", T.IntegerType()),
                            ("reason", T.StringType()), ("expected_fields", T.IntegerType()),
                            ("actual_fields", T.IntegerType()), ("line", T.StringType())])


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "feed_lines")).select(
        F.col("line_id").cast("long"), F.col("feed_id").cast("long"), "file_kind",
        F.col("line_no").cast("int"), "line")


def normalize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered file's header names, normalised, with collisions flagged."""
    return FD.normalized_columns(read_feed_lines(spark, source_dir))


def scan(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the accepted files of one kind.  A file is rejected whole when its
    header collides, a line has another field count than the header, or a number is
    malformed or too large for its column."""
    own = lines.where(F.col("file_kind") == kind)
    judged = written(FD.judged_lines(own, FD.files(own)).select(
        "feed_id", "file_kind", "line_no", "values", "reason"), "scanned_lines")
    rejected = judged.where(F.col("reason").isNotNull()).select("feed_id").distinct()
    return FD.typed_rows(judged, kind).join(rejected, "feed_id", "left_anti")


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered customer files read into typed rows, bound by header name."""
    return scan(read_feed_lines(spark, source_dir), "customers")


def accepted() -> F.Column:
    """Whether a file's names are those of its target table."""
    return (F.size("missing_in_table") == 0) & (F.size("missing_in_file") == 0)


def differences() -> F.Column:
    return F.concat(F.lit("file columns not in table: "), F.array_join("missing_in_table", ", "),
                    F.lit("; table columns not in file: "), F.array_join("missing_in_file", ", "))


def load_lines(judged: DataFrame, root: str) -> DataFrame:
    """Loads the good lines under ``root``, by kind, and sets the others aside in
    ``quarantine`` with their text and reason.  Returns ``judged`` as it was written
    once for all of these."""
    spark = judged.sparkSession
    judged = written(judged, "judged_lines")
    bad = judged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLS, "line")
    concurrently({"quarantine": lambda: store.replace(spark, bad, f"{root}/quarantine")}
                 | {kind: lambda kind=kind: store.append(spark, FD.typed_rows(judged, kind), f"{root}/{kind}")
                    for kind in FD.TARGET_COLUMNS})
    return judged


def schema_checked_load(spark: SparkSession, source_dir: str,
                        target_dir: str | None = None) -> DataFrame:
    """Compare each file's names with its target table; load accepted files only.

    Refused files are recorded with the error text naming both differences.  Lines of
    accepted files that cannot be read (all of them where two headers have one
    normalised name) are set aside with their reason."""
    root = target_dir or new_work_dir(spark, "schema_checked_load")
    lines = read_feed_lines(spark, source_dir)
    files = written(FD.files(lines).where(F.col("names").isNotNull()), "files")
    store.replace(spark, files.where(~accepted()).select("feed_id", "file_kind", differences().alias("error")),
                  f"{root}/refused_files")
    load_lines(FD.judged_lines(lines, files.where(accepted())), root)
    return files.select("feed_id", "file_kind", accepted().alias("accepted"), "missing_in_table", "missing_in_file")


def bad_row_quarantine(spark: SparkSession, source_dir: str,
                       target_dir: str | None = None) -> DataFrame:
    """Set aside lines that cannot be read as rows of their file, with the
    reason; load the remaining lines."""
    root = target_dir or new_work_dir(spark, "bad_row_quarantine")
    lines = read_feed_lines(spark, source_dir)
    load_lines(FD.judged_lines(lines, FD.files(lines)), root)
    return store.read(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_COLS)


REFUSED_SCHEMA = struct([("feed_id", T.LongType()), ("file_kind", T.StringType()), ("error", T.StringType()),
                         ("missing_in_table", T.ArrayType(T.StringType())),
                         ("missing_in_file", T.ArrayType(T.StringType()))])


def delivered_files_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load all delivered files and account for each of their lines.

    A file is refused whole if it has no header line, two of its names are equal after
    normalisation, or its names aren't those of its target table; ``refused_files`` tells
    why.  Of the others, lines that can't be read go to ``quarantine`` and the rest to the
    table of the file's kind.  Returns a row per file, whose data lines are its loaded and
    quarantined ones unless it was refused."""
    root = target_dir or new_work_dir(spark, "delivered_files_load")
    lines = read_feed_lines(spark, source_dir)
    error = (F.when(F.col("names").isNull(), F.lit("no header line"))
             .when(F.col("collides"), F.lit("two columns have one name"))
             .when(~F.coalesce(accepted(), F.lit(False)), F.coalesce(differences(), F.lit("no table for this kind of file"))))
    files = written(FD.files(lines).withColumn("error", error), "files")
    store.replace(spark, files.where(F.col("error").isNotNull()).select(*REFUSED_SCHEMA.fieldNames()),
                  f"{root}/refused_files")
    judged = load_lines(FD.judged_lines(lines, files.where(F.col("error").isNull())), root)
    good, nulls = F.col("reason").isNull(), F.size(F.filter("values", lambda v: v.isNull()))
    counts = judged.groupBy("feed_id").agg(
        F.count_if(good).alias("loaded_rows"), F.count_if(~good).alias("quarantined_rows"),
        F.sum(F.when(good, nulls)).alias("null_fields"))
    return files.join(counts, "feed_id", "left").select(
        "feed_id", "file_kind", F.col("error").isNull().alias("loaded"), "data_lines",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("loaded_rows", "quarantined_rows", "null_fields")])
