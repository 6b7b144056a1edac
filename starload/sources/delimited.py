"""CSV text: rendering, writing and reading back the published wide fact.

The export is a Spark CSV folder (one gzip file per task, each with the
header; readers unpack ``.csv.gz`` by its name).  Options are chosen so the round trip is exact:

* quotes are escaped by doubling (``escape='"'``), never with backslashes;
* no white space is trimmed on either side;
* NULL is an unquoted empty field, the empty string is ``""``;
* values are rendered to text first (``starload.functions.casts.render``), so
  the writer never reformats timestamps or doubles.

On read, ``nullValue`` is a character that never occurs, so only an unquoted
empty field becomes NULL and texts such as ``NA`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.casts import render

NEVER_OCCURS = "\u0001"
#: A file is read back by one task, as quoted fields may hold line breaks.
FILE_ROWS = 1_000_000


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered to its staged text."""
    return df.select(*[render(F.col(f.name), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def write_csv(text_df: DataFrame, folder: str) -> None:
    """Create ``folder`` (replacing earlier content) as a headed CSV folder."""
    (text_df.write.mode("overwrite").option("compression", "gzip")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").option("lineSep", "\n")
     .option("maxRecordsPerFile", FILE_ROWS)
     .csv(folder))


def read_csv_text(spark: SparkSession, folder: str) -> DataFrame:
    """A headed CSV folder as all-text columns named by its header."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", NEVER_OCCURS).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True).option("mode", "FAILFAST").option("encoding", "UTF-8")
            .option("inferSchema", False)
            .csv(folder))


def csv_field(c: F.Column) -> F.Column:
    """One CSV field: NULL is empty, the empty string is ``""``, a value holding
    a comma, quote or line break is quoted with inner quotes doubled."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(c.isNull(), F.lit(""))
            .when(c == F.lit(""), F.lit('""'))
            .when(c.rlike('[,"\r\n]'), quoted)
            .otherwise(c))


def csv_lines(text_df: DataFrame) -> DataFrame:
    """The CSV text of ``text_df`` as rows ``(line, is_header)``: the header once,
    then one line per row."""
    header = ",".join(text_df.columns)
    spark = text_df.sparkSession
    head = spark.createDataFrame([(header, True)], "line string, is_header boolean")
    body = text_df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in text_df.columns])
                          .alias("line"), F.lit(False).alias("is_header"))
    return head.unionByName(body)
