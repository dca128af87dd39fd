"""The tailor roster as a CSV file: a header line of column names, text
fields in double quotes (a quote inside doubled), UTF-8.

The reader finds columns by their names in the header, whatever their order.
It takes every cell as text (no inference), then types the numeric cells with ``try_cast``. Text keeps its
exact characters: no trimming, so outer spaces, commas, apostrophes and codes
such as ``03.24`` survive. A line whose numeric cell does not parse is
set aside with its line number and reason instead of failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seamline.schemas import ROSTER
from seamline.session import new_work_dir
from seamline.sources.tables import write_table

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_roster_csv(roster: DataFrame, path: str) -> str:
    """Write the roster as CSV under ``path`` (a new folder); NULL cells are
    written empty and every text cell is quoted."""
    (roster.select(*ROSTER.fieldNames()).write.mode("errorifexists")
     .options(**_CSV_OPTIONS).option("quoteAll", "true").csv(path))
    return path


def read_roster_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed roster rows and the rejected lines (source_file, line, row_no
    text and reason). A missing path or column raises, and so do files whose
    headers differ. Columns that the roster doesn't have are ignored."""
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    missing = [name for name in ROSTER.fieldNames() if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    text_schema = T.StructType([T.StructField(name, T.StringType(), True) for name in header])
    raw = (spark.read.schema(text_schema).options(**_CSV_OPTIONS).option("enforceSchema", "false").csv(path)
           .withColumn("_file", F.col("_metadata.file_path"))
           .withColumn("_mid", F.monotonically_increasing_id()))
    typed, problems = [], []
    for f in ROSTER.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            typed.append(F.when(c != "", c).alias(f.name))
            continue
        empty = c.isNull() | (F.trim(c) == "")
        v = F.when(~empty, F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})"))
        typed.append(v.alias(f.name))
        problems.append(F.when(~empty & v.isNull(), F.lit(f"{f.name} is not a number")))
    checked = raw.select(*typed, F.array_compact(F.array(*problems)).alias("_why"),
                         F.col("row_no").alias("_row_no_text"), "_file", "_mid")
    rows = checked.where(F.size("_why") == 0).select(*ROSTER.fieldNames())
    # A file with quoted line breaks is read by one task, so its rows are numbered in order.
    first = raw.groupBy("_file").agg(F.min("_mid").alias("_first"))
    rejects = (checked.where(F.size("_why") > 0).join(first, "_file")
               .select(F.col("_file").alias("source_file"),
                       (F.col("_mid") - F.col("_first") + 2).alias("line"),
                       F.col("_row_no_text").alias("row_no"),
                       F.array_join("_why", "; ").alias("reason")))
    return rows, rejects


def load_roster_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The typed rows of the roster at ``path``; rejected lines are written to the
    table ``rejects`` under ``out_dir`` (a new folder under the checkpoint root by default)."""
    rows, rejects = read_roster_csv(spark, path)
    write_table(rejects, out_dir or new_work_dir(spark, "load_roster_csv"), "rejects")
    return rows
