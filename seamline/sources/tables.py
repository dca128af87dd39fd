"""Typed scan and sink for the shop's tables.

A table lives at ``<root>/<name>.parquet`` (a Parquet file or a folder of
part files). Reads always go through the fixed schema, so Parquet filter
pushdown and column pruning apply, and a table that was never written reads
as an empty DataFrame with its columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seamline.schemas import TABLES


def table_path(root: str, name: str) -> str:
    if "://" in root:
        return f"{root.rstrip('/')}/{name}.parquet"
    return os.path.join(root, f"{name}.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path`` read through ``schema``; empty when absent."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """The table ``name`` under ``root`` with its fixed schema."""
    return read_path(spark, table_path(root, name), schema or TABLES[name])


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the table ``name`` under ``root``.

    Refuses to replace an existing table: a next state always goes to a new
    folder, never over the one being read."""
    path = table_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def distinct_rows(df: DataFrame, *columns: str, key: str = "id") -> DataFrame:
    """One row per ``key`` for ledgers where a repeated key is a repeated
    delivery of the same row. Shuffles once on the key, which is close to
    unique, so no task gets a hot group. Name the ``columns`` needed beside it:
    whole small rows are then told apart by hashing, without sorting the ledger."""
    return df.select(key, *columns).distinct() if columns else df.dropDuplicates([key])
