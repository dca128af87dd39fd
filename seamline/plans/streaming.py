"""Streaming jobs over tables that grow by new files. Each runs its stream until
the available input is consumed (and may be rerun later on new files with the
same checkpoint), then returns the table it maintains."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.schemas import ASSIGNMENTS, INVENTORY, PURCHASES
from seamline.session import new_work_dir
from seamline.streaming import ledger as L


def _paths(spark, job, out_dir):
    out = out_dir or new_work_dir(spark, job)
    return out, L._join(out, "checkpoint"), L._join(out, "table")


def inventory_ledger_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the movements under ``root`` into a ledger table, each id once."""
    out, ckpt, table = _paths(spark, "inventory_ledger", out_dir)
    stream = L.table_stream(spark, root, "inventory", INVENTORY, max_files_per_trigger)
    L.ingest_ledger(stream, table, ckpt)
    return spark.read.schema(INVENTORY).parquet(table)


# Batches after which the maintained table is compacted into a snapshot.
COMPACT_EVERY = 50


def _balances(spark, root, job, out_dir, max_files_per_trigger, compact_every=COMPACT_EVERY) -> DataFrame:
    out, ckpt, table = _paths(spark, job, out_dir)
    stream = L.table_stream(spark, root, "inventory", INVENTORY, max_files_per_trigger)
    L.run_aggregate(L.stock_balances(stream), table, ckpt)
    L.compact(spark, table, ["fabric_type"], L.BALANCE_SCHEMA, compact_every)
    return L.current_table(spark, table, ["fabric_type"], L.BALANCE_SCHEMA)


def stock_balance_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Balance per named fabric kept current from the movement stream;
    fabrics at zero keep their row."""
    b = _balances(spark, root, "stock_balance_stream", out_dir, max_files_per_trigger, compact_every)
    return b.where(F.col("fabric_type").isNotNull()).select("fabric_type", "balance")


def low_stock_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Named fabrics currently below ten units, with their latest movement.
    The alert table is written beside the stream's state."""
    out = out_dir or new_work_dir(spark, "low_stock_stream")
    alerts = L.low_stock(_balances(spark, root, "low_stock_stream", out, max_files_per_trigger, compact_every))
    path = L._join(out, "alerts", f"run={uuid.uuid4().hex[:12]}")
    alerts.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def daily_spend_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Spend per day kept current from the purchase stream, with 60 days of
    allowed lateness and repeated deliveries counted once."""
    out, ckpt, table = _paths(spark, "daily_spend_stream", out_dir)
    stream = L.table_stream(spark, root, "purchases", PURCHASES, max_files_per_trigger)
    L.run_aggregate(L.daily_spend(stream), table, ckpt)
    L.compact(spark, table, ["day"], L.DAILY_SCHEMA, compact_every)
    return L.current_table(spark, table, ["day"], L.DAILY_SCHEMA)


def assignment_load_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Open pieces and assignments per tailor kept current from the
    assignment stream."""
    out, ckpt, table = _paths(spark, "assignment_load_stream", out_dir)
    stream = L.table_stream(spark, root, "assignments", ASSIGNMENTS, max_files_per_trigger)
    L.run_aggregate(L.assignment_load(stream), table, ckpt)
    L.compact(spark, table, ["tailor_id"], L.LOAD_SCHEMA, compact_every)
    return L.current_table(spark, table, ["tailor_id"], L.LOAD_SCHEMA)


INVENTORY_LEDGER_INGEST_SQL = "SELECT DISTINCT ON (id) * FROM inventory ORDER BY id"

STOCK_BALANCE_STREAM_SQL = """
SELECT fabric_type, sum(CASE WHEN direction = 'IN' THEN amount ELSE -amount END)::DECIMAL(38,3) AS balance
FROM (SELECT DISTINCT ON (id) * FROM inventory ORDER BY id) i
WHERE fabric_type IS NOT NULL GROUP BY fabric_type
"""

LOW_STOCK_STREAM_SQL = """
SELECT fabric_type, balance, last_movement FROM (
  SELECT fabric_type, sum(CASE WHEN direction = 'IN' THEN amount ELSE -amount END)::DECIMAL(38,3) AS balance,
         max(created_at) AS last_movement
  FROM (SELECT DISTINCT ON (id) * FROM inventory ORDER BY id) i
  WHERE fabric_type IS NOT NULL GROUP BY fabric_type) b
WHERE balance < 10
"""

DAILY_SPEND_STREAM_SQL = """
SELECT CAST(date AS DATE) AS day, sum(price)::DECIMAL(38,2) AS spend
FROM (SELECT DISTINCT ON (id) * FROM purchases ORDER BY id) u WHERE date IS NOT NULL GROUP BY 1
"""

ASSIGNMENT_LOAD_STREAM_SQL = """
SELECT tailor_id, count(*)::BIGINT AS open_assignments, coalesce(sum(amount_assigned), 0)::BIGINT AS open_pieces
FROM assignments WHERE status = 'assigned' AND tailor_id IS NOT NULL GROUP BY tailor_id
"""
