"""Streaming jobs: ingest the movement ledger exactly once and keep stock
balances, low-stock alerts, daily spend and tailor workloads current.

Sources are Parquet folders read as file streams (any number of files, in
any micro-batch size). Every query keeps its progress and state in a
checkpoint folder, so it can be stopped and restarted without loss or
duplicates:

* the ledger uses the file sink, whose commit log makes each batch land
  exactly once;
* the aggregates run in update mode and ``foreachBatch`` writes each
  batch's changed keys to ``updates/batch_id=N`` with overwrite, so a batch
  replayed after a failure replaces its own output. The current table is the
  latest row per key across batches (``current_table``).

Repeated deliveries are dropped by id in streaming state. For ledgers of
billions of ids, run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on
disk rather than on the heap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seamline import config as C
from seamline.operators.stock import signed_amount
from seamline.schemas import MONEY_TOTAL, QUANTITY_TOTAL


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def table_stream(spark: SparkSession, root: str, table: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of ``table`` under ``root``, be it a folder of part
    files or a single file, with a fixed schema. Files beside the table with
    similar names are not part of it."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern that only the exact name fits: a plain path may not be a file.
    return r.parquet(f"{root.rstrip('/')}/{table}.parque[t]")


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def ingest_ledger(stream: DataFrame, ledger_path: str, checkpoint: str) -> None:
    """Append every movement once (by id) to the Parquet ledger at
    ``ledger_path``; runs until the available input is consumed."""
    _run(stream.dropDuplicates(["id"]).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", ledger_path))


def _upserts(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_join(path, f"batch_id={batch_id}"))
    return write


def run_aggregate(agg: DataFrame, out: str, checkpoint: str) -> None:
    """Run a streaming aggregate in update mode, writing each batch's changed
    keys to ``out/batch_id=N``."""
    _run(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_upserts(out)))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist).
    A listing of folder names only, done by the Spark driver."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def _batch_ids(spark: SparkSession, out: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in _list_dirs(spark, out) if n.startswith("batch_id="))


def _latest_snapshot(spark: SparkSession, out: str) -> int | None:
    ids = [int(n.split("=", 1)[1]) for n in _list_dirs(spark, out + "_snapshots") if n.startswith("upto=")]
    return max(ids) if ids else None


def current_table(spark: SparkSession, out: str, keys: list[str], schema: StructType) -> DataFrame:
    """The latest row per key: the newest compacted snapshot (if any) plus
    the batches written after it. Reading stays proportional to the keys
    and the batches since the last compaction, not to the stream's age."""
    values = [c for c in schema.fieldNames() if c not in keys]
    upto = _latest_snapshot(spark, out)
    parts = []
    if upto is not None:
        parts.append(spark.read.schema(schema).parquet(_join(out + "_snapshots", f"upto={upto}"))
                     .withColumn("batch_id", F.lit(upto).cast("long")))
    newer = [b for b in _batch_ids(spark, out) if upto is None or b > upto]
    if newer:
        with_batch = StructType(schema.fields + [StructField("batch_id", LongType())])
        parts.append(spark.read.schema(with_batch).option("basePath", out)
                     .parquet(*[_join(out, f"batch_id={b}") for b in newer]))
    if not parts:
        return spark.createDataFrame([], schema)
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, out: str, keys: list[str], schema: StructType, every: int = 50) -> None:
    """Write the current table as a snapshot once ``every`` batches have
    accumulated since the last one. Batch folders stay (the stream's own
    output is never removed); reads simply start at the snapshot."""
    upto = _latest_snapshot(spark, out)
    ids = _batch_ids(spark, out)
    newer = [b for b in ids if upto is None or b > upto]
    if len(newer) < every:
        return
    snap = _join(out + "_snapshots", f"upto={max(newer)}")
    current_table(spark, out, keys, schema).write.mode("errorifexists").parquet(snap)


def stock_balances(stream: DataFrame) -> DataFrame:
    """Balance and latest movement time per fabric, each id once."""
    return (stream.dropDuplicates(["id"]).groupBy("fabric_type")
            .agg(F.sum(signed_amount()).cast(QUANTITY_TOTAL).alias("balance"),
                 F.max("created_at").alias("last_movement")))


BALANCE_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "fabric_type", "type": "string", "nullable": True, "metadata": {}},
    {"name": "balance", "type": "decimal(38,3)", "nullable": True, "metadata": {}},
    {"name": "last_movement", "type": "timestamp_ntz", "nullable": True, "metadata": {}}]})


def low_stock(balances: DataFrame) -> DataFrame:
    """Named fabrics whose current balance is below the threshold."""
    return balances.where(F.col("fabric_type").isNotNull() & (F.col("balance") < C.LOW_STOCK_BELOW))


def daily_spend(stream: DataFrame, lateness: str = "60 days 1 second") -> DataFrame:
    """Spend per calendar day by event time, each id once. Lines less than
    ``lateness`` behind the newest date seen still count (by default, those
    exactly 60 days late too); day windows older
    than that are final and leave the state."""
    # The event time is midnight UTC of the line's own calendar date, built
    # from epoch days, so days do not shift with the session's time zone
    # (the ledger's times carry no zone).
    t = (stream.where(F.col("date").isNotNull())
         .withColumn("event_time", F.expr("timestamp_seconds(CAST(unix_date(to_date(date)) AS BIGINT) * 86400)"))
         .withWatermark("event_time", lateness)
         .dropDuplicatesWithinWatermark(["id"]))
    return (t.groupBy("event_time")
            .agg(F.sum("price").cast(MONEY_TOTAL).alias("spend"))
            .select(F.expr("date_from_unix_date(CAST(unix_seconds(event_time) DIV 86400 AS INT))").alias("day"),
                    "spend"))


DAILY_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "day", "type": "date", "nullable": True, "metadata": {}},
    {"name": "spend", "type": "decimal(38,2)", "nullable": True, "metadata": {}}]})


def assignment_load(stream: DataFrame) -> DataFrame:
    """Open assignments and pieces per tailor."""
    return (stream.where((F.col("status") == "assigned") & F.col("tailor_id").isNotNull())
            .groupBy("tailor_id")
            .agg(F.count(F.lit(1)).alias("open_assignments"),
                 F.coalesce(F.sum("amount_assigned"), F.lit(0)).cast("long").alias("open_pieces")))


LOAD_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "tailor_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "open_assignments", "type": "long", "nullable": True, "metadata": {}},
    {"name": "open_pieces", "type": "long", "nullable": True, "metadata": {}}]})

