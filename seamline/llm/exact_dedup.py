"""Exact deduplication with a keyed stream state that never expires.

Documents arrive as fingerprints: the digest of the normalised text, the
document's id and a row number. A Structured Streaming aggregation keeps, per
digest, the number of copies and the locator (id and row) of the copy that
stays. Its state lives in RocksDB on the executors' disks and in the shared
checkpoint folder, so it may exceed memory and a lost executor's part is loaded
elsewhere. Copies are combined before the shuffle, so that a group of any size
reaches its key as one row per task.

A digest that was met before is only a hit. The full texts of all hits are then
compared, and where a digest stands for several texts, these are grouped by the
texts themselves."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamline.operators.common import materialize
from seamline.session import new_work_dir

# Without fallocate, as that sets 4 MB of disk aside for every partition of the state.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str) -> Column:
    """The text with A-Z lower-cased; null is empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def follow_copies(spark: SparkSession, folder: str) -> None:
    """Run the stateful stream over all rows (digest, id, row) in ``folder/arrivals/*`` that aren't in
    the state yet. Every batch writes the digests it changed to ``folder/changes/batch=N``; a repeated
    batch overwrites its own part. A later call with the same folder goes on from the kept state."""
    # The settings of the state store stay in a session of its own.
    own = spark.newSession()
    for name, value in {**STATE_STORE, "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        own.conf.set(name, value)
    found = f"{folder}/arrivals/*"
    arrivals = own.readStream.schema(own.read.parquet(found).schema).parquet(found)
    grouped = arrivals.groupBy("digest").agg(
        F.max(F.struct("id", "row")).alias("stays"), F.count(F.lit(1)).alias("copies"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    (grouped.writeStream.outputMode("update").foreachBatch(write)
     .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start().awaitTermination())


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current state per digest. Copies only grow and the retained locator only
    rises, so the highest values are the latest."""
    return (spark.read.parquet(f"{folder}/changes").groupBy("digest")
            .agg(F.max("stays").alias("stays"), F.max("copies").alias("copies")))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", digest=sha256, folder: str | None = None,
                 earlier: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: its ``key``, ``keep_id`` (the largest key
    among equal texts), ``group_size``, ``kept`` and ``digest``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of rows that repeat a key with equal texts one is kept. A null key
    ranks below all others. ``digest`` maps the normalised text to a string;
    groups are right whatever it is, as full texts are compared. Other columns of
    ``docs`` are ignored, so their names cannot clash.

    Documents that arrive in deliveries are judged against all earlier ones if every call
    names the same ``folder``, which keeps the state, and hands over the documents delivered before
    as ``earlier``, where the texts behind the state are found. A call that failed after it took
    its documents in must not be repeated with the same folder, as they would count twice."""
    spark = docs.sparkSession

    def normal(delivered: DataFrame) -> DataFrame:
        return delivered.select(F.col(key).alias("id"), normalised(text).alias("norm")).withColumn("digest", digest(F.col("norm")))

    folder, delivery = folder or new_work_dir(spark, "exact-copies"), uuid.uuid4().hex
    texts = normal(docs)
    # A row's number is told apart from those of other deliveries.
    texts.select("digest", "id").withColumn("row", F.xxhash64(F.lit(delivery), F.monotonically_increasing_id())).write.parquet(
        f"{folder}/arrivals/{delivery}")
    seen = spark.read.parquet(f"{folder}/arrivals/{delivery}")
    follow_copies(spark, folder)
    groups = latest(spark, folder)
    everything = texts if earlier is None else texts.unionByName(normal(earlier))
    # If the first and the last of a digest's texts are equal, so are all between them.
    shared = materialize(everything.join(groups.where("copies > 1").select("digest"), "digest", "left_semi").groupBy("digest")
                         .agg(F.min("norm").alias("first"), F.max("norm").alias("last")).where("first <> last").select("digest"),
                         "shared-digests")
    result = seen.join(groups, "digest").select(
        F.col("id").alias(key), F.col("stays.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("stays.row")).alias("kept"), "digest")
    if shared.isEmpty():
        return result
    marked = texts.withColumn("new", F.lit(True))
    if earlier is not None:
        marked = marked.unionByName(normal(earlier).withColumn("new", F.lit(False)))
    return result.join(shared, "digest", "left_anti").select(result.columns).unionByName(
        _by_text(marked.join(shared, "digest", "left_semi"), key))


def _by_text(texts: DataFrame, key: str) -> DataFrame:
    """Groups of texts whose digests clash, by the texts themselves; the ``new`` rows of them."""
    rows = materialize(texts.withColumn("row", F.monotonically_increasing_id()), "clashing-texts")
    groups = rows.groupBy("norm").agg(F.max(F.struct("id", "row")).alias("stays"), F.count(F.lit(1)).alias("copies"))
    return rows.where("new").join(groups, "norm").select(
        F.col("id").alias(key), F.col("stays.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("stays.row")).alias("kept"), "digest")


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each group of equal texts, all columns as they
    were. Of rows that repeat a key and text one stays, always the same."""
    stay = exact_copies(docs, key, text).where("kept").select(F.col(key).alias("stay_id"), F.col("digest").alias("stay_digest"))
    marked = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), sha256(normalised(text)).alias("digest"))
    joined = marked.join(stay, (F.col("digest") == F.col("stay_digest")) & F.col("id").eqNullSafe(F.col("stay_id")))
    repeat = Window.partitionBy("digest", "id").orderBy(F.xxhash64("row"))
    return joined.withColumn("nth", F.row_number().over(repeat)).where("nth = 1").select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for it and its text's digest."""
    return exact_copies(spark.read.parquet(f"{root}/documents.parquet")).withColumnRenamed("digest", "text_sha256")
