"""Selection of documents that resemble a target text, by importance resampling.

Two bag-of-n-grams models over hashed buckets, one of the target texts and one of the
whole corpus, give every document the log ratio of its chances under both. Adding
Gumbel noise and keeping the k highest draws k documents without replacement with
chances in proportion to these ratios.

The corpus model counts every document; only bucket totals leave the tasks. Ranks come
from a range-partitioned sort, so no task or driver holds the selection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.words import IS_SPACE, hash_spans, mix, slices, text_buffers
from seamline.llm.workers import importable
from seamline.operators.common import with_position

BUCKETS = 10_000
_KIND = np.where(IS_SPACE, 0, 2)
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of all rows, and their row numbers. A word
    is a run of letters and digits or of other marks; case counts. A word that follows
    itself makes the same pair whatever the word."""
    data, offsets = text_buffers(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = np.concatenate([[0], _KIND[data], [0]])
    change = kind[1:] != kind[:-1]
    change[offsets] = True
    at = np.flatnonzero(change)
    starts, ends = at[:-1], at[1:]
    word = kind[starts + 1] > 0
    starts, ends = starts[word], ends[word]
    row = np.searchsorted(offsets, starts, "right") - 1
    h = hash_spans(data, starts, ends)
    again = h[1:] == h[:-1]
    pairs = np.where(again, np.uint64(1), mix(h[:-1] * np.uint64(3) + h[1:]))
    same = row[1:] == row[:-1]
    return ((np.concatenate([h, pairs[same]]) >> np.uint64(1)).astype(np.int64) % BUCKETS,
            np.concatenate([row, row[1:][same]]))


def ngram_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """N-grams per bucket over all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "_text"):
                total += np.bincount(ngrams(part.column(0))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for r in (importable(docs.select(F.col(text).alias("_text"))).mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[r.bucket] = r.n
    return out


def log_importance(docs: DataFrame, ratio: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``log_importance``: the sum of ``ratio`` over its
    n-grams. A null or empty text has 0."""
    kept = [c for c in docs.columns if c not in (text, "log_importance")]
    shipped = docs.sparkSession.sparkContext.broadcast(ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                bucket, row = ngrams(part.column("_text"))
                total = np.bincount(row, weights=shipped.value[bucket], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(total.astype(float))],
                                                 [*kept, "log_importance"])

    source = docs.select(*kept, F.col(text).alias("_text"))
    return importable(source).mapInArrow(score, docs.select(*kept).withColumn("log_importance", F.lit(0.0)).schema)


def resample(docs: DataFrame, target: DataFrame, share: float = 0.85, key: str = "doc_id", text: str = "text",
             seed: int = 0) -> DataFrame:
    """One row per document: ``key``, ``log_importance`` and ``selected``, true for
    round(``share`` x rows) documents. ``target`` holds texts of the wanted kind; if it is
    empty every document is as likely. Noise is a hash of key and seed, so reruns agree."""
    corpus, wanted = ngram_counts(docs, text), ngram_counts(target, text)
    ratio = (np.log((wanted + 1) / (wanted.sum() + BUCKETS)) - np.log((corpus + 1) / (corpus.sum() + BUCKETS))
             if wanted.sum() else np.zeros(BUCKETS))
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    scored = (log_importance(docs.select(key, text), ratio, text)
              .withColumn("draw", F.col("log_importance") - F.log(-F.log(uniform))))
    ranked = with_position(scored, [F.col("draw").desc(), F.col(key)], "place")
    wanted_rows = docs.select(F.round(F.count(F.lit(1)) * share).alias("k"))
    return ranked.crossJoin(F.broadcast(wanted_rows)).select(
        key, "log_importance", (F.col("place") <= F.col("k")).alias("selected"))


def good_examples(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Texts labelled as good, ``most_rows`` at most, chosen by a hash of the id."""
    ids = (labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"))
           .orderBy(F.xxhash64("_id"), "_id").limit(most_rows))
    return docs.join(F.broadcast(ids), F.col("doc_id") == F.col("_id"), "left_semi")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its importance and whether the sample holds it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return resample(docs, good_examples(docs, spark.read.parquet(f"{root}/labels.parquet")))
