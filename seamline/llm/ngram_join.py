"""Exact Jaccard join of documents on word shingles, by T-occurrence search.

Documents with equal shingle sets are one node. For two sets to reach the wanted
similarity, each must hold at least T = ceil(similarity x size) shingles of the other.

1. A filter over all texts: with shingles in one global order, the first of two similar
   sets share several. Only sets with enough shared ones among their first go on. They
   are marked in a bitmap of fixed size, so the second reading of the texts sends the
   full sets of these few through a shuffle and nothing else.
2. The rest is split into groups which no similar pair crosses: with shingles ordered from
   rare to common, similar sets share one among their first, so sets that do are
   connected. A large group is dealt to blocks, and every pair of blocks is a unit of work.
3. In a block the search looks up each set's shingles in inverted lists (DivideSkip): the
   short lists are merged and counted, sets that occur often enough are candidates, and
   only for these the few longest lists are probed by binary search.

Every link between different sets is found, but a block returns only those that connect
what wasn't connected yet, so large groups don't turn into all their pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamline.llm.graph import components
from seamline.llm.words import hash_spans, mix, shingles, slices, text_buffers, word_spans
from seamline.llm.workers import importable
from seamline.operators.common import materialize

MARK_BITS = 27
BLOCK = 128
# Hashing takes many times the memory of the text, and a worker keeps most of it.
SLICE_BYTES = 1 << 20


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Distinct ``n``-word shingles of each row as sorted hashes."""
    data, offsets = text_buffers(column)
    starts, ends, first = word_spans(data, offsets)
    return list(shingles(hash_spans(data, starts, ends, lower=True), first, n))


def signature(hashes: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))]))[0].view(np.int64))


def needed(size: int, percent: int) -> int:
    """Shingles that a set must share with any similar one."""
    return -(-percent * size // 100)


def extra(size: int) -> int:
    """How many shared shingles the first part of a set is to show."""
    return -(-size // 12)


def _arrow_lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def first_shingles(docs: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """Per row: id, n_shingles, set (its signature), need and the first shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text", SLICE_BYTES):
                sets = shingle_sets(part.column("_text"), n)
                sizes = [len(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()), pa.array(map(signature, sets), pa.int64()),
                    pa.array([extra(needed(s, percent)) for s in sizes], pa.int64()),
                    _arrow_lists([s[:k - needed(k, percent) + extra(k)] for s, k in zip(sets, sizes)])],
                    ["id", "n_shingles", "set", "need", "first"])

    source = docs.select(F.col(key).alias("id"), F.col(text).alias("_text"))
    schema = source.select("id", *[F.lit(0).cast("long").alias(c) for c in ("n_shingles", "set", "need")],
                           F.array(F.lit(0).cast("long")).alias("first")).schema
    return importable(source).mapInArrow(run, schema)


def marks(places: DataFrame) -> np.ndarray:
    """Bitmap of 16 MB with a bit for each ``place``."""
    out = np.zeros(1 << MARK_BITS >> 3, np.uint8)
    at = F.pmod("place", F.lit(1 << MARK_BITS)) + 1
    for r in (places.select(at.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("k"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).toLocalIterator()):
        out[(r.k - 1) * 4096:r.k * 4096] = np.frombuffer(r.bits, np.uint8)
    return out


def marked_sets(docs: DataFrame, key: str, text: str, n: int, bitmap: np.ndarray) -> DataFrame:
    """(set, size, hashes) of the marked documents. A few sets may come along that
    aren't marked or come twice, which does no harm."""
    shipped = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text", SLICE_BYTES):
                names, kept = [], []
                for row, s in zip(part.column(0).to_pylist(), shingle_sets(part.column("_text"), n)):
                    name = signature(s)
                    place = (row ^ name) % (1 << MARK_BITS)
                    if len(s) and shipped.value[place >> 3] >> (place & 7) & 1:
                        names.append(name)
                        kept.append(s)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(map(len, kept), pa.int64()), _arrow_lists(kept)],
                    ["set", "size", "hashes"])

    source = docs.select(F.xxhash64(key).alias("row"), F.col(text).alias("_text"))
    return importable(source).mapInArrow(run, "set long, size long, hashes array<long>")


def rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """(set, hash) for the shingles among which similar sets share one at least: the
    rarest ``size - needed + 1`` of each set. Shingles of a single set are the rarest of all,
    so they are only counted, and a set with enough of them is similar to none.

    A shingle is carried as one number that sorts by how many sets hold it, then by its hash.
    This shortens the hash by 16 bits, so two shingles may rarely pass for one; then sets are
    compared that need not be."""
    rows = sets.select("set", F.explode("hashes").alias("hash")).withColumn("hash", F.shiftrightunsigned("hash", 16))
    holders = F.count(F.lit(1)).over(Window.partitionBy("hash"))
    code = F.shiftleft(F.least(F.col("n"), F.lit(32_767)), 48).bitwiseOR(F.col("hash"))
    shared = rows.withColumn("n", holders).where("n > 1").select("set", code.alias("code"))
    places = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - (F.col("size") - F.size("all"))
    return (shared.groupBy("set").agg(F.array_sort(F.collect_set("code")).alias("all"))
            .join(sets.select("set", "size").distinct(), "set").withColumn("places", places.cast("int")).where("places > 0")
            .select("set", F.explode(F.slice("all", F.lit(1), F.col("places"))).alias("hash")))


class Lists:
    """Inverted lists of a block's sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owner, flat))
        self.owner = owner[order]
        self.hashes, self.begin = np.unique(flat[order], return_index=True)
        self.begin = np.append(self.begin, len(flat))

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Sets whose similarity to ``query`` is at least ``percent``."""
        least = needed(len(query), percent)
        at = np.minimum(np.searchsorted(self.hashes, query), len(self.hashes) - 1)
        at = at[self.hashes[at] == query]
        if len(at) < least:
            return at[:0]
        begin, end = self.begin[at], self.begin[at + 1]
        order = np.argsort(end - begin, kind="stable")
        begin, end = begin[order], end[order]
        longest = int(end[-1] - begin[-1])
        skip = min(least - 1, int(least / (0.01 * math.log2(longest + 1) + 1)))
        short = len(at) - skip
        lengths = end[:short] - begin[:short]
        shift = np.repeat(begin[:short] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        merged = np.sort(self.owner[shift + np.arange(lengths.sum())], kind="stable")
        found, times = np.unique(merged, return_counts=True)
        fits = (times >= least - skip) & (100 * np.minimum(self.sizes[found], len(query))
                                          >= percent * np.maximum(self.sizes[found], len(query)))
        found, times = found[fits], times[fits]
        if not len(found):
            return found
        for a, b in zip(begin[short:].tolist(), end[short:].tolist()):
            own = self.owner[a:b]
            times += own[np.minimum(np.searchsorted(own, found), b - a - 1)] == found
        return found[100 * times >= percent * (self.sizes[found] + len(query) - times)]


def links_in_block(names: list[int], sets: list[np.ndarray], side: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of a block as all its links do. Sets of ``side`` 0
    are searched for each set of side 1; in a block by itself all are side 0."""
    index = [i for i, s in enumerate(side) if s == 0]
    queries = [i for i, s in enumerate(side) if s == 1] or index
    if not index:
        return []
    lists, parent, links = Lists([sets[i] for i in index]), list(range(len(names))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for q in queries:
        for k in lists.similar(sets[q], percent).tolist():
            a, b = root(q), root(index[k])
            if a != b:
                parent[a] = b
                links.append((names[q], names[index[k]]))
    return links


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all similar ``sets`` (set, size, hashes)."""
    first = materialize(rare_first(sets, percent), "rare-shingles")
    heads = first.groupBy("hash").agg(F.min("set").alias("head"), F.max("set").alias("last")).where("head != last")
    near = components(first.join(heads.select("hash", "head"), "hash").select(F.col("set").alias("a"), F.col("head").alias("b"))
                      .distinct())
    sizes = near.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    dealt = (near.withColumnRenamed("node", "set").join(sizes, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("set", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     (F.col("own") > F.col("other")).cast("int").alias("side")))

    def search(table: pa.Table) -> pa.Table:
        names = table.column("set").to_pylist()
        hashes = table.column("hashes").combine_chunks()
        links = links_in_block(names, [s.values.to_numpy() for s in hashes], table.column("side").to_pylist(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return importable(dealt.join(sets, "set")).groupBy("component", "i", "j").applyInArrow(search, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5,
                      percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` (distinct ``n``-word shingles,
    A-Z lower-cased) and ``component_id``, the smallest key reachable over links.

    Two documents link when they share at least ``percent`` percent of their joint
    shingles. A text of fewer than ``n`` words is one shingle; one without words, or null,
    links with nothing. Rows without a key take part; their component's smallest key is
    null only if no row in it has one. Other columns of ``docs`` are ignored."""
    first = materialize(first_shingles(docs, key, text, n, percent), "first-shingles")
    others = Window.partitionBy("hash")
    # Nearly all of what is shuffled are these rows, so they hold no more than they must. With 40 bits
    # two shingles may rarely pass for one; then a set is marked that need not be.
    shared = (first.where("n_shingles > 0").select("set", F.explode("first").alias("hash"))
              .withColumn("hash", F.shiftrightunsigned("hash", 24))
              .withColumn("low", F.min("set").over(others)).withColumn("high", F.max("set").over(others))
              .where("low != high").groupBy("set").agg(F.count(F.lit(1)).alias("n")))
    bitmap = marks(first.join(shared, "set").where("n >= need").groupBy("set").agg(F.min("id").alias("id"))
                   .select(F.xxhash64("id").bitwiseXOR(F.col("set")).alias("place")))
    rows = first.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set")).alias("set"))
    if bitmap.any():
        sets = materialize(marked_sets(docs, key, text, n, bitmap), "marked-sets")
        found = components(similar_sets(sets, percent))
        rows = rows.join(found.withColumnRenamed("node", "set"), "set", "left").withColumn(
            "set", F.coalesce("component", "set"))
    least = rows.where("set IS NOT NULL").groupBy("set").agg(F.min("id").alias("least"))
    return rows.join(least, "set", "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"))


def without_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that of the smallest
    key, and of the smallest text hash where rows share a key. Rows that repeat both
    stay or go together. All columns are as they were."""
    name = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("print"))
    groups = similar_documents(docs.select(name.alias("name"), F.col(text).alias("text")), "name", "text", **options)
    gone = materialize(groups.where("name != component_id").select("name").distinct(), "similar-documents")
    rows = docs.select(F.struct("*").alias("row"), name.alias("name"))
    return rows.join(gone, "name", "left_anti").select("row.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of shingles and its group of near-duplicates."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
