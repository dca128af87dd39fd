"""Removal of long passages that repeat anywhere in a corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it starts anywhere else too. Such
strings are prefixes of suffixes, and equal prefixes stand side by side in a sorted suffix
array. The array of a whole corpus fits no machine, so it is built bucket by bucket, and
only where suffixes can be alike:

1. Every string of ``LENGTH`` bytes has an anchor, the 32-byte gram of lowest hash in it.
   Equal strings have equal anchors at equal distance. Neighbouring strings mostly share
   theirs and form a stretch; stretches with one anchor are a bucket.
2. Stretches that occur twice as a whole are repeats. Stretches alone in their bucket are
   unique. Both are settled by counting hashes, which also takes most of a group of copies
   out of the next step.
3. What remains is sorted, one set of buckets at a time. Prefixes are compared by ranks of
   sampled substrings, precomputed by doubling, so ties of any length cost the same. As an
   anchor aligns its bucket, a cover of the differences needs one residue only: every
   position is named by its distance to the anchor.

Memory follows the largest set of buckets, not the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.ngram_join import MARK_BITS, marks
from seamline.llm.words import _BYTE_CODES, _MULTIPLIER, mix, slices, text_buffers
from seamline.llm.workers import importable
from seamline.operators.common import materialize

LENGTH = 200
GRAM = 32
PLACE_BITS = 31
SLICE_BYTES = 4 << 20
BIN_ROWS = 4_096


def doubled(ranks: np.ndarray, length: int) -> np.ndarray:
    """Ranks of strings of ``2 * length`` bytes from those of ``length`` at every position."""
    if len(ranks) <= length:
        return ranks[:0]
    return ranks[:-length] * np.uint64(pow(_MULTIPLIER, length, 2**64)) + ranks[length:]


def prefix_ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position, a number for the GRAM and for the LENGTH bytes that begin there.
    LENGTH is put together from its binary parts."""
    ranks, size, done, whole, gram = _BYTE_CODES[data], 1, 0, None, None
    while size <= LENGTH:
        if size == GRAM:
            gram = mix(ranks)
        if LENGTH & size:
            n = max(0, len(data) - done - size + 1)
            part = ranks[done:done + n]
            whole = part.copy() if whole is None else whole[:n] * np.uint64(pow(_MULTIPLIER, size, 2**64)) + part
            done += size
        ranks, size = doubled(ranks, size), 2 * size
    return gram, mix(whole)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if width > size else values


def stretches(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of string starts with one anchor: document row, first start (in the buffer and in
    the document), number of starts, distance to the anchor, the anchor's hash and a hash of the
    run with all its text."""
    empty = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return dict.fromkeys(("row", "at", "begin", "n", "ahead", "anchor", "whole"), empty)
    gram, names = prefix_ranks(data)
    low = np.uint64((1 << PLACE_BITS) - 1)
    best = lowest((gram & ~low) | np.arange(len(gram), dtype=np.uint64), LENGTH - GRAM + 1)
    inside = np.zeros(len(best) + 1, np.int32)
    sizes = np.diff(offsets)
    long = sizes >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.ones(len(best) + 1, bool)
    change[1:-1] = (best[1:] != best[:-1]) | (inside[1:] != inside[:-1])
    edge = offsets[offsets < len(best)]
    change[edge] = True
    edges = np.flatnonzero(change)
    at, end = edges[:-1], edges[1:]
    at, end = at[inside[at]], end[inside[at]]
    place = (best[at] & low).astype(np.int64)
    row = np.searchsorted(offsets, at, "right") - 1
    n = end - at
    # A stretch's text is fixed by its strings at both ends, as they overlap.
    whole = mix(names[at] * np.uint64(3) + names[end - 1] + n.astype(np.uint64))
    return {"row": row, "at": at, "begin": at - offsets[row], "n": n, "ahead": place - at,
            "anchor": gram[place].view(np.int64), "whole": whole.view(np.int64)}


def all_stretches(texts: DataFrame) -> DataFrame:
    """(row, begin, n, anchor, whole) of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                s = stretches(*text_buffers(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(s["row"])), pa.array(s["begin"], pa.int32()), pa.array(s["n"], pa.int32()),
                     pa.array(s["anchor"]), pa.array(s["whole"])], ["row", "begin", "n", "anchor", "whole"])

    return importable(texts.select("row", "text")).mapInArrow(run, "row long, begin int, n int, anchor long, whole long")


def marked_texts(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """(row, begin, n, ahead, anchor, text) of the marked stretches."""
    shipped = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, offsets = text_buffers(part.column("text"))
                s = stretches(data, offsets)
                rows = part.column(0).to_numpy()[s["row"]]
                place = (rows ^ s["begin"] ^ s["anchor"]) & ((1 << MARK_BITS) - 1)
                keep = np.flatnonzero(shipped.value[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                text = data.tobytes()
                cut = [text[a:a + n + LENGTH - 1] for a, n in zip(s["at"][keep].tolist(), s["n"][keep].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[keep]), pa.array(s["begin"][keep], pa.int32()), pa.array(s["n"][keep], pa.int32()),
                     pa.array(s["ahead"][keep], pa.int32()), pa.array(s["anchor"][keep]), pa.array(cut, pa.binary())],
                    ["row", "begin", "n", "ahead", "anchor", "text"])

    return importable(texts.select("row", "text")).mapInArrow(
        run, "row long, begin int, n int, ahead int, anchor long, text binary")


def repeated_starts(table: pa.Table) -> pa.Table:
    """Within complete buckets, the runs (row, begin, n) of string starts that occur again."""
    text = table.column("text").combine_chunks()
    data = np.frombuffer(b"".join(text.to_pylist()), np.uint8)
    n = table.column("n").to_numpy().astype(np.int64)
    first = np.concatenate([[0], np.cumsum(n + LENGTH - 1)])[:-1]
    stretch = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(stretch)) - np.repeat(np.cumsum(n) - n, n)
    names = prefix_ranks(data)[1][first[stretch] + step]
    ahead = table.column("ahead").to_numpy()[stretch] - step
    suffix = mix(names + table.column("anchor").to_numpy().view(np.uint64)[stretch] * np.uint64(5) + ahead.astype(np.uint64))
    order = np.argsort(suffix, kind="stable")
    same = suffix[order][1:] == suffix[order][:-1]
    again = np.zeros(len(suffix) + 1, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again = again[:-1]
    opens, closes = again.copy(), again.copy()
    opens[1:] &= ~again[:-1] | (stretch[1:] != stretch[:-1])
    closes[:-1] &= ~again[1:] | (stretch[1:] != stretch[:-1])
    a, b = np.flatnonzero(opens), np.flatnonzero(closes)
    return pa.table({"row": table.column("row").to_numpy()[stretch[a]],
                     "begin": (table.column("begin").to_numpy()[stretch[a]] + step[a]).astype(np.int32),
                     "n": (b - a + 1).astype(np.int32)})


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(row, begin, n): string starts begin .. begin + n - 1 of a text occur elsewhere."""
    found = materialize(all_stretches(texts), "stretches")
    # Copies are combined before the shuffle, so a common passage reaches a task as few rows.
    kinds = found.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.col("row").bitwiseXOR(F.col("begin").cast("long"))).alias("one"))
    repeated = materialize(kinds.where("times > 1").select("anchor", "whole"), "repeated-stretches")
    copied = materialize(found.join(repeated, ["anchor", "whole"], "left_semi").select("row", "begin", "n"), "copied-stretches")
    by_anchor = kinds.select("anchor", "one").repartition("anchor")
    mixed = by_anchor.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    places = materialize(by_anchor.join(mixed, "anchor").select(F.col("one").bitwiseXOR(F.col("anchor")).alias("place")),
                         "mixed-stretches")
    bins = F.lit(max(1, places.count() // BIN_ROWS))
    sorted_out = (marked_texts(texts, marks(places)).withColumn("bin", F.pmod(F.xxhash64("anchor"), bins)).groupBy("bin")
                  .applyInArrow(repeated_starts, "row long, begin int, n int"))
    return copied.unionByName(sorted_out)


def cut_runs(text: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the bytes that strings starting in ``runs`` cover, and the number of
    spans removed."""
    kept, at, spans = [], 0, 0
    end = -1
    for begin, n in sorted(runs):
        if begin > end:
            if end >= 0:
                at = end
            kept.append(text[at:begin])
            spans += 1
        end = max(end, begin + n + LENGTH - 1)
    kept.append(text[end if end >= 0 else 0:])
    return b"".join(kept), spans


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the
    remaining bytes; cuts may fall inside a character).

    Repeats count within a document too, overlapping ones as well, and are judged on the input.
    A null text is empty. Rows that repeat key and text are copies of each other. Other columns are
    ignored."""
    name = F.xxhash64(F.col(key), F.col(text))
    texts = docs.select(F.col(key).alias("id"), name.alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    runs = repeated_runs(texts).groupBy("row").agg(F.collect_set(F.struct("begin", "n")).alias("runs"))
    runs = materialize(runs, "repeated-runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                out = []
                for t, r in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                    t = t.encode()
                    rest, spans = cut_runs(t, [(x["begin"], x["n"]) for x in r]) if r else (t, 0)
                    out.append((len(t), len(t) - len(rest), spans, rest))
                columns = list(zip(*out)) or [(), (), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                    [key, "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(runs, "row", "left").select(F.col("id").alias(key), "text", "runs")
    schema = docs.select(key, *[F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")],
                         F.lit(b"").alias("kept")).schema
    return importable(joined).mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """For every document how much of it repeats elsewhere, and a digest of the rest."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
