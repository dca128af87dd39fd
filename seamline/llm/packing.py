"""Packing of documents into training sequences of several lengths.

Every document goes to the shortest context size (tier) that holds it; what is
longer than the longest tier is first cut into full windows. The tiers are packed
from long to short: a document opens a window of its tier, and the gap behind
it is filled with the longest documents of shorter tiers that fit. When none
fits, one is cut and its rest stays in the pool. Full windows are then dealt to
step groups of equal token count and like attention cost.

A task packs the rows it reads, batch by batch, and hands what doesn't fill a
window to the next batch. So nothing is shuffled, a source or a group of
copies of any size is no hot spot, memory is bounded by one batch, and each
task pads one sequence at most. A lost task is packed anew with the same
result, as long as ``docs`` is read from a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.tokens import SLICE_BYTES, ship_tokenizer, tokenizer_path, word_table
from seamline.llm.words import slices
from seamline.llm.workers import importable

TIERS = (1_024, 512, 256, 128)
PACKED = ("start long, length long, doc_tokens long, sequence_id long, offset long, "
          "window int, step_group long, ids binary")


class Pool:
    """Pieces (document, start, length) by length, with quick search for the
    longest that fits a gap."""

    def __init__(self) -> None:
        self.stacks: dict[int, list[tuple[int, int]]] = {}
        self.present = 0  # bit n: a piece of length n is there

    def put(self, doc: int, start: int, length: int) -> None:
        self.stacks.setdefault(length, []).append((doc, start))
        self.present |= 1 << length

    def longest(self, most: int) -> int:
        return (self.present & ((2 << most) - 1)).bit_length() - 1

    def shortest(self, least: int) -> int:
        rest = self.present >> least
        return least + (rest & -rest).bit_length() - 1 if rest else -1

    def take(self, length: int, cut: int | None = None) -> tuple[int, int, int]:
        """A piece of ``length``, or its first ``cut`` tokens."""
        stack = self.stacks[length]
        doc, start = stack.pop()
        if not stack:
            self.present &= ~(1 << length)
        if cut is not None and cut < length:
            self.put(doc, start + cut, length - cut)
            length = cut
        return doc, start, length


def fill_windows(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> tuple[list, list]:
    """Pack documents of the given token counts into full windows.

    Returns the windows, each (tier, [(document, start, length), ...]), and
    the pieces left over, which hold fewer tokens than a window of the longest
    tier for each tier."""
    top, pool, windows = tiers[0], Pool(), []
    for doc, n in enumerate(lengths):
        whole = n - n % top
        windows += [(top, [(doc, at, top)]) for at in range(0, whole, top)]
        if n > whole:
            pool.put(doc, whole, n - whole)
    left = []
    for tier, below in zip(tiers, (*tiers[1:], 0)):
        while (first := pool.longest(tier)) > below:
            pieces = [pool.take(first)]
            room = tier - first
            while room and pool.present:
                fit = pool.longest(room)
                pieces.append(pool.take(fit) if fit > 0 else pool.take(pool.shortest(room + 1), room))
                room -= pieces[-1][2]
            if room:
                left += pieces
            else:
                windows.append((tier, pieces))
    return windows, left


def last_windows(pieces: list[tuple[int, int, int]], tiers: tuple[int, ...]) -> list:
    """What a task has left at its end: cut into full windows from the longest
    tier down; the last few tokens are a sequence shorter than any tier."""
    rest, windows = sum(n for _, _, n in pieces), []
    pieces = pieces[::-1]
    while rest:
        size = next((t for t in tiers if t <= rest), rest)
        held, room = [], size
        while room:
            doc, start, n = pieces.pop()
            if n > room:
                pieces.append((doc, start + room, n - room))
                n = room
            held.append((doc, start, n))
            room -= n
        windows.append((size, held))
        rest -= size
    return windows


def step_groups(windows: list, step_tokens: int) -> list[int]:
    """A group for each window: groups hold windows of one tier and about
    ``step_tokens`` tokens, and windows are dealt back and forth in order of
    attention cost, so that the steps of a tier take alike."""
    out, groups = [0] * len(windows), 0
    for tier in sorted({t for t, _ in windows}, reverse=True):
        own = sorted((i for i, w in enumerate(windows) if w[0] == tier),
                     key=lambda i: (-sum(n * n for _, _, n in windows[i][1]), i))
        n = -(-len(own) * tier // step_tokens)
        for k, i in enumerate(own):
            turn, at = divmod(k, n)
            out[i] = groups + (n - 1 - at if turn % 2 else at)
        groups += n
    return out


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
         tiers: tuple[int, ...] = TIERS, end_id: int = 0, step_tokens: int = 65_536,
         batch_tokens: int = 1_000_000) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    ``tiers`` are sequence lengths from long to short. A document is its ids
    without special tokens, then ``end_id``; a null or empty text is ``end_id``
    alone. ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. ``window`` is the sequence's length: a tier, or less for the
    last sequence of a task, which is to be padded. ``ids`` are unsigned
    32-bit little-endian. Rows with the same key are documents of their own;
    other columns are left out."""
    shipped = ship_tokenizer(docs.sparkSession, tokenizer_file)
    source = docs.select(F.col(key).alias(key), F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(shipped.value)
        sequence = TaskContext.get().partitionId() << 36
        group = sequence
        keys, ids, lengths, begins, totals = [], [], [], [], []  # documents not yet packed

        def rows(windows: list) -> pa.RecordBatch:
            nonlocal sequence, group
            flat = np.concatenate(ids)
            at = np.cumsum([0, *map(len, ids)])
            steps = step_groups(windows, step_tokens)
            columns = [[] for _ in range(8)]
            which = []
            for (size, pieces), step in zip(windows, steps):
                offset = 0
                for doc, start, n in pieces:
                    which.append(doc)
                    begin = int(at[doc]) + start
                    values = (begins[doc] + start, n, totals[doc], sequence, offset, size, group + step,
                              flat[begin:begin + n].tobytes())
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += n
                sequence += 1
            group += max(steps, default=-1) + 1
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([keys[d] for d in which], key_type)] + [pa.array(c, k) for c, k in zip(columns, kinds)],
                names)

        key_type, names = None, [key, "start", "length", "doc_tokens", "sequence_id", "offset", "window",
                                 "step_group", "ids"]

        def carry(left: list) -> None:
            """Keep only the pieces left over, as documents that begin late."""
            nonlocal keys, ids, lengths, begins, totals
            keys, ids, lengths, begins, totals = (
                [keys[d] for d, _, _ in left], [ids[d][s:s + n] for d, s, n in left], [n for _, _, n in left],
                [begins[d] + s for d, s, _ in left], [totals[d] for d, _, _ in left])

        for batch in batches:
            key_type = batch.schema.field(0).type
            for part in slices(batch, "_text", SLICE_BYTES):
                found, offsets = table.encode(part.column("_text"))
                for k, a, b in zip(part.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    keys.append(k)
                    ids.append(np.append(found[a:b], end_id).astype("<u4"))
                    lengths.append(b - a + 1)
                    begins.append(0)
                    totals.append(b - a + 1)
                if sum(lengths) >= batch_tokens:
                    windows, left = fill_windows(lengths, tiers)
                    yield rows(windows)
                    carry(left)
        if keys:
            windows, left = fill_windows(lengths, tiers)
            yield rows(windows + last_windows(left, tiers))

    key_field = source.select(key).schema.simpleString()[len("struct<"):-1].replace(":", " ", 1)
    name, kind = key_field.split(" ", 1)
    return importable(source).mapInArrow(run, f"`{name}` {kind}, {PACKED}")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of at most 1,024 tokens, with a
    checksum of each piece's ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return (pack(docs, tokenizer_path("byte_bpe_50k.json"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset", "window", "step_group"))
