"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A text column arrives as one byte buffer with row offsets. Word boundaries,
hashes and shingles are found for the buffer at once, so the cost is a few
array passes per byte rather than a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
# Byte values after lower-casing A-Z only.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES[ASCII_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_MULTIPLIER, _BLOCK)
_DOWN = _powers(pow(_MULTIPLIER, -1, 2**64), _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows end to end, and the offsets of the rows in them.
    A null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold about ``most_bytes`` at most
    (a longer text is a run of its own), so that memory doesn't follow the
    batch size the session happens to use."""
    sizes = text_buffers(batch.column(column))[1]
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(sizes, sizes[begin] + most_bytes, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each span of ``data``; spans are in order and don't overlap.

    Hashes are differences of running polynomial sums, taken over blocks of
    about a megabyte; a span longer than a block is hashed by itself."""
    codes = _LOWER_CODES if lower else _BYTE_CODES
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + _BLOCK - 1, "right"))
        if j <= i:
            total = np.uint64(0)
            for at in range(int(base), int(ends[i]), _BLOCK):
                part = codes[data[at:min(at + _BLOCK, int(ends[i]))]]
                total = mix(np.array([total + (part * _UP[:len(part)]).sum(dtype=np.uint64)]))[0]
            out[i] = total
            i += 1
            continue
        part = codes[data[base:ends[j - 1]]]
        part *= _UP[:len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * _DOWN[s]
        i = j
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space, and
    for each row the index of its first word (one more entry than rows)."""
    word = np.empty(len(data) + 1, bool)
    word[:-1] = ~IS_SPACE[data]
    word[-1] = False
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = word[:-1]
    row_edges = offsets[(offsets > 0) & (offsets < len(data))]
    edge = np.zeros(len(data) + 1, bool)
    edge[row_edges] = True
    starts = np.flatnonzero(word & (~before | edge))
    ends = np.flatnonzero(before & (~word | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each row its distinct ``n``-word shingles as sorted hashes. A row
    with fewer words, but one at least, has its whole sequence as the only one."""
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        grams += words[k:k + len(grams)] * _UP[k + 1]
    grams = mix(grams)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n:
            yield np.unique(grams[a:b - n + 1])
        elif b > a:
            yield mix(np.array([(words[a:b] * _UP[1:b - a + 1]).sum(dtype=np.uint64) + np.uint64(b - a)]))
        else:
            yield grams[:0]
