"""Token ids of whole text columns, each distinct word encoded only once.

A tokenizer of the ``tokenizers`` library splits a text into words before it
merges characters, so the ids of a text are those of its words end to end. A
worker keeps a table from word to ids and asks the library only for words it
hasn't met, which is some twenty times faster on running text."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from seamline.llm.words import IS_SPACE, hash_spans, text_buffers

# Words handed to the library at once: what it returns takes about a kilobyte for each.
ENCODE_WORDS = 4_096
# Text looked up at once: the arrays of its words take some twenty times as much.
SLICE_BYTES = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
# ASCII marks that never belong to the word before them. The apostrophe does
# ("it's"), and < | > may be part of a special token.
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in '!"#$%&()*+,-./:;=?@[\\]^`{}~']] = True
# First bytes of the characters beyond ASCII that count as white space.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which the text may be cut without changing its tokens:
    row starts, a space after a word, a line break between two words and
    the word after it, and a mark after an ASCII letter. Where white space
    of several kinds meets, the text stays uncut."""
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 1:
        space, plain = IS_SPACE[data], data < 0x80
        before, now = space[:-1], space[1:]
        follows = np.ones(n - 1, bool)
        follows[:-1] = ~_WIDE_SPACE[data[2:]]
        cut[1:-1] = now & ~before & (plain[:-1] | ((data[1:] == 0x20) & follows))
        cut[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        lone = np.zeros(n - 1, bool)
        lone[1:] = ~space[:-2] & plain[:-2]
        cut[1:-1] |= before & (data[:-1] != 0x20) & lone & ~now & ~_WIDE_SPACE[data[1:]]
    cut[offsets] = True
    cut[n] = False
    return np.flatnonzero(cut)


class WordTable:
    """Hash table from a word's 64-bit hash to its ids, in numpy arrays.
    It is emptied when it holds ``most`` words."""

    def __init__(self, tokenizer, most: int = 2_000_000):
        self.tokenizer, self.most = tokenizer, most
        self.clear()

    def clear(self) -> None:
        size = 1 << (2 * self.most - 1).bit_length()
        self.mask = np.uint64(size - 1)
        self.keys = np.zeros(size, np.uint64)
        self.at = np.zeros(size, np.int32)
        self.begin = np.zeros(self.most + 1, np.int64)
        self.ids = np.zeros(4 * self.most, np.int32)
        self.n = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, -1 where it isn't in the table."""
        slot = hashes & self.mask
        out = np.full(len(hashes), -1, np.int64)
        rest = np.arange(len(hashes))
        while len(rest):
            key = self.keys[slot[rest]]
            hit = key == hashes[rest]
            out[rest[hit]] = self.at[slot[rest[hit]]]
            rest = rest[~hit & (key != 0)]
            slot[rest] = (slot[rest] + np.uint64(1)) & self.mask
        return out

    def add(self, hashes: np.ndarray, encoded: list[list[int]]) -> None:
        numbers = np.arange(self.n, self.n + len(hashes))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.int32, int(lengths.sum()))
        end = self.begin[self.n] + len(flat)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(int(end), np.int32)])
        self.ids[self.begin[self.n]:end] = flat
        self.begin[self.n + 1:self.n + len(hashes) + 1] = self.begin[self.n] + np.cumsum(lengths)
        self.n += len(hashes)
        slot, rest = hashes & self.mask, np.arange(len(hashes))
        while len(rest):
            free = self.keys[slot[rest]] == 0
            self.keys[slot[rest[free]]] = hashes[rest[free]]  # of several for a slot one wins
            won = self.keys[slot[rest]] == hashes[rest]
            self.at[slot[rest[won]]] = numbers[rest[won]]
            rest = rest[~won]
            slot[rest] = (slot[rest] + np.uint64(1)) & self.mask

    def look_up(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Number of the word that begins at each of ``starts``."""
        ends = np.append(starts[1:], len(data))
        hashes = np.maximum(hash_spans(data, starts, ends), np.uint64(1))
        found = self.find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if self.n + len(new) > self.most:
                self.most = max(self.most, 2 * len(new))
                self.clear()
                return self.look_up(data, starts) if len(new) < len(hashes) else self._insert(
                    data, starts, ends, hashes, missing, new, first, found)
            return self._insert(data, starts, ends, hashes, missing, new, first, found)
        return found

    def _insert(self, data, starts, ends, hashes, missing, new, first, found):
        spans = missing[first]
        text = data.tobytes()
        words = [text[a:b].decode("utf-8", "replace") for a, b in zip(starts[spans].tolist(), ends[spans].tolist())]
        encoded = []
        for at in range(0, len(words), ENCODE_WORDS):
            part = self.tokenizer.encode_batch_fast(words[at:at + ENCODE_WORDS], add_special_tokens=False)
            encoded += [e.ids for e in part]
        self.add(new, encoded)
        found[missing] = self.find(hashes[missing])
        return found

    def counts(self, column: pa.Array) -> np.ndarray:
        """Tokens of each row."""
        data, offsets = text_buffers(column)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(len(column), np.int64)
        word = self.look_up(data, starts)
        total = np.concatenate([[0], np.cumsum(self.begin[word + 1] - self.begin[word])])
        row = np.searchsorted(starts, offsets)
        return total[row[1:]] - total[row[:-1]]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and the offsets of the rows in them."""
        data, offsets = text_buffers(column)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
        word = self.look_up(data, starts)
        lengths = self.begin[word + 1] - self.begin[word]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.begin[word] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, which is TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file (a few MB) as a broadcast, so that only the driver
    needs to have the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


_TABLES: dict[str, WordTable] = {}


def word_table(definition: str) -> WordTable:
    """The worker's table for a tokenizer, kept from task to task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _TABLES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _TABLES[key] = WordTable(Tokenizer.from_str(definition))
    return _TABLES[key]
