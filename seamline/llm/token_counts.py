"""Exact token counts of whole documents, however long.

Ordinary texts are counted through the word table of ``tokens``. A huge text
is encoded in overlapping chunks with offsets. Two neighbouring chunks are
joined at a boundary that both encodings respect: a white-space character
after a word, which no token crosses. From there the tokens depend on nothing
to the left, so the sum equals the count of the whole text. Where an overlap
holds no such boundary, or the two disagree about the word before it, it is
doubled and encoded again."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.tokens import SLICE_BYTES, ship_tokenizer, tokenizer_path, word_table
from seamline.llm.words import slices
from seamline.llm.workers import importable


def boundaries(text: str, begin: int, end: int) -> Iterator[int]:
    """Positions of white space after a word in text[begin:end], last first."""
    for p in range(min(end, len(text)) - 1, max(begin, 1) - 1, -1):
        if text[p].isspace() and not text[p - 1].isspace():
            yield p


def _split_at(spans: list[tuple[int, int]], p: int) -> int | None:
    """Number of tokens before ``p``, or None where a token crosses it."""
    k = bisect.bisect_left(spans, (p, p))
    return k if k == 0 or spans[k - 1][1] <= p else None


def count_long(tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoded ``chunk`` characters at a time."""
    def encode(a: int, b: int):
        e = tokenizer.encode(text[a:b], add_special_tokens=False)
        return e.ids, [(a + s, a + t) for s, t in e.offsets]

    total, wide, end = 0, overlap, chunk + overlap
    ids, spans = encode(0, end)
    while end < len(text):
        next_end = end + chunk
        next_ids, next_spans = encode(end - wide, next_end)
        joined = None
        marks = list(boundaries(text, end - wide + 1, end))
        for p, earlier in zip(marks, marks[1:]):
            cut = [(_split_at(s, earlier), _split_at(s, p)) for s in (spans, next_spans)]
            if None not in cut[0] + cut[1] and ids[slice(*cut[0])] == next_ids[slice(*cut[1])]:
                joined = cut[0][1], cut[1][1]
                break
        if joined is None:
            end, wide = end + wide, 2 * wide
            ids, spans = encode(spans[0][0] if spans else 0, end)
            continue
        total += joined[0]
        ids, spans, end, wide = next_ids[joined[1]:], next_spans[joined[1]:], next_end, overlap
    return total + len(ids)


def token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text",
                 chunk_chars: int = 65_536, overlap_chars: int = 1_024) -> DataFrame:
    """``docs`` with ``n_tokens`` (long) in place of its text, as the tokenizer
    gives them without added special tokens. A null or empty text has none.
    Repeated rows are counted each. An earlier ``n_tokens`` column is replaced."""
    shipped = ship_tokenizer(docs.sparkSession, tokenizer_file)
    kept = [c for c in docs.columns if c not in (text, "n_tokens")]
    source = docs.select(*kept, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(shipped.value)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                texts = part.column(text)
                chars = pa.compute.fill_null(pa.compute.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
                huge = chars > chunk_chars + overlap_chars
                n = table.counts(pa.compute.if_else(pa.array(huge), "", texts) if huge.any() else texts)
                for i in np.flatnonzero(huge).tolist():
                    n[i] = count_long(table.tokenizer, texts[i].as_py(), chunk_chars, overlap_chars)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in range(len(kept))] + [pa.array(n, pa.int64())], kept + ["n_tokens"])

    schema = source.select(*kept).withColumn("n_tokens", F.lit(0).cast("long")).schema
    return importable(source).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, root: str, limit: int = 2_048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a
    context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return (token_counts(docs, tokenizer_path("word_bpe_49k.json"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
