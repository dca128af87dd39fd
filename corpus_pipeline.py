"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and returns those that go on,
with the same columns; the last returns the packed pieces. A stage's result is written
before the next one reads it, so a run can be resumed from any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seamline.llm import exact_dedup, mixing, ngram_join, packing, toxicity
from seamline.llm.tokens import tokenizer_path
from seamline.operators.common import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that are more likely toxic than not, by a model of the labels."""
    return toxicity.without_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With one document for each distinct text."""
    return exact_dedup.without_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With one document for each group of near-duplicates."""
    return ngram_join.without_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With each source cut or repeated to its target share of the words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_similar),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
