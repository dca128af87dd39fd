"""Mixing of sources to target weights, block by block.

The words of a source form one long stream, document after document, cut into
blocks of equal length. The mix is a row of slots, dealt to output shards. How
many slots of a shard go to each source is a multinomial draw, conditioned on the
sources' totals, so that every source meets its target and shards still differ as
random samples do. The draw deals all slots by one pseudorandom permutation. A
source's slots take its blocks in the order of a permutation of its own, one for
each pass over the source, and the blocks are joined by index.

All of it is arithmetic on narrow rows. A source's running word count is summed in
buckets, so the largest source is spread over as many tasks as the rest. Texts are
only touched to count their words and, for ``mixed_documents``, to cut them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamline.operators.common import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
BUCKETS = 4_096
ROUNDS = 16
DRAWS_PER_ROW = 8_192


def permuted(x: Column, n: Column, *seed: Column) -> Column:
    """Image of ``x`` under a pseudorandom permutation of 0..n-1.

    A swap-or-not shuffle: each round pairs x with (k - x) mod n for a key k and
    swaps the pair or not by a hash of its larger member. Every round is its own
    inverse, so the whole is a permutation for any n, with nothing to store."""
    def one_round(at: Column, number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(number, *seed), n) - at, n)
        swap = F.xxhash64(F.greatest(at, partner), number, *seed) % 2 == 0
        return F.when(swap, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), one_round)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Per source (group, size) the words that the mix should take.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the
    total size. None gets more than ``most`` times its own; what exceeds that goes
    to the others by weight. With sources ordered by the ratio of limit to weight,
    those at their limit come first, so running sums give the share that fits.
    One row per source passes through one task."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pattern = F.array(*[F.lit(w) for w in weights])
    rows = (sizes.withColumn("weight", pattern[(F.row_number().over(by_name) - 1) % len(weights)])
            .withColumn("ratio", F.col("source_size") * most / F.col("weight")))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    return (rows.withColumn("share", (F.sum("source_size").over(every)
                                      - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0)))
                            / F.sum("weight").over(onward))
            .withColumn("level", F.min(F.when(F.col("share") <= F.col("ratio"), F.struct("ratio", "share"))).over(every))
            .withColumn("target", F.least(F.col("source_size") * F.lit(float(most)),
                                          F.coalesce(F.col("level.share") * F.col("weight"), F.lit(float("inf")))))
            .select("source", "source_size", "target"))


def lay_out(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """Per row its size in words and where it begins in its source's stream."""
    rows = materialize(docs.select(
        F.col(key).alias("id"), F.col(source).alias("source"), F.xxhash64(text).alias("print"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("bucket", F.pmod(F.xxhash64("id", "print"), F.lit(BUCKETS))), "word-counts")
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                             F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("id", "print").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
            .select("id", "print", "source", "size", (F.col("offset") + F.col("inside")).alias("begin")))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, most: int = MOST_PASSES, block_words: int = 128,
        shard_slots: int = 8_192, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Choose the words of a mix.

    Returns the layout (id, print, source, size, begin), the targets (source,
    source_size, target) and the manifest: per piece of a document in a slot
    its id, print, ``pass``, ``shard``, ``slot``, ``first_word`` and ``words``.
    ``print`` is the text's hash; with the id it tells rows apart. A null source
    is a source of its own, texts without words take no part, and repeated rows
    count as documents of their own. The same input and seed give the same mix."""
    layout = materialize(lay_out(docs, key, text, source), "source-layout")
    targets = materialize(source_targets(layout.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most),
                          "source-targets")
    size, block = F.col("source_size"), F.lit(block_words)
    plan = (targets.where("source_size > 0")
            .withColumn("blocks", F.ceil(size / block))
            .withColumn("passes", F.floor(F.col("target") / size))
            .withColumn("draws", F.col("passes") * F.col("blocks") + F.least(
                F.col("blocks"), F.round((F.col("target") - F.col("passes") * size) / block).cast("long"))))
    running = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = (plan.withColumn("first_draw", F.coalesce(F.sum("draws").over(running), F.lit(0)))
            .withColumn("slots", F.sum("draws").over(Window.partitionBy())).where("draws > 0"))
    # A large source has most draws: its row becomes many before they are made.
    spread = (plan.withColumn("from", F.explode(F.sequence(F.lit(0), F.col("draws") - 1, F.lit(DRAWS_PER_ROW))))
              .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "from")
              .withColumn("draw", F.explode(F.sequence(
                  "from", F.least(F.col("from") + DRAWS_PER_ROW, F.col("draws")) - 1))))
    draws = (spread.withColumn("pass", F.floor(F.col("draw") / F.col("blocks")))
             .withColumn("block", permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.col("source"),
                                           F.col("pass"), F.lit(seed)))
             .withColumn("place", permuted(F.col("first_draw") + F.col("draw"), F.col("slots"), F.lit(seed)))
             .select(F.col("source").alias("s"), F.col("block").alias("b"), "pass",
                     F.floor(F.col("place") / shard_slots).alias("shard"), (F.col("place") % shard_slots).alias("slot")))
    pieces = (layout.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block),
                                                        F.floor((F.col("begin") + F.col("size") - 1) / block))))
              .withColumn("from", F.greatest(F.col("begin"), F.col("block") * block))
              .withColumn("words", F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block) - F.col("from"))
              .select("id", "print", "source", "block", (F.col("from") - F.col("begin")).alias("first_word"), "words"))
    # There are as many draws as blocks, which Spark can't tell from the few rows they are made of.
    manifest = pieces.join(draws.hint("merge"), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).select(
        "id", "print", "pass", "shard", "slot", "first_word", "words")
    return layout, targets, manifest


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row for each run
    of words taken from a document in one pass over its source. A document taken
    whole keeps its text; otherwise the text is cut before a word. ``n_chars``,
    if there, follows the text. Documents without words are not part of a mix."""
    _, _, manifest = mix(docs, key, text, source, **options)
    beside = Window.partitionBy("id", "print", "pass").orderBy("first_word")
    gap = F.coalesce(F.lag(F.col("first_word") + F.col("words")).over(beside) != F.col("first_word"), F.lit(True))
    runs = (manifest.withColumn("run", F.sum(gap.cast("int")).over(beside)).groupBy("id", "print", "pass", "run")
            .agg(F.min("first_word").alias("first"), F.sum("words").alias("words")))
    own = (docs.select(F.struct("*").alias("row"), F.col(key).alias("own_id"), F.xxhash64(text).alias("own_print"))
           .dropDuplicates(["own_id", "own_print"]))
    taken = own.join(runs, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_print") == F.col("print")))
    full = F.col("row")[text]
    words = F.split(F.regexp_replace(full, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    whole = (F.col("first") == 0) & (F.col("words") == F.regexp_count(full, F.lit(WORD)))
    cut = F.array_join(F.slice(words, (F.col("first") + 1).cast("int"), F.col("words").cast("int")), "")
    taken = taken.select("row", F.when(whole, full).otherwise(cut).alias("cut"))
    new = {text: F.col("cut")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("cut").cast(docs.schema["n_chars"].dataType)
    return taken.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_shares(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words
    that the mix takes from it, repeats counted."""
    layout, targets, manifest = mix(spark.read.parquet(f"{root}/documents.parquet"))
    taken = manifest.groupBy(F.col("id").alias("_id"), F.col("print").alias("_print")).agg(F.sum("words").alias("all_taken"))
    # Rows that repeat both id and text share what was taken from them.
    alike = Window.partitionBy("id", "print").orderBy("begin")
    rows = layout.withColumn("nth", F.row_number().over(alike)).withColumn(
        "alike", F.count(F.lit(1)).over(Window.partitionBy("id", "print")))
    share = F.floor(F.coalesce("all_taken", F.lit(0)) / F.col("alike"))
    rest = F.coalesce("all_taken", F.lit(0)) % F.col("alike")
    return (rows.join(taken, F.col("id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")), "left")
            .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (share + (F.col("nth") <= rest).cast("int")).cast("long").alias("taken"), "source"))
