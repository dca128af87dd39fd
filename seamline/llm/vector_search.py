"""Nearest vectors by a hierarchical k-means tree.

The tree is fitted on a bounded sample: a node's vectors are parted around a few centres
until few are left. Every vector of the table then goes down to its leaf. A query visits
leaves best first: a priority queue holds the branches passed by, by their distance to
the query, and the nearest is followed next.

How many leaves it takes is calibrated: the true neighbours of some queries are searched
among all vectors, and visits are widened until enough of them lie in the leaves visited.

Of equal vectors only as many as can be in a result are kept, those with the smallest ids,
so that a vector that fills a third of the table is no burden."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamline.llm.near_vectors import unit_vectors, vectors_of
from seamline.llm.workers import importable
from seamline.operators.common import materialize

SAMPLE = 40_000
BRANCHES = 12
LEAF = 400
FEWEST = 12
AUDITED = 200
AT_ONCE = 4_000
NEAR = 1e-12
HIT = "query long, id long, score double"


class Tree:
    """Centres of the nodes and where each node's children lie; node 0 is the root."""

    def __init__(self, sample: np.ndarray, fewest: int):
        self.centres, self.children = [sample.mean(0) if len(sample) else np.zeros(sample.shape[1])], {}
        rng, waiting = np.random.default_rng(0), [(0, sample)]
        while waiting:
            node, x = waiting.pop()
            if len(x) <= fewest:
                continue
            centres, side = parted(x, min(BRANCHES, -(-len(x) // fewest)), rng)
            if len(centres) > 1:
                self.children[node] = np.arange(len(centres)) + len(self.centres)
                self.centres += list(centres)
                waiting += [(child, x[side == i]) for i, child in enumerate(self.children[node].tolist())]
        self.centres = np.array(self.centres)

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        leaf, waiting = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if node not in self.children or not len(rows):
                leaf[rows] = node
                continue
            side = apart(x[rows], self.centres[self.children[node]]).argmin(1)
            waiting += [(child, rows[side == i]) for i, child in enumerate(self.children[node].tolist())]
        return leaf

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a query visits them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            while node in self.children:
                below = self.children[node]
                distance = apart(query[None], self.centres[below])[0]
                nearest = distance.argmin()
                for i in range(len(below)):
                    if i != nearest:
                        heappush(queue, (float(distance[i]), int(below[i])))
                node = int(below[nearest])
            yield node


def apart(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the part that is the same for all centres."""
    return (centres * centres).sum(1) - 2 * x @ centres.T


def parted(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centres by k-means, and the centre of each vector. Centres without vectors go."""
    centres = np.unique(x[rng.choice(len(x), k, replace=False)], axis=0)
    for _ in range(rounds):
        side = apart(x, centres).argmin(1)
        used, side = np.unique(side, return_inverse=True)
        centres = (side == np.arange(len(used))[:, None]).astype(float) @ x / np.bincount(side)[:, None]
    used, side = np.unique(apart(x, centres).argmin(1), return_inverse=True)
    return centres[used], side


def nearest(queries: np.ndarray, own: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(place of the query, ids, scores) of the ``k`` vectors nearest to each query, ties by id.
    Products of whole matrices may round equal vectors differently; so all that come near the
    last place are scored again one by one."""
    rough = queries @ x.T
    rough[own[:, None] == ids[None, :]] = -np.inf
    for i, sims in enumerate(rough):
        last = np.partition(sims, -k)[-k] if len(sims) > k else -np.inf
        at = np.flatnonzero((sims >= last - NEAR) & (sims > -np.inf))
        scores = (x[at] * queries[i]).sum(1)
        top = np.lexsort((ids[at], -scores))[:k]
        yield i, ids[at][top], scores[top]


def hits(found: list[tuple], query: np.ndarray) -> pa.Table:
    return pa.table({"query": np.repeat(query[[f[0] for f in found]], [len(f[1]) for f in found]) if found else np.zeros(0, int),
                     "id": np.concatenate([f[1] for f in found]) if found else np.zeros(0, int),
                     "score": np.concatenate([f[2] for f in found]) if found else np.zeros(0)})


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query, with their ``rank``."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def prepared(rows: DataFrame) -> DataFrame:
    """(id, asks, dimension, vector) of the rows (id, asks, vector) with a usable vector, at length 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(2))
            for size in pc.unique(sizes):
                part = batch.filter(pc.equal(sizes, size))
                kept, x = unit_vectors(part.column(2))
                at = pa.array(kept, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(at), part.column(1).take(at), pa.array([size.as_py()] * len(x), pa.int32()),
                     pa.array([v.tobytes() for v in x], pa.binary())], ["id", "asks", "dimension", "vector"])

    return importable(rows.where("id IS NOT NULL AND size(vector) > 0")).mapInArrow(
        run, "id long, asks boolean, dimension int, vector binary")


def some(rows: DataFrame, n: int, total: int) -> pa.Table:
    """About ``n`` of ``total`` rows (all, if there are no more), chosen by a hash."""
    return rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(total)) < n).select("id", "vector").toArrow()


def truth(index: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """The nearest of a few queries among all vectors."""
    query, x = sample.column("id").to_numpy(), vectors_of(sample.column("vector").combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(nearest(x, query, vectors_of(batch.column(1)), batch.column(0).to_numpy(), k))
            yield from hits(found, query).to_batches()

    return best(importable(index.select("id", "vector")).mapInArrow(run, HIT), k)


def calibrated(tree: Tree, rows: dict[int, int], sample: pa.Table, wanted: dict[int, list[int]],
               recall: float) -> int:
    """Fewest leaves to visit for the wanted share of true neighbours to lie in them."""
    needed = []
    for query, vector in zip(sample.column("id").to_pylist(), vectors_of(sample.column("vector").combine_chunks())):
        left = list(wanted.get(query, []))
        for visits, leaf in enumerate((leaf for leaf in tree.best_first(vector) if leaf in rows), 1):
            needed += [visits] * left.count(leaf)
            left = [n for n in left if n != leaf]
            if not left:
                break
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def search(index: DataFrame, queries: DataFrame, k: int, recall: float) -> DataFrame:
    """(query, id, score, rank) for vectors of one dimension, (id, vector) each."""
    total = index.count()
    sample = vectors_of(some(index, SAMPLE, total).column("vector").combine_chunks())
    tree = Tree(sample, max(FEWEST, LEAF * len(sample) // total))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaves_of(vectors_of(batch.column(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "vector", "leaf"])

    placed = materialize(importable(index.select("id", "vector")).mapInArrow(place, "id long, vector binary, leaf long"),
                         "vector-leaves")
    rows = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}
    audited = some(queries, AUDITED, queries.count())
    wanted = {}
    for r in truth(placed, audited, k).join(placed.select("id", "leaf"), "id").select("query", "leaf").collect():
        wanted.setdefault(r.query, []).append(r.leaf)
    visits = calibrated(tree, rows, audited, wanted, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, vector in zip(batch.column(0).to_pylist(), vectors_of(batch.column(1))):
                leaves, met = [], 0
                for leaf in tree.best_first(vector):
                    if leaf in rows:
                        leaves.append(leaf)
                        met += rows[leaf]
                        if len(leaves) >= visits and met > k:
                            break
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(leaves)), pa.array(leaves)], ["id", "leaf"])

    visited = materialize(importable(queries.select("id", "vector")).mapInArrow(visit, "id long, leaf long"), "leaf-visits")
    # The vectors of a leaf and the queries that visit it are dealt to parts of a bounded size.
    # There is a row for each leaf of the tree, so this table is small.
    parts = F.broadcast(visited.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / AT_ONCE).alias("askers")).join(
        placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / AT_ONCE).alias("parts")), "leaf"))
    own, other = F.pmod(F.xxhash64("id"), "parts"), F.explode(F.sequence(F.lit(0), F.col("askers") - 1))
    held = placed.join(parts, "leaf").select("leaf", own.alias("part"), other.alias("asker"), "id", "vector")
    own, other = F.pmod(F.xxhash64("id"), "askers"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asked = visited.join(queries, "id").join(parts, "leaf").select(
        "leaf", other.alias("part"), own.alias("asker"), "id", "vector")

    def compare(queries: pa.Table, held: pa.Table) -> pa.Table:
        if not queries.num_rows or not held.num_rows:
            return hits([], np.zeros(0, np.int64))
        ids, x = held.column("id").to_numpy(), vectors_of(held.column("vector").combine_chunks())
        query, asking, found = queries.column("id").to_numpy(), vectors_of(queries.column("vector").combine_chunks()), []
        for first in range(0, len(query), 256):
            block = slice(first, first + 256)
            found += [(i + first, *rest) for i, *rest in nearest(asking[block], query[block], x, ids, k)]
        return hits(found, query)

    group = ["leaf", "part", "asker"]
    return best(importable(asked).groupBy(*group).cogroup(held.groupBy(*group)).applyInArrow(compare, HIT), k)


def nearest_vectors(rows: DataFrame, asks: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5,
                    recall: float = 0.98) -> DataFrame:
    """For each row that ``asks``, the ``k`` rows of the highest cosine: (``query_id``, ``rank`` from 1,
    ``key``, ``score``), ties to the smaller key. With fewer other rows, all of them.

    Similarities are computed in double precision, and only between vectors of the same
    dimension. Vectors that are null, empty, zero or hold null or non-finite numbers take no
    part, nor do rows without a key. Rows that share a key are never each other's neighbours;
    if they ask, the least vector does. The leaves visited hold a share of ``recall`` of the true
    neighbours of about ``AUDITED`` queries. Other columns are ignored."""
    usable = materialize(prepared(rows.select(F.col(key).cast("long").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"),
                                              F.col(vector).alias("vector"))), "unit-vectors")
    place = F.dense_rank().over(Window.partitionBy("dimension", "vector").orderBy("id"))
    index = materialize(usable.withColumn("place", place).where(F.col("place") <= k + 1)
                        .groupBy("dimension", "vector", "id").agg(F.lit(1)), "vector-index")
    queries = materialize(usable.where("asks").groupBy("id").agg(F.min(F.struct("dimension", "vector")).alias("v"))
                          .select("id", "v.*"), "queries")
    found = None
    for size in sorted(r.dimension for r in queries.select("dimension").distinct().collect()):
        part = search(*[t.where(F.col("dimension") == size).drop("dimension") for t in (index, queries)], k, recall)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = rows.sparkSession.createDataFrame([], f"{HIT}, rank int")
    return found.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score")


def searched_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
