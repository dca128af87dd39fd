"""Near-duplicate vectors by NN-descent.

Rows with the same vector count as one vector. A neighbour graph starts from a few
random-hyperplane trees: vectors of a leaf are compared and keep their nearest. It is then
refined in rounds: the neighbours of a vector, in both directions, are compared with each
other, and every vector keeps the nearest it has met, until few lists change. Edges at the
wanted similarity are the links, and vectors that links connect form a group.

A list full of links is saturated: there may be more. While there are such lists, all are
made anew from vectors outside the own group, so that they reach past it however large it
is, and groups that turn out to be linked are joined. Links within a group are then counted
by comparing all its pairs in blocks; only counts leave a block. At last the links of some vectors are searched among all
rows, and while too many are missed, new trees are added and the search goes on with longer lists."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import acos, ceil, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamline.llm.graph import components
from seamline.llm.workers import importable
from seamline.operators.common import materialize

NEIGHBOURS = 8
TREES = 8
LEAF = 128
APART = 0.001
BLOCK = 256
ROUNDS = 4
AUDITED = 256
SMALL = 8
EDGE = "a long, b long, sim double"


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a finite vector other than zero, and these at length 1."""
    rows, vectors = [], []
    for i, v in enumerate(column.to_pylist()):
        if v and None not in v:
            rows.append(i)
            vectors.append(v)
    if not rows:
        return np.zeros(0, int), np.zeros((0, 1))
    rows, x = np.array(rows), np.array(vectors, float)
    with np.errstate(all="ignore"):
        top = np.abs(x).max(1, keepdims=True)
        x = x / top + 0.0  # no negative zeros, so that equal vectors have equal bytes
        x /= np.sqrt((x * x).sum(1, keepdims=True))
    good = np.isfinite(x).all(1) & np.isfinite(top[:, 0])
    return rows[good], x[good]


def vectors_of(column: pa.Array) -> np.ndarray:
    """Matrix of a column of vectors kept as bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def cosines(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Similarities of all rows of ``x`` and ``y``. The last bits of a matrix product depend on what
    else is in the matrix; so those next to ``least`` are computed one by one, the same everywhere."""
    sim = x @ y.T
    i, j = np.nonzero(np.abs(sim - least) < 1e-9)
    sim[i, j] = (x[i] * y[j]).sum(1)
    return sim


def by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that all vectors (third column) of one have the same dimension."""
    for batch in batches:
        column = batch.column(2)
        sizes = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
        for size in pc.unique(sizes):
            yield batch.filter(pc.equal(sizes, size))


def prepared(rows: DataFrame, vector: str, label: str) -> DataFrame:
    """(node, label, vector) of the rows that can have links. Labels are told apart by the
    dimension of their vectors too, as only vectors of the same dimension can be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_dimension(batches):
            kept, x = unit_vectors(batch.column(2))
            at = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array([v.tobytes() for v in x], pa.binary())],
                ["node", "label", "vector"])

    source = rows.where(F.col(label).isNotNull() & (F.size(vector) > 0)).select(
        "node", F.xxhash64(label, F.size(vector)).alias("label"), vector)
    return importable(source).mapInArrow(run, "node long, label long, vector binary")


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(label, vector, node, copies): the rows of a label with the same vector as one, under
    their smallest node."""
    return vectors.groupBy("label", "vector").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies"))


def nearest(a: np.ndarray, b: np.ndarray, sim: np.ndarray, k: int) -> pa.Table:
    """The ``k`` most similar ``b`` of each ``a``."""
    order = np.lexsort((b, -sim, a))
    a, b, sim = a[order], b[order], sim[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b, sim = a[new], b[new], sim[new]
    first = np.searchsorted(a, a)
    top = np.arange(len(a)) - first < k
    return pa.table({"a": a[top], "b": b[top], "sim": sim[top]})


def best_lists(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each ``a`` among its edges."""
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.col("sim").desc(), "b"))
    unique = edges.groupBy("a", "b").agg(F.max("sim").alias("sim"))
    return unique.withColumn("place", place).where(F.col("place") <= k).drop("place")


def forest(rows: int, least: float) -> tuple[int, int]:
    """Depth and number of the trees for a label of so many ``rows``. Leaves hold about ``LEAF``
    of them. There are ``TREES`` trees, or as many more as it takes for two vectors at cosine
    ``least`` to be apart in all of them with a chance of ``APART`` at most."""
    depth = max(0, ceil(log2(rows / LEAF)))
    if not depth:
        return 0, 1
    together = (1 - acos(max(-1.0, min(1.0, least))) / pi) ** depth
    return depth, TREES if together == 1 else max(TREES, ceil(log(APART) / log1p(-together)))


def tree_edges(vectors: DataFrame, labels: DataFrame, seed: int, least: float, k: int) -> DataFrame:
    """Each vector's nearest of other groups within its leaf of every tree. A leaf that stays large, since
    its vectors are all alike, is dealt to parts, differently in every tree."""
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_dimension(batches):
            forests = np.array([forest(n, least) for n in batch.column(4).to_pylist()]).reshape(-1, 2)
            for depth, trees in np.unique(forests, axis=0).tolist():
                part = batch.filter(pa.array((forests == (depth, trees)).all(1)))
                x = vectors_of(part.column(2))
                planes = np.random.default_rng((seed, depth)).standard_normal((trees, x.shape[1], depth))
                for tree in range(trees):
                    side = (x @ planes[tree] > 0) @ (1 << np.arange(depth))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:4], pa.array(side.astype(np.int64) * trees + tree)], [*part.schema.names[:4], "leaf"])

    in_leaf = importable(vectors.join(labels, "label").select("node", "label", "vector", "component", "rows")).mapInArrow(
        leaves, "node long, label long, vector binary, component long, leaf long")
    sizes = (in_leaf.groupBy("label", "leaf").agg(F.ceil(F.count(F.lit(1)) / (4 * LEAF)).alias("parts")))
    dealt = in_leaf.join(sizes, ["label", "leaf"]).withColumn("part", F.pmod(F.xxhash64("node", "leaf"), F.col("parts")))

    def compare(table: pa.Table) -> pa.Table:
        node, x = table.column("node").to_numpy(), vectors_of(table.column("vector").combine_chunks())
        group = table.column("component").to_numpy()
        sim = np.where(group[:, None] == group[None, :], -2, cosines(x, x, least))
        most = min(k, len(node) - 1)
        top = np.argpartition(-sim, most - 1, axis=1)[:, :most] if most else np.zeros((len(node), 0), int)
        sims = np.take_along_axis(sim, top, 1).ravel()
        other = sims > -2
        return pa.table({"a": np.repeat(node, most)[other], "b": node[top].ravel()[other], "sim": sims[other]})

    return dealt.select("label", "leaf", "part", "node", "vector", "component").groupBy("label", "leaf", "part").applyInArrow(compare, EDGE)


def neighbours_of_neighbours(graph: DataFrame, vectors: DataFrame, least: float, k: int) -> DataFrame:
    """Edges between groups found by comparing the neighbours of every vector with each other.
    Of the vectors that name it as a neighbour, a vector brings its ``k`` nearest."""
    back = best_lists(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "sim"), k)
    around = graph.unionByName(back).select("a", "b").distinct()
    groups = (around.join(vectors.select(F.col("node").alias("b"), "component", "vector"), "b").groupBy("a")
              .agg(F.collect_list(F.struct("b", "component", F.hex("vector").alias("vector"))).alias("near"))
              .select(F.col("near.b").alias("nodes"), F.col("near.component").alias("groups"),
                      F.array_join("near.vector", "").alias("vectors")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, sims = [], [], []
            for nodes, group, text in zip(*(c.to_pylist() for c in batch.columns)):
                x = np.frombuffer(bytes.fromhex(text), np.float64).reshape(len(nodes), -1)
                nodes, group = np.array(nodes), np.array(group)
                i, j = np.nonzero(group[:, None] != group[None, :])
                a.append(nodes[i])
                b.append(nodes[j])
                sims.append(cosines(x, x, least)[i, j])
            if a:
                yield from nearest(np.concatenate(a), np.concatenate(b), np.concatenate(sims), k).to_batches()

    return importable(groups).mapInArrow(compare, EDGE)


def descend(start: DataFrame, vectors: DataFrame, least: float, k: int, known: DataFrame | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Refine a neighbour graph until under one edge in a thousand is new. The edges of
    ``known`` lead to more neighbours, but are not part of the graph."""
    graph = materialize(best_lists(start, k), "neighbours")
    for _ in range(rounds):
        paths = graph if known is None else graph.unionByName(known)
        better = materialize(best_lists(graph.unionByName(neighbours_of_neighbours(paths, vectors, least, k)), k), "neighbours")
        new = better.join(graph, ["a", "b"], "left_anti").count()
        graph = better
        if new * 1000 <= graph.count():
            break
    return graph


def linked_groups(vectors: DataFrame, groups: DataFrame | None, graph: DataFrame | None, labels: DataFrame,
                  seeds: Iterator[int], least: float, k: int) -> tuple[DataFrame, DataFrame]:
    """``groups`` (node, component) joined by all links found between them, and the last
    neighbour graph. Ends when no vector's list of other groups' vectors is full of links."""
    while True:
        if groups is None:
            placed = vectors.withColumn("component", F.col("node"))
        else:
            placed = materialize(vectors.join(groups, "node", "left")
                                 .withColumn("component", F.coalesce("component", "node")), "grouped-vectors")
        graph = descend(tree_edges(placed, labels, next(seeds), least, k), placed, least, k, graph)
        links = graph.where(F.col("sim") >= least).select("a", "b")
        if groups is not None:
            if links.isEmpty():
                return groups, graph
            links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = materialize(components(links), "linked-vectors")
        lists = graph.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.min("sim").alias("low"))
        if lists.where((F.col("n") >= k) & (F.col("low") >= least)).isEmpty():
            return groups, graph


def link_counts(groups: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """(node, n_links) within groups (node, component), compared block by block: the rows that
    hold the other vectors linked to a vector."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = (groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        node, x = table.column("node").to_numpy(), vectors_of(table.column("vector").combine_chunks())
        near = cosines(x, x, least) >= least
        np.fill_diagonal(near, False)
        if key[1].as_py() != key[2].as_py():  # pairs within a block are another unit's
            own = table.column("own").to_numpy()
            near &= own[:, None] != own[None, :]
        return pa.table({"node": node, "n": near @ table.column("copies").to_numpy()})

    return (importable(dealt.join(vectors.select("node", "vector", "copies"), "node")).groupBy("component", "i", "j")
            .applyInArrow(compare, "node long, n long").groupBy("node").agg(F.sum("n").alias("n_links")))


def audit(vectors: DataFrame, groups: DataFrame, counts: DataFrame, least: float) -> float:
    """Share of its true links that was found, averaged over vectors with links. Up to ``AUDITED``
    vectors each of large groups, of groups of up to ``SMALL`` vectors, and without a group are
    compared with all rows. Large groups have a share of their own; the lower one is returned.
    Missed pairs have no group, so the last two kinds are one, each weighted by its size."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    kind = F.when(F.col("size") > SMALL, 0).when(F.col("size") > 1, 1).otherwise(2)
    marked = (vectors.join(groups.join(sizes, "component").join(counts, "node"), "node", "left")
              .select("node", "label", "vector", F.coalesce("n_links", F.lit(0)).alias("n_links"), kind.alias("kind")))
    totals = {r.kind: r["count"] for r in marked.groupBy("kind").count().collect()}
    if not totals:
        return 1.0
    sample = pa.concat_tables(marked.where(F.col("kind") == k).orderBy(F.xxhash64("node"), "node").limit(AUDITED).toArrow()
                              for k in totals)
    label, node = sample.column("label").to_numpy(), sample.column("node").to_numpy()
    sizes = pc.binary_length(sample.column("vector")).to_numpy()
    sought = {n: (np.flatnonzero(sizes == n), vectors_of(sample.column("vector").filter(pa.array(sizes == n)).combine_chunks()))
              for n in set(sizes.tolist())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(node), np.int64)
        for batch in by_dimension(batches):
            size = len(batch.column(2)[0].as_py())
            if size in sought:
                at, x = sought[size]
                near = cosines(vectors_of(batch.column(2)), x, least) >= least
                near &= batch.column(1).to_numpy()[:, None] == label[None, at]
                near &= batch.column(0).to_numpy()[:, None] != node[None, at]
                total[at] += batch.column(3).to_numpy() @ near
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "n"])

    true = np.zeros(len(node))
    for r in (importable(vectors.select("node", "label", "vector", "copies")).mapInArrow(run, "place long, n long")
              .groupBy("place").agg(F.sum("n").alias("n")).collect()):
        true[r.place] = r.n
    kinds, found = sample.column("kind").to_numpy(), sample.column("n_links").to_numpy()
    weight = np.array([totals[k] / (kinds == k).sum() for k in kinds.tolist()]) * (true > 0)
    share = np.minimum(1, found / np.maximum(true, 1))
    return min((float(np.average(share[part], weights=weight[part])) for part in (kinds == 0, kinds > 0)
                if weight[part].any()), default=1.0)


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.93, k: int = NEIGHBOURS, recall: float = 0.98, passes: int = 6) -> DataFrame:
    """One row per row of ``rows``: ``key``, ``n_links`` (other rows of the same label with
    cosine of ``least`` or more), ``component_id`` (smallest key reachable over links) and ``kept``
    (the row with that key; one row where several share it).

    Null labels and vectors that are null, empty, zero or hold null or non-finite numbers have no
    links, nor have vectors of different dimensions with each other. Similarities are computed in double precision. Trees are added and lists doubled until the
    audit finds ``recall`` of the links; if ``passes`` passes don't suffice, an error is raised. Other columns are ignored."""
    spark = rows.sparkSession
    named = materialize(rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
                        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    usable = materialize(prepared(named, "vector", "label"), "unit-vectors")
    vectors = materialize(distinct_vectors(usable), "distinct-vectors")
    labels = materialize(vectors.groupBy("label").agg(F.count(F.lit(1)).alias("rows")), "label-sizes")
    if labels.isEmpty():
        found = spark.createDataFrame([], "node long, component long, n_links long")
    else:
        groups, graph, seeds = None, None, count()
        for turn in range(passes):
            groups, graph = linked_groups(vectors, groups, graph, labels, seeds, least, k << turn)
            counts = materialize(link_counts(groups, vectors, least), "link-counts")
            share = audit(vectors, groups, counts, least)
            if share >= recall:
                break
        else:
            raise RuntimeError(f"After {passes} passes only {share:.1%} of the links are found, not {recall:.1%}")
        linked = groups.join(counts.where("n_links > 0"), "node")
        each = vectors.join(linked, "node", "left").select(
            "label", "vector", F.coalesce("component", "node").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        found = materialize(usable.join(each, ["label", "vector"]).select("node", "component", "n_links"), "row-links")
    joined = named.select("id", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = joined.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "node")).alias("first"))
    return joined.join(first, "component").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("first.id").alias("component_id"), (F.col("first.node") == F.col("node")).alias("kept"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of near-duplicates and its group."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
