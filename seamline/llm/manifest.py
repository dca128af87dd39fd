"""A Merkle tree over a dataset, to check rows one by one against a single digest.

Every row is a leaf: the SHA-256 of its fields. The leaves of each group, in the order of
their keys, are joined by threes into parents until one digest remains, and the groups'
digests likewise make the root of the dataset. Whoever holds the root can check any row
with the row's siblings alone.

A parent is the digest of its children one after the other. It keeps a copy of the hash
state before each of them, so when a child is replaced, its new digest and the siblings to
its right are all that is hashed again.

Trees are cut into blocks of ``3 ** height`` neighbouring nodes. The blocks of a level are
worked on side by side, whatever the size of a group; one digest of each goes on to the
next level. On the way back, each block is handed the siblings above it."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.workers import importable
from seamline.operators.common import materialize, with_running

FANOUT = 3
HEIGHT = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, place long, size long, digest string"
PATHS = "tree string, place long, path array<struct<left:string,right:string>>"


def leaf(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def levels_of(size: int) -> int:
    """Levels between ``size`` leaves and their root."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


class Block:
    """Neighbouring nodes of a tree and their parents, up to ``height`` levels of them."""

    def __init__(self, digests: list[str], size: int, height: int):
        self.rows, self.states = [[d.encode() for d in digests]], []
        for _ in range(min(height, levels_of(size))):
            below, parents, states = self.rows[-1], [], []
            for first in range(0, len(below), FANOUT):
                state = sha256()
                for child in below[first:first + FANOUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.rows.append(parents)

    def way_up(self, at: int):
        """For each level above node ``at``: its siblings to the left and to the right, and its
        parent's state before it."""
        for row, states in zip(self.rows, self.states):
            first = at - at % FANOUT
            yield b"".join(row[first:at]), b"".join(row[at + 1:first + FANOUT]), states[at]
            at //= FANOUT


def by_block(nodes: DataFrame, height: int):
    """Grouped by tree and block in one value: rows that lie together by tree alone are dealt anew."""
    return importable(nodes).groupBy(F.struct("tree", F.expr(f"place div {FANOUT ** height} AS place")))


def tops(nodes: DataFrame, height: int) -> DataFrame:
    """One node for each block of ``nodes``. A tree that has come down to one node keeps it."""
    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table.column("size")[0].as_py()
        block = Block(table.column("digest").to_pylist(), size, height)
        return pa.table({"tree": table.column("tree")[:1], "place": [table.column("place")[0].as_py() // FANOUT ** height],
                         "size": [-(-size // FANOUT ** height)], "digest": [block.rows[-1][0].decode()]})

    return materialize(by_block(nodes.select("tree", "place", "size", "digest"), height).applyInArrow(top, NODE), "tree-level")


def climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes``, and above them the levels of block tops up to one node for each tree."""
    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(tops(levels[-1], height))
    return levels


def with_paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with the siblings on their way to the root, given those of their blocks' tops."""
    def paths(nodes: pa.Table, top: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        block = Block(nodes.column("digest").to_pylist(), nodes.column("size")[0].as_py(), height)
        rest = top.column("path")[0].as_py()
        steps = [[{"left": left.decode(), "right": right.decode()} for left, right, _ in block.way_up(i)] + rest
                 for i in range(nodes.num_rows)]
        return pa.table({"tree": nodes.column("tree"), "place": nodes.column("place"),
                         "path": pa.array(steps, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))})

    return materialize(by_block(nodes.select("tree", "place", "size", "digest"), height)
                       .cogroup(above.groupBy(F.struct("tree", "place"))).applyInArrow(paths, PATHS), "tree-paths")


def paths_above(levels: list[DataFrame], last: DataFrame, height: int) -> DataFrame:
    """Paths of the tops of the lowest blocks, given the path of each tree's last node."""
    for nodes in reversed(levels[1:-1]):
        last = with_paths(nodes, last, height)
    return last


def folded(leaves: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``leaves`` with a digest of their siblings up to the root (``proof_sha256``) and the root
    that follows from their digest ``received`` and these siblings (``folded_root``)."""
    def fold(leaves: pa.Table, top: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        block = Block(leaves.column("digest").to_pylist(), leaves.column("size")[0].as_py(), height)
        higher = []
        for step in top.column("path")[0].as_py():
            left, right = step["left"].encode(), step["right"].encode()
            higher.append((left, right, sha256(left)))
        proofs, roots = [], []
        for i, digest in enumerate(leaves.column("received").to_pylist()):
            proof, digest = sha256(), digest.encode()
            for steps in (block.way_up(i), higher):
                for left, right, before in steps:
                    proof.update(left + right)
                    state = before.copy()
                    state.update(digest + right)
                    digest = state.hexdigest().encode()
            proofs.append(proof.hexdigest())
            roots.append(digest.decode())
        return pa.table({"key": leaves.column("key"), "leaf": leaves.column("digest"),
                         "subroot": pa.repeat(top.column("subroot")[0], len(roots)), "proof_sha256": proofs,
                         "folded_root": roots})

    key = leaves.schema["key"].dataType.simpleString()
    return by_block(leaves, height).cogroup(above.groupBy(F.struct("tree", "place"))).applyInArrow(
        fold, f"key {key}, leaf string, subroot string, proof_sha256 string, folded_root string")


def checked_rows(rows: DataFrame, received: dict[str, str] | None = None, key: str = "doc_id", group: str = "source",
                 fields: tuple[str, ...] = FIELDS, height: int = HEIGHT) -> DataFrame:
    """One row for each of ``rows``: ``key``, its ``leaf``, the ``subroot`` of its ``group``, the
    ``root`` of the dataset, ``proof_sha256`` (digest of the siblings that prove the row) and
    whether the row as received is ``verified``: ``folded_root``, the root that follows from it,
    equals ``root``.

    ``received`` names the columns that hold fields as they arrived, by field; without an entry a
    field arrived as it was. Groups are ordered by their text in UTF-8, null first, and rows within
    them by key, null first; rows with the same key by their leaf. Repeated rows are leaves of
    their own. Of an empty table there is nothing to check. Other columns are ignored."""
    arrived = [F.col((received or {}).get(f, f)) for f in fields]
    own = leaf([F.col(f) for f in fields])
    changed = F.lit(False)
    for field, now in zip(fields, arrived):
        changed |= ~now.eqNullSafe(F.col(field))
    placed = with_running(
        rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"),
                    F.col(key).alias("key"), own.alias("digest"), F.when(changed, leaf(arrived)).alias("received")),
        ["tree"], [F.col("key"), F.col("digest"), F.col("received")])
    placed = materialize(placed.withColumn("received", F.coalesce("received", "digest")), "leaves")
    sizes = placed.groupBy("tree").agg(F.max("position").alias("size"))
    leaves = placed.join(sizes, "tree").withColumn("place", F.col("position") - 1)

    groups = climb(leaves, height)
    ordered = materialize(with_running(groups[-1].select(F.col("tree").alias("group"), "digest"), [], [F.col("group")]),
                          "subroots")
    subroots = ordered.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("place"),
                              F.lit(ordered.count()).cast("long").alias("size"), "digest", "group")
    whole = climb(subroots, height)
    root = whole[-1].select(F.col("digest").alias("root"))
    top = rows.sparkSession.createDataFrame([("", 0, [])], PATHS)
    paths = with_paths(subroots, paths_above(whole, top, height), height) if len(whole) > 1 else top
    last = subroots.join(paths, ["tree", "place"]).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path")
    above = paths_above(groups, last, height).join(
        subroots.select(F.col("group").alias("tree"), F.col("digest").alias("subroot")), "tree")
    return (folded(leaves, above, height).crossJoin(F.broadcast(root))
            .select(F.col("key").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
