"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.operators.common import materialize


def components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) with the smallest node it is connected to, as
    (node, component).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows. The graph
    turns into stars in a few rounds, whatever its shape. A round never gathers a
    node's neighbours: minima are aggregated before the shuffle and joined back, and
    each round is written to the shared folder, so a lost executor costs that round
    only."""
    now = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "edges")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        wide = (both.where("b > a").join(lowest, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct())
        wide = materialize(wide, "edges")
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        now = wide.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        now = materialize(now.select("e.a", "e.b").where("a != b").distinct(), "edges")
        sums = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if sums == state:
            break
        state = sums
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
