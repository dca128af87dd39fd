"""Bounded-memory summaries: distinct tailors per project, price quantiles
per item (``percentile_approx``, a quantile sketch per item) and the fabrics
that dominate the movement ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.sources.tables import distinct_rows

# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Heavy-hitter cut: fabrics at or above 1% of movements are always reported,
# those below 0.5% never; the cut sits between the two.
HEAVY_SHARE = 0.0075


def approx_distinct_tailors_per_project(assignments: DataFrame) -> DataFrame:
    """Distinct tailors per project, counted in two aggregation steps: the
    (project, tailor) pairs are made distinct (combined map-side, spilled to
    disk when large), then counted per project. No step holds a per-project
    set, so memory per project is a single counter, and the count is exact.

    A HyperLogLog sketch (``approx_count_distinct``) would ship one register
    array per project and map task and is not exact for small sets: with a
    handful of tailors per project, one extra counted tailor is already more
    than a 10% error."""
    pairs = (assignments.where(F.col("project_id").isNotNull())
             .select("project_id", "tailor_id").distinct())
    return pairs.groupBy("project_id").agg(F.count("tailor_id").cast("double").alias("tailors_est"))


def approx_purchase_price_quantiles(purchases: DataFrame) -> DataFrame:
    lines = distinct_rows(purchases, "item", "price").where(F.col("item").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (lines.groupBy("item").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("item", "lines", F.col("_q")[0].alias("median_price"), F.col("_q")[1].alias("p90_price")))


def approx_fabric_heavy_hitters(inventory: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Fabrics whose share of distinct movements is at least ``share``.

    The movements are first made distinct by id (one shuffle on a nearly
    unique key); the per-fabric counts are then combined map-side, so even a
    fabric holding a third of all rows sends one partial count per task. The
    shares reported are exact, which is within any error bound."""
    per = distinct_rows(inventory, "fabric_type").groupBy("fabric_type").agg(F.count(F.lit(1)).alias("_c"))
    # One row, from the same counts: Spark reuses their shuffle.
    total = per.agg(F.sum("_c").alias("_n"))
    return (per.where(F.col("fabric_type").isNotNull()).crossJoin(total).select("fabric_type", (F.col("_c") / F.col("_n")).alias("share_est"))
            .where(F.col("share_est") >= share))
