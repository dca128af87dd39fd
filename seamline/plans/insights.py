"""Estimates and models: sketch-based summaries of the ledgers, the tailor
segment models and the forecast of late work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seamline.operators import lateness, segments, sketches
from seamline.plans import AS_OF
from seamline.sources.tables import read_table


def approx_distinct_tailors_per_project(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tailors per project, a few KB of state each."""
    return sketches.approx_distinct_tailors_per_project(read_table(spark, root, "assignments"))


def approx_purchase_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile line price per item."""
    return sketches.approx_purchase_price_quantiles(read_table(spark, root, "purchases"))


def approx_fabric_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Fabrics holding at least about 1% of all movements, with their share."""
    return sketches.approx_fabric_heavy_hitters(read_table(spark, root, "inventory"))


def tailor_segments(spark: SparkSession, root: str) -> DataFrame:
    """Three working segments of the roster from its attributes."""
    return segments.tailor_segments(read_table(spark, root, "roster"))


def predict_tailor_segment(spark: SparkSession, root: str) -> DataFrame:
    """The hand-given roster segment, learned and applied to every line."""
    return segments.predict_tailor_segment(read_table(spark, root, "roster"))


def predict_late_work(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Work now in tailors' hands with the learned chance that it misses its deadline."""
    return lateness.predict_late_work(*(read_table(spark, root, t) for t in (
        "assignment_log", "assignments", "projects")), as_of)
