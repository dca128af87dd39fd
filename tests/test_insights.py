"""Estimates against exact answers, and the segment model's fit."""

import math
import os

import numpy as np
import pandas as pd

from seamline.plans import insights
from tests.compare import data_root


def test_distinct_tailors_within_bound(spark):
    root = data_root("odd")
    a = pd.read_parquet(os.path.join(root, "assignments.parquet"))
    exact = a.dropna(subset=["project_id"]).groupby("project_id")["tailor_id"].nunique()
    got = insights.approx_distinct_tailors_per_project(spark, root).toPandas().set_index("project_id")["tailors_est"]
    assert set(got.index) == set(exact.index)
    assert ((got - exact.reindex(got.index)).abs() <= 0.1 * exact.reindex(got.index)).all()


def test_price_quantiles_within_rank_bound(spark):
    root = data_root("odd")
    p = pd.read_parquet(os.path.join(root, "purchases.parquet")).drop_duplicates("id").dropna(subset=["item", "price"])
    q = insights.approx_purchase_price_quantiles(spark, root).toPandas().set_index("item")
    assert set(q.index) == set(p["item"].unique())
    for item, g in p.groupby("item"):
        v = np.sort(g["price"].astype(float).to_numpy())
        n = len(v)
        assert q.loc[item, "lines"] == n
        for frac, col in [(0.5, "median_price"), (0.9, "p90_price")]:
            ranks = np.nonzero(v == q.loc[item, col])[0] + 1
            assert len(ranks) and np.abs(ranks - math.ceil(frac * n)).min() <= 0.01 * n


def test_heavy_hitters_bounds(spark):
    root = data_root("odd")
    inv = pd.read_parquet(os.path.join(root, "inventory.parquet")).drop_duplicates("id")
    share = inv["fabric_type"].value_counts(dropna=True) / len(inv)
    got = insights.approx_fabric_heavy_hitters(spark, root).toPandas().set_index("fabric_type")["share_est"]
    assert all(f in got.index for f, s in share.items() if s >= 0.01)
    assert all(share.get(f, 0) >= 0.005 for f in got.index)
    assert ((got - share.reindex(got.index)).abs() <= 0.001).all()


def test_segment_model_fits_hand_labels(spark):
    root = data_root("odd")
    r = pd.read_parquet(os.path.join(root, "roster.parquet"))
    pred = insights.predict_tailor_segment(spark, root).toPandas()
    assert sorted(pred["row_no"]) == sorted(r["row_no"])
    assert set(pred["segment"]) <= set(r["cluster_label"].dropna())
    lab = pred.merge(r[["row_no", "cluster_label"]], on="row_no").dropna(subset=["cluster_label"])
    assert (lab["segment"] == lab["cluster_label"]).mean() >= 0.85


def test_segments_cover_every_line(spark):
    root = data_root("odd")
    seg = insights.tailor_segments(spark, root).toPandas()
    assert len(seg) == len(pd.read_parquet(os.path.join(root, "roster.parquet")))
    assert set(seg["segment"]) <= {0, 1, 2}


def test_segment_model_held_out_accuracy(spark):
    """Hide the label of every fourth labelled line, train on the rest and
    score the hidden ones."""
    from pyspark.sql import functions as F

    from seamline.operators import segments
    from seamline.sources.tables import read_table

    roster = read_table(spark, data_root("sf0.01"), "roster")
    hidden = roster.where("cluster_label IS NOT NULL AND row_no % 4 = 0").select("row_no", "cluster_label")
    masked = roster.withColumn("cluster_label", F.when(F.col("row_no") % 4 == 0, F.lit(None).cast("string"))
                               .otherwise(F.col("cluster_label")))
    pred = segments.predict_tailor_segment(masked).join(hidden, "row_no")
    n = pred.count()
    right = pred.where("segment = cluster_label").count()
    assert n > 20 and right / n >= 0.8


def test_segments_follow_the_roster_segments(spark):
    """The three k-means groups should largely reproduce the roster's own
    segment ids (under the best matching of labels)."""
    import itertools

    root = data_root("sf0.01")
    seg = insights.tailor_segments(spark, root).toPandas()
    given = pd.read_parquet(os.path.join(root, "roster.parquet"))[["row_no", "cluster_id"]].dropna()
    both = seg.merge(given, on="row_no")
    best = max(int((both["segment"].map(dict(zip(range(3), perm))) == both["cluster_id"]).sum())
               for perm in itertools.permutations(range(3)))
    assert best / len(both) >= 0.6
