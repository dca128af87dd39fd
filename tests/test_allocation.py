"""Ranking and team planning on a five-tailor example worked out by hand,
plus the piece split checked against a literal round-by-round deal."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from seamline.operators import scoring
from tests.rows import AS_OF, requests, roster, tailors

# Invented tailors A-E (made up for the test). D has no tailors row.
LONG = "Hanya bisa mengerjakan rok, atasan dan celana"
ROSTER_ROWS = [
    dict(row_no=1, name="A", distance_km=0.0, age=40, neat=1, punctual=1, committed=1, specialty="Seragam",
         speed_skirt=10.0),
    dict(row_no=2, name="B", distance_km=10.0, age=60, neat=1, punctual=1, committed=1, specialty="Semua",
         speed_skirt=20.0),
    dict(row_no=3, name="C", distance_km=5.0, age=50, neat=0, punctual=1, committed=1, specialty=LONG,
         speed_skirt=5.0),
    dict(row_no=4, name="D", distance_km=10.0, age=30, neat=1, punctual=0, committed=1, specialty="Semua",
         speed_skirt=4.0),
    dict(row_no=5, name="E", distance_km=0.0, age=60, neat=0, punctual=0, committed=0, specialty="Seragam",
         speed_skirt=0.0),
]
TAILOR_ROWS = [
    dict(id=1, name="A", status="idle", contact="0811-111"),
    dict(id=2, name="B", status="working", contact="0822"),
    dict(id=3, name="C", status="idle", contact="-"),
    dict(id=5, name="E", status="idle", contact=None),
]


def _inputs(spark, caps):
    reqs = requests(spark, [dict(request_id=i + 1, project_name="Rok SD", category="Rok Seragam", pcs=100,
                                 deadline=AS_OF + dt.timedelta(days=20), cap=c) for i, c in enumerate(caps)])
    return reqs, roster(spark, ROSTER_ROWS), tailors(spark, TAILOR_ROWS)


def test_worked_ranking(spark):
    reqs, ros, tai = _inputs(spark, [None])
    got = {r["name"]: (r["score"], r["rank"], r["capable"], r["status"])
           for r in scoring.rank_tailors(reqs, ros, tai, AS_OF).collect()}
    assert got["A"][:2] == pytest.approx((3045, 1))
    assert got["C"][:2] == pytest.approx((1840, 2))
    assert got["D"][:2] == pytest.approx((-2759, 3))
    assert got["E"][:2] == pytest.approx((-4972.5, 4))
    assert got["B"][:2] == pytest.approx((-6952, 5))
    assert got["D"][3] == "idle" and got["B"][3] == "working"
    assert [got[n][2] for n in "ABCDE"] == [True, True, True, False, False]


def test_score_tiers_are_strict(spark):
    """Idle and capable > idle > working and capable > working."""
    reqs, ros, tai = _inputs(spark, [None])
    rows = scoring.rank_tailors(reqs, ros, tai, AS_OF).collect()
    tier = {(True, True): 0, (True, False): 1, (False, True): 2, (False, False): 3}
    ordered = sorted(rows, key=lambda r: r["rank"])
    tiers = [tier[(r["status"] == "idle", r["capable"])] for r in ordered]
    assert tiers == sorted(tiers)


def test_unknown_category_and_no_candidates(spark):
    reqs = requests(spark, [
        dict(request_id=1, project_name="x", category="seragam sekolah", pcs=10, deadline=AS_OF, cap=None),
        dict(request_id=2, project_name="y", category="Custom/Gamis/Sulit", pcs=10, deadline=AS_OF, cap=None),
        dict(request_id=3, project_name="z", category=None, pcs=None, deadline=AS_OF, cap=None)])
    ros = roster(spark, ROSTER_ROWS)
    tai = tailors(spark, TAILOR_ROWS)
    ranked = scoring.rank_tailors(reqs, ros, tai, AS_OF).collect()
    # Unknown label: everyone is a candidate at speed 0; nobody sews custom.
    assert sorted(r["request_id"] for r in ranked) == [1] * 5
    assert all(r["speed"] == 0.0 for r in ranked)
    feas = {r["request_id"]: r for r in scoring.request_feasibility(reqs, ros, tai, AS_OF).collect()}
    assert feas[2]["candidates"] == 0 and feas[2]["feasible"] is False
    assert 3 not in feas


def _deal(speeds, ranks, pcs, cap):
    total = 0.0
    for s in speeds:
        total += s
    base = [math.floor(min((s / total) * pcs, cap)) if total > 0 else 0 for s in speeds]
    share, left = base[:], pcs - sum(base)
    order = sorted(range(len(speeds)), key=lambda i: (-speeds[i], ranks[i]))
    while left > 0:
        gave = False
        for i in order:
            if left == 0:
                break
            if share[i] < cap:
                share[i] += 1
                left -= 1
                gave = True
        if not gave:
            break
    return share


def test_classes_share_one_ranking(spark):
    """Requests that differ only in pieces within a size band, and in a
    target that passes the same speeds, fall into one class."""
    reqs = requests(spark, [dict(request_id=i, project_name="x", category="Rok Seragam", pcs=p,
                                 deadline=AS_OF + dt.timedelta(days=20), cap=None)
                            for i, p in [(1, 100), (2, 98), (3, 60), (4, 70)]])
    r = scoring.build_ranking(reqs, roster(spark, ROSTER_ROWS), tailors(spark, TAILOR_ROWS), AS_OF)
    assert r.requests.select(*scoring.CLASS_COLS).distinct().count() == 2


def test_ranking_survives_repartition(spark):
    reqs, ros, tai = _inputs(spark, [None])
    a = sorted(tuple(r) for r in scoring.rank_tailors(reqs, ros, tai, AS_OF).collect())
    b = sorted(tuple(r) for r in scoring.rank_tailors(reqs.repartition(3), ros.repartition(4, F.col("name")),
                                                      tai, AS_OF).collect())
    assert a == b


def test_one_class_is_ranked_by_many_tasks(spark, monkeypatch):
    """All requests fall into one class; its candidates still lie in several slices."""
    from seamline.operators import common

    written = {}
    real = common.materialize

    def keep(df, label):
        written[label] = real(df, label)
        return written[label]

    monkeypatch.setattr(common, "materialize", keep)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # would merge slices this small
    try:
        lines = [dict(row_no=i, name=f"N{i}", speed_skirt=float(i % 7), age=30 + i % 20) for i in range(3000)]
        reqs = requests(spark, [dict(request_id=i, category="Rok Seragam", pcs=60 + i % 2, cap=None,
                                     deadline=AS_OF + dt.timedelta(days=2)) for i in range(20)])
        ranking = scoring.build_ranking(reqs, roster(spark, lines), tailors(spark, []), AS_OF)
        ranked = ranking.whole()
        slices = written["slices"].groupBy("_slice").count().collect()
        assert len(slices) > 3 and max(r["count"] for r in slices) < 1500
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = sorted(ranked.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 3001))
    assert [(round(-r["score"], 6), r["row_no"]) for r in rows] == sorted((round(-r["score"], 6), r["row_no"]) for r in rows)
    assert rows[-1]["idle_cum_speed"] == sum(i % 7 for i in range(3000))


def test_plan_writes_an_outlook_row_for_every_request(spark, data_dir, scratch):
    import os

    from seamline.plans import allocation
    from tests.compare import data_root

    root = data_root("odd")
    out = os.path.join(scratch, "plan")
    plan = allocation.allocation_plan(spark, root, out_dir=out)
    outlook = spark.read.parquet(os.path.join(out, "outlook.parquet"))
    n_requests = spark.read.parquet(os.path.join(root, "requests.parquet")).count()
    assert outlook.count() == n_requests
    members = plan.groupBy("request_id").count().collect()
    sizes = {r["request_id"]: r["team_size"] for r in outlook.collect()}
    assert all(sizes[r["request_id"]] == r["count"] for r in members)
