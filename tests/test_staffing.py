"""Staffing of open orders against a replay that serves them one by one in plain Python."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from seamline import config as C
from seamline.operators import staffing
from seamline.plans import allocation
from seamline.sources.tables import read_table
from tests.compare import data_root
from tests.rows import AS_OF, requests, roster, tailors

CATEGORY = dict(zip(C.CLOTHES_TYPES, C.CATEGORIES))


def scaled(value, values):
    values = [v for v in values if v is not None]
    if value is None:
        return None
    return 0.0 if max(values) == min(values) else (value - min(values)) / (max(values) - min(values))


def ranking(order, lines, working):
    """Candidates in rank order, as (line, speed, capable)."""
    def speed(line):
        known = [line[c] for c in C.CATEGORY_SPEED_COLUMNS[order["category"]] if line[c] is not None]
        return sum(known) / len(known) if known else 0.0

    pool = [(line, speed(line)) for line in lines]
    if order["category"] == C.HARD_CATEGORY:
        pool = [p for p in pool if p[1] > 0]
    target, pcs, out = order["pcs"] / order["days"], order["pcs"], []
    speeds, ages, ways = ([p[1] for p in pool], [None if p[0]["age"] is None else abs(p[0]["age"] - 40) for p in pool],
                          [p[0]["distance_km"] for p in pool])
    for (line, fast), age, way in zip(pool, ages, ways):
        capable, skill = fast >= target * 0.9, (line["specialty"] or "").lower()
        parts = [line[c] for c in ("neat", "committed", "punctual")] + [age]
        near = 0.5 if 20 <= pcs <= 50 else scaled(way, ways)
        if None in parts or near is None:
            score = None
        else:
            a, b = (40, 15) if target > 8 else (15, 40)
            near = 1 - near if pcs < 20 else near * 0.5 + 0.5 if pcs > 50 else near
            fit = 1 if "seragam" in order["category"].lower() and "seragam" in skill else 0.9 if "semua" in skill \
                else 1 if "rok" in order["category"].lower() and "rok" in skill else 0.3
            score = (scaled(fast, speeds) * a + (30 * parts[0] + 25 * parts[1] + 20 * parts[2]) * b + near * 15
                     + (1 - scaled(age, ages)) * 10 + fit * 20 - 10000 * (line["name"] in working) - 5000 * (not capable))
            score = round(score, 6)
        out.append((score is None, -(score or 0), line["row_no"], line, fast, capable))
    return [r[3:] for r in sorted(out, key=lambda r: r[:3])]


def deal(speeds, pcs, cap):
    total = sum(speeds)
    got = [math.floor(min(s / total * pcs, cap)) if total > 0 else 0 for s in speeds]
    while sum(got) < pcs and min(got) < cap:
        for i in sorted(range(len(got)), key=lambda i: -speeds[i]):
            if got[i] < cap and sum(got) < pcs:
                got[i] += 1
    return got


def replay(orders, lines, people):
    ids = defaultdict(list)
    for p in people:
        ids[p["name"]].append(p["id"])
    working = {p["name"] for p in people if p["status"] == "working"} | {r["name"] for r in lines if r["name"] not in ids} | {None}
    out = set()
    for order in sorted(orders, key=lambda o: (o["deadline"], o["id"])):
        ranked = ranking(order, lines, working)
        idle = [r for r in ranked if r[0]["name"] not in working]
        if not idle:
            continue
        cap = max(order["pcs"] // 2 if ranked[0][2] else order["pcs"], 1)
        size = next((k for k in range(math.ceil(order["pcs"] / cap), len(idle) + 1)
                     if sum(r[1] for r in idle[:k]) >= order["pcs"] / order["days"]), len(idle))
        speeds = [r[1] for r in idle[:size]]
        if sum(speeds) > 0 and order["pcs"] / sum(speeds) <= order["days"]:
            for (line, *_), share in zip(idle, deal(speeds, order["pcs"], cap)):
                if share:
                    out.add((order["id"], line["row_no"], min(ids[line["name"]]), line["name"], share))
                    working.add(line["name"])
    return out


def made_up(seed):
    """Orders, roster lines and tailors made up for the test."""
    rng = random.Random(seed)
    names = [f"T{i}" for i in range(60)] + [None]
    lines = [dict(row_no=i, name=rng.choice(names), distance_km=rng.choice([None, 1.0, 5.5, 20.0, 33.0]), age=rng.choice([None, 25, 40, 61]),
                  neat=rng.choice([0, 1, 1, None]), punctual=rng.randint(0, 1), committed=1,
                  specialty=rng.choice(["Semua", "Seragam", "rok", None]),
                  **{c: rng.choice([0.0, 1.0, 2.5, 4.0, 7.5, None]) for c in C.SPEED_COLUMNS}) for i in range(90)]
    people = [dict(id=100 + i, name=n, status=rng.choice(["idle", "idle", "idle", "working", None]))
              for i, n in enumerate(rng.choices(names[:-5], k=70))]
    orders = []
    for i in range(40):
        pcs, days = rng.choice([1, 3, 15, 20, 50, 51, 120, 700, 100_000]), rng.choice([0, 1, 2, 9, 30])
        orders.append(dict(id=1000 - i, category=rng.choice(C.CATEGORIES), pcs=pcs, days=max(1, days), deadline=AS_OF + timedelta(days)))
    return orders, lines, people


@pytest.mark.parametrize("seed,at_once,room", [(1, 500, 1_000_000), (2, 7, 60), (3, 3, 9)])
def test_equals_serving_one_by_one(spark, seed, at_once, room):
    orders, lines, people = made_up(seed)
    asked = requests(spark, [dict(request_id=o["id"], category=o["category"], pcs=o["pcs"], deadline=o["deadline"]) for o in orders])
    got = staffing.staff_orders(asked, roster(spark, lines), tailors(spark, people), AS_OF, at_once, room)
    want = replay(orders, lines, people)
    assert len({w[0] for w in want}) >= 4
    assert set(map(tuple, got.collect())) == want


def test_many_orders_take_one_round(spark, monkeypatch, scratch):
    monkeypatch.setattr(staffing, "new_work_dir", lambda *_: f"{scratch}/rounds")
    asked = requests(spark, [dict(request_id=i, category="Rok Seragam", pcs=1, deadline=AS_OF + timedelta(5)) for i in range(600)])
    lines = roster(spark, [dict(row_no=i, name=f"N{i}", speed_skirt=3.0) for i in range(700)])
    people = tailors(spark, [dict(id=i, name=f"N{i}", status="idle") for i in range(700)])
    assert staffing.staff_orders(asked, lines, people, AS_OF).select("tailor_id").distinct().count() == 600
    assert {p.name for p in Path(scratch, "rounds").glob("round=*")} == {"round=0", "round=1"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_on_the_shop_tables(spark, scale, scratch):
    root = data_root(scale)
    table = {t: read_table(spark, root, t) for t in ("projects", "assignments", "roster", "tailors")}
    got = allocation.staff_open_projects(spark, root, out_dir=scratch)
    used = defaultdict(int)
    for a in table["assignments"].collect():
        used[a.project_id] += a.amount_assigned or 0
    orders, skipped = [], set()
    for p in table["projects"].collect():
        if p.status == "ongoing" and p.deadline and p.deadline >= AS_OF and p.amount is not None and p.amount > used[p.id]:
            order = dict(id=p.id, category=CATEGORY.get(p.clothes_type), pcs=p.amount - used[p.id],
                         days=max(1, (p.deadline - AS_OF).days), deadline=p.deadline)
            orders.append(order)
            skipped |= {p.id} if order["category"] is None else set()
    want = replay([o for o in orders if o["category"]], [r.asDict() for r in table["roster"].collect()],
                  [r.asDict() for r in table["tailors"].collect()])
    assert want and set(map(tuple, got.collect())) == want
    projects_of = defaultdict(set)
    for project, _, tailor, *_ in want:
        projects_of[tailor].add(project)
    assert all(len(p) == 1 for p in projects_of.values())

    left = spark.read.parquet(f"{scratch}/unstaffed.parquet")
    assert {r.project_id for r in left.collect()} == {o["id"] for o in orders} - {w[0] for w in want} >= skipped
    posted = spark.read.parquet(f"{scratch}/assignments.parquet")
    old = table["assignments"]
    new = posted.join(old, "id", "left_anti")
    assert posted.count() == old.count() + len(want) == posted.select("id").distinct().count()
    assert {(r.project_id, r.tailor_id, r.amount_assigned, r.status) for r in new.collect()} == {
        (w[0], w[2], w[4], "assigned") for w in want}
    busy = {r.id for r in spark.read.parquet(f"{scratch}/tailors.parquet").where(F.col("status") == "working").collect()}
    assert busy == {r.id for r in table["tailors"].where("status = 'working'").collect()} | set(projects_of)
