"""Batches of people and ledger entries, and the closing of a day, against plain-Python replays."""

import os
import random

import pytest

from seamline import schemas
from seamline.operators import contacts
from seamline.plans import changes as jobs
from seamline.sources.tables import read_table, write_table
from tests.compare import data_root
from tests.rows import frame

EDITED = ["name", "distance_km", "speed_clothes_per_day", "specialty", "status"]


def replay(tailors, log):
    """The roll after the log, by source, and the refused changes. Applied in order, one by one."""
    roll = {("stored", t["id"]): dict(t) for t in tailors}
    refused = set()
    for c in sorted(log, key=lambda c: c["seq"]):
        here, action = ("stored", c["tailor_id"]), c["action"]
        wrong = c["specialty"] not in (None, "seragam", "semua", "atasan/rok/celana") and action in ("add", "edit")
        wrong |= action == "edit" and c["status"] not in (None, "idle", "working")
        if action == "add":
            wrong |= any(v is None or not low <= v <= high for v, low, high in (
                (c["age"], 17, 80), (c["distance_km"], 0, 100), (c["speed_clothes_per_day"], 1, 50)))
        if wrong:
            refused.add(c["seq"])
        elif action == "add":
            roll["added", c["seq"]] = {**c, "status": "idle"}
        elif action == "delete":
            roll.pop(here, None)
        elif action == "edit" and here in roll:
            roll[here].update({k: c[k] for k in EDITED})
    return roll, refused


@pytest.mark.parametrize("seed", [1, 2])
def test_tailor_log_equals_replay(spark, seed):
    """A change log made up for the test, with refusals, unknown tailors and edits after a deletion."""
    rng = random.Random(seed)
    pick = rng.choice
    people = [dict(id=i * 3, name=f"T{i}", age=30, distance_km=1.0, speed_clothes_per_day=4.0, specialty="semua",
                   status=pick(["idle", "working", None]), contact=pick(["-", None])) for i in range(40)]
    log = [dict(seq=s, tailor_id=pick([None, *range(0, 130, 3)]), action=pick(["add", "edit", "edit", "delete", "promote"]),
                name=pick(["A", "", None]), age=pick([None, 16, 17, 80, 81]), distance_km=pick([None, 0.0, 100.0, 100.5, 3.0]),
                speed_clothes_per_day=pick([None, 0.5, 1.0, 50.0, 9.0]), specialty=pick([None, "semua", "seragam", "Semua"]),
                status=pick([None, "idle", "working", "busy"]), contact=pick([None, "1"])) for s in rng.sample(range(1000), 300)]
    nxt, refused = contacts.apply_tailor_changes(frame(spark, schemas.TAILORS, people),
                                                 frame(spark, schemas.TAILOR_UPDATES, log).repartition(4))
    want, wrong = replay(people, log)
    rows = nxt.collect()
    columns = [c for c in schemas.TAILORS.fieldNames() if c != "id"]
    assert {(r.source, r.source_id): tuple(r[c] for c in columns) for r in rows} == {
        key: tuple(t[c] for c in columns) for key, t in want.items()}
    assert len({r.id for r in rows}) == len(rows) and all(r.id == r.source_id for r in rows if r.source == "stored")
    assert min(r.id for r in rows if r.source == "added") > max(p["id"] for p in people)
    reasons = {r.seq: r.reason for r in refused.collect()}
    assert set(reasons) == wrong and all(reasons.values())


def test_refused_suppliers_are_written(spark, scratch):
    root = data_root("sf0.001")
    jobs.apply_supplier_changes(spark, root, out_dir=scratch)
    adds = read_table(spark, root, "supplier_updates").where("action = 'add'").collect()
    refused = spark.read.parquet(f"{scratch}/refused.parquet").collect()
    assert {r.seq for r in refused} == {r.seq for r in adds if not r.name} and all(r.reason == "name" for r in refused)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ledger_batches_keep_every_stored_row(spark, scale, scratch):
    root = data_root(scale)
    got = jobs.post_ledger_batches(spark, root, out_dir=scratch)
    stored = read_table(spark, root, "inventory")
    assert sorted(map(repr, got.where("source = 'stored'").select(*stored.columns).collect())) == sorted(
        map(repr, stored.collect()))
    new = got.where("source <> 'stored'").collect()
    top = max(r.id for r in stored.collect())
    assert len({r.id for r in new}) == len(new) and min(r.id for r in new) > top
    for source, job in (("purchase", jobs.post_purchase_entries), ("manual", jobs.post_stock_movements)):
        rest = ["fabric_type", "amount", "direction", "reason", "project_id", "created_at"]
        assert {tuple(r[c] for c in ["source_id", *rest]) for r in new if r.source == source} == {
            tuple(r[c] for c in ["entry_id", *rest]) for r in job(spark, root).collect()}
    bought = spark.read.parquet(f"{scratch}/purchases.parquet")
    assert bought.count() == read_table(spark, root, "purchases").count() + sum(r.source == "purchase" for r in new)


def compared(old, new):
    old, new = ({r["id"]: repr(r) for r in t.collect()} for t in (old, new))
    both = old.keys() & new.keys()
    return len(old), len(old) - len(both), len(new) - len(both), sum(old[i] != new[i] for i in both), len(new)


def test_closing_a_day(spark, scratch):
    root = data_root("odd")
    report = {r[0]: tuple(r)[1:] for r in jobs.close_day(spark, root, out_dir=f"{scratch}/day").collect()}
    tables = jobs.closed_tables(spark, f"{scratch}/day")
    assert report == {t: compared(read_table(spark, root, t), tables[t]) for t in tables}
    assert all(r[1:3] != (0, 0) or r[3] for r in report.values())
    assert all(report[t][1] == report[t][3] == 0 for t in ("purchases", "inventory"))

    # The same day step by step, each job reading the tables as the one before left them.
    now = {t: os.path.join(root, f"{t}.parquet") for t in schemas.TABLES}

    def step(number, job, *results):
        here, out = f"{scratch}/in{number}", f"{scratch}/out{number}"
        os.mkdir(here)
        for t, path in now.items():
            os.symlink(path, f"{here}/{t}.parquet")
        job(spark, here, out_dir=out)
        now.update({t: f"{out}/{t}.parquet" for t in results})

    step(1, jobs.apply_project_changes, "projects")
    step(2, jobs.settle_assignments, "assignments", "tailors")
    step(3, jobs.post_assignments, "assignments", "tailors")
    step(4, jobs.apply_tailor_changes, "tailors")
    step(5, jobs.apply_supplier_changes, "suppliers")
    step(6, jobs.post_ledger_batches, "inventory", "purchases")
    for t, table in tables.items():
        want = spark.read.parquet(now[t]).select(*table.columns)
        assert sorted(map(repr, table.collect())) == sorted(map(repr, want.collect())), t


def test_a_day_cut_short_is_not_read(spark, scratch, monkeypatch):
    root, real = data_root("sf0.001"), write_table

    def stops(df, out, name):
        if name == "inventory":
            raise OSError("made-up failure")
        return real(df, out, name)

    monkeypatch.setattr(jobs, "write_table", stops)
    with pytest.raises(OSError):
        jobs.close_day(spark, root, out_dir=f"{scratch}/first")
    monkeypatch.setattr(jobs, "write_table", real)
    assert jobs.closed_tables(spark, f"{scratch}/first") is None
    again = [sorted(map(tuple, jobs.close_day(spark, root, out_dir=f"{scratch}/{n}").collect())) for n in "ab"]
    assert again[0] == again[1] and jobs.closed_tables(spark, f"{scratch}/a")
