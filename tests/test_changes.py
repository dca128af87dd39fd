"""Change batches on invented rows, and admission replayed in plain Python
over the given tables."""

import datetime as dt
import os

import pandas as pd
from seamline import schemas
from seamline.operators import changes
from seamline.plans import changes as jobs
from seamline.sources.tables import read_table
from tests.compare import data_root
from tests.rows import frame, money, qty


def _projects(spark, rows):
    base = dict(project_name="P", customer_name="C", clothes_type="rok", amount=10, deadline=dt.date(2025, 8, 1),
                order_date=dt.date(2025, 6, 1), status="ongoing", notes=None, tailor_fee_per_item=money(5),
                base_fee=money(100), price_per_item=money(50))
    return frame(spark, schemas.PROJECTS, [{**base, **r} for r in rows])


def _tailors(spark, ids, status="idle"):
    return frame(spark, schemas.TAILORS, [dict(id=i, name=f"T{i}", status=status) for i in ids])


def test_quota_admission_in_arrival_order(spark):
    projects = _projects(spark, [dict(id=1, amount=10)])
    tailors = _tailors(spark, [1, 2, 3, 4])
    assignments = frame(spark, schemas.ASSIGNMENTS, [])
    batch = frame(spark, schemas.ASSIGNMENT_REQUESTS, [
        dict(seq=1, project_id=1, tailor_id=1, amount=6), dict(seq=2, project_id=1, tailor_id=2, amount=5),
        dict(seq=3, project_id=1, tailor_id=3, amount=4), dict(seq=4, project_id=1, tailor_id=3, amount=1),
        dict(seq=5, project_id=1, tailor_id=4, amount=0), dict(seq=6, project_id=9, tailor_id=4, amount=1),
        dict(seq=7, project_id=1, tailor_id=99, amount=1)])
    got = {r["seq"]: (r["decision"], r["reason"], r["quota_left"])
           for r in changes.admit_assignments(batch, projects, tailors, assignments).collect()}
    assert got == {1: ("accepted", None, 4), 2: ("rejected", "quota", 4), 3: ("accepted", None, 0),
                   4: ("deferred", None, None), 5: ("rejected", "amount_min", None),
                   6: ("rejected", "project_not_ongoing", None), 7: ("rejected", "tailor_not_idle", None)}
    decided = changes.admit_assignments(batch, projects, tailors, assignments)
    nxt = changes.post_assignments(assignments, decided).collect()
    assert sorted(r["source_seq"] for r in nxt) == [1, 3] and len({r["id"] for r in nxt}) == 2


def _replay_admission(root):
    rq = pd.read_parquet(f"{root}/assignment_requests.parquet").sort_values("seq")
    pr = pd.read_parquet(f"{root}/projects.parquet")
    ta = pd.read_parquet(f"{root}/tailors.parquet")
    asg = pd.read_parquet(f"{root}/assignments.parquet")
    ongoing, idle = set(pr.loc[pr.status == "ongoing", "id"]), set(ta.loc[ta.status == "idle", "id"])
    used = asg.assign(a=asg.amount_assigned.fillna(0)).groupby("project_id")["a"].sum().to_dict()
    quota = {r.id: (0 if pd.isna(r.amount) else r.amount) - used.get(r.id, 0) for r in pr.itertuples()}
    seen, out = set(), {}
    for r in rq.itertuples():
        if pd.isna(r.project_id) or r.project_id not in ongoing:
            out[r.seq] = ("rejected", "project_not_ongoing", None)
        elif pd.isna(r.tailor_id) or r.tailor_id not in idle:
            out[r.seq] = ("rejected", "tailor_not_idle", None)
        elif pd.isna(r.amount) or r.amount < 1:
            out[r.seq] = ("rejected", "amount_min", None)
        elif r.tailor_id in seen:
            out[r.seq] = ("deferred", None, None)
        else:
            seen.add(r.tailor_id)
            if r.amount <= quota[r.project_id]:
                quota[r.project_id] -= r.amount
                out[r.seq] = ("accepted", None, int(quota[r.project_id]))
            else:
                out[r.seq] = ("rejected", "quota", int(quota[r.project_id]))
    return out


def test_admission_matches_replay(spark):
    for scale in ("sf0.001", "odd"):
        root = data_root(scale)
        got = {r["seq"]: (r["decision"], r["reason"], r["quota_left"])
               for r in jobs.admit_assignments(spark, root).collect()}
        assert got == _replay_admission(root)


def test_project_changes(spark):
    projects = _projects(spark, [dict(id=i) for i in range(1, 6)])
    upd = frame(spark, schemas.PROJECT_UPDATES, [
        dict(seq=1, project_id=1, action="edit", project_name="New", status="ongoing", amount=3),
        dict(seq=2, project_id=1, action="complete"),
        dict(seq=3, project_id=2, action="complete"),
        dict(seq=4, project_id=2, action="edit", project_name=None, status="ongoing"),
        dict(seq=5, project_id=3, action="delete"),
        dict(seq=6, project_id=3, action="edit", project_name="Back"),
        dict(seq=7, project_id=77, action="edit", project_name="Ghost")])
    got = {r["id"]: r for r in changes.apply_project_changes(projects, upd).collect()}
    assert sorted(got) == [1, 2, 4, 5]
    assert got[1]["project_name"] == "New" and got[1]["status"] == "done" and got[1]["amount"] == 3
    assert got[2]["project_name"] is None and got[2]["status"] == "ongoing" and got[2]["amount"] is None
    assert got[1]["order_date"] == dt.date(2025, 6, 1)


def test_release_only_on_a_move_to_paid(spark):
    tailors = _tailors(spark, [1, 2, 3, 4, 5], status="working")
    asg = frame(spark, schemas.ASSIGNMENTS, [
        dict(id=10, tailor_id=1, status="assigned"), dict(id=20, tailor_id=2, status="paid"),
        dict(id=30, tailor_id=3, status="paid"), dict(id=40, tailor_id=4, status="assigned"),
        dict(id=50, tailor_id=5, status=None)])
    upd = frame(spark, schemas.ASSIGNMENT_UPDATES, [
        dict(seq=1, assignment_id=10, action="edit", status="paid"),
        dict(seq=2, assignment_id=20, action="edit", status="paid"),
        dict(seq=3, assignment_id=30, action="edit", status="submitted"),
        dict(seq=4, assignment_id=30, action="edit", status="paid"),
        dict(seq=5, assignment_id=40, action="delete"),
        dict(seq=6, assignment_id=40, action="edit", status="paid"),
        dict(seq=7, assignment_id=50, action="edit", status="paid"),
        dict(seq=8, assignment_id=99, action="edit", status="paid")])
    got = {r["id"]: r["status"] for r in changes.release_tailors(tailors, asg, upd).collect()}
    assert got == {1: "idle", 2: "working", 3: "idle", 4: "working", 5: "idle"}
    settled = {r["id"]: r["status"] for r in changes.settle_assignments(asg, upd).collect()}
    assert settled == {10: "paid", 20: "paid", 30: "paid", 50: "paid"}


def test_postings(spark):
    projects = _projects(spark, [dict(id=1), dict(id=2, status="done")])
    purchases = frame(spark, schemas.PURCHASES, [
        dict(id=1, project_id=1, item="Drill", amount=qty(2), unit="meter", price=money(10)),
        dict(id=1, project_id=1, item="Drill", amount=qty(2), unit="meter", price=money(10)),
        dict(id=2, project_id=2, item="Drill", amount=qty(2), unit="meter", price=money(10)),
        dict(id=3, project_id=None, item="  ", amount=qty(2), unit="meter", price=money(10)),
        dict(id=4, project_id=None, item="Kancing", amount=qty("0.1"), unit="pcs", price=money(0)),
        dict(id=5, project_id=None, item="Kancing", amount=qty(1), unit="Meter", price=money(1))])
    new_p, moves, rejects = changes.post_purchase_entries(purchases, projects, "2025-07-01")
    assert sorted(r["entry_id"] for r in moves.collect()) == [1, 4]
    assert {r["direction"] for r in moves.collect()} == {"IN"}
    assert sorted(r["entry_id"] for r in rejects.collect()) == [2, 3, 5]
    assert {r["date"] for r in new_p.collect()} == {dt.datetime(2025, 7, 1)}
    inv = frame(spark, schemas.INVENTORY, [
        dict(id=1, fabric_type="", amount=qty(1), direction="STOCK IN"),
        dict(id=2, fabric_type="x", amount=qty(1), direction="in"),
        dict(id=3, fabric_type="x", amount=None, direction="IN")])
    ok, rej = changes.post_stock_movements(inv, projects, "2025-07-01")
    assert {r["entry_id"]: r["direction"] for r in ok.collect()} == {1: "IN", 2: "OUT"}
    assert [r["entry_id"] for r in rej.collect()] == [3]


def test_postings_extend_the_ledgers(spark, scratch):
    root = data_root("odd")
    old = {name: read_table(spark, root, name) for name in ("purchases", "inventory")}
    for job in (jobs.post_purchase_entries, jobs.post_stock_movements):
        out = os.path.join(scratch, job.__name__)
        moves = job(spark, root, out_dir=out)
        accepted = moves.count()
        assert accepted > 0
        for name in ("purchases", "inventory") if job is jobs.post_purchase_entries else ("inventory",):
            after = read_table(spark, out, name)
            highest = max(r["id"] for r in old[name].where("id IS NOT NULL").collect())
            new = after.where(f"id > {highest}")
            assert after.count() == old[name].count() + accepted
            assert sorted(r["id"] for r in new.collect()) == list(range(highest + 1, highest + 1 + accepted))
            assert old[name].exceptAll(after).isEmpty()
        posted = read_table(spark, out, "inventory").where(f"id > {highest}").drop("id")
        assert posted.exceptAll(moves.select(posted.columns)).isEmpty()


def test_generic_updates_deletes_lookups(spark):
    tailors = frame(spark, schemas.TAILORS, [dict(id=i, name=f"T{i}", status="idle", speed_clothes_per_day=2.0)
                                             for i in (1, 2, 3)])
    edits = spark.createDataFrame(
        [(1, 1, "Ana", None, "working", "semua", 1.0), (2, 1, "Ani", 4.0, "idle", None, None),
         (3, 9, "Ghost", 1.0, "idle", "semua", 1.0)],
        "seq long, id long, name string, speed_clothes_per_day double, status string, specialty string, "
        "distance_km double")
    got = {r["id"]: r for r in changes.apply_updates(tailors, edits, changes.EDITABLE["tailors"]).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1]["name"], got[1]["speed_clothes_per_day"], got[1]["specialty"]) == ("Ani", 4.0, None)
    assert got[2]["name"] == "T2"
    ids = spark.createDataFrame([(2,), (2,), (7,)], "id long")
    assert sorted(r["id"] for r in changes.apply_deletes(tailors, ids).collect()) == [1, 3]
    assert [r["id"] for r in changes.lookup_rows(tailors, ids).collect()] == [2]


def test_append_rows_with_defaults(spark):
    projects = _projects(spark, [dict(id=5), dict(id=9)])
    batch = spark.createDataFrame([(10, "Rok SD", None), (12, "Kaos", "done")],
                                  "seq long, project_name string, status string")
    out = {r["project_name"]: r for r in changes.append_rows("projects", projects, batch, "2025-07-01").collect()}
    assert (out["Rok SD"]["id"], out["Kaos"]["id"]) == (10, 12)
    assert out["Rok SD"]["status"] == "ongoing" and out["Kaos"]["status"] == "done"
    assert out["Rok SD"]["order_date"] == dt.date(2025, 7, 1)


def test_minmax_scale(spark):
    from seamline.operators.scoring import minmax_scale

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), ("b", 5.0), ("b", 5.0)], "g string, x double")
    got = sorted(((r["g"], r["x"], r["x_scaled"]) for r in minmax_scale(df, ["x"], "g").collect()), key=repr)
    want = [("a", 1.0, 0.0), ("a", 3.0, 1.0), ("a", None, None), ("b", 5.0, 0.0), ("b", 5.0, 0.0)]
    assert got == sorted(want, key=repr)


def test_admission_random_batches_match_replay(spark):
    """Random small shops and batches (made up for the test), many at once:
    ids carry a shop number so that shops never interact."""
    import random

    rnd = random.Random(5)
    projects, tailors, assignments, batch = [], [], [], []
    for shop in range(200):
        base = shop * 100
        for p in range(1, 4):
            projects.append(dict(id=base + p, amount=rnd.choice([None, 0, 5, 10, 20]),
                                 status=rnd.choice(["ongoing", "ongoing", "done", None])))
            for _ in range(rnd.randint(0, 2)):
                assignments.append(dict(id=len(assignments) + 1, project_id=base + p,
                                        amount_assigned=rnd.choice([None, 1, 3, 6])))
        for t in range(1, 6):
            tailors.append(dict(id=base + t, name=f"T{t}", status=rnd.choice(["idle", "idle", "working", None])))
        for k in range(rnd.randint(1, 8)):
            batch.append(dict(seq=base + k, project_id=rnd.choice([base + 1, base + 2, base + 3, base + 9, None]),
                              tailor_id=rnd.choice([base + 1, base + 2, base + 3, base + 4, base + 5, None]),
                              amount=rnd.choice([None, -1, 0, 1, 2, 4, 7, 12])))
    pf = _projects(spark, projects)
    tf = frame(spark, schemas.TAILORS, tailors)
    af = frame(spark, schemas.ASSIGNMENTS, assignments)
    bf = frame(spark, schemas.ASSIGNMENT_REQUESTS, batch)
    got = {r["seq"]: (r["decision"], r["reason"], r["quota_left"])
           for r in changes.admit_assignments(bf, pf, tf, af).collect()}

    ongoing = {p["id"] for p in projects if p["status"] == "ongoing"}
    idle = {t["id"] for t in tailors if t["status"] == "idle"}
    used = {}
    for a in assignments:
        used[a["project_id"]] = used.get(a["project_id"], 0) + (a["amount_assigned"] or 0)
    quota = {p["id"]: (p["amount"] or 0) - used.get(p["id"], 0) for p in projects}
    seen, want = set(), {}
    for r in sorted(batch, key=lambda r: r["seq"]):
        if r["project_id"] not in ongoing:
            want[r["seq"]] = ("rejected", "project_not_ongoing", None)
        elif r["tailor_id"] not in idle:
            want[r["seq"]] = ("rejected", "tailor_not_idle", None)
        elif r["amount"] is None or r["amount"] < 1:
            want[r["seq"]] = ("rejected", "amount_min", None)
        elif r["tailor_id"] in seen:
            want[r["seq"]] = ("deferred", None, None)
        else:
            seen.add(r["tailor_id"])
            if r["amount"] <= quota[r["project_id"]]:
                quota[r["project_id"]] -= r["amount"]
                want[r["seq"]] = ("accepted", None, quota[r["project_id"]])
            else:
                want[r["seq"]] = ("rejected", "quota", quota[r["project_id"]])
    assert got == want


def test_release_random_sequences_match_replay(spark):
    """Random edit sequences (made up for the test) replayed one change at a
    time: a tailor is freed when an edit moves an assignment to paid from
    any other status, before any delete of that assignment."""
    import random

    rnd = random.Random(9)
    statuses = ["assigned", "submitted", "paid", None]
    assignments, updates, seq = [], [], 0
    for a in range(1, 301):
        assignments.append(dict(id=a, tailor_id=rnd.choice([None] + list(range(1, 121))),
                                status=rnd.choice(statuses)))
        for _ in range(rnd.randint(0, 5)):
            seq += 1
            action = rnd.choice(["edit", "edit", "edit", "delete"])
            updates.append(dict(seq=seq, assignment_id=rnd.choice([a, a, a, 999]), action=action,
                                status=rnd.choice(statuses) if action == "edit" else None))
    rnd.shuffle(updates)
    tailors = frame(spark, schemas.TAILORS, [dict(id=i, name=f"T{i}", status="working") for i in range(1, 121)])
    got = {r["id"] for r in changes.release_tailors(
        tailors, frame(spark, schemas.ASSIGNMENTS, assignments),
        frame(spark, schemas.ASSIGNMENT_UPDATES, updates)).collect() if r["status"] == "idle"}

    stored = {a["id"]: a for a in assignments}
    current = {i: a["status"] for i, a in stored.items()}
    deleted, freed = set(), set()
    for u in sorted(updates, key=lambda u: u["seq"]):
        i = u["assignment_id"]
        if i not in stored or i in deleted:
            continue
        if u["action"] == "delete":
            deleted.add(i)
            continue
        if u["status"] == "paid" and current[i] != "paid" and stored[i]["tailor_id"] is not None:
            freed.add(stored[i]["tailor_id"])
        current[i] = u["status"]
    assert got == freed
