"""Materials, pay and late work on invented rows worked out by hand."""

import datetime as dt
import random

from seamline import schemas
from seamline.operators import lateness, materials
from seamline.plans import changes, insights
from seamline.session import new_work_dir
from seamline.sources.tables import read_table, write_table
from tests.compare import data_root
from tests.rows import AS_OF, frame, money, qty


def _at(day):
    return None if day is None else dt.datetime(2025, 1, 1) + dt.timedelta(days=day)


def _bought(spark, rows):
    return frame(spark, schemas.PURCHASES, [dict(id=i, item=m, amount=qty(a), price=money(p), date=_at(d), project_id=j)
                                            for i, m, a, p, d, j in rows])


def _used(spark, rows):
    return frame(spark, schemas.INVENTORY, [dict(id=i, fabric_type=m, amount=qty(a), direction="OUT", reason="production",
                                                 created_at=_at(d), project_id=j) for i, m, a, d, j in rows])


def test_oldest_purchases_are_used_first(spark):
    bought = _bought(spark, [(1, "drill", 10, 50, 1, 7), (2, "drill", 10, 80, 2, None), (2, "drill", 10, 80, 2, None)])
    used = _used(spark, [(1, "drill", 4, 1, 7), (2, "drill", 8, 2, 8), (3, "drill", 20, 3, None), (4, None, 1, 3, 9)])
    got = {r.project_id: tuple(map(float, r[1:])) for r in materials.material_cost_by_use(used, bought).collect()}
    assert got == {7: (4, 4, 20, 50), 8: (8, 8, 46, 0), None: (20, 8, 64, 80), 9: (1, 0, 0, 0)}


def test_cost_equals_a_unit_by_unit_replay(spark):
    rng = random.Random(3)
    bought = [(i, rng.choice("ab"), rng.randint(0, 9), rng.randint(-5, 90), rng.choice([None, *range(9)]), 1) for i in range(60)]
    used = [(i, rng.choice("abc"), rng.randint(0, 6), rng.choice([None, *range(9)]), rng.randint(1, 5)) for i in range(120)]

    def by_time(rows, time):
        return sorted(rows, key=lambda r: (-1 if r[time] is None else r[time], r[0]))

    units = {m: [p / a for _, item, a, p, *_ in by_time(bought, 4) if item == m and a > 0 and p >= 0 for _ in range(a)] for m in "abc"}
    expected = {}
    for _, m, a, _, project in by_time(used, 3):
        taken, units[m] = units[m][:a], units[m][a:]
        was = expected.get(project, (0, 0, 0))
        expected[project] = (was[0] + a, was[1] + len(taken), was[2] + sum(taken))
    got = {r.project_id: (float(r.used), float(r.costed), r.cost)
           for r in materials.material_cost_by_use(_used(spark, used), _bought(spark, bought)).collect()}
    assert {k: tuple(round(x, 6) for x in v) for k, v in got.items()} == {
        k: tuple(round(x, 6) for x in v) for k, v in expected.items()}


def test_spellings_of_one_material(spark):
    names = ["Drill  Tua", "drill tua", " drill\ttua\n", "DRILL TUA", "drill tua\u00a0", "Drill-Tua", " ", None]
    inv = _used(spark, [(i, n, 1, 1, 1) for i, n in enumerate(names)] + [(0, names[0], 1, 1, 1)])
    buy = _bought(spark, [(1, "ÉTOILE", 1, 1, 1, 1), (2, "étoile", 1, 1, 1, 1)])
    spelt = materials.material_spellings(inv, buy)
    got = {r.spelling: (r.material, r.lines) for r in spelt.collect()}
    assert got == {**{n: ("drill tua", 1) for n in names[:5]}, "Drill-Tua": ("Drill-Tua", 1), " ": ("", 1),
                   "ÉTOILE": ("ÉTOILE", 1), "étoile": ("ÉTOILE", 1)}
    after = materials.with_material(inv, "fabric_type", spelt)
    assert after.count() == inv.count() and after.columns == inv.columns
    assert after.where("id = 7 AND fabric_type IS NULL").count() == 1


def test_second_naming_changes_nothing(spark):
    out = new_work_dir(spark, "names")
    changes.unify_material_names(spark, data_root("odd"), out_dir=out)
    again = changes.unify_material_names(spark, out)
    assert again.where("spelling <> material").count() == 0
    for name in ("inventory", "purchases"):
        column = "fabric_type" if name == "inventory" else "item"
        old, new = (read_table(spark, root, name).drop(column) for root in (data_root("odd"), out))
        assert old.exceptAll(new).count() == new.exceptAll(old).count() == 0


def test_pay_and_what_is_held(spark):
    projects = frame(spark, schemas.PROJECTS, [dict(id=1, tailor_fee_per_item=money(5)), dict(id=2),
                                               dict(id=3, tailor_fee_per_item=money(10**15)), dict(id=4, tailor_fee_per_item=money(-1))])
    tailors = frame(spark, schemas.TAILORS, [dict(id=i, name="Sari", status="working") for i in (1, 2, 3)])
    work = [(1, 1, 1, 10, "submitted"), (2, 1, 2, 3, "submitted"), (3, 1, 1, 2, "submitted"), (4, 1, 3, 2, "assigned"),
            (5, 9, 1, 1, "submitted"), (6, 1, 9, 1, "submitted"), (7, 2, 3, 1, "submitted"), (8, 3, 3, 50, "submitted"),
            (9, 4, 3, 1, "submitted"), (10, 1, None, 1, "submitted"), (11, 1, 1, 1, None)]
    keys = ["id", "project_id", "tailor_id", "amount_assigned", "status"]
    root = new_work_dir(spark, "shop")
    for name, df in (("projects", projects), ("tailors", tailors),
                     ("assignments", frame(spark, schemas.ASSIGNMENTS, [dict(zip(keys, w)) for w in work]))):
        write_table(df, root, name)
    out = new_work_dir(spark, "paid")
    paid = changes.pay_submitted_work(spark, root, out_dir=out)
    assert {(r.id, float(r.wage)) for r in paid.collect()} == {(1, 50), (2, 15), (3, 10)}
    assert {r.id: r.reason for r in spark.read.parquet(f"{out}/held.parquet").collect()} == {
        5: "unknown project", 6: "unknown tailor", 7: "no fee or amount", 8: "wage too large", 9: "negative wage", 10: "unknown tailor"}
    slips = {r.tailor_id: (r.assignments, r.pieces, float(r.total_wage)) for r in spark.read.parquet(f"{out}/payslips.parquet").collect()}
    assert slips == {1: (2, 12, 60), 2: (1, 3, 15)}
    assert {r.id: r.status for r in read_table(spark, out, "tailors").collect()} == {1: "idle", 2: "idle", 3: "working"}
    after = {r.id: (r.status, r.payment_amount) for r in read_table(spark, out, "assignments").collect()}
    assert after == {w[0]: ("paid", {1: money(50), 2: money(15), 3: money(10)}[w[0]]) if w[0] < 4 else (w[4], None) for w in work}
    write_table(projects, out, "projects")
    assert changes.pay_submitted_work(spark, out).count() == 0


def test_late_work_by_hand(spark):
    def log(*rows):
        return frame(spark, schemas.ASSIGNMENT_LOG, [
            dict(id=i, assignment_id=a, status=s, changed_at=d and dt.datetime(2025, 7, 1) + dt.timedelta(days=d))
            for i, (a, s, d) in enumerate(rows)])
    history = [(a, s, d) for a, days in enumerate((2, 5, 10, 20), 100) for s, d in (("assigned", -40), ("paid", days - 40))]
    rows = [(1, "assigned", -5), (1, "submitted", 3), (2, "assigned", -5), (2, "submitted", -1), (3, "assigned", 0.5),
            (4, "assigned", None), (5, "assigned", -30), (6, "assigned", -5), (1, "assigned", -5)]
    projects = frame(spark, schemas.PROJECTS, [dict(id=1, deadline=AS_OF + dt.timedelta(days=6)), dict(id=2, deadline=AS_OF - dt.timedelta(days=1))])
    work = frame(spark, schemas.ASSIGNMENTS, [dict(id=i, project_id=2 if i == 6 else 1) for i in range(1, 7)])
    got = lateness.predict_late_work(log(*history, *rows), work, projects, AS_OF).collect()
    # Three of the past took 5 days or more (and one 4), one of these over 11; nothing took 30.
    assert {r.assignment_id: r.late_probability for r in got} == {1: 2 / 5, 5: 1 / 2}
    none = lateness.predict_late_work(log((1, "assigned", -5)), work, projects, AS_OF).collect()
    assert [r.late_probability for r in none] == [0.5]


def test_late_work_is_ranked_above_punctual(spark):
    """Against what happened after the day of the forecast."""
    root = data_root("sf0.01")
    came = (read_table(spark, root, "assignment_log").where("status IN ('submitted', 'paid')")
            .groupBy("assignment_id").agg({"changed_at": "min"}).toDF("assignment_id", "came"))
    rows = insights.predict_late_work(spark, root).join(came, "assignment_id").collect()
    late = [r.late_probability for r in rows if r.came.date() > r.deadline]
    punctual = [r.late_probability for r in rows if r.came.date() <= r.deadline]
    wins = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert len(rows) >= 100 and wins >= 0.8 * len(late) * len(punctual)
