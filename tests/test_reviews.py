"""Reports on prices, receipts, pay and workload, on invented rows worked out by hand."""

import datetime as dt

import pytest

from seamline import schemas
from seamline.operators import finance, staffing, workforce
from tests.rows import AS_OF, frame, money, qty, roster


def at(text):
    return dt.datetime.fromisoformat(text)


def test_price_drift_skips_months_and_zero_prices(spark):
    lines = [(1, "2025-05-03", 10, 50, "meter"), (2, "2025-07-09", 3, 18, "meter"), (3, "2025-07-10", 1, 6, "meter"),
             (4, "2025-08-01", 2, 0, "meter"), (5, "2025-09-01", 2, 4, "meter"), (6, "2025-07-01", 1, 99, "roll"),
             (7, "2025-07-01", 0, 5, "meter"), (8, "2025-07-01", 1, -5, "meter")]
    rows = [dict(id=i, supplier_id=7, item="Drill", date=at(d), amount=qty(a), price=money(p), unit=u) for i, d, a, p, u in lines]
    got = finance.supplier_price_drift(frame(spark, schemas.PURCHASES, rows + rows[:2]), frame(spark, schemas.SUPPLIERS, []))
    assert [tuple(r)[3:] for r in got.where("unit = 'meter'").orderBy("month").collect()] == [
        (dt.date(2025, 5, 1), None, 1, 5.0, None, None, 1.0), (dt.date(2025, 7, 1), None, 2, 6.0, 5.0, 1.2, 1.2),
        (dt.date(2025, 8, 1), None, 1, 0.0, 6.0, 0.0, 0.0), (dt.date(2025, 9, 1), None, 1, 2.0, 0.0, None, 0.4)]
    assert got.where("unit = 'roll'").count() == 1


def test_null_groups_of_both_ledgers_meet(spark):
    bought = [dict(id=1, project_id=None, item=None, amount=qty(2)), dict(id=2, project_id=1, item=None, amount=qty(3)),
              dict(id=3, project_id=1, item="A", amount=qty(1)), dict(id=3, project_id=1, item="A", amount=qty(1)),
              dict(id=4, project_id=2, item="B", amount=None)]
    moved = [dict(id=1, project_id=None, fabric_type=None, amount=qty(2)), dict(id=2, project_id=1, fabric_type=None, amount=qty("2.5")),
             dict(id=3, project_id=1, fabric_type="A", amount=qty(1)), dict(id=9, project_id=3, fabric_type="C", amount=qty(4))]
    moved = [dict(direction="IN", reason="purchase", **m) for m in moved] + [
        dict(id=10, project_id=2, fabric_type="B", amount=qty(1), direction="IN", reason="leftover")]
    got = finance.reconcile_purchases_with_stock(frame(spark, schemas.PURCHASES, bought), frame(spark, schemas.INVENTORY, moved))
    assert {tuple(r) for r in got.collect()} == {
        (1, None, 1, 1, qty(3), qty("2.5"), qty("0.5")), (2, "B", 1, 0, qty(0), qty(0), qty(0)), (3, "C", 0, 1, qty(0), qty(4), qty(-4))}


def test_cycle_time_takes_the_first_payment_after_the_start(spark):
    log = [(1, "paid", "2025-01-01T00:00"), (1, "assigned", "2025-01-02T00:00"), (1, "assigned", "2025-01-05T00:00"),
           (1, "paid", "2025-01-09T00:00"), (1, "submitted", "2025-01-04T00:00"), (1, "paid", "2025-01-03T12:00"),
           (2, "assigned", "2025-01-01T00:00"), (2, "paid", "2025-01-01T00:00"), (3, "assigned", None), (3, "paid", "2025-01-01T00:00"),
           (4, "assigned", "2025-02-01T00:00"), (4, "paid", "2025-01-01T00:00"), (99, "assigned", "2025-01-01T00:00")]
    log = [dict(id=i, assignment_id=a, status=s, changed_at=t and at(t)) for i, (a, s, t) in enumerate(log)]
    work = [dict(id=i, tailor_id=t) for i, t in [(1, 5), (2, 5), (3, 5), (4, 6), (5, None)]]
    got = workforce.assignment_cycle_time(frame(spark, schemas.ASSIGNMENT_LOG, log + log), frame(spark, schemas.ASSIGNMENTS, work),
                                          frame(spark, schemas.TAILORS, []))
    assert [tuple(r) for r in got.collect()] == [(5, None, 2, 0.75, 1.5)]


def test_load_of_each_day(spark):
    day = dt.timedelta(days=1)
    orders = [dict(id=1, clothes_type="rok", amount=10, deadline=AS_OF + 2 * day), dict(id=2, clothes_type="rok", amount=9, deadline=AS_OF - day),
              dict(id=3, clothes_type="rok", amount=3652, deadline=AS_OF + 3652 * day), dict(id=4, clothes_type="hat", amount=5, deadline=AS_OF),
              dict(id=5, clothes_type="custom/gamis/sulit", amount=4, deadline=AS_OF + day)]
    work = [dict(id=1, project_id=1, amount_assigned=4, status="paid"), dict(id=2, project_id=1, amount_assigned=None, status="submitted"),
            dict(id=3, project_id=1, amount_assigned=5, status="assigned")]
    got = staffing.production_load_calendar(
        frame(spark, schemas.PROJECTS, [dict(status="ongoing", **o) for o in orders]), frame(spark, schemas.ASSIGNMENTS, work),
        roster(spark, [dict(row_no=1, speed_skirt=8.0)]), AS_OF)
    rows = {(r.day, r.category): tuple(r)[2:] for r in got.collect()}
    assert rows.pop((AS_OF, "Custom/Gamis/Sulit")) == (1, 4.0, 0.0, None)
    assert [rows[AS_OF + n * day, "Rok Seragam"] for n in (0, 1, 2)] == [(3, 13.0, 8.0, 1.625), (2, 4.0, 8.0, 0.5), (1, 1.0, 8.0, 0.125)]
    assert len(rows) == 3652 and sum(r[1] for r in rows.values()) == pytest.approx(9 + 6 + 3652)
