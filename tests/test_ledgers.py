"""Stock and money figures on invented ledgers worked out by hand."""

from seamline import schemas
from seamline.operators import finance, stock
from tests.rows import frame, money, qty


def _moves(spark, rows):
    return frame(spark, schemas.INVENTORY, [dict(id=i + 1, fabric_type=f, amount=qty(a), direction=d)
                                            for i, (f, a, d) in enumerate(rows)])


def test_stock_example(spark):
    inv = _moves(spark, [("a", 20, "IN"), ("a", 15, "OUT"), ("b", 10, "IN"), ("b", 10, "OUT"),
                         ("c", 3, "OUT"), ("d", 10, "IN")])
    bal = {r["fabric_type"]: float(r["balance"]) for r in stock.stock_balance(inv).collect()}
    assert bal == {"d": 10.0, "a": 5.0, "c": -3.0}
    assert sorted(r["fabric_type"] for r in stock.restock_list(inv).collect()) == ["a", "c"]
    s = stock.stock_summary(inv).collect()[0]
    assert (s["fabrics"], float(s["total"]), s["low"]) == (3, 12.0, 2)
    a = stock.low_stock_alert(inv).collect()[0]
    assert (a["low_stock_count"], a["low_stock_flag"]) == (3, 1)


def test_exact_zero_and_null_direction(spark):
    inv = _moves(spark, [("z", "0.1", "IN"), ("z", "0.2", "IN"), ("z", "0.3", "OUT"), ("n", 5, None),
                         ("n", 5, "IN"), ("w", 2, "in")])
    bal = {r["fabric_type"]: float(r["balance"]) for r in stock.balances(inv).collect()}
    assert bal == {"z": 0.0, "n": 0.0, "w": -2.0}
    assert [r["fabric_type"] for r in stock.stock_balance(inv).collect()] == ["w"]


def _projects(spark, rows):
    keys = ["id", "amount", "tailor_fee_per_item", "base_fee", "price_per_item"]
    return frame(spark, schemas.PROJECTS, [
        dict(zip(keys, (r[0], r[1], money(r[2]), money(r[3]), money(r[4]))), status="ongoing") for r in rows])


def test_profit_and_loss_example(spark):
    projects = _projects(spark, [(1, 10, 5, 100, 50), (2, 10, None, 100, 50), (3, 4, 5, None, None)])
    purchases = frame(spark, schemas.PURCHASES, [
        dict(id=1, project_id=1, price=money(30)), dict(id=2, project_id=1, price=money(20)),
        dict(id=2, project_id=1, price=money(20)), dict(id=3, project_id=2, price=money(70)),
        dict(id=4, project_id=None, price=money(5))])
    pnl = {r["id"]: r for r in finance.project_pnl(projects, purchases).collect()}
    want = {1: (200, 500, 300, 200), 2: (100, 500, 400, 170), 3: (20, 0, -20, 20)}
    for i, (cost, rev, prof, full) in want.items():
        r = pnl[i]
        assert (float(r["total_cost"]), float(r["revenue"]), float(r["profit"]), float(r["total_cost_all"])) == \
            (cost, rev, prof, full)
    fee_cost = {r["id"]: r["cost"] for r in finance.recent_project_finance(projects).collect()}
    assert float(fee_cost[1]) == 150 and fee_cost[2] is None and fee_cost[3] is None
    tailors = frame(spark, schemas.TAILORS, [])
    k = finance.business_kpis(projects.where("id <= 2"), purchases, tailors).collect()[0]
    assert (float(k["revenue"]), float(k["spend"]), float(k["net"])) == (1000, 125, 875)


def test_rupiah_report(spark):
    projects = _projects(spark, [(7, 3, 1, "0.5", "2.5")])
    pnl = finance.project_pnl(projects.selectExpr("*").drop("project_name")
                              .selectExpr("*", "'Kemeja' AS project_name"), frame(spark, schemas.PURCHASES, []))
    r = finance.formatted_project_report(pnl).collect()[0]
    assert r["label"] == "ID 7 - Kemeja"
    assert r["revenue_text"] == "Rp 8"       # 7.50 rounds half to even
    assert r["profit_text"] == "Rp 4"        # 7.50 - 3.50 = 4.00


def test_top_item_tie_goes_to_smallest(spark):
    purchases = frame(spark, schemas.PURCHASES, [
        dict(id=1, item="b"), dict(id=2, item="b"), dict(id=3, item="B"), dict(id=4, item="B"),
        dict(id=5, item=None), dict(id=6, item=None), dict(id=7, item=None)])
    assert finance.purchase_summary(purchases).collect()[0]["top_item"] == "B"
