"""Running totals over groups whose rows are spread over many tasks."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from seamline.operators import common, stock
from tests.compare import data_root
from tests.rows import frame, qty
from seamline import schemas
from seamline.sources.tables import read_table


def test_large_groups_are_sliced_and_totals_carried_on(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.choice([None, 1, 2, 3]), rng.randint(-5, 5))
            for i in range(6000)]
    seen = []
    real = common.materialize
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would merge slices this small
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    monkeypatch.setattr(common, "materialize", lambda df, label: seen.append(real(df, label)) or seen[-1])
    df = spark.createDataFrame(rows, "id long, g string, t int, v long").repartition(7)
    got = common.with_running(df, ["g"], [F.col("t"), F.col("id")], sums={"total": F.col("v")}).collect()
    spark.conf.set(setting, before)
    want, at, total = {}, defaultdict(int), defaultdict(int)
    for i, g, t, v in sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0, r[0])):
        at[g] += 1
        total[g] += v
        want[i] = (at[g], total[g])
    assert {r.id: (r.position, r.total) for r in got} == want
    slices = seen[0].where("g = 'hot'").groupBy("_slice").count().collect()
    assert len(slices) >= 3 and max(r["count"] for r in slices) < 1500  # of about 3,000


def test_null_values_add_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, None), (4, 2)], "id long, v long").repartition(4)
    got = common.with_running(df, [], [F.col("id")], sums={"total": F.col("v")}).orderBy("id").collect()
    assert [(r.position, r.total) for r in got] == [(1, None), (2, 5), (3, 5), (4, 7)]


def test_stock_card_ends_at_the_balance(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        inventory = read_table(spark, data_root(scale), "inventory")
        card = stock.stock_card(inventory)
        last = {r.fabric_type: r.b for r in card.groupBy("fabric_type").agg(F.max_by("balance", "position").alias("b"))
                .collect()}
        assert {k: v for k, v in last.items() if v} == {r.fabric_type: r.balance
                                                        for r in stock.stock_balance(inventory).collect()}


def test_stock_card_of_an_empty_ledger(spark):
    assert stock.stock_card(frame(spark, schemas.INVENTORY, [])).collect() == []


def test_missing_amounts_count_as_nothing(spark):
    rows = [dict(id=2, fabric_type="a", amount=None, direction="IN"), dict(id=1, fabric_type="a", amount=qty(3)),
            dict(id=1, fabric_type="a", amount=qty(3))]
    got = stock.stock_card(frame(spark, schemas.INVENTORY, rows)).orderBy("id").collect()
    assert [(r.id, r.position, r.change, r.balance) for r in got] == [(1, 1, qty(-3), qty(-3)), (2, 2, qty(0), qty(-3))]
