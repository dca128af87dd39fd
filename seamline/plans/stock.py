"""Stock jobs over the movement ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seamline.operators import materials
from seamline.operators import stock as st
from seamline.plans.workforce import PROJECT_PROGRESS_SQL
from seamline.sources.tables import read_table


def stock_balance(spark: SparkSession, root: str) -> DataFrame:
    """Current stock per fabric, fabrics at exactly zero left out."""
    return st.stock_balance(read_table(spark, root, "inventory"))


def stock_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fabrics in stock, total stock and how many fabrics are low."""
    return st.stock_summary(read_table(spark, root, "inventory"))


def low_stock_alert(spark: SparkSession, root: str) -> DataFrame:
    """Named fabrics below ten units, zero balances included, and the dashboard flag."""
    return st.low_stock_alert(read_table(spark, root, "inventory"))


def restock_list(spark: SparkSession, root: str) -> DataFrame:
    """Fabrics below ten units (negatives in, exact zeros out) to reorder."""
    return st.restock_list(read_table(spark, root, "inventory"))


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    """Every movement once, latest first, with its position."""
    return st.stock_history(read_table(spark, root, "inventory"))


def stock_card(spark: SparkSession, root: str) -> DataFrame:
    """Every fabric's movements in time order with the balance after each."""
    return st.stock_card(read_table(spark, root, "inventory"))


def fabric_usage_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Fabric received and used, movements and distinct fabrics per project in the ledger."""
    return st.fabric_usage_by_project(read_table(spark, root, "inventory"), read_table(spark, root, "projects"))


def plan_material_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Materials that open orders need beyond the stock, with the last supplier and price."""
    return materials.plan_material_purchases(*(read_table(spark, root, t) for t in (
        "projects", "assignments", "tailors", "inventory", "purchases", "suppliers")))


def material_cost_by_use(spark: SparkSession, root: str) -> DataFrame:
    """Per project, what its used material cost, oldest purchases first, beside what was booked on it."""
    return materials.material_cost_by_use(read_table(spark, root, "inventory"), read_table(spark, root, "purchases"))


INVENTORY_ONCE_SQL = "(SELECT DISTINCT ON (id) * FROM inventory ORDER BY id)"

BALANCES_SQL = """
SELECT fabric_type, sum(CASE WHEN direction = 'IN' THEN amount ELSE -amount END)::DECIMAL(38,3) AS balance
FROM """ + INVENTORY_ONCE_SQL + """ i GROUP BY fabric_type
"""

STOCK_BALANCE_SQL = "SELECT * FROM (" + BALANCES_SQL + ") b WHERE balance IS NOT NULL AND balance <> 0"

STOCK_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS fabrics, coalesce(sum(balance), 0)::DECIMAL(38,3) AS total,
       count(*) FILTER (WHERE balance < 10)::BIGINT AS low
FROM (""" + STOCK_BALANCE_SQL + """) s
"""

LOW_STOCK_ALERT_SQL = """
SELECT n::BIGINT AS low_stock_count, CAST(CASE WHEN n > 0 THEN 1 ELSE 0 END AS INTEGER) AS low_stock_flag
FROM (SELECT count(*) FILTER (WHERE balance < 10) AS n FROM (""" + BALANCES_SQL + """) b
      WHERE fabric_type IS NOT NULL) x
"""

RESTOCK_LIST_SQL = "SELECT * FROM (" + STOCK_BALANCE_SQL + ") s WHERE balance < 10"

STOCK_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC)::BIGINT AS position,
       id, fabric_type, amount, direction, reason, created_at
FROM """ + INVENTORY_ONCE_SQL + """ i
"""

STOCK_CARD_SQL = """
SELECT id, fabric_type, row_number() OVER w AS position, created_at, change,
       (sum(change) OVER w)::DECIMAL(38,3) AS balance
FROM (SELECT *, coalesce(CASE WHEN direction = 'IN' THEN amount ELSE -amount END, 0)::DECIMAL(18,3) AS change
      FROM """ + INVENTORY_ONCE_SQL + """ i) m
WINDOW w AS (PARTITION BY fabric_type ORDER BY created_at NULLS FIRST, id ROWS UNBOUNDED PRECEDING)
"""

FABRIC_USAGE_BY_PROJECT_SQL = """
SELECT a.project_id, p.project_name, a.in_amount, a.out_amount,
       (a.in_amount - a.out_amount)::DECIMAL(38,3) AS net, a.movements, a.fabrics
FROM (SELECT project_id,
             coalesce(sum(amount) FILTER (WHERE direction = 'IN'), 0)::DECIMAL(38,3) AS in_amount,
             coalesce(sum(amount) FILTER (WHERE direction IS DISTINCT FROM 'IN'), 0)::DECIMAL(38,3) AS out_amount,
             count(*)::BIGINT AS movements, count(DISTINCT fabric_type)::BIGINT AS fabrics
      FROM """ + INVENTORY_ONCE_SQL + """ i WHERE project_id IS NOT NULL GROUP BY project_id) a
LEFT JOIN projects p ON p.id = a.project_id
"""

PURCHASES_ONCE_SQL = "(SELECT DISTINCT ON (id) * FROM purchases ORDER BY id)"

PLAN_MATERIAL_PURCHASES_SQL = """
WITH moves AS (SELECT * FROM """ + INVENTORY_ONCE_SQL + """ i),
past AS (SELECT * FROM projects WHERE status = 'done'
         AND id IN (SELECT project_id FROM moves WHERE direction = 'OUT' AND reason = 'production')),
sizes AS (SELECT clothes_type, sum(amount) AS pieces FROM past GROUP BY clothes_type),
rates AS (
    SELECT p.clothes_type, m.fabric_type AS material, greatest(0, sum(CASE
        WHEN direction = 'OUT' AND reason = 'production' THEN m.amount
        WHEN direction = 'IN' AND reason = 'leftover' THEN -m.amount END))::DOUBLE / any_value(s.pieces) AS rate
    FROM moves m JOIN past p ON p.id = m.project_id JOIN sizes s ON s.clothes_type = p.clothes_type AND s.pieces > 0
    GROUP BY ALL),
ahead AS (SELECT p.clothes_type, sum(g.remaining) AS remaining
          FROM (""" + PROJECT_PROGRESS_SQL + """) g JOIN projects p ON p.id = g.id GROUP BY p.clothes_type),
needs AS (SELECT material, sum(rate * remaining) AS needed FROM rates JOIN ahead USING (clothes_type)
          WHERE material IS NOT NULL GROUP BY material),
latest AS (SELECT DISTINCT ON (b.item) b.item, b.supplier_id, s.name AS supplier_name, b.unit,
                  b.price::DOUBLE / b.amount::DOUBLE AS unit_price
           FROM """ + PURCHASES_ONCE_SQL + """ b JOIN suppliers s ON s.id = b.supplier_id WHERE b.amount > 0 AND b.price >= 0
           ORDER BY b.item, b.date DESC NULLS LAST, b.id DESC)
SELECT material, needed, coalesce(balance, 0)::DECIMAL(38,3) AS stock, needed - coalesce(balance, 0)::DOUBLE AS to_buy,
       supplier_id, supplier_name, unit, unit_price
FROM needs LEFT JOIN (""" + STOCK_BALANCE_SQL + """) b ON b.fabric_type = material LEFT JOIN latest ON latest.item = material
WHERE needed > 0 AND needed - coalesce(balance, 0)::DOUBLE > 0
"""

# Every use meets every purchase that its stretch of the material overlaps.
MATERIAL_COST_BY_USE_SQL = """
WITH spent AS (SELECT * FROM """ + PURCHASES_ONCE_SQL + """ p),
lots AS (SELECT item, amount, price, sum(amount) OVER (PARTITION BY item ORDER BY date NULLS FIRST, id) AS till
         FROM spent WHERE amount > 0 AND price >= 0),
uses AS (SELECT id, fabric_type, project_id, amount,
                sum(amount) OVER (PARTITION BY fabric_type ORDER BY created_at NULLS FIRST, id) AS till
         FROM """ + INVENTORY_ONCE_SQL + """ i WHERE direction = 'OUT' AND reason = 'production' AND amount > 0),
shares AS (SELECT u.id, sum(least(u.till, l.till) - greatest(u.till - u.amount, l.till - l.amount)) AS costed,
                  sum((least(u.till, l.till) - greatest(u.till - u.amount, l.till - l.amount))::DOUBLE
                      * l.price::DOUBLE / l.amount::DOUBLE) AS cost
           FROM uses u JOIN lots l ON l.item = u.fabric_type AND l.till > u.till - u.amount AND l.till - l.amount < u.till
           GROUP BY u.id)
SELECT t.project_id, t.used, t.costed, t.cost, coalesce(b.booked, 0)::DECIMAL(38,2) AS booked
FROM (SELECT project_id, sum(amount)::DECIMAL(38,3) AS used, coalesce(sum(costed), 0)::DECIMAL(38,3) AS costed,
             coalesce(sum(cost), 0) AS cost
      FROM uses LEFT JOIN shares USING (id) GROUP BY project_id) t
LEFT JOIN (SELECT project_id, sum(price) AS booked FROM spent GROUP BY project_id) b
    ON b.project_id IS NOT DISTINCT FROM t.project_id
"""
