"""Finance reports: project profit and loss, spend by supplier, day and
month, the dashboard's finance figures and the printable project list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seamline.operators import finance as fin
from seamline.sources.tables import read_table


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def _pnl(spark, root) -> DataFrame:
    return fin.project_pnl(*_t(spark, root, "projects", "purchases"))


def project_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Per project: purchases, total cost, revenue, profit, full cost."""
    return _pnl(spark, root).select(*fin.PNL_COLUMNS)


def purchase_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with project and supplier names; orphans kept."""
    return fin.purchase_ledger(*_t(spark, root, "purchases", "projects", "suppliers"))


def supplier_spend(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines and spend per supplier."""
    return fin.supplier_spend(*_t(spark, root, "suppliers", "purchases"))


def business_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's headline figures."""
    return fin.business_kpis(*_t(spark, root, "projects", "purchases", "tailors"))


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Project counts and total revenue and profit."""
    return fin.portfolio_summary(_pnl(spark, root))


def projects_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Number of projects per status, NULL status included, for the production chart."""
    return fin.projects_by_status(read_table(spark, root, "projects"))


def projects_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Number of projects per garment type (NULL left out), for the order-mix chart."""
    return fin.projects_by_type(read_table(spark, root, "projects"))


def purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines, total and mean price, and the item bought most often."""
    return fin.purchase_summary(read_table(spark, root, "purchases"))


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Material spend per calendar day, each purchase once."""
    return fin.daily_spend(read_table(spark, root, "purchases"))


def top_project_spend(spark: SparkSession, root: str) -> DataFrame:
    """The ten project names with the most material spend; equal names merge."""
    return fin.top_project_spend(*_t(spark, root, "purchases", "projects"))


def recent_project_finance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and fee cost of the ten newest projects (purchases not included)."""
    return fin.recent_project_finance(read_table(spark, root, "projects"))


def recent_projects(spark: SparkSession, root: str) -> DataFrame:
    """The five newest projects with customer, status and deadline."""
    return fin.recent_projects(read_table(spark, root, "projects"))


def recent_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The five latest purchase lines."""
    return fin.recent_purchases(read_table(spark, root, "purchases"))


def supplier_directory(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers in name order with their position, for the supplier list and pick-list."""
    return fin.supplier_directory(read_table(spark, root, "suppliers"))


def ongoing_projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects still in production with their size."""
    return fin.ongoing_projects(read_table(spark, root, "projects"))


def project_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One interval per project, order date to deadline, with its profit."""
    return fin.project_timeline(_pnl(spark, root))


def cost_revenue_long(spark: SparkSession, root: str) -> DataFrame:
    """Cost and revenue of the ten newest projects, one row per measure."""
    return fin.cost_revenue_long(*_t(spark, root, "projects", "purchases"))


def formatted_project_report(spark: SparkSession, root: str) -> DataFrame:
    """Printable project list: rupiah amounts, dd-mm-yyyy dates, id labels, upper-case status."""
    return fin.formatted_project_report(_pnl(spark, root))


def customer_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Orders, pieces, revenue, profit and first and last order per customer."""
    return fin.customer_portfolio(_pnl(spark, root))


def garment_type_profit(spark: SparkSession, root: str) -> DataFrame:
    """Projects, pieces, revenue, cost, profit and margin per garment type."""
    return fin.garment_type_profit(_pnl(spark, root))


def monthly_spend_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines and spend per supplier and calendar month."""
    return fin.monthly_spend_by_supplier(*_t(spark, root, "purchases", "suppliers"))


PURCHASES_ONCE_SQL = "(SELECT DISTINCT ON (id) * FROM purchases ORDER BY id)"

PROJECT_PNL_FULL_SQL = """
SELECT p.*, coalesce(s.pt, 0)::DECIMAL(38,2) AS purchases_total,
  (CASE WHEN p.tailor_fee_per_item IS NOT NULL AND p.base_fee IS NOT NULL AND p.amount IS NOT NULL
        THEN coalesce(s.pt, 0) + p.base_fee + p.amount * p.tailor_fee_per_item
        ELSE coalesce(p.base_fee, 0) + p.amount * coalesce(p.tailor_fee_per_item, 0) END)::DECIMAL(38,2) AS total_cost,
  (p.amount * coalesce(p.price_per_item, 0))::DECIMAL(38,2) AS revenue,
  (p.amount * coalesce(p.price_per_item, 0)
   - CASE WHEN p.tailor_fee_per_item IS NOT NULL AND p.base_fee IS NOT NULL AND p.amount IS NOT NULL
          THEN coalesce(s.pt, 0) + p.base_fee + p.amount * p.tailor_fee_per_item
          ELSE coalesce(p.base_fee, 0) + p.amount * coalesce(p.tailor_fee_per_item, 0) END)::DECIMAL(38,2) AS profit,
  (coalesce(s.pt, 0) + coalesce(p.base_fee, 0) + p.amount * coalesce(p.tailor_fee_per_item, 0))::DECIMAL(38,2)
    AS total_cost_all
FROM projects p LEFT JOIN (
  SELECT project_id, sum(price) AS pt FROM """ + PURCHASES_ONCE_SQL + """ u
  WHERE project_id IS NOT NULL GROUP BY project_id) s ON s.project_id = p.id
"""

PROJECT_PNL_SQL = """
SELECT id, project_name, customer_name, clothes_type, status, amount, purchases_total, total_cost,
       revenue, profit, total_cost_all FROM (""" + PROJECT_PNL_FULL_SQL + """) x
"""

PURCHASE_LEDGER_SQL = """
SELECT u.id, u.date, u.project_id, p.project_name, u.supplier_id, s.name AS supplier_name,
       u.item, u.amount, u.unit, u.price
FROM """ + PURCHASES_ONCE_SQL + """ u
LEFT JOIN projects p ON p.id = u.project_id LEFT JOIN suppliers s ON s.id = u.supplier_id
"""

SUPPLIER_SPEND_SQL = """
SELECT s.id, s.name, coalesce(a.n, 0)::BIGINT AS purchase_count,
       coalesce(a.total, 0)::DECIMAL(38,2) AS total_spend
FROM suppliers s LEFT JOIN (
  SELECT supplier_id, count(*) AS n, sum(price) AS total FROM """ + PURCHASES_ONCE_SQL + """ u
  GROUP BY supplier_id) a ON a.supplier_id = s.id
"""

BUSINESS_KPIS_SQL = """
SELECT r.revenue, s.spend, (r.revenue - s.spend)::DECIMAL(38,2) AS net, r.ongoing_projects, t.idle_tailors
FROM (SELECT coalesce(sum(price_per_item * amount), 0)::DECIMAL(38,2) AS revenue,
             count(*) FILTER (WHERE status = 'ongoing')::BIGINT AS ongoing_projects FROM projects) r,
     (SELECT coalesce(sum(price), 0)::DECIMAL(38,2) AS spend FROM """ + PURCHASES_ONCE_SQL + """ u) s,
     (SELECT count(*) FILTER (WHERE status = 'idle')::BIGINT AS idle_tailors FROM tailors) t
"""

PORTFOLIO_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS projects,
       count(*) FILTER (WHERE status = 'ongoing')::BIGINT AS ongoing,
       count(*) FILTER (WHERE status = 'done')::BIGINT AS done,
       coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue,
       coalesce(sum(profit), 0)::DECIMAL(38,2) AS profit
FROM (""" + PROJECT_PNL_FULL_SQL + """) x
"""

PROJECTS_BY_STATUS_SQL = "SELECT status, count(*)::BIGINT AS projects FROM projects GROUP BY status"

PROJECTS_BY_TYPE_SQL = """
SELECT clothes_type, count(*)::BIGINT AS projects FROM projects
WHERE clothes_type IS NOT NULL GROUP BY clothes_type
"""

PURCHASE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS lines, coalesce(sum(price), 0)::DECIMAL(38,2) AS total,
       avg(CAST(price AS DOUBLE)) AS mean_price,
       (SELECT item FROM """ + PURCHASES_ONCE_SQL + """ v WHERE item IS NOT NULL
        GROUP BY item ORDER BY count(*) DESC, item COLLATE "binary" ASC LIMIT 1) AS top_item
FROM """ + PURCHASES_ONCE_SQL + """ u
"""

DAILY_SPEND_SQL = """
SELECT CAST(date AS DATE) AS day, sum(price)::DECIMAL(38,2) AS spend
FROM """ + PURCHASES_ONCE_SQL + """ u WHERE date IS NOT NULL GROUP BY 1
"""

TOP_PROJECT_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, project_name COLLATE "binary") AS INTEGER) AS rank,
       project_name, spend
FROM (SELECT p.project_name, sum(u.price)::DECIMAL(38,2) AS spend
      FROM """ + PURCHASES_ONCE_SQL + """ u JOIN projects p ON p.id = u.project_id
      WHERE p.project_name IS NOT NULL GROUP BY p.project_name) x
QUALIFY rank <= 10
"""

RECENT_PROJECT_FINANCE_SQL = """
SELECT id, project_name, (price_per_item * amount)::DECIMAL(38,2) AS revenue,
       (base_fee + amount * tailor_fee_per_item)::DECIMAL(38,2) AS cost
FROM projects ORDER BY id DESC LIMIT 10
"""

RECENT_PROJECTS_SQL = """
SELECT id, project_name, customer_name, status, deadline FROM projects ORDER BY id DESC LIMIT 5
"""

RECENT_PURCHASES_SQL = """
SELECT id, item, amount, unit, price, date FROM """ + PURCHASES_ONCE_SQL + """ u
ORDER BY date DESC NULLS LAST, id DESC LIMIT 5
"""

SUPPLIER_DIRECTORY_SQL = """
SELECT row_number() OVER (ORDER BY name COLLATE "binary" ASC NULLS FIRST, id)::BIGINT AS position,
       id, name, address, contact, notes FROM suppliers
"""

ONGOING_PROJECTS_SQL = "SELECT id, project_name, amount FROM projects WHERE status = 'ongoing'"

PROJECT_TIMELINE_SQL = """
SELECT id, project_name, customer_name, clothes_type, status, amount, order_date AS start,
       deadline AS finish, profit FROM (""" + PROJECT_PNL_FULL_SQL + """) x
"""

COST_REVENUE_LONG_SQL = """
SELECT id, project_name, m.measure, CASE m.measure WHEN 'cost' THEN total_cost ELSE revenue END AS value
FROM (SELECT * FROM (""" + PROJECT_PNL_FULL_SQL + """) x ORDER BY id DESC LIMIT 10) t,
     (VALUES ('cost'), ('revenue')) m(measure)
"""

FORMATTED_PROJECT_REPORT_SQL = """
SELECT id, 'ID ' || id || ' - ' || project_name AS label,
       strftime(deadline, '%d-%m-%Y') AS deadline_text, upper(status) AS status_text,
       'Rp ' || format('{:,}', CAST(round_even(revenue, 0) AS HUGEINT)) AS revenue_text,
       'Rp ' || format('{:,}', CAST(round_even(profit, 0) AS HUGEINT)) AS profit_text
FROM (""" + PROJECT_PNL_FULL_SQL + """) x
"""

CUSTOMER_PORTFOLIO_SQL = """
SELECT customer_name, count(*)::BIGINT AS projects, coalesce(sum(amount), 0)::BIGINT AS pieces,
       coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue, coalesce(sum(profit), 0)::DECIMAL(38,2) AS profit,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM (""" + PROJECT_PNL_FULL_SQL + """) x WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

GARMENT_TYPE_PROFIT_SQL = """
SELECT *, CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM (SELECT clothes_type, count(*)::BIGINT AS projects, coalesce(sum(amount), 0)::BIGINT AS pieces,
             coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue,
             coalesce(sum(total_cost), 0)::DECIMAL(38,2) AS total_cost,
             coalesce(sum(profit), 0)::DECIMAL(38,2) AS profit
      FROM (""" + PROJECT_PNL_FULL_SQL + """) x WHERE clothes_type IS NOT NULL GROUP BY clothes_type) g
"""

MONTHLY_SPEND_BY_SUPPLIER_SQL = """
SELECT a.supplier_id, a.month, s.name AS supplier_name, a.lines, a.spend
FROM (SELECT supplier_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*)::BIGINT AS lines,
             coalesce(sum(price), 0)::DECIMAL(38,2) AS spend
      FROM """ + PURCHASES_ONCE_SQL + """ u WHERE supplier_id IS NOT NULL AND date IS NOT NULL
      GROUP BY 1, 2) a LEFT JOIN suppliers s ON s.id = a.supplier_id
"""


def material_cost_per_piece(spark: SparkSession, root: str) -> DataFrame:
    """Material purchases per piece of every project."""
    return fin.material_cost_per_piece(_pnl(spark, root))


MATERIAL_COST_PER_PIECE_SQL = """
SELECT id, project_name, clothes_type, amount, purchases_total,
       CASE WHEN amount > 0 THEN CAST(purchases_total AS DOUBLE) / amount END AS material_per_piece,
       CAST(price_per_item AS DOUBLE) AS price_per_piece
FROM (""" + PROJECT_PNL_FULL_SQL + """) x
"""


def supplier_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Price per unit by supplier, item and month, and its change, to see who raises prices."""
    return fin.supplier_price_drift(read_table(spark, root, "purchases"), read_table(spark, root, "suppliers"))


def reconcile_purchases_with_stock(spark: SparkSession, root: str) -> DataFrame:
    """Projects and items whose purchases and stock receipts disagree."""
    return fin.reconcile_purchases_with_stock(read_table(spark, root, "purchases"), read_table(spark, root, "inventory"))


SUPPLIER_PRICE_DRIFT_SQL = """
WITH m AS (
  SELECT supplier_id, item, unit, CAST(date_trunc('month', date) AS DATE) AS month, count(*)::BIGINT AS lines,
         sum(price)::DOUBLE / sum(amount)::DOUBLE AS unit_price
  FROM (SELECT DISTINCT ON (id) * FROM purchases ORDER BY id) p
  WHERE supplier_id IS NOT NULL AND item IS NOT NULL AND unit IS NOT NULL AND date IS NOT NULL
    AND amount > 0 AND price >= 0
  GROUP BY ALL),
w AS (SELECT *, lag(unit_price) OVER s AS previous_price, first(unit_price) OVER s AS first_price
      FROM m WINDOW s AS (PARTITION BY supplier_id, item, unit ORDER BY month))
SELECT w.supplier_id, item, unit, month, s.name AS supplier_name, lines, unit_price, previous_price,
       unit_price / nullif(previous_price, 0) AS ratio, unit_price / nullif(first_price, 0) AS since_first
FROM w LEFT JOIN suppliers s ON s.id = w.supplier_id
"""

RECONCILE_PURCHASES_WITH_STOCK_SQL = """
WITH p AS (SELECT project_id, item, count(*) AS n, coalesce(sum(amount), 0) AS total
           FROM (SELECT DISTINCT ON (id) * FROM purchases ORDER BY id) x GROUP BY ALL),
r AS (SELECT project_id, fabric_type AS item, count(*) AS n, coalesce(sum(amount), 0) AS total
      FROM (SELECT DISTINCT ON (id) * FROM inventory ORDER BY id) x
      WHERE direction = 'IN' AND reason = 'purchase' GROUP BY ALL)
SELECT CASE WHEN p.n IS NULL THEN r.project_id ELSE p.project_id END AS project_id,
       CASE WHEN p.n IS NULL THEN r.item ELSE p.item END AS item,
       coalesce(p.n, 0)::BIGINT AS purchase_lines, coalesce(r.n, 0)::BIGINT AS movement_lines,
       coalesce(p.total, 0)::DECIMAL(38,3) AS purchased, coalesce(r.total, 0)::DECIMAL(38,3) AS received,
       (coalesce(p.total, 0) - coalesce(r.total, 0))::DECIMAL(38,3) AS missing
FROM p FULL JOIN r ON p.project_id IS NOT DISTINCT FROM r.project_id AND p.item IS NOT DISTINCT FROM r.item
WHERE coalesce(p.n, 0) <> coalesce(r.n, 0) OR coalesce(p.total, 0) <> coalesce(r.total, 0)
"""
