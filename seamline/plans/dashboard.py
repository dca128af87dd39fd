"""The management dashboard refresh: the headline tiles and the tables
behind its charts and lists, written together to one new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seamline.operators import finance as fin
from seamline.operators import stock as st
from seamline.session import new_work_dir
from seamline.sources.tables import read_table, write_table


def dashboard_tiles(projects: DataFrame, purchases: DataFrame, tailors: DataFrame,
                    inventory: DataFrame) -> DataFrame:
    """The dashboard's one-row tiles: net, spend, ongoing projects, idle tailors and low-stock fabrics."""
    kpis = fin.business_kpis(projects, purchases, tailors)
    low = st.low_stock_alert(inventory).select("low_stock_count")
    return kpis.crossJoin(low).select("net", "spend", "ongoing_projects", "idle_tailors",
                                      low["low_stock_count"].alias("low_stock"))


def dashboard_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes ``tiles`` (one row), ``finance_chart``, ``status_chart``,
    ``recent_projects`` and ``recent_purchases``; returns the tiles."""
    projects, purchases, tailors, inventory = (read_table(spark, root, n) for n in
                                               ("projects", "purchases", "tailors", "inventory"))
    out = out_dir or new_work_dir(spark, "dashboard")
    write_table(fin.recent_project_finance(projects), out, "finance_chart")
    write_table(fin.projects_by_status(projects), out, "status_chart")
    write_table(fin.recent_projects(projects), out, "recent_projects")
    write_table(fin.recent_purchases(purchases), out, "recent_purchases")
    return spark.read.parquet(write_table(dashboard_tiles(projects, purchases, tailors, inventory), out, "tiles"))


DASHBOARD_SNAPSHOT_SQL = """
SELECT k.net, k.spend, k.ongoing_projects, k.idle_tailors, l.low_stock
FROM (SELECT (r.revenue - s.spend)::DECIMAL(38,2) AS net, s.spend, r.ongoing_projects, t.idle_tailors
      FROM (SELECT coalesce(sum(price_per_item * amount), 0)::DECIMAL(38,2) AS revenue,
                   count(*) FILTER (WHERE status = 'ongoing')::BIGINT AS ongoing_projects FROM projects) r,
           (SELECT coalesce(sum(price), 0)::DECIMAL(38,2) AS spend
            FROM (SELECT DISTINCT ON (id) * FROM purchases ORDER BY id) u) s,
           (SELECT count(*) FILTER (WHERE status = 'idle')::BIGINT AS idle_tailors FROM tailors) t) k,
     (SELECT count(*) FILTER (WHERE balance < 10)::BIGINT AS low_stock FROM (
        SELECT fabric_type, sum(CASE WHEN direction = 'IN' THEN amount ELSE -amount END) AS balance
        FROM (SELECT DISTINCT ON (id) * FROM inventory ORDER BY id) i
        WHERE fabric_type IS NOT NULL GROUP BY fabric_type) b) l
"""
