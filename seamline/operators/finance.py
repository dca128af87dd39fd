"""Money reports over projects and the purchase ledger.

Purchases are aggregated per project or supplier *before* any join (the
aggregate has one row per key, so the join that follows never meets a hot
key). A purchase id delivered twice counts once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline import config as C
from seamline.functions.text import day_month_year, id_label, rupiah
from seamline.operators.common import with_position
from seamline.schemas import MONEY_TOTAL, QUANTITY_TOTAL
from seamline.sources.tables import distinct_rows


def _money(c):
    return c.cast(MONEY_TOTAL)


def purchases_by_project(purchases: DataFrame) -> DataFrame:
    """project_id and the sum of its purchase prices (NULL prices skipped)."""
    return (distinct_rows(purchases, "project_id", "price").where(F.col("project_id").isNotNull())
            .groupBy("project_id").agg(F.sum("price").alias("purchases_total")))


def project_pnl(projects: DataFrame, purchases: DataFrame) -> DataFrame:
    """All project columns plus purchases_total, total_cost, revenue, profit
    and total_cost_all.

    total_cost is the projects page's figure: purchases + base fee + pieces x
    tailor fee when all three are known, otherwise only the fee part, with
    purchases left out. total_cost_all always includes purchases."""
    fee, base, price, amount = (F.col("tailor_fee_per_item"), F.col("base_fee"),
                                F.col("price_per_item"), F.col("amount"))
    pt = F.coalesce(F.col("purchases_total"), F.lit(0))
    fee_part = F.coalesce(base, F.lit(0)) + amount * F.coalesce(fee, F.lit(0))
    total_cost = F.when(fee.isNotNull() & base.isNotNull() & amount.isNotNull(),
                        pt + base + amount * fee).otherwise(fee_part)
    revenue = amount * F.coalesce(price, F.lit(0))
    agg = purchases_by_project(purchases).withColumnRenamed("project_id", "id")
    return (projects.join(agg, "id", "left")
            .withColumn("purchases_total", _money(pt))
            .withColumn("total_cost", _money(total_cost))
            .withColumn("revenue", _money(revenue))
            .withColumn("profit", _money(F.col("revenue") - F.col("total_cost")))
            .withColumn("total_cost_all", _money(pt + fee_part)))


PNL_COLUMNS = ["id", "project_name", "customer_name", "clothes_type", "status", "amount",
               "purchases_total", "total_cost", "revenue", "profit", "total_cost_all"]


def purchase_ledger(purchases: DataFrame, projects: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every purchase once, with its project and supplier names (NULL when
    missing or deleted)."""
    p = projects.select(F.col("id").alias("project_id"), "project_name")
    s = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return (distinct_rows(purchases)
            .join(p, "project_id", "left")
            .join(s, "supplier_id", "left")
            .select("id", "date", "project_id", "project_name", "supplier_id", "supplier_name",
                    "item", "amount", "unit", "price"))


def supplier_spend(suppliers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per supplier id: purchase lines and total spend, 0 when never bought
    from. The hot supplier is summed map-side before the shuffle."""
    agg = (distinct_rows(purchases, "supplier_id", "price").where(F.col("supplier_id").isNotNull())
           .groupBy(F.col("supplier_id").alias("id"))
           .agg(F.count(F.lit(1)).alias("purchase_count"), F.sum("price").alias("total_spend")))
    return (suppliers.select("id", "name").join(agg, "id", "left")
            .select("id", "name",
                    F.coalesce("purchase_count", F.lit(0)).cast("long").alias("purchase_count"),
                    _money(F.coalesce("total_spend", F.lit(0))).alias("total_spend")))


def business_kpis(projects: DataFrame, purchases: DataFrame, tailors: DataFrame) -> DataFrame:
    """One row: revenue, material spend, their difference, ongoing projects
    and idle tailors. Three one-row aggregates side by side."""
    p = projects.agg(
        _money(F.coalesce(F.sum(F.col("price_per_item") * F.col("amount")), F.lit(0))).alias("revenue"),
        F.count_if(F.col("status") == "ongoing").alias("ongoing_projects"))
    s = distinct_rows(purchases, "price").agg(_money(F.coalesce(F.sum("price"), F.lit(0))).alias("spend"))
    t = tailors.agg(F.count_if(F.col("status") == "idle").alias("idle_tailors"))
    return (p.crossJoin(s).crossJoin(t)
            .select("revenue", "spend", _money(F.col("revenue") - F.col("spend")).alias("net"),
                    F.col("ongoing_projects").cast("long"), F.col("idle_tailors").cast("long")))


def portfolio_summary(pnl: DataFrame) -> DataFrame:
    return pnl.agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(F.col("status") == "ongoing").cast("long").alias("ongoing"),
        F.count_if(F.col("status") == "done").cast("long").alias("done"),
        _money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
        _money(F.coalesce(F.sum("profit"), F.lit(0))).alias("profit"))


def projects_by_status(projects: DataFrame) -> DataFrame:
    return projects.groupBy("status").agg(F.count(F.lit(1)).alias("projects"))


def projects_by_type(projects: DataFrame) -> DataFrame:
    return (projects.where(F.col("clothes_type").isNotNull())
            .groupBy("clothes_type").agg(F.count(F.lit(1)).alias("projects")))


def purchase_summary(purchases: DataFrame) -> DataFrame:
    """Lines, total and mean price, and the item bought on most lines (ties
    to the smallest in code-point order), all from one total per item."""
    items = distinct_rows(purchases, "item", "price").groupBy("item").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total"), F.count("price").alias("priced"))
    most = F.min(F.when(F.col("item").isNotNull(), F.struct(-F.col("lines"), "item")))
    return items.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        _money(F.coalesce(F.sum("total"), F.lit(0))).alias("total"),
        F.try_divide(F.sum("total"), F.sum("priced")).cast("double").alias("mean_price"),
        most["item"].alias("top_item"))


def daily_spend(purchases: DataFrame) -> DataFrame:
    return (distinct_rows(purchases, "date", "price").where(F.col("date").isNotNull())
            .groupBy(F.to_date("date").alias("day"))
            .agg(_money(F.sum("price")).alias("spend")))


def _ranked_top(df: DataFrame, order, n: int, name: str = "rank") -> DataFrame:
    """Top ``n`` rows in ``order`` with their 1-based rank; the window runs
    over the ``n`` rows left after the distributed top-k."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_project_spend(purchases: DataFrame, projects: DataFrame, n: int = C.TOP_N) -> DataFrame:
    """The project names with the most material spend; equal names merge."""
    by_project = purchases_by_project(purchases)
    names = projects.select(F.col("id").alias("project_id"), "project_name")
    per_name = (by_project.join(names, "project_id")
                .where(F.col("project_name").isNotNull())
                .groupBy("project_name").agg(_money(F.sum("purchases_total")).alias("spend")))
    return _ranked_top(per_name, [F.col("spend").desc_nulls_last(), F.col("project_name").asc()], n) \
        .select("rank", "project_name", "spend")


def recent_project_finance(projects: DataFrame, n: int = C.RECENT_PROJECTS_FINANCE) -> DataFrame:
    """Newest projects with revenue and fee cost; a NULL operand gives NULL."""
    return (projects.orderBy(F.col("id").desc()).limit(n)
            .select("id", "project_name",
                    _money(F.col("price_per_item") * F.col("amount")).alias("revenue"),
                    _money(F.col("base_fee") + F.col("amount") * F.col("tailor_fee_per_item")).alias("cost")))


def recent_projects(projects: DataFrame, n: int = C.RECENT_PROJECTS) -> DataFrame:
    return (projects.orderBy(F.col("id").desc()).limit(n)
            .select("id", "project_name", "customer_name", "status", "deadline"))


def recent_purchases(purchases: DataFrame, n: int = C.RECENT_PURCHASES) -> DataFrame:
    return (distinct_rows(purchases)
            .orderBy(F.col("date").desc_nulls_last(), F.col("id").desc()).limit(n)
            .select("id", "item", "amount", "unit", "price", "date"))


def supplier_directory(suppliers: DataFrame) -> DataFrame:
    """Suppliers by name (code-point order, NULL first), then id, with their
    position in that order."""
    return with_position(suppliers, [F.col("name").asc_nulls_first(), F.col("id").asc()]) \
        .select("position", "id", "name", "address", "contact", "notes")


def ongoing_projects(projects: DataFrame) -> DataFrame:
    return projects.where(F.col("status") == "ongoing").select("id", "project_name", "amount")


def project_timeline(pnl: DataFrame) -> DataFrame:
    return pnl.select("id", "project_name", "customer_name", "clothes_type", "status", "amount",
                      F.col("order_date").alias("start"), F.col("deadline").alias("finish"), "profit")


def cost_revenue_long(projects: DataFrame, purchases: DataFrame,
                      n: int = C.RECENT_PROJECTS_FINANCE) -> DataFrame:
    """Cost and revenue of the newest projects, one row per measure. Only
    those projects' purchases are aggregated (a semi join against the
    broadcast top-n ids)."""
    newest = projects.orderBy(F.col("id").desc()).limit(n)
    ids = newest.select(F.col("id").alias("project_id"))
    mine = purchases.join(F.broadcast(ids), "project_id", "left_semi")
    pnl = project_pnl(newest, mine)
    return pnl.select("id", "project_name",
                      F.inline(F.array(
                          F.struct(F.lit("cost").alias("measure"), F.col("total_cost").alias("value")),
                          F.struct(F.lit("revenue").alias("measure"), F.col("revenue").alias("value")))))


def formatted_project_report(pnl: DataFrame) -> DataFrame:
    return pnl.select(
        "id",
        id_label(F.col("id"), F.col("project_name")).alias("label"),
        day_month_year(F.col("deadline")).alias("deadline_text"),
        F.upper("status").alias("status_text"),
        rupiah(F.col("revenue")).alias("revenue_text"),
        rupiah(F.col("profit")).alias("profit_text"))


def customer_portfolio(pnl: DataFrame) -> DataFrame:
    """Per customer: projects, pieces, revenue, profit, first and last order.
    The largest customer is combined map-side, so its share of rows does not
    land on one task."""
    return (pnl.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("pieces"),
        _money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
        _money(F.coalesce(F.sum("profit"), F.lit(0))).alias("profit"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order")))


def garment_type_profit(pnl: DataFrame) -> DataFrame:
    g = pnl.where(F.col("clothes_type").isNotNull()).groupBy("clothes_type").agg(
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("pieces"),
        _money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
        _money(F.coalesce(F.sum("total_cost"), F.lit(0))).alias("total_cost"),
        _money(F.coalesce(F.sum("profit"), F.lit(0))).alias("profit"))
    return g.withColumn("margin", F.when(F.col("revenue") != 0,
                                         F.col("profit").cast("double") / F.col("revenue").cast("double")))


def monthly_spend_by_supplier(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    agg = (distinct_rows(purchases, "supplier_id", "date", "price")
           .where(F.col("supplier_id").isNotNull() & F.col("date").isNotNull())
           .groupBy("supplier_id", F.trunc(F.to_date("date"), "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("lines"), _money(F.coalesce(F.sum("price"), F.lit(0))).alias("spend")))
    names = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return agg.join(names, "supplier_id", "left").select(
        "supplier_id", "month", "supplier_name", "lines", "spend")


def material_cost_per_piece(pnl: DataFrame) -> DataFrame:
    """Per project: material purchases per piece ordered, beside the price per
    piece, to compare material use across garment types (NULL without a
    positive piece count)."""
    per_piece = F.when(F.col("amount") > 0, F.col("purchases_total").cast("double") / F.col("amount"))
    return pnl.select("id", "project_name", "clothes_type", "amount", "purchases_total",
                      per_piece.alias("material_per_piece"),
                      F.col("price_per_item").cast("double").alias("price_per_piece"))


def supplier_price_drift(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Price per unit of each supplier, item and unit month by month, beside
    that of the last month before with purchases and that of the first one.
    The windows run over months, not over purchase lines."""
    bought = ["supplier_id", "item", "unit"]
    months = (distinct_rows(purchases, *bought, "date", "amount", "price")
              .where("supplier_id IS NOT NULL AND item IS NOT NULL AND unit IS NOT NULL AND date IS NOT NULL")
              .where("amount > 0 AND price >= 0")
              .groupBy(*bought, F.trunc(F.to_date("date"), "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   (F.sum("price").cast("double") / F.sum("amount").cast("double")).alias("unit_price")))
    by_month = Window.partitionBy(*bought).orderBy("month")
    names = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return (months.withColumn("previous_price", F.lag("unit_price").over(by_month))
            .withColumn("_first", F.first("unit_price").over(by_month))
            .join(names, "supplier_id", "left")
            .select(*bought, "month", "supplier_name", "lines", "unit_price", "previous_price",
                    F.try_divide("unit_price", "previous_price").alias("ratio"),
                    F.try_divide("unit_price", "_first").alias("since_first")))


def reconcile_purchases_with_stock(purchases: DataFrame, inventory: DataFrame) -> DataFrame:
    """Projects and items whose purchases and incoming movements differ in
    number or amount. Both ledgers go into one total per project and item,
    so NULL groups of either side meet like any other, without a join."""
    def lines(ledger: DataFrame, bought: int) -> DataFrame:
        return ledger.select("project_id", "item", "amount", F.lit(bought).alias("bought"))

    received = (distinct_rows(inventory.where("direction = 'IN' AND reason = 'purchase'"), "project_id", "fabric_type", "amount")
                .withColumnRenamed("fabric_type", "item"))
    both = lines(distinct_rows(purchases, "project_id", "item", "amount"), 1).unionByName(lines(received, 0))
    here = F.col("bought") == 1

    def total(side) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast(QUANTITY_TOTAL)

    return (both.groupBy("project_id", "item")
            .agg(F.count_if(here).alias("purchase_lines"), F.count_if(~here).alias("movement_lines"),
                 total(here).alias("purchased"), total(~here).alias("received"))
            .withColumn("missing", (F.col("purchased") - F.col("received")).cast(QUANTITY_TOTAL))
            .where("purchase_lines <> movement_lines OR missing <> 0"))
