"""Stock from the movement ledger. A balance is IN minus everything else,
in exact decimals, so 0.1 + 0.2 - 0.3 balances to zero. Movement ids
delivered twice count once. The largest fabric is summed map-side (partial
aggregation) before the shuffle, so its share of rows never meets one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline import config as C
from seamline.operators.common import with_position, with_running
from seamline.schemas import QUANTITY, QUANTITY_TOTAL
from seamline.sources.tables import distinct_rows


def signed_amount() -> Column:
    """+amount for direction exactly 'IN', -amount for every other row."""
    return F.when(F.col("direction") == "IN", F.col("amount")).otherwise(-F.col("amount"))


def balances(inventory: DataFrame) -> DataFrame:
    """Balance per fabric_type as stored (NULL is a group of its own); zero
    and NULL balances kept."""
    return (distinct_rows(inventory, "fabric_type", "amount", "direction").groupBy("fabric_type")
            .agg(F.sum(signed_amount()).cast(QUANTITY_TOTAL).alias("balance")))


def stock_balance(inventory: DataFrame) -> DataFrame:
    b = balances(inventory)
    return b.where(F.col("balance").isNotNull() & (F.col("balance") != 0))


def stock_summary(inventory: DataFrame) -> DataFrame:
    return stock_balance(inventory).agg(
        F.count(F.lit(1)).alias("fabrics"),
        F.coalesce(F.sum("balance"), F.lit(0)).cast(QUANTITY_TOTAL).alias("total"),
        F.count_if(F.col("balance") < C.LOW_STOCK_BELOW).cast("long").alias("low"))


def low_stock_alert(inventory: DataFrame) -> DataFrame:
    """Named fabrics below the threshold, zero balances included, and a flag."""
    low = balances(inventory).where(F.col("fabric_type").isNotNull()).agg(
        F.count_if(F.col("balance") < C.LOW_STOCK_BELOW).cast("long").alias("low_stock_count"))
    return low.select("low_stock_count",
                      F.when(F.col("low_stock_count") > 0, F.lit(1)).otherwise(F.lit(0)).alias("low_stock_flag"))


def restock_list(inventory: DataFrame) -> DataFrame:
    return stock_balance(inventory).where(F.col("balance") < C.LOW_STOCK_BELOW)


def stock_history(inventory: DataFrame) -> DataFrame:
    """Every movement once, latest first, with its position in that order."""
    rows = distinct_rows(inventory, "fabric_type", "amount", "direction", "reason", "created_at")
    return with_position(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()]).select(
        "position", "id", "fabric_type", "amount", "direction", "reason", "created_at")


def stock_card(inventory: DataFrame) -> DataFrame:
    """Every movement once, with its signed amount (0 if NULL), its position
    among its fabric's movements by time (NULL first, then id) and the
    fabric's balance after it. One fabric may hold most of the ledger, so the
    running balance is taken slice by slice (``with_running``)."""
    moves = inventory.select("id", "fabric_type", "created_at",
                             F.coalesce(signed_amount(), F.lit(0)).cast(QUANTITY).alias("change")).distinct()
    card = with_running(moves, ["fabric_type"], [F.col("created_at").asc_nulls_first(), F.col("id")],
                        sums={"balance": F.col("change")})
    return card.select("id", "fabric_type", "position", "created_at", "change",
                       F.col("balance").cast(QUANTITY_TOTAL).alias("balance"))


def fabric_usage_by_project(inventory: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project named in the ledger: fabric in and out, net, movements and
    distinct fabrics."""
    is_in = F.col("direction") == "IN"
    agg = (distinct_rows(inventory, "project_id", "fabric_type", "amount", "direction").where(F.col("project_id").isNotNull())
           .groupBy("project_id").agg(
               F.coalesce(F.sum(F.when(is_in, F.col("amount"))), F.lit(0)).cast(QUANTITY_TOTAL).alias("in_amount"),
               F.coalesce(F.sum(F.when(~is_in | F.col("direction").isNull(), F.col("amount"))), F.lit(0))
               .cast(QUANTITY_TOTAL).alias("out_amount"),
               F.count(F.lit(1)).alias("movements"),
               F.count_distinct("fabric_type").alias("fabrics")))
    names = projects.select(F.col("id").alias("project_id"), "project_name")
    return (agg.join(names, "project_id", "left")
            .select("project_id", "project_name", "in_amount", "out_amount",
                    (F.col("in_amount") - F.col("out_amount")).cast(QUANTITY_TOTAL).alias("net"),
                    "movements", "fabrics"))
