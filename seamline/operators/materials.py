"""Materials across both ledgers: one spelling for each, what open orders still
need, and what the used material cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.operators.common import materialize, with_running
from seamline.operators.stock import stock_balance
from seamline.operators.workforce import project_progress
from seamline.schemas import MONEY_TOTAL, QUANTITY, QUANTITY_TOTAL
from seamline.sources.tables import distinct_rows

# Spaces, tabs, line breaks and no-break spaces.
WHITE_SPACE = r"[ \t\r\n\x{A0}]+"


def tidy(name: Column) -> Column:
    """``name`` without outer white space and with single spaces inside."""
    return F.trim(F.regexp_replace(name, WHITE_SPACE, " "))


def material_spellings(inventory: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every ``spelling`` in either ledger with the ``material`` it stands for and its ``lines``.

    Spellings that differ in case and white space only are one material, named by
    the tidy form with the most lines (ties: first in binary order). The ledgers
    are counted once and map-side; all else works on distinct spellings."""
    names = [distinct_rows(inventory, "fabric_type").select(F.col("fabric_type").alias("spelling")),
             distinct_rows(purchases, "item").select(F.col("item").alias("spelling"))]
    lines = materialize(names[0].unionByName(names[1]).where("spelling IS NOT NULL").groupBy("spelling")
                        .agg(F.count(F.lit(1)).alias("lines")), "spellings")
    lines = lines.withColumn("form", tidy(F.col("spelling"))).withColumn("same", F.lower("form"))
    best = (lines.groupBy("same", "form").agg(F.sum("lines").alias("n")).groupBy("same")
            .agg(F.min(F.struct(-F.col("n"), "form")).alias("best")))
    return lines.join(best, "same").select("spelling", F.col("best.form").alias("material"), "lines")


def with_material(ledger: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``ledger`` with every row as it was, but for ``column``, which names the material."""
    known = spellings.select(F.col("spelling").alias("_spelling"), F.col("material").alias("_material"))
    return ledger.join(known, F.col(column) == F.col("_spelling"), "left").select(
        *[F.col("_material").alias(c) if c == column else F.col(c) for c in ledger.columns])


def material_use(inventory: DataFrame) -> DataFrame:
    """Per project and material: whether anything went into production, and the amount that
    did less what came back as left over."""
    made = (F.col("direction") == "OUT") & (F.col("reason") == "production")
    back = (F.col("direction") == "IN") & (F.col("reason") == "leftover")
    return (distinct_rows(inventory, "project_id", "fabric_type", "amount", "direction", "reason")
            .where((made | back) & F.col("project_id").isNotNull())
            .groupBy("project_id", F.col("fabric_type").alias("material"))
            .agg(F.max(made).alias("produced"),
                 F.sum(F.when(made, F.col("amount")).otherwise(-F.col("amount"))).alias("used")))


def last_prices(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per material the supplier, unit and price per unit of its latest purchase. Lines without an
    amount, with a negative price or from a supplier no longer known don't count."""
    firms = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    latest = (distinct_rows(purchases, "item", "supplier_id", "amount", "unit", "price", "date")
              .where("item IS NOT NULL AND amount > 0 AND price >= 0")
              .join(firms.select("supplier_id"), "supplier_id", "left_semi")
              .groupBy(F.col("item").alias("material"))
              .agg(F.max(F.struct("date", "id", "supplier_id", "unit",
                                  (F.col("price").cast("double") / F.col("amount").cast("double")).alias("unit_price"))).alias("last"))
              .select("material", "last.supplier_id", "last.unit", "last.unit_price"))
    return latest.join(firms, "supplier_id", "left")


def plan_material_purchases(projects: DataFrame, assignments: DataFrame, tailors: DataFrame, inventory: DataFrame,
                            purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Materials that open orders need beyond the stock on hand.

    Finished orders of a garment type tell how much of each material a piece takes;
    the pieces that open orders of that type still have to hand out give the need."""
    use = materialize(material_use(inventory), "material-use")
    past = (projects.where("status = 'done' AND clothes_type IS NOT NULL").select(F.col("id").alias("project_id"), "clothes_type", "amount")
            .join(use.where("produced").select("project_id").distinct(), "project_id", "left_semi"))
    pieces = past.groupBy("clothes_type").agg(F.sum("amount").alias("pieces"))
    ahead = (project_progress(projects, assignments, tailors).select("id", "remaining")
             .join(projects.select("id", "clothes_type"), "id").where("clothes_type IS NOT NULL")
             .groupBy("clothes_type").agg(F.sum("remaining").alias("remaining")))
    needed = (use.where("material IS NOT NULL").join(past.select("project_id", "clothes_type"), "project_id")
              .groupBy("clothes_type", "material").agg(F.sum("used").alias("used"))
              .join(pieces.where("pieces > 0"), "clothes_type").join(ahead, "clothes_type").where("used > 0")
              .groupBy("material")
              .agg(F.sum(F.col("used").cast("double") / F.col("pieces") * F.col("remaining")).alias("needed")))
    stock = stock_balance(inventory).select(F.col("fabric_type").alias("material"), F.col("balance").alias("stock"))
    return (needed.join(stock, "material", "left").withColumn("stock", F.coalesce("stock", F.lit(0)).cast(QUANTITY_TOTAL))
            .withColumn("to_buy", F.col("needed") - F.col("stock").cast("double")).where("needed > 0 AND to_buy > 0")
            .join(last_prices(purchases, suppliers), "material", "left")
            .select("material", "needed", "stock", "to_buy", "supplier_id", "supplier_name", "unit", "unit_price"))


def material_cost_by_use(inventory: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per project, the material it used at the price of the oldest purchases first, beside the
    purchases booked on it.

    Laid end to end, a material's purchases give the cost of its first x units, for any x. A
    movement that takes the stretch from a to b costs the difference of the two. Each end of a
    stretch therefore needs just the purchase it falls into: purchases and ends are put in one
    order and the last purchase begun is carried along. No use meets all purchases of its
    material, and a material with most of the rows is split over tasks (``with_running``)."""
    bought = (distinct_rows(purchases, "item", "amount", "price", "date").where("item IS NOT NULL AND amount > 0 AND price >= 0")
              .withColumnRenamed("item", "material"))
    bought = with_running(bought, ["material"], [F.col("date").asc_nulls_first(), F.col("id")],
                          sums={"units": F.col("amount"), "paid": F.col("price")})
    begun = F.struct((F.col("units") - F.col("amount")).cast(QUANTITY_TOTAL).alias("begin"),
                     (F.col("paid") - F.col("price")).cast(MONEY_TOTAL).alias("before"), "amount", "price")
    used = (distinct_rows(inventory, "fabric_type", "amount", "direction", "reason", "project_id", "created_at")
            .where("direction = 'OUT' AND reason = 'production' AND amount > 0")
            .select("id", F.col("fabric_type").alias("material"), "amount", "project_id", "created_at"))
    used = with_running(used, ["material"], [F.col("created_at").asc_nulls_first(), F.col("id")], sums={"units": F.col("amount")})
    end = F.col("units").cast(QUANTITY_TOTAL)
    ends = used.select("id", "material", "project_id", F.explode(F.array(
        F.struct(end.alias("at"), F.lit(1).alias("sign"), F.col("amount").alias("amount")),
        F.struct((end - F.col("amount")).cast(QUANTITY_TOTAL).alias("at"), F.lit(-1).alias("sign"),
                 F.lit(0).cast(QUANTITY).alias("amount")))).alias("e")).select("id", "material", "project_id", "e.*")
    lots = bought.select("id", "material", begun.alias("lot")).withColumn("at", F.col("lot.begin"))
    line = with_running(lots.unionByName(ends, allowMissingColumns=True), ["material"],
                        [F.col("at"), F.col("sign").asc_nulls_first(), F.col("id")], maxima={"last": F.col("lot")})
    taken = F.least(F.col("at") - F.col("last.begin"), F.col("last.amount")).cast(QUANTITY_TOTAL)
    part = taken.cast("double") / F.col("last.amount").cast("double") * F.col("last.price").cast("double")
    cost = (line.where("sign IS NOT NULL").groupBy("project_id").agg(
        F.sum("amount").cast(QUANTITY_TOTAL).alias("used"),
        F.coalesce(F.sum(F.col("sign") * (F.col("last.begin") + taken)), F.lit(0)).cast(QUANTITY_TOTAL).alias("costed"),
        # Whole lots are summed exactly; only the parts are rounded.
        (F.coalesce(F.sum(F.col("sign") * F.col("last.before")), F.lit(0)).cast("double")
         + F.coalesce(F.sum(F.col("sign") * part), F.lit(0.0))).alias("cost")))
    booked = (distinct_rows(purchases, "project_id", "price").groupBy(F.col("project_id").alias("booked_on"))
              .agg(F.sum("price").alias("booked")))
    return cost.join(booked, F.col("project_id").eqNullSafe(F.col("booked_on")), "left").select(
        "project_id", "used", "costed", "cost", F.coalesce("booked", F.lit(0)).cast(MONEY_TOTAL).alias("booked"))
