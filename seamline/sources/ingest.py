"""Imports: roster lines into tailors, raw order-sheet rows into projects.

Both are insert-if-absent: a row whose key already exists in the table, or
appeared earlier in the same batch, is skipped, so rerunning an import on its
own output adds nothing. "Earlier" is decided by a per-key minimum of the
source order (a partial aggregate, so a key repeated many times is no hot
task), and the existing keys are removed with an anti join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline import config as C
from seamline.functions.text import classify_garment, normalize_specialty, strip_ws
from seamline.schemas import MONEY


def _high_water(table: DataFrame) -> DataFrame:
    return table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_hwm"))


def seed_tailors(roster: DataFrame, tailors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New tailors rows from roster lines, and the lines rejected for a
    specialty outside the allowed list.

    A line is skipped when its name equals (exactly, and a missing name
    equals a missing name) a tailors name or the name of an earlier line (by
    row_no). Speed is the mean of the six roster
    speeds, NULL when one is NULL. New ids are the table's largest id plus
    the line's row_no offset: distinct and above every existing id."""
    lines = roster.withColumn("specialty_mapped", normalize_specialty(F.col("specialty")))
    ok = F.col("specialty_mapped").isin(*C.SPECIALTIES)
    rejects = lines.where(~ok | F.col("specialty_mapped").isNull()).select(
        "row_no", "name", "specialty", F.lit("specialty not in the allowed list").alias("reason"))
    valid = lines.where(ok)
    # Names compare null-safely: a missing name is a value like any other,
    # so a rerun finds the rows it added before.
    known = tailors.select(F.col("name").alias("_known")).distinct()
    fresh = valid.join(known, valid["name"].eqNullSafe(known["_known"]), "left_anti")
    firsts = fresh.groupBy("name").agg(F.min("row_no").alias("_first"))
    keep = fresh.join(firsts.withColumnRenamed("name", "_n"),
                      fresh["name"].eqNullSafe(F.col("_n"))).where(F.col("row_no") == F.col("_first"))
    speed = None
    for c in C.SPEED_COLUMNS:
        speed = F.col(c) if speed is None else speed + F.col(c)
    speed = speed / F.lit(float(len(C.SPEED_COLUMNS)))
    marks = _high_water(tailors).crossJoin(keep.agg(F.min("row_no").alias("_lo")))
    new = keep.crossJoin(marks).select(
        "row_no", (F.col("_hwm") + F.col("row_no") - F.col("_lo") + 1).alias("id"), "name", "age",
        "distance_km", speed.alias("speed_clothes_per_day"), F.col("specialty_mapped").alias("specialty"),
        F.lit("idle").alias("status"), F.lit("-").alias("contact"))
    return new, rejects


def append_tailors(tailors: DataFrame, new: DataFrame) -> DataFrame:
    return tailors.unionByName(new.drop("row_no"))


_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
_DMY = r"^\d{1,2}/\d{1,2}/\d{4}$"
_SERIAL = r"^\d+$"


# Serial day number of 9999-12-31, the last date there is.
LAST_SERIAL = 2_958_465


def parse_sheet_date(text: Column) -> Column:
    """ISO date, ISO date-time (its date), dd/mm/yyyy, or a spreadsheet serial
    day number (days after 1899-12-30); NULL otherwise."""
    t = strip_ws(text)
    return (F.when(t.rlike(_ISO_DATE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))
            .when(t.rlike(_ISO_DATETIME), F.try_to_timestamp(F.substring(t, 1, 10), F.lit("yyyy-MM-dd"))
                  .cast("date"))
            .when(t.rlike(_DMY), F.try_to_timestamp(t, F.lit("d/M/yyyy")).cast("date"))
            .when(t.rlike(_SERIAL) & (t.try_cast("long") <= LAST_SERIAL),
                  F.date_add(F.lit(C.SPREADSHEET_EPOCH).cast("date"), t.try_cast("int"))))


def parse_quantity(text: Column) -> Column:
    """A number truncated toward zero; NULL when not a number."""
    d = strip_ws(text).try_cast("decimal(38,18)")
    return d.try_cast("long")


def parse_money(text: Column) -> Column:
    """A number, optionally written 'Rp 1,234'; NULL when not a number."""
    t = F.regexp_replace(strip_ws(text), r"^Rp\s*", "")
    t = F.regexp_replace(t, ",", "")
    return t.try_cast(MONEY)


def import_order_sheets(sheets: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New projects from raw order-sheet rows, and the quarantined rows.

    Rows are taken once per (source_file, sheet_row). A row with an
    unparseable or missing date, quantity, price or realized fee, or a blank
    name or customer, is quarantined with its reasons. A parsed row is
    skipped when its stripped (name, customer) equals a stored projects pair
    or an earlier row's (by file, then row). Imported orders are done, due
    30 days after the order date, and carry no tailor fee."""
    rows = sheets.dropDuplicates(["source_file", "sheet_row"]).select(
        "source_file", "sheet_row",
        strip_ws(F.col("project_name")).alias("project_name"),
        strip_ws(F.col("customer_name")).alias("customer_name"),
        parse_sheet_date(F.col("order_date")).alias("order_date"),
        parse_quantity(F.col("qty")).alias("amount"),
        parse_money(F.col("price")).alias("price_per_item"),
        parse_money(F.col("realized")).alias("base_fee"))
    problems = F.array_compact(F.array(
        F.when(F.col("project_name").isNull() | (F.col("project_name") == ""), F.lit("name_empty")),
        F.when(F.col("customer_name").isNull() | (F.col("customer_name") == ""), F.lit("customer_empty")),
        F.when(F.col("order_date").isNull(), F.lit("order_date_invalid")),
        F.when(F.col("amount").isNull(), F.lit("qty_invalid")),
        F.when(F.col("price_per_item").isNull(), F.lit("price_invalid")),
        F.when(F.col("base_fee").isNull(), F.lit("realized_invalid"))))
    rows = rows.withColumn("_why", problems)
    rejects = rows.where(F.size("_why") > 0).select("source_file", "sheet_row",
                                                    F.array_join("_why", "; ").alias("reason"))
    good = rows.where(F.size("_why") == 0)
    known = projects.select("project_name", "customer_name").distinct()
    fresh = good.join(known, ["project_name", "customer_name"], "left_anti")
    firsts = fresh.groupBy("project_name", "customer_name").agg(
        F.min(F.struct("source_file", "sheet_row")).alias("_first"))
    keep = (fresh.join(firsts, ["project_name", "customer_name"])
            .where((F.col("source_file") == F.col("_first.source_file"))
                   & (F.col("sheet_row") == F.col("_first.sheet_row"))))
    from seamline.operators.common import with_position

    ordered = with_position(keep.drop("_first", "_why"), [F.col("source_file"), F.col("sheet_row")], "_k")
    new = ordered.crossJoin(_high_water(projects)).select(
        "source_file", "sheet_row", (F.col("_hwm") + F.col("_k")).alias("id"), "project_name",
        "customer_name", classify_garment(F.col("project_name")).alias("clothes_type"), "amount",
        "order_date", F.date_add("order_date", C.IMPORT_DEADLINE_DAYS).alias("deadline"),
        F.lit("done").alias("status"),
        F.concat(F.lit("Order sheet entry, paid "),
                 F.format_number(F.col("base_fee"), 0)).alias("notes"),
        "price_per_item", "base_fee", F.lit(None).cast(MONEY).alias("tailor_fee_per_item"))
    return new, rejects


def append_projects(projects: DataFrame, new: DataFrame) -> DataFrame:
    return projects.unionByName(new.drop("source_file", "sheet_row"))
