"""Rule checks for incoming rows. Each returns the row's key, the list of
rules it breaks in a fixed order, and ok. A check is a Column that is true
when the rule is broken; NULL means the rule does not apply."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline import config as C
from seamline.functions.text import is_blank
from seamline.sources.tables import distinct_rows


def broken_rules(checks: list[tuple[str, Column]]) -> Column:
    """The names of the broken rules, in the given order."""
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))


def _with_broken_rules(df: DataFrame, key: list[str], checks: list[tuple[str, Column]]) -> DataFrame:
    return (df.select(*key, broken_rules(checks).alias("broken"))
            .withColumn("ok", F.size("broken") == 0))


def _day(as_of) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def _known(df: DataFrame, ref: DataFrame, col: str, flag: str) -> DataFrame:
    """Add ``flag``: whether ``col`` names an id of ``ref`` (a key-only left
    join against the distinct ids)."""
    ids = ref.select(F.col("id").alias(col)).distinct().withColumn(flag, F.lit(True))
    return df.join(ids, col, "left")


def project_edit_checks(as_of) -> list[tuple[str, Column]]:
    col = F.col
    return [
        ("name_empty", is_blank(col("project_name"))),
        ("customer_empty", is_blank(col("customer_name"))),
        ("amount_min", col("amount") < 1),
        ("fee_negative", (col("tailor_fee_per_item") < 0) | (col("base_fee") < 0)),
        ("price_negative", col("price_per_item") < 0),
        ("deadline_past", col("deadline") < _day(as_of)),
        ("clothes_type_list", ~col("clothes_type").isin(*C.CLOTHES_TYPES)),
        ("status_list", ~col("status").isin(*C.PROJECT_STATUSES)),
    ]


def validate_project_edits(project_updates: DataFrame, as_of) -> DataFrame:
    edits = project_updates.where(F.col("action") == "edit")
    return _with_broken_rules(edits, ["seq", "project_id"], project_edit_checks(as_of))


def purchase_checks() -> list[tuple[str, Column]]:
    col = F.col
    return [
        ("item_empty", is_blank(col("item"))),
        ("amount_min", col("amount").isNull() | (col("amount") < F.lit(C.MIN_QUANTITY).cast("decimal(18,3)"))),
        ("price_negative", col("price").isNull() | (col("price") < 0)),
        ("unit_list", col("unit").isNull() | ~col("unit").isin(*C.PURCHASE_UNITS)),
    ]


def validate_purchases(purchases: DataFrame, projects: DataFrame, suppliers: DataFrame) -> DataFrame:
    rows = _known(_known(distinct_rows(purchases), projects, "project_id", "_p"), suppliers, "supplier_id", "_s")
    checks = purchase_checks() + [
        ("project_unknown", F.col("project_id").isNotNull() & F.col("_p").isNull()),
        ("supplier_unknown", F.col("supplier_id").isNotNull() & F.col("_s").isNull()),
    ]
    return _with_broken_rules(rows, ["id"], checks)


def validate_stock_movements(inventory: DataFrame, projects: DataFrame) -> DataFrame:
    rows = _known(distinct_rows(inventory), projects, "project_id", "_p")
    col = F.col
    checks = [
        ("amount_min", col("amount").isNull() | (col("amount") < F.lit(C.MIN_QUANTITY).cast("decimal(18,3)"))),
        ("direction_list", col("direction").isNotNull() & ~col("direction").isin(*C.STOCK_DIRECTIONS)),
        ("reason_list", col("reason").isNotNull() & ~col("reason").isin(*C.STOCK_REASONS)),
        ("project_unknown", col("project_id").isNotNull() & col("_p").isNull()),
    ]
    return _with_broken_rules(rows, ["id"], checks)


def validate_requests(requests: DataFrame, as_of) -> DataFrame:
    col = F.col
    checks = [
        ("category_unknown", col("category").isNull() | ~col("category").isin(*C.CATEGORIES)),
        ("pcs_range", col("pcs").isNull() | (col("pcs") < 1) | (col("pcs") > C.MAX_PIECES)),
        ("cap_range", col("cap").isNotNull() & ((col("cap") < 1) | (col("cap") > C.MAX_PIECES))),
        ("deadline_past", col("deadline").isNull() | (col("deadline") < _day(as_of))),
    ]
    return _with_broken_rules(requests, ["request_id"], checks)


def new_tailor_checks() -> list[tuple[str, Column]]:
    """The tailor form's rules for a new tailor, plus the stored lists."""
    col = F.col
    return [
        ("age_range", (col("age") < 17) | (col("age") > 80)),
        ("distance_range", (col("distance_km") < 0) | (col("distance_km") > 100)),
        ("speed_range", (col("speed_clothes_per_day") < 1) | (col("speed_clothes_per_day") > 50)),
        ("specialty_list", ~col("specialty").isin(*C.SPECIALTIES)),
        ("status_list", ~col("status").isin(*C.TAILOR_STATUSES)),
    ]


def validate_tailors(tailors: DataFrame) -> DataFrame:
    """Broken rules of every tailors row against the new-tailor form (a
    NULL passes a range or list rule, as a stored check would let it)."""
    return _with_broken_rules(tailors, ["id"], new_tailor_checks())


def validate_suppliers(suppliers: DataFrame) -> DataFrame:
    """Broken rules of every supplier: a name is required."""
    return _with_broken_rules(suppliers, ["id"], [("name_empty", is_blank(F.col("name")))])
