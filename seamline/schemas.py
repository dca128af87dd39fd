"""Fixed schemas of the shop's tables and change batches.

Every reader applies one of these instead of inferring types, so a table
reads the same whether it holds one row or a billion, and an empty or missing
table still has its columns."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(18, 3)
MONEY_TOTAL = T.DecimalType(38, 2)
QUANTITY_TOTAL = T.DecimalType(38, 3)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ROSTER = _struct(
    ("row_no", _L), ("code", _S), ("name", _S), ("address", _S),
    ("distance_km", _D), ("age", _L), ("neat", _I), ("punctual", _I),
    ("high_volume", _I), ("committed", _I), ("specialty", _S),
    ("speed_white_shirt", _D), ("speed_scout_shirt", _D), ("speed_skirt", _D),
    ("speed_scout_trousers", _D), ("speed_work_shirt", _D), ("speed_custom", _D),
    ("tag_1", _S), ("tag_2", _S), ("cluster_id", _I), ("cluster_label", _S),
)

TAILORS = _struct(
    ("id", _L), ("name", _S), ("age", _L), ("distance_km", _D),
    ("speed_clothes_per_day", _D), ("specialty", _S), ("status", _S), ("contact", _S),
)

SUPPLIERS = _struct(("id", _L), ("name", _S), ("address", _S), ("contact", _S), ("notes", _S))

PROJECTS = _struct(
    ("id", _L), ("project_name", _S), ("customer_name", _S), ("clothes_type", _S),
    ("amount", _L), ("deadline", _DATE), ("order_date", _DATE), ("status", _S),
    ("notes", _S), ("tailor_fee_per_item", MONEY), ("base_fee", MONEY),
    ("price_per_item", MONEY),
)

PURCHASES = _struct(
    ("id", _L), ("project_id", _L), ("supplier_id", _L), ("item", _S),
    ("amount", QUANTITY), ("unit", _S), ("price", MONEY), ("date", _TS),
)

INVENTORY = _struct(
    ("id", _L), ("fabric_type", _S), ("amount", QUANTITY), ("direction", _S),
    ("reason", _S), ("project_id", _L), ("created_at", _TS),
)

ASSIGNMENTS = _struct(
    ("id", _L), ("project_id", _L), ("tailor_id", _L), ("amount_assigned", _L),
    ("status", _S), ("payment_amount", MONEY),
)

ORDER_SHEETS = _struct(
    ("source_file", _S), ("sheet_row", _L), ("project_name", _S), ("customer_name", _S),
    ("order_date", _S), ("qty", _S), ("price", _S), ("realized", _S),
)

REQUESTS = _struct(
    ("request_id", _L), ("project_name", _S), ("category", _S), ("pcs", _L),
    ("deadline", _DATE), ("cap", _L),
)

ASSIGNMENT_REQUESTS = _struct(("seq", _L), ("project_id", _L), ("tailor_id", _L), ("amount", _L))

ASSIGNMENT_UPDATES = _struct(
    ("seq", _L), ("assignment_id", _L), ("action", _S), ("amount_assigned", _L), ("status", _S),
)

PROJECT_UPDATES = _struct(
    ("seq", _L), ("project_id", _L), ("action", _S), ("project_name", _S),
    ("customer_name", _S), ("clothes_type", _S), ("amount", _L), ("deadline", _DATE),
    ("status", _S), ("notes", _S), ("tailor_fee_per_item", MONEY), ("base_fee", MONEY),
    ("price_per_item", MONEY),
)

ASSIGNMENT_LOG = _struct(("id", _L), ("assignment_id", _L), ("status", _S), ("changed_at", _TS))

TAILOR_UPDATES = _struct(
    ("seq", _L), ("tailor_id", _L), ("action", _S), ("name", _S), ("age", _L), ("distance_km", _D),
    ("speed_clothes_per_day", _D), ("specialty", _S), ("status", _S), ("contact", _S),
)

SUPPLIER_UPDATES = _struct(
    ("seq", _L), ("supplier_id", _L), ("action", _S), ("name", _S), ("address", _S), ("contact", _S), ("notes", _S),
)

# What closing a day did to each table.
DAY_CHANGES = _struct(("table", _S), ("before", _L), ("removed", _L), ("added", _L), ("changed", _L), ("after", _L))

TABLES: dict[str, T.StructType] = {
    "roster": ROSTER,
    "tailors": TAILORS,
    "suppliers": SUPPLIERS,
    "projects": PROJECTS,
    "purchases": PURCHASES,
    "inventory": INVENTORY,
    "assignments": ASSIGNMENTS,
    "order_sheets": ORDER_SHEETS,
    "requests": REQUESTS,
    "assignment_requests": ASSIGNMENT_REQUESTS,
    "assignment_updates": ASSIGNMENT_UPDATES,
    "project_updates": PROJECT_UPDATES,
    "assignment_log": ASSIGNMENT_LOG,
    "tailor_updates": TAILOR_UPDATES,
    "supplier_updates": SUPPLIER_UPDATES,
}

# The six working tables the shop keeps between sessions.
WORKING_TABLES: tuple[str, ...] = (
    "projects", "tailors", "suppliers", "purchases", "inventory", "assignments",
)
