"""Rule checks on incoming batches and ledgers, before anything is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seamline.operators import validation as v
from seamline.plans import AS_OF
from seamline.sources.tables import read_table


def validate_project_edits(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Broken rules of every project edit in the change batch."""
    return v.validate_project_edits(read_table(spark, root, "project_updates"), as_of)


def validate_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Broken rules of every purchase line, including an unknown project or supplier."""
    return v.validate_purchases(read_table(spark, root, "purchases"), read_table(spark, root, "projects"),
                                read_table(spark, root, "suppliers"))


def validate_stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """Broken rules of every stock movement."""
    return v.validate_stock_movements(read_table(spark, root, "inventory"), read_table(spark, root, "projects"))


def validate_requests(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Broken rules of every allocation request."""
    return v.validate_requests(read_table(spark, root, "requests"), as_of)


_STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {_STRIP.format(c=c)} = '')"


def _rules(*pairs: tuple[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in pairs)
    return f"list_filter([{items}]::VARCHAR[], lambda x: x IS NOT NULL)"


VALIDATE_PROJECT_EDITS_SQL = """
SELECT seq, project_id, broken, len(broken) = 0 AS ok FROM (
  SELECT seq, project_id, """ + _rules(
    ("name_empty", _blank("project_name")),
    ("customer_empty", _blank("customer_name")),
    ("amount_min", "amount < 1"),
    ("fee_negative", "tailor_fee_per_item < 0 OR base_fee < 0"),
    ("price_negative", "price_per_item < 0"),
    ("deadline_past", "deadline < DATE '2025-07-01'"),
    ("clothes_type_list", "clothes_type NOT IN ('seragam sekolah', 'seragam pramuka', 'rok', 'kemeja/batik', "
                          "'custom/gamis/sulit')"),
    ("status_list", "status NOT IN ('ongoing', 'done')"),
) + """ AS broken
  FROM project_updates WHERE action = 'edit') x
"""

VALIDATE_PURCHASES_SQL = """
SELECT id, broken, len(broken) = 0 AS ok FROM (
  SELECT u.id, """ + _rules(
    ("item_empty", _blank("u.item")),
    ("amount_min", "u.amount IS NULL OR u.amount < 0.1"),
    ("price_negative", "u.price IS NULL OR u.price < 0"),
    ("unit_list", "u.unit IS NULL OR u.unit NOT IN ('meter', 'roll', 'pcs', 'kg', 'pack')"),
    ("project_unknown", "u.project_id IS NOT NULL AND u.project_id NOT IN (SELECT id FROM projects)"),
    ("supplier_unknown", "u.supplier_id IS NOT NULL AND u.supplier_id NOT IN (SELECT id FROM suppliers)"),
) + """ AS broken
  FROM (SELECT DISTINCT ON (id) * FROM purchases ORDER BY id) u) x
"""

VALIDATE_STOCK_MOVEMENTS_SQL = """
SELECT id, broken, len(broken) = 0 AS ok FROM (
  SELECT i.id, """ + _rules(
    ("amount_min", "i.amount IS NULL OR i.amount < 0.1"),
    ("direction_list", "i.direction IS NOT NULL AND i.direction NOT IN ('IN', 'OUT')"),
    ("reason_list", "i.reason IS NOT NULL AND i.reason NOT IN ('purchase', 'production', 'leftover', 'initial')"),
    ("project_unknown", "i.project_id IS NOT NULL AND i.project_id NOT IN (SELECT id FROM projects)"),
) + """ AS broken
  FROM (SELECT DISTINCT ON (id) * FROM inventory ORDER BY id) i) x
"""

VALIDATE_REQUESTS_SQL = """
SELECT request_id, broken, len(broken) = 0 AS ok FROM (
  SELECT request_id, """ + _rules(
    ("category_unknown", "category IS NULL OR category NOT IN ('Seragam Sekolah', 'Seragam Pramuka', "
                         "'Rok Seragam', 'Kemeja/Batik', 'Custom/Gamis/Sulit')"),
    ("pcs_range", "pcs IS NULL OR pcs < 1 OR pcs > 1000000"),
    ("cap_range", "cap IS NOT NULL AND (cap < 1 OR cap > 1000000)"),
    ("deadline_past", "deadline IS NULL OR deadline < DATE '2025-07-01'"),
) + """ AS broken
  FROM requests) x
"""


def validate_tailors(spark: SparkSession, root: str) -> DataFrame:
    """Broken rules of every tailor against the new-tailor form's ranges."""
    return v.validate_tailors(read_table(spark, root, "tailors"))


def validate_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Broken rules of every supplier: a name is required."""
    return v.validate_suppliers(read_table(spark, root, "suppliers"))


VALIDATE_TAILORS_SQL = """
SELECT id, broken, len(broken) = 0 AS ok FROM (
  SELECT id, """ + _rules(
    ("age_range", "age < 17 OR age > 80"),
    ("distance_range", "distance_km < 0 OR distance_km > 100"),
    ("speed_range", "speed_clothes_per_day < 1 OR speed_clothes_per_day > 50"),
    ("specialty_list", "specialty NOT IN ('seragam', 'semua', 'atasan/rok/celana')"),
    ("status_list", "status NOT IN ('idle', 'working')"),
) + """ AS broken
  FROM tailors) x
"""

VALIDATE_SUPPLIERS_SQL = """
SELECT id, broken, len(broken) = 0 AS ok FROM (
  SELECT id, """ + _rules(("name_empty", _blank("name"))) + """ AS broken FROM suppliers) x
"""
