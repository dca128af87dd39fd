"""Import and storage jobs: seed tailors from the roster, import order-sheet
rows as projects, and the typed table store's write/read round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.schemas import TABLES, WORKING_TABLES
from seamline.session import new_work_dir
from seamline.sources import ingest
from seamline.sources.tables import read_table, write_table


def seed_tailors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """New tailors from the roster. Writes the next tailors table and the
    rejected lines; returns the new rows (with their roster row_no)."""
    roster, tailors = read_table(spark, root, "roster"), read_table(spark, root, "tailors")
    new, rejects = ingest.seed_tailors(roster, tailors)
    out = out_dir or new_work_dir(spark, "seed_tailors")
    added = spark.read.parquet(write_table(new, out, "new_tailors"))
    write_table(rejects, out, "rejects")
    write_table(ingest.append_tailors(tailors, added), out, "tailors")
    return added


def import_order_sheets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """New projects from raw order-sheet rows. Writes the next projects table
    and the quarantined rows; returns the new projects with their source."""
    sheets, projects = read_table(spark, root, "order_sheets"), read_table(spark, root, "projects")
    new, rejects = ingest.import_order_sheets(sheets, projects)
    out = out_dir or new_work_dir(spark, "import_order_sheets")
    added = spark.read.parquet(write_table(new, out, "new_projects"))
    write_table(rejects, out, "rejects")
    write_table(ingest.append_projects(projects, added), out, "projects")
    return added


def store_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the six working tables to a new folder with their fixed schemas,
    read them back through the same schemas, and count the rows; a table
    that was never written ('missing') reads as empty."""
    out = out_dir or new_work_dir(spark, "store_tables")
    counts = []
    for name in WORKING_TABLES:
        write_table(read_table(spark, root, name), out, name)
        back = read_table(spark, out, name, TABLES[name])
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    missing = read_table(spark, out, "missing", TABLES["projects"])
    counts.append(missing.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("missing").alias("table"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


STORE_TABLES_SQL = """
SELECT 'projects' AS "table", count(*)::BIGINT AS rows FROM projects
UNION ALL SELECT 'tailors', count(*) FROM tailors
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'assignments', count(*) FROM assignments
UNION ALL SELECT 'missing', 0
"""

