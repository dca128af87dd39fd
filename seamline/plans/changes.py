"""Change jobs: apply a batch of edits, admit and post assignments, settle
work and post ledger entries. Each writes the next state of the tables it
changes to a new folder under the checkpoint root (never over its input)
and returns the result read back from there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline import schemas
from seamline.operators import changes as ch
from seamline.operators import contacts, materials, payroll
from seamline.operators.common import materialize
from seamline.plans import AS_OF
from seamline.schemas import WORKING_TABLES
from seamline.session import new_work_dir
from seamline.sources.tables import read_table, write_table


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def _write_all(spark: SparkSession, job: str, tables: dict[str, DataFrame], out_dir: str | None,
               result: str) -> DataFrame:
    out = out_dir or new_work_dir(spark, job)
    paths = {name: write_table(df, out, name) for name, df in tables.items()}
    return spark.read.parquet(paths[result])


def apply_project_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Next projects table after a batch of edits, completions and deletions."""
    projects, updates = _t(spark, root, "projects", "project_updates")
    return _write_all(spark, "apply_project_changes",
                      {"projects": ch.apply_project_changes(projects, updates)}, out_dir, "projects")


def settle_assignments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Next assignments table after a batch of edits and deletions; the next
    tailors table (paid work frees its tailor) is written beside it."""
    assignments, updates, tailors = _t(spark, root, "assignments", "assignment_updates", "tailors")
    return _write_all(spark, "settle_assignments", {
        "assignments": ch.settle_assignments(assignments, updates),
        "tailors": ch.release_tailors(tailors, assignments, updates)}, out_dir, "assignments")


def release_tailors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Next tailors table: tailors whose work was just paid are idle again."""
    tailors, assignments, updates = _t(spark, root, "tailors", "assignments", "assignment_updates")
    return _write_all(spark, "release_tailors",
                      {"tailors": ch.release_tailors(tailors, assignments, updates)}, out_dir, "tailors")


def _decisions(spark, root):
    batch, projects, tailors, assignments = _t(spark, root, "assignment_requests", "projects", "tailors",
                                               "assignments")
    return ch.admit_assignments(batch, projects, tailors, assignments), tailors, assignments


def admit_assignments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decisions on a batch of requested assignments. The accepted ones are
    appended to the next assignments table and their tailors set to
    working, both from the same written decision set."""
    decisions, tailors, assignments = _decisions(spark, root)
    out = out_dir or new_work_dir(spark, "admit_assignments")
    decided = spark.read.parquet(write_table(decisions, out, "decisions"))
    accepted = decided.where("decision = 'accepted'")
    write_table(ch.post_assignments(assignments, decided), out, "assignments")
    write_table(ch.set_status(tailors, accepted, "working"), out, "tailors")
    return decided


def post_assignments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The next assignments table: all existing rows plus the accepted
    requests as new 'assigned' rows (the next tailors table beside it)."""
    decisions, tailors, assignments = _decisions(spark, root)
    out = out_dir or new_work_dir(spark, "post_assignments")
    decided = spark.read.parquet(write_table(decisions, out, "decisions"))
    accepted = decided.where("decision = 'accepted'")
    write_table(ch.set_status(tailors, accepted, "working"), out, "tailors")
    return spark.read.parquet(write_table(ch.post_assignments(assignments, decided), out, "assignments"))


def post_purchase_entries(spark: SparkSession, root: str, as_of: str = AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Post purchase entries: the accepted ones are appended to the purchases,
    dated ``as_of``, and as incoming movements to the inventory. Writes the next
    state of both tables, the ``movements`` and the refused entries (``rejects``).
    Returns the movements."""
    purchases, inventory, projects = _t(spark, root, "purchases", "inventory", "projects")
    new_purchases, movements, rejects = ch.post_purchase_entries(purchases, projects, as_of)
    return _write_all(spark, "post_purchase_entries", {
        "purchases": ch.append_entries(purchases, new_purchases),
        "inventory": ch.append_entries(inventory, movements),
        "movements": movements, "rejects": rejects}, out_dir, "movements")


def post_stock_movements(spark: SparkSession, root: str, as_of: str = AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Post manual stock movements: the accepted ones are appended to the
    inventory. Writes its next state, the ``movements`` and the refused entries
    (``rejects``). Returns the movements."""
    inventory, projects = _t(spark, root, "inventory", "projects")
    movements, rejects = ch.post_stock_movements(inventory, projects, as_of)
    return _write_all(spark, "post_stock_movements", {
        "inventory": ch.append_entries(inventory, movements), "movements": movements, "rejects": rejects},
        out_dir, "movements")


def apply_tailor_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Next tailors table after a batch of new tailors, edits and deletions, with where each row
    comes from. The refused changes are written beside it (``refused``)."""
    nxt, refused = contacts.apply_tailor_changes(*_t(spark, root, "tailors", "tailor_updates"))
    return _write_all(spark, "apply_tailor_changes", {"tailors": nxt, "refused": refused}, out_dir, "tailors")


def apply_supplier_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Next suppliers table after a batch of new suppliers and edits, with where each row comes
    from. The refused additions are written beside it (``refused``)."""
    nxt, refused = contacts.apply_supplier_changes(*_t(spark, root, "suppliers", "supplier_updates"))
    return _write_all(spark, "apply_supplier_changes", {"suppliers": nxt, "refused": refused}, out_dir, "suppliers")


def pay_submitted_work(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pay all work handed in, at the project's current fee. Writes the next assignments and
    tailors (paid ones are idle again), a payslip per tailor and the work that can't be paid,
    with the reason (``held``). Returns the paid assignments."""
    assignments, projects, tailors = _t(spark, root, "assignments", "projects", "tailors")
    due = materialize(payroll.due_work(assignments, projects, tailors), "due-work")
    paid = due.where("reason IS NULL").drop("reason")
    return _write_all(spark, "pay_submitted_work", {
        "assignments": payroll.with_payments(assignments, paid), "tailors": ch.set_status(tailors, paid, "idle"),
        "payslips": payroll.payslips(paid), "held": due.where("reason IS NOT NULL"), "paid": paid}, out_dir, "paid")


def unify_material_names(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Give every material one spelling. Writes the next inventory and purchases, alike but for
    the names, and returns every old spelling with the material it now stands for."""
    inventory, purchases = _t(spark, root, "inventory", "purchases")
    spellings = materialize(materials.material_spellings(inventory, purchases), "materials")
    return _write_all(spark, "unify_material_names", {
        "inventory": materials.with_material(inventory, "fabric_type", spellings),
        "purchases": materials.with_material(purchases, "item", spellings), "spellings": spellings}, out_dir, "spellings")


LEDGER_COLUMNS = ["id", "source", "source_id", "fabric_type", "amount", "direction", "reason", "project_id", "created_at"]


def post_ledger_batches(spark: SparkSession, root: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Post a day's purchase entries and manual stock movements together. Writes the next
    ``inventory`` and ``purchases`` and the refused entries (``rejects``). Returns the inventory,
    each row with where it comes from."""
    inventory, purchases, rejects = ch.post_ledger_batches(*_t(spark, root, "purchases", "inventory", "projects"), as_of)
    return _write_all(spark, "post_ledger_batches", {
        "inventory": inventory.select(*LEDGER_COLUMNS), "purchases": purchases, "rejects": rejects}, out_dir, "inventory")


def close_day(spark: SparkSession, root: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Apply all waiting batches to the tables in ``root``, each to the state that the earlier ones
    left: project changes, settlements, new assignments, tailors, suppliers, ledger entries.

    Writes the next state of the six working tables and every refused entry (``refused``) to a new
    folder, and last of all ``changes``: per table, the rows before, removed, added, changed and
    after. A folder without it belongs to a run that was cut short, and ``closed_tables`` doesn't
    read it. The input tables are only read, so such a run is simply repeated."""
    state = {t: read_table(spark, root, t) for t in WORKING_TABLES}
    out = out_dir or new_work_dir(spark, "close_day")

    def write(**tables: DataFrame) -> None:
        for name, df in tables.items():
            state[name] = spark.read.parquet(write_table(df, out, name))

    projects, settled, asked, staff, firms = _t(spark, root, "project_updates", "assignment_updates", "assignment_requests",
                                                "tailor_updates", "supplier_updates")
    write(projects=ch.apply_project_changes(state["projects"], projects))
    paid = ch.released_tailors(state["assignments"], settled)
    free = materialize(ch.set_status(state["tailors"], paid, "idle"), "released-tailors")
    work = materialize(ch.settle_assignments(state["assignments"], settled), "settled-assignments")
    write(decisions=ch.admit_assignments(asked, state["projects"], free, work))
    write(assignments=ch.post_assignments(work, state["decisions"]).drop("source_seq"))
    busy = ch.set_status(free, state["decisions"].where("decision = 'accepted'"), "working")
    tailors, no_tailor = contacts.apply_tailor_changes(busy, staff)
    suppliers, no_supplier = contacts.apply_supplier_changes(state["suppliers"], firms)
    inventory, purchases, no_entry = ch.post_ledger_batches(state["purchases"], state["inventory"], state["projects"], as_of)
    write(**{name: df.drop("source", "source_id") for name, df in (
        ("tailors", tailors), ("suppliers", suppliers), ("inventory", inventory), ("purchases", purchases))})
    refused = [no_tailor.selectExpr("'tailors' AS batch", "seq AS entry", "reason"),
               no_supplier.selectExpr("'suppliers' AS batch", "seq AS entry", "reason"),
               state["decisions"].where("decision <> 'accepted'").selectExpr(
                   "'assignments' AS batch", "seq AS entry", "coalesce(reason, decision) AS reason"),
               no_entry.selectExpr("if(source = 'purchase', 'purchases', 'inventory') AS batch", "entry_id AS entry",
                                   "concat_ws(', ', broken) AS reason")]
    write_table(reduce(DataFrame.unionByName, refused), out, "refused")
    compared = [ch.table_changes(read_table(spark, root, t), state[t]).select(F.lit(t).alias("table"), "*")
                for t in WORKING_TABLES]
    return spark.read.parquet(write_table(reduce(DataFrame.unionByName, compared), out, "changes"))


def closed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame] | None:
    """The working tables that a finished ``close_day`` wrote to ``folder``; None if it didn't finish."""
    if not read_table(spark, folder, "changes", schemas.DAY_CHANGES).take(1):
        return None
    return {t: read_table(spark, folder, t) for t in WORKING_TABLES}


def lookup_projects(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the projects named in the change batch."""
    return ch.lookup_projects(*_t(spark, root, "projects", "project_updates"))


APPLY_TAILOR_CHANGES_SQL = """
WITH good AS (
  SELECT * FROM tailor_updates
  WHERE action = 'delete'
     OR (action IN ('add', 'edit') AND (specialty IS NULL OR specialty IN ('seragam', 'semua', 'atasan/rok/celana'))
         AND CASE WHEN action = 'edit' THEN status IS NULL OR status IN ('idle', 'working')
                  ELSE age BETWEEN 17 AND 80 AND distance_km BETWEEN 0 AND 100
                       AND speed_clothes_per_day BETWEEN 1 AND 50 END))
SELECT t.id, 'stored' AS source, t.id AS source_id,
       CASE WHEN e.seq IS NULL THEN t.name ELSE e.name END AS name, t.age,
       CASE WHEN e.seq IS NULL THEN t.distance_km ELSE e.distance_km END AS distance_km,
       CASE WHEN e.seq IS NULL THEN t.speed_clothes_per_day ELSE e.speed_clothes_per_day END AS speed_clothes_per_day,
       CASE WHEN e.seq IS NULL THEN t.specialty ELSE e.specialty END AS specialty,
       CASE WHEN e.seq IS NULL THEN t.status ELSE e.status END AS status, t.contact
FROM tailors t LEFT JOIN (
  SELECT DISTINCT ON (tailor_id) * FROM good WHERE action = 'edit' ORDER BY tailor_id, seq DESC) e ON e.tailor_id = t.id
WHERE NOT EXISTS (FROM good d WHERE d.action = 'delete' AND d.tailor_id = t.id)
UNION ALL
SELECT (SELECT max(id) FROM tailors) + 1 + seq - min(seq) OVER (), 'added', seq, name, age, distance_km,
       speed_clothes_per_day, specialty, 'idle', contact
FROM good WHERE action = 'add'
"""

APPLY_SUPPLIER_CHANGES_SQL = """
SELECT s.id, 'stored' AS source, s.id AS source_id,
       CASE WHEN e.seq IS NULL THEN s.name ELSE e.name END AS name,
       CASE WHEN e.seq IS NULL THEN s.address ELSE e.address END AS address,
       CASE WHEN e.seq IS NULL THEN s.contact ELSE e.contact END AS contact, s.notes
FROM suppliers s LEFT JOIN (
  SELECT DISTINCT ON (supplier_id) * FROM supplier_updates WHERE action = 'edit' ORDER BY supplier_id, seq DESC) e
  ON e.supplier_id = s.id
UNION ALL
SELECT (SELECT max(id) FROM suppliers) + 1 + seq - min(seq) OVER (), 'added', seq, name, address, contact, notes
FROM supplier_updates WHERE action = 'add' AND name <> ''
"""

APPLY_PROJECT_CHANGES_SQL = """
WITH agg AS (
  SELECT project_id, bool_or(action = 'delete') AS deleted,
         max(seq) FILTER (WHERE action = 'edit') AS edit_seq,
         max(seq) FILTER (WHERE action = 'complete') AS complete_seq
  FROM project_updates GROUP BY project_id),
le AS (SELECT * FROM project_updates WHERE action = 'edit'
       QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY seq DESC) = 1)
SELECT p.id,
  CASE WHEN a.edit_seq IS NOT NULL THEN le.project_name ELSE p.project_name END AS project_name,
  CASE WHEN a.edit_seq IS NOT NULL THEN le.customer_name ELSE p.customer_name END AS customer_name,
  CASE WHEN a.edit_seq IS NOT NULL THEN le.clothes_type ELSE p.clothes_type END AS clothes_type,
  CASE WHEN a.edit_seq IS NOT NULL THEN le.amount ELSE p.amount END AS amount,
  CASE WHEN a.edit_seq IS NOT NULL THEN le.deadline ELSE p.deadline END AS deadline,
  p.order_date,
  CASE WHEN a.complete_seq IS NOT NULL AND (a.edit_seq IS NULL OR a.complete_seq > a.edit_seq) THEN 'done'
       WHEN a.edit_seq IS NOT NULL THEN le.status ELSE p.status END AS status,
  CASE WHEN a.edit_seq IS NOT NULL THEN le.notes ELSE p.notes END AS notes,
  CASE WHEN a.edit_seq IS NOT NULL THEN le.tailor_fee_per_item ELSE p.tailor_fee_per_item END AS tailor_fee_per_item,
  CASE WHEN a.edit_seq IS NOT NULL THEN le.base_fee ELSE p.base_fee END AS base_fee,
  CASE WHEN a.edit_seq IS NOT NULL THEN le.price_per_item ELSE p.price_per_item END AS price_per_item
FROM projects p LEFT JOIN agg a ON a.project_id = p.id LEFT JOIN le ON le.project_id = p.id
WHERE a.deleted IS NULL OR NOT a.deleted
"""

SETTLE_ASSIGNMENTS_SQL = """
WITH agg AS (
  SELECT assignment_id, bool_or(action = 'delete') AS deleted,
         max(seq) FILTER (WHERE action = 'edit') AS edit_seq
  FROM assignment_updates GROUP BY assignment_id),
le AS (SELECT * FROM assignment_updates WHERE action = 'edit'
       QUALIFY row_number() OVER (PARTITION BY assignment_id ORDER BY seq DESC) = 1)
SELECT a.id, a.project_id, a.tailor_id,
  CASE WHEN g.edit_seq IS NOT NULL THEN le.amount_assigned ELSE a.amount_assigned END AS amount_assigned,
  CASE WHEN g.edit_seq IS NOT NULL THEN le.status ELSE a.status END AS status,
  a.payment_amount
FROM assignments a LEFT JOIN agg g ON g.assignment_id = a.id LEFT JOIN le ON le.assignment_id = a.id
WHERE g.deleted IS NULL OR NOT g.deleted
"""

RELEASE_TAILORS_SQL = """
WITH u AS (
  SELECT u.*, a.tailor_id, a.status AS stored,
         min(CASE WHEN u.action = 'delete' THEN u.seq END) OVER (PARTITION BY u.assignment_id) AS first_delete
  FROM assignment_updates u JOIN assignments a ON a.id = u.assignment_id),
e AS (
  SELECT *, lag(status) OVER (PARTITION BY assignment_id ORDER BY seq) AS prev_edit,
         row_number() OVER (PARTITION BY assignment_id ORDER BY seq) AS rn
  FROM u WHERE action = 'edit' AND (first_delete IS NULL OR seq < first_delete)),
freed AS (
  SELECT DISTINCT tailor_id FROM e
  WHERE status = 'paid' AND (CASE WHEN rn = 1 THEN stored ELSE prev_edit END) IS DISTINCT FROM 'paid')
SELECT t.id, t.name, t.age, t.distance_km, t.speed_clothes_per_day, t.specialty,
       CASE WHEN t.id IN (SELECT tailor_id FROM freed WHERE tailor_id IS NOT NULL) THEN 'idle' ELSE t.status END
         AS status,
       t.contact
FROM tailors t
"""

LOOKUP_PROJECTS_SQL = "SELECT * FROM projects WHERE id IN (SELECT project_id FROM project_updates)"

POST_STOCK_MOVEMENTS_SQL = """
SELECT i.id AS entry_id, i.fabric_type, i.amount,
       CASE WHEN contains(i.direction, 'IN') THEN 'IN' ELSE 'OUT' END AS direction, i.reason, i.project_id,
       TIMESTAMP '2025-07-01 00:00:00' AS created_at
FROM (SELECT DISTINCT ON (id) * FROM inventory ORDER BY id) i
WHERE i.amount IS NOT NULL AND i.amount >= 0.1
  AND (i.project_id IS NULL OR i.project_id IN (SELECT id FROM projects WHERE status = 'ongoing'))
"""

POST_PURCHASE_ENTRIES_SQL = """
SELECT u.id AS entry_id, u.item AS fabric_type, u.amount, 'IN' AS direction, 'purchase' AS reason,
       u.project_id, TIMESTAMP '2025-07-01 00:00:00' AS created_at
FROM (SELECT DISTINCT ON (id) * FROM purchases ORDER BY id) u
WHERE u.item IS NOT NULL AND regexp_replace(u.item, '^\\s+|\\s+$', '', 'g') <> ''
  AND u.amount IS NOT NULL AND u.amount >= 0.1 AND u.price IS NOT NULL AND u.price >= 0
  AND u.unit IN ('meter', 'roll', 'pcs', 'kg', 'pack')
  AND (u.project_id IS NULL OR u.project_id IN (SELECT id FROM projects WHERE status = 'ongoing'))
"""

PAY_SUBMITTED_WORK_SQL = """
SELECT a.id, a.project_id, a.tailor_id, t.name AS tailor_name, a.amount_assigned,
       (p.tailor_fee_per_item * a.amount_assigned)::DECIMAL(18,2) AS wage
FROM assignments a JOIN projects p ON p.id = a.project_id JOIN tailors t ON t.id = a.tailor_id
WHERE a.status = 'submitted' AND p.tailor_fee_per_item * a.amount_assigned BETWEEN 0 AND 9999999999999999.99
"""

UNIFY_MATERIAL_NAMES_SQL = r"""
WITH names AS (
    SELECT spelling, count(*) AS lines FROM (
        SELECT DISTINCT 'i', id, fabric_type AS spelling FROM inventory
        UNION ALL SELECT DISTINCT 'p', id, item FROM purchases) WHERE spelling IS NOT NULL GROUP BY spelling),
forms AS (SELECT *, trim(regexp_replace(spelling, '[ \t\r\n\x{A0}]+', ' ', 'g')) AS form FROM names),
ranked AS (SELECT form, row_number() OVER (PARTITION BY lower(form) ORDER BY sum(lines) DESC, form) AS place
           FROM forms GROUP BY form)
SELECT f.spelling, r.form AS material, f.lines
FROM forms f JOIN ranked r ON lower(r.form) = lower(f.form) AND r.place = 1
"""
