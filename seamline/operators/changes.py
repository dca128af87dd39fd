"""Change batches: edits, completions and deletions, assignment admission,
and posting purchases and stock movements.

Tables are not updated in place. Each operator returns the next state of a
table as a DataFrame; the jobs in ``seamline.plans.changes`` write it to a new
folder. "Last change wins" is a per-key aggregate (``max_by`` over ``seq``),
which combines map-side, so a key changed a great many times in one batch
still costs no hot task."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seamline import config as C
from seamline.operators.common import ship_by_value, with_position
from seamline.sources.tables import distinct_rows

ship_by_value(__name__)

PROJECT_EDITABLE = ["project_name", "customer_name", "clothes_type", "amount", "deadline", "status",
                    "notes", "tailor_fee_per_item", "base_fee", "price_per_item"]
ASSIGNMENT_EDITABLE = ["amount_assigned", "status"]


def _midnight(as_of) -> Column:
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    # From text, so the wall time does not depend on any time zone.
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def _last_changes(updates: DataFrame, key: str, editable: list[str]) -> DataFrame:
    """Per key: whether any change deletes it, the seq of its last edit and
    last completion, and the values of its last edit (NULLs included)."""
    is_edit = F.col("action") == "edit"
    return updates.groupBy(key).agg(
        F.max((F.col("action") == "delete").cast("int")).alias("_deleted"),
        F.max(F.when(is_edit, F.col("seq"))).alias("_edit_seq"),
        F.max(F.when(F.col("action") == "complete", F.col("seq"))).alias("_complete_seq"),
        F.max_by(F.struct(*editable), F.when(is_edit, F.col("seq"))).alias("_edit"))


def apply_project_changes(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Next projects table: deleted ids removed; edited columns from the last
    edit; status 'done' when a completion comes after the last edit. Unknown
    ids change nothing."""
    last = _last_changes(updates, "project_id", PROJECT_EDITABLE).withColumnRenamed("project_id", "id")
    j = projects.join(last, "id", "left").where(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    edited = F.col("_edit_seq").isNotNull()
    cols = []
    for c in projects.columns:
        if c in PROJECT_EDITABLE:
            v = F.when(edited, F.col(f"_edit.{c}")).otherwise(F.col(c))
            if c == "status":
                later = F.col("_complete_seq").isNotNull() & (
                    F.col("_edit_seq").isNull() | (F.col("_complete_seq") > F.col("_edit_seq")))
                v = F.when(later, F.lit("done")).otherwise(v)
            cols.append(v.alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def settle_assignments(assignments: DataFrame, updates: DataFrame) -> DataFrame:
    """Next assignments table: deleted ids removed, amount and status from
    each id's last edit. Quotas are not checked."""
    last = _last_changes(updates, "assignment_id", ASSIGNMENT_EDITABLE).withColumnRenamed("assignment_id", "id")
    j = assignments.join(last, "id", "left").where(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    edited = F.col("_edit_seq").isNotNull()
    cols = [F.when(edited, F.col(f"_edit.{c}")).otherwise(F.col(c)).alias(c) if c in ASSIGNMENT_EDITABLE
            else F.col(c) for c in assignments.columns]
    return j.select(*cols)


def released_tailors(assignments: DataFrame, updates: DataFrame) -> DataFrame:
    """Tailor ids freed by the batch: some edit moves one of their
    assignments to 'paid' from any other status (the stored status for the
    first edit, then the previous edit's), before any delete of that id.

    Without a sequential scan: with P the last paid edit and N the first
    non-paid edit of an id, a move to paid happens exactly when P exists and
    either the stored status is not 'paid' or N comes before P."""
    known = updates.join(assignments.select(F.col("id").alias("assignment_id"), "tailor_id",
                                            F.col("status").alias("_stored")), "assignment_id")
    first_delete = known.groupBy("assignment_id").agg(
        F.min(F.when(F.col("action") == "delete", F.col("seq"))).alias("_d"))
    edits = (known.where(F.col("action") == "edit").join(first_delete, "assignment_id")
             .where(F.col("_d").isNull() | (F.col("seq") < F.col("_d"))))
    paid = F.col("status") == "paid"
    per = edits.groupBy("assignment_id", "tailor_id", "_stored").agg(
        F.max(F.when(paid, F.col("seq"))).alias("_p"),
        F.min(F.when(~paid | F.col("status").isNull(), F.col("seq"))).alias("_n"))
    moved = F.col("_p").isNotNull() & (
        F.col("_stored").isNull() | (F.col("_stored") != "paid")
        | (F.col("_n").isNotNull() & (F.col("_n") < F.col("_p"))))
    return per.where(moved & F.col("tailor_id").isNotNull()).select("tailor_id").distinct()


def set_status(tailors: DataFrame, ids: DataFrame, status: str) -> DataFrame:
    """Tailors with ``status`` for the ids in ``ids`` (column tailor_id)."""
    flagged = ids.select(F.col("tailor_id").alias("id")).distinct().withColumn("_hit", F.lit(True))
    return (tailors.join(flagged, "id", "left")
            .select(*[F.when(F.col("_hit"), F.lit(status)).otherwise(F.col("status")).alias("status")
                      if c == "status" else F.col(c) for c in tailors.columns]))


def release_tailors(tailors: DataFrame, assignments: DataFrame, updates: DataFrame) -> DataFrame:
    return set_status(tailors, released_tailors(assignments, updates), "idle")


def project_quota(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """project_id and quota = amount minus all assigned pieces (NULLs as 0)."""
    used = (assignments.groupBy("project_id")
            .agg(F.sum(F.coalesce(F.col("amount_assigned"), F.lit(0))).alias("_used")))
    return (projects.select(F.col("id").alias("project_id"), "amount").join(used, "project_id", "left")
            .select("project_id", (F.coalesce(F.col("amount"), F.lit(0))
                                   - F.coalesce(F.col("_used"), F.lit(0))).cast("long").alias("quota")))


_FOLD_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("decision", T.StringType()),
                             T.StructField("quota_left", T.LongType())])


def _fold_quota(batches):
    """Greedy admission over rows sorted by (project_id, seq): accept when the
    amount fits what is left, which then shrinks; a rejection uses nothing.
    State (current project and quota left) is carried across Arrow batches,
    so a project of any size streams through in bounded memory."""
    current, left = None, 0
    for pdf in batches:
        pids = pdf["project_id"].to_numpy()
        amounts = pdf["amount"].to_numpy()
        quotas = pdf["quota"].to_numpy()
        decision = np.empty(len(pdf), dtype=object)
        after = np.empty(len(pdf), dtype=np.int64)
        for i in range(len(pdf)):
            if pids[i] != current:
                current, left = pids[i], int(quotas[i])
            if amounts[i] <= left:
                left -= int(amounts[i])
                decision[i] = "accepted"
            else:
                decision[i] = "rejected"
            after[i] = left
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "decision": decision, "quota_left": after})


def admit_assignments(batch: DataFrame, projects: DataFrame, tailors: DataFrame,
                      assignments: DataFrame) -> DataFrame:
    """Decision per requested assignment, in arrival (seq) order.

    Rejected first for a project that is not ongoing, a tailor that is not
    idle or an amount below 1; of the rest, a tailor's requests after their
    first are deferred; the remaining requests of each project are admitted
    greedily against its quota. The greedy pass is sequential by nature; it
    runs per project, partitioned by project and sorted by seq, streaming."""
    ongoing = (projects.where(F.col("status") == "ongoing").select(F.col("id").alias("project_id"))
               .distinct().withColumn("_ongoing", F.lit(True)))
    idle = (tailors.where(F.col("status") == "idle").select(F.col("id").alias("tailor_id"))
            .distinct().withColumn("_idle", F.lit(True)))
    r = batch.join(ongoing, "project_id", "left").join(idle, "tailor_id", "left")
    reason = (F.when(F.col("_ongoing").isNull(), F.lit("project_not_ongoing"))
              .when(F.col("_idle").isNull(), F.lit("tailor_not_idle"))
              .when(F.col("amount").isNull() | (F.col("amount") < 1), F.lit("amount_min")))
    r = r.withColumn("_reason", reason)
    firsts = (r.where(F.col("_reason").isNull()).groupBy("tailor_id")
              .agg(F.min("seq").alias("_first")))
    r = (r.join(firsts, "tailor_id", "left")
         .withColumn("_deferred", F.col("_reason").isNull() & (F.col("seq") > F.col("_first"))))
    contenders = (r.where(F.col("_reason").isNull() & ~F.col("_deferred"))
                  .select("seq", "project_id", "amount")
                  .join(project_quota(projects, assignments), "project_id", "left")
                  .withColumn("quota", F.coalesce(F.col("quota"), F.lit(0)).cast("long")))
    folded = (contenders.repartition("project_id").sortWithinPartitions("project_id", "seq")
              .mapInPandas(_fold_quota, _FOLD_SCHEMA))
    out = r.join(folded, "seq", "left")
    decision = (F.when(F.col("_reason").isNotNull(), F.lit("rejected"))
                .when(F.col("_deferred"), F.lit("deferred"))
                .otherwise(F.col("decision")))
    final_reason = F.when(F.col("_reason").isNotNull(), F.col("_reason")) \
        .when(F.col("decision") == "rejected", F.lit("quota"))
    return out.select("seq", "project_id", "tailor_id", "amount", decision.alias("decision"),
                      final_reason.alias("reason"), "quota_left")


def post_assignments(assignments: DataFrame, decisions: DataFrame) -> DataFrame:
    """Next assignments table: every existing row (source_seq NULL) plus one
    'assigned' row per accepted request. New ids are the table's largest id
    plus the request's seq offset within the batch: distinct, above every
    existing id, and computed without a global window."""
    accepted = decisions.where(F.col("decision") == "accepted")
    marks = assignments.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_hwm")).crossJoin(
        decisions.agg(F.min("seq").alias("_lo")))
    new = (accepted.crossJoin(marks)
           .select((F.col("_hwm") + F.col("seq") - F.col("_lo") + 1).alias("id"),
                   F.col("seq").alias("source_seq"), "project_id", "tailor_id",
                   F.col("amount").alias("amount_assigned"), F.lit("assigned").alias("status"),
                   F.lit(None).cast("decimal(18,2)").alias("payment_amount")))
    old = assignments.select("id", F.lit(None).cast("long").alias("source_seq"), "project_id", "tailor_id",
                             "amount_assigned", "status", "payment_amount")
    return old.unionByName(new)


def entry_rejections(project_ongoing: Column, checks: list[tuple[str, Column]]) -> Column:
    from seamline.operators.validation import broken_rules

    return broken_rules(checks + [("project_not_ongoing", project_ongoing)])


def _ongoing_flag(df: DataFrame, projects: DataFrame) -> DataFrame:
    ongoing = (projects.where(F.col("status") == "ongoing").select(F.col("id").alias("project_id"))
               .distinct().withColumn("_ongoing", F.lit(True)))
    return df.join(ongoing, "project_id", "left")


def post_purchase_entries(purchases: DataFrame, projects: DataFrame, as_of):
    """Purchase entries (one per distinct purchases id) posted on ``as_of``.

    Returns (purchases to append, stock movements to append, rejects). An
    entry is refused for an empty item, an amount below 0.1, a negative
    price, a unit outside the list, or a project that is not ongoing."""
    from seamline.operators.validation import purchase_checks

    rows = _ongoing_flag(distinct_rows(purchases), projects)
    not_ongoing = F.col("project_id").isNotNull() & F.col("_ongoing").isNull()
    rows = rows.withColumn("broken", entry_rejections(not_ongoing, purchase_checks()))
    ok = rows.where(F.size("broken") == 0)
    when_ = _midnight(as_of)
    new_purchases = ok.select(F.col("id").alias("entry_id"), "project_id", "supplier_id", "item", "amount",
                              "unit", "price", when_.alias("date"))
    movements = ok.select(F.col("id").alias("entry_id"), F.col("item").alias("fabric_type"), "amount",
                          F.lit("IN").alias("direction"), F.lit("purchase").alias("reason"), "project_id",
                          when_.alias("created_at"))
    rejects = rows.where(F.size("broken") > 0).select(F.col("id").alias("entry_id"), "broken")
    return new_purchases, movements, rejects


def post_stock_movements(inventory: DataFrame, projects: DataFrame, as_of):
    """Manual movements (one per distinct inventory id) posted on ``as_of``.
    The direction is 'IN' when the label contains the capitals IN, else
    'OUT'. Refused for an amount below 0.1 or a project that is not ongoing.
    Returns (movements to append, rejects)."""
    rows = _ongoing_flag(distinct_rows(inventory), projects)
    checks = [("amount_min", F.col("amount").isNull()
               | (F.col("amount") < F.lit(C.MIN_QUANTITY).cast("decimal(18,3)")))]
    not_ongoing = F.col("project_id").isNotNull() & F.col("_ongoing").isNull()
    rows = rows.withColumn("broken", entry_rejections(not_ongoing, checks))
    direction = F.when(F.col("direction").contains("IN"), F.lit("IN")).otherwise(F.lit("OUT"))
    ok = rows.where(F.size("broken") == 0).select(
        F.col("id").alias("entry_id"), "fabric_type", "amount", direction.alias("direction"), "reason",
        "project_id", _midnight(as_of).alias("created_at"))
    rejects = rows.where(F.size("broken") > 0).select(F.col("id").alias("entry_id"), "broken")
    return ok, rejects


def lookup_projects(projects: DataFrame, updates: DataFrame) -> DataFrame:
    ids = updates.select(F.col("project_id").alias("id")).distinct()
    return projects.join(ids, "id", "left_semi")




def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: distinct ids before, removed, added, changed in any other column, and after.
    Rows are compared by a 64-bit hash, in one shuffle of ids and hashes."""
    columns = [c for c in old.columns if c != "id"]
    seen = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])  # the hash alone skips NULLs
    both = old.select("id", seen.alias("old"), F.lit(None).cast("long").alias("new")).unionByName(
        new.select("id", F.lit(None).cast("long").alias("old"), seen.alias("new")))
    ids = both.groupBy("id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return ids.selectExpr("count(old) AS before", "count_if(new IS NULL) AS removed", "count_if(old IS NULL) AS added",
                          "count_if(old <> new) AS changed", "count(new) AS after")


# Columns each table's edit form may change (id and creation fields never).
EDITABLE = {
    "projects": PROJECT_EDITABLE,
    "tailors": ["name", "speed_clothes_per_day", "status", "specialty", "distance_km"],
    "suppliers": ["name", "contact", "address"],
    "assignments": ASSIGNMENT_EDITABLE,
}


def apply_updates(table: DataFrame, changes_batch: DataFrame, editable: list[str], key: str = "id") -> DataFrame:
    """Overwrite ``editable`` columns by key with each key's last change (by
    ``seq``); a change may set NULL. Keys not in the table change nothing.
    ``changes_batch`` has ``seq``, the key and the editable columns."""
    last = changes_batch.groupBy(key).agg(F.max_by(F.struct(*editable), "seq").alias("_new"))
    j = table.join(last, key, "left")
    return j.select(*[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
                      if c in editable else F.col(c) for c in table.columns])


def apply_deletes(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Remove the rows whose key is in ``ids`` (one column named ``key``).
    Nothing cascades: rows elsewhere that point at them stay."""
    return table.join(ids.select(key).distinct(), key, "left_anti")


def lookup_rows(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """The rows of ``table`` whose key is in ``ids``, each once."""
    return table.join(ids.select(key).distinct(), key, "left_semi")


def append_rows(table_name: str, table: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """``table`` plus the rows of ``batch`` with new ids (the table's largest
    id plus the row's ``seq`` offset in the batch) and the form's defaults:
    a new project is ordered on ``as_of`` and ongoing unless a status is
    given; a new tailor is idle unless a status is given."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    marks = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_hwm")).crossJoin(
        batch.agg(F.min("seq").alias("_lo")))
    new = batch.crossJoin(marks).withColumn("id", F.col("_hwm") + F.col("seq") - F.col("_lo") + 1)
    if table_name == "projects":
        new = new.withColumn("order_date", F.lit(d)).withColumn(
            "status", F.coalesce(F.col("status"), F.lit("ongoing")) if "status" in batch.columns
            else F.lit("ongoing"))
    if table_name == "tailors":
        new = new.withColumn("status", F.coalesce(F.col("status"), F.lit("idle")) if "status" in batch.columns
                             else F.lit("idle"))
    cols = [F.col(f.name).cast(f.dataType) if f.name in new.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in table.schema.fields]
    return table.unionByName(new.select(*cols))


def append_entries(table: DataFrame, entries: DataFrame) -> DataFrame:
    """A ledger ``table`` plus ``entries``, which get the ids after its highest, without
    a gap and in no particular order. Columns that the entries lack are NULL."""
    highest = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_highest"))
    new = (with_position(entries, [], "_position").crossJoin(F.broadcast(highest))
           .withColumn("id", F.col("_highest") + F.col("_position")))
    return table.unionByName(new.select(*[
        (F.col(f.name) if f.name in new.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in table.schema.fields]))


def post_ledger_batches(purchases: DataFrame, inventory: DataFrame, projects: DataFrame,
                        as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Purchase entries and manual movements posted together: the next inventory, each row with
    its ``source`` ('stored', 'purchase' or 'manual') and ``source_id``, the next purchases, and
    the refused entries of both. Stored rows stay as they are, repeated ones included."""
    bought, received, refused = post_purchase_entries(purchases, projects, as_of)
    moved, wrong = post_stock_movements(inventory, projects, as_of)

    def marked(rows: DataFrame, source: str, source_id: str) -> DataFrame:
        return rows.withColumns({"source": F.lit(source), "source_id": F.col(source_id)})

    ledger = append_entries(marked(inventory, "stored", "id"),
                            marked(received, "purchase", "entry_id").unionByName(marked(moved, "manual", "entry_id")))
    rejects = refused.withColumn("source", F.lit("purchase")).unionByName(wrong.withColumn("source", F.lit("manual")))
    return ledger, append_entries(purchases, bought), rejects
