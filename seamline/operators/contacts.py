"""Change batches of the people the shop works with: new tailors and suppliers,
edits and dismissals, in one ordered log each.

A change is accepted or refused as a whole, by its own values alone, so the
batch needs no sequential pass: a row ends up as its last accepted edit left
it, unless a deletion names it. Both are aggregates by key that combine before
the shuffle, so a row changed a million times is no hot task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline import config as C
from seamline.operators.validation import broken_rules


def _changed(table: DataFrame, updates: DataFrame, key: str, editable: list[str], rules: list[tuple[str, Column]]):
    """(next table with ``source`` and ``source_id``, refused changes with their ``reason``).
    An added row's id is the table's highest plus its distance from the first addition."""
    judged = updates.withColumn("reason", F.concat_ws(", ", broken_rules(rules)))
    good = judged.where("reason = ''")
    last = good.where(F.col("action").isin("edit", "delete")).groupBy(F.col(key).alias("id")).agg(
        F.max(F.col("action") == "delete").alias("_deleted"),
        F.max_by(F.struct(*editable), F.when(F.col("action") == "edit", F.col("seq"))).alias("_edit"))
    kept = table.join(last, "id", "left").where(~F.coalesce("_deleted", F.lit(False)))
    stored = kept.select("id", F.lit("stored").alias("source"), F.col("id").alias("source_id"), *[
        F.when(F.col("_edit").isNotNull(), F.col(f"_edit.{c}")).otherwise(F.col(c)).alias(c) if c in editable else F.col(c)
        for c in table.columns if c != "id"])
    new = good.where("action = 'add'")
    marks = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_highest")).crossJoin(new.agg(F.min("seq").alias("_first")))
    added = new.crossJoin(F.broadcast(marks)).select(
        (F.col("_highest") + F.col("seq") - F.col("_first") + 1).alias("id"), F.lit("added").alias("source"),
        F.col("seq").alias("source_id"), *[c for c in table.columns if c != "id"])
    return stored.unionByName(added), judged.where("reason <> ''")


def apply_tailor_changes(tailors: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next tailors table and the refused changes. An edit sets all a tailor's
    details but age and contact, also to NULL; a deleted tailor stays deleted
    and leaves its assignments behind; a new one is idle. Refused: values that
    the tailor forms don't offer. Changes of unknown tailors do nothing."""
    adds, edits = F.col("action") == "add", F.col("action") == "edit"

    def outside(name: str, low: int, high: int) -> Column:
        return adds & ~F.coalesce(F.col(name).between(low, high), F.lit(False))

    rules = [("specialty", (adds | edits) & ~F.col("specialty").isin(*C.SPECIALTIES)),
             ("status", edits & ~F.col("status").isin(*C.TAILOR_STATUSES)),
             ("age", outside("age", *C.TAILOR_AGE)), ("distance", outside("distance_km", *C.TAILOR_DISTANCE)),
             ("speed", outside("speed_clothes_per_day", *C.TAILOR_SPEED))]
    started = updates.withColumn("status", F.when(adds, F.lit("idle")).otherwise(F.col("status")))
    return _changed(tailors, started, "tailor_id",
                    ["name", "distance_km", "speed_clothes_per_day", "specialty", "status"], rules)


def apply_supplier_changes(suppliers: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next suppliers table and the refused additions, those without a name. An
    edit sets name, contact and address as given; notes stay."""
    known = updates.where(F.col("action").isin("add", "edit"))
    nameless = (F.col("action") == "add") & (F.coalesce("name", F.lit("")) == "")
    return _changed(suppliers, known, "supplier_id", ["name", "contact", "address"], [("name", nameless)])
