"""Payment of work that tailors handed in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.schemas import MONEY, MONEY_TOTAL


def due_work(assignments: DataFrame, projects: DataFrame, tailors: DataFrame) -> DataFrame:
    """Every assignment handed in and not yet paid, with its ``wage`` at the project's current fee,
    and the ``reason`` why it can't be paid (NULL if it can)."""
    fees = projects.select(F.col("id").alias("project_id"), "tailor_fee_per_item", F.lit(True).alias("_project"))
    names = tailors.select(F.col("id").alias("tailor_id"), F.col("name").alias("tailor_name"), F.lit(True).alias("_tailor"))
    due = (assignments.where("status = 'submitted'").join(fees, "project_id", "left").join(names, "tailor_id", "left")
           .withColumn("owed", F.col("tailor_fee_per_item") * F.col("amount_assigned")))
    wage = F.col("owed").try_cast(MONEY)
    reason = (F.when(F.col("_project").isNull(), "unknown project").when(F.col("_tailor").isNull(), "unknown tailor")
              .when(F.col("owed").isNull(), "no fee or amount").when(F.col("owed") < 0, "negative wage")
              .when(wage.isNull(), "wage too large"))
    return due.select("id", "project_id", "tailor_id", "tailor_name", "amount_assigned", wage.alias("wage"), reason.alias("reason"))


def with_payments(assignments: DataFrame, paid: DataFrame) -> DataFrame:
    """Next assignments table: those in ``paid`` are paid and carry their wage."""
    wages = paid.select("id", F.col("wage").alias("_wage"))
    now = {"status": F.lit("paid"), "payment_amount": F.col("_wage")}
    return assignments.join(wages, "id", "left").select(
        *[F.when(F.col("_wage").isNotNull(), now[c]).otherwise(F.col(c)).alias(c) if c in now else F.col(c)
          for c in assignments.columns])


def payslips(paid: DataFrame) -> DataFrame:
    """One row per paid tailor: assignments, pieces and the total wage."""
    return paid.groupBy("tailor_id").agg(
        F.first("tailor_name").alias("tailor_name"), F.count(F.lit(1)).alias("assignments"),
        F.sum("amount_assigned").alias("pieces"), F.sum("wage").cast(MONEY_TOTAL).alias("total_wage"))
