"""How likely the work in tailors' hands is to miss its order's deadline, learned from how
long past work took."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def work_times(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Per assignment the days it was first handed out and in, as known on the morning of ``as_of``."""
    start = F.lit(f"{as_of} 00:00:00").cast("timestamp_ntz")
    day = F.to_date("changed_at")
    return log.where(F.col("changed_at") < start).groupBy("assignment_id").agg(
        F.min(F.when(F.col("status") == "assigned", day)).alias("handed_out"),
        F.min(F.when(F.col("status").isin("submitted", "paid"), day)).alias("handed_in"))


def predict_late_work(log: DataFrame, assignments: DataFrame, projects: DataFrame, as_of) -> DataFrame:
    """Work in hand on the morning of ``as_of`` with a deadline still ahead, and the chance that it
    comes in after it. Nothing recorded from that day on is used.

    Of the past work that took at least as long as this has been out already, the chance is the
    share that took longer than this may take. One more of either outcome is counted, so a chance
    is never NULL and rests at a half where nothing is known. The past is kept as one number for
    each count of days, so it stays small however much work there was."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    times = work_times(log, day).where("handed_out IS NOT NULL")
    took = (times.where("handed_in >= handed_out").groupBy(F.datediff("handed_in", "handed_out").alias("days"))
            .agg(F.count(F.lit(1)).alias("n")).agg(F.collect_list(F.struct("days", "n")).alias("took")))
    orders = projects.where(F.col("deadline") >= F.lit(day)).select(F.col("id").alias("project_id"), "deadline")
    open_work = (assignments.select(F.col("id").alias("assignment_id"), "project_id", "tailor_id")
                 .join(times.where("handed_in IS NULL"), "assignment_id").join(orders, "project_id")
                 .select("*", F.datediff(F.lit(day), F.col("handed_out")).alias("held"),
                         F.datediff("deadline", "handed_out").alias("allowed")))

    def times_over(test: str):
        return F.expr(f"aggregate(filter(took, t -> t.days {test}), 0L, (sum, t) -> sum + t.n)")

    return open_work.crossJoin(took).select(  # one row
        "assignment_id", "project_id", "tailor_id", "deadline",
        ((times_over("> allowed") + 1) / (times_over(">= held") + 2)).alias("late_probability"))
