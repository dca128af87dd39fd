"""Tailor and assignment reports.

The assignment board keeps only assignments whose project and tailor still
exist. Projects and tailors are unique per id, so the board is two key joins
whose other side has one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline import config as C
from seamline.schemas import MONEY_TOTAL


def _money(c):
    return c.cast(MONEY_TOTAL)


def idle_tailors(tailors: DataFrame) -> DataFrame:
    return tailors.where(F.col("status") == "idle").select("id", "name")


def tailor_directory(tailors: DataFrame) -> DataFrame:
    return tailors.select("id", "name", "age", "distance_km",
                          F.col("speed_clothes_per_day").alias("speed"), "specialty", "status", "contact")


def search_tailors(tailors: DataFrame, pattern: str) -> DataFrame:
    """Tailors whose name contains a match of the regular expression
    ``pattern``, ignoring case (Unicode-aware). An empty pattern keeps all."""
    hit = F.col("name").rlike("(?iu)" + pattern) if pattern else F.lit(True)
    return tailors.where(hit).select("id", "name", F.col("speed_clothes_per_day").alias("speed"),
                                     "specialty", "status")


def assignment_board(assignments: DataFrame, projects: DataFrame, tailors: DataFrame) -> DataFrame:
    """Assignments with project and tailor names, project order dates and the
    wage owed at the project's current fee (0 when unknown)."""
    p = projects.select(F.col("id").alias("project_id"), "project_name", "tailor_fee_per_item",
                        "order_date", "deadline")
    t = tailors.select(F.col("id").alias("tailor_id"), F.col("name").alias("tailor_name"))
    return (assignments.join(p, "project_id").join(t, "tailor_id")
            .withColumn("wage", _money(F.coalesce(F.col("tailor_fee_per_item") * F.col("amount_assigned"),
                                                  F.lit(0))))
            .withColumn("pay", _money(F.col("amount_assigned") * F.col("tailor_fee_per_item"))))


BOARD_COLUMNS = ["id", "project_id", "project_name", "tailor_id", "tailor_name", "amount_assigned",
                 "status", "wage"]


def tailor_history(board: DataFrame, tailor_ids: DataFrame | None = None) -> DataFrame:
    """Assignment history per tailor; ``tailor_ids`` (column tailor_id)
    narrows it to some tailors with a semi join."""
    if tailor_ids is not None:
        board = board.join(tailor_ids.select("tailor_id").distinct(), "tailor_id", "left_semi")
    return board.select("tailor_id", F.col("id").alias("assignment_id"), "project_name", "order_date",
                        "deadline", "amount_assigned", "status", "pay")


def _existing(assignments: DataFrame, projects: DataFrame, tailors: DataFrame) -> DataFrame:
    """Assignments whose project and tailor exist, by semi joins (no columns
    are carried over, so the joined sides stay key-only)."""
    return (assignments.join(projects.select(F.col("id").alias("project_id")), "project_id", "left_semi")
            .join(tailors.select(F.col("id").alias("tailor_id")), "tailor_id", "left_semi"))


def _ongoing(projects: DataFrame) -> DataFrame:
    return projects.where(F.col("status") == "ongoing")


def project_progress(projects: DataFrame, assignments: DataFrame, tailors: DataFrame) -> DataFrame:
    agg = (_existing(assignments, projects, tailors)
           .groupBy(F.col("project_id").alias("id")).agg(F.sum("amount_assigned").alias("assigned")))
    assigned = F.coalesce(F.col("assigned"), F.lit(0)).cast("long")
    return (_ongoing(projects).select("id", "project_name", "amount").join(agg, "id", "left")
            .select("id", "project_name", "amount", assigned.alias("assigned"),
                    # greatest() skips NULLs, so an unknown amount is kept NULL explicitly.
                    F.when(F.col("amount").isNotNull(),
                           F.greatest(F.lit(0).cast("long"), F.col("amount") - assigned)).alias("remaining")))


def remaining_quota(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    agg = (assignments.where(F.col("project_id").isNotNull())
           .groupBy(F.col("project_id").alias("id")).agg(F.sum("amount_assigned").alias("assigned")))
    assigned = F.coalesce(F.col("assigned"), F.lit(0)).cast("long")
    return (_ongoing(projects).select("id", "amount").join(agg, "id", "left")
            .select("id", "amount", assigned.alias("assigned"), (F.col("amount") - assigned).alias("quota")))


def workforce_summary(tailors: DataFrame) -> DataFrame:
    return tailors.agg(F.count(F.lit(1)).alias("headcount"),
                       F.avg("speed_clothes_per_day").alias("mean_speed"),
                       F.count_if(F.col("status") == "working").cast("long").alias("working"),
                       F.count_if(F.col("status") == "idle").cast("long").alias("idle"))


def tailors_by_specialty(tailors: DataFrame) -> DataFrame:
    return tailors.groupBy("specialty").agg(F.count(F.lit(1)).alias("tailors"))


def _performance(board: DataFrame) -> DataFrame:
    """Per tailor: assignments, total and paid pay, the mean daily rate
    (pieces / max(1, deadline - order date)) of their assignments, and the
    pieces still in hand."""
    days = F.greatest(F.lit(1), F.datediff("deadline", "order_date"))
    rate = F.when(F.col("deadline").isNotNull() & F.col("order_date").isNotNull(),
                  F.col("amount_assigned") / days)
    return board.groupBy("tailor_id").agg(
        F.count_distinct("id").alias("assignments"),
        _money(F.coalesce(F.sum("pay"), F.lit(0))).alias("total_pay"),
        _money(F.coalesce(F.sum(F.when(F.col("status") == "paid", F.col("pay"))), F.lit(0))).alias("paid_pay"),
        F.avg(rate).alias("mean_rate"),
        F.sum(F.when(F.col("status") == "assigned", F.col("amount_assigned"))).alias("open_pieces"))


def tailor_performance(board: DataFrame) -> DataFrame:
    return _performance(board).drop("open_pieces")


def workload_summary(board: DataFrame, projects: DataFrame) -> DataFrame:
    """Pieces in open assignments, distinct tailor names holding them (a NULL
    name counts as one) and the number of ongoing projects."""
    open_ = board.where(F.col("status") == "assigned").agg(
        F.coalesce(F.sum("amount_assigned"), F.lit(0)).cast("long").alias("pieces"),
        (F.count_distinct("tailor_name")
         + F.max(F.col("tailor_name").isNull().cast("long"))).alias("_names"))
    ongoing = _ongoing(projects).agg(F.count(F.lit(1)).alias("ongoing_projects"))
    return open_.crossJoin(ongoing).select(
        "pieces", F.coalesce("_names", F.lit(0)).cast("long").alias("active_tailors"), "ongoing_projects")


def fastest_tailors(tailors: DataFrame, n: int = C.TOP_N) -> DataFrame:
    order = [F.col("speed_clothes_per_day").desc_nulls_last(), F.col("id").asc()]
    top = tailors.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "name",
                      F.col("speed_clothes_per_day").alias("speed"), "specialty")


def busiest_tailors(board: DataFrame, n: int = C.TOP_N) -> DataFrame:
    per = (board.where((F.col("status") == "assigned") & F.col("tailor_name").isNotNull())
           .groupBy("tailor_name").agg(F.sum("amount_assigned").alias("pieces")))
    order = [F.col("pieces").desc_nulls_last(), F.col("tailor_name").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "tailor_name", "pieces")


def tailor_scorecard(tailors: DataFrame, board: DataFrame) -> DataFrame:
    perf = _performance(board).withColumnRenamed("tailor_id", "id")
    return (tailors.select("id", "name", "status", "specialty", F.col("speed_clothes_per_day").alias("speed"))
            .join(perf, "id", "left")
            .select("id", "name", "status", "specialty", "speed",
                    F.coalesce("assignments", F.lit(0)).cast("long").alias("assignments"),
                    _money(F.coalesce("total_pay", F.lit(0))).alias("total_pay"),
                    _money(F.coalesce("paid_pay", F.lit(0))).alias("paid_pay"),
                    F.coalesce("open_pieces", F.lit(0)).cast("long").alias("open_pieces"),
                    "mean_rate"))


def wages_due(board: DataFrame) -> DataFrame:
    return (board.where(F.col("status") == "submitted").groupBy("tailor_id").agg(
        F.first("tailor_name").alias("tailor_name"),
        F.count(F.lit(1)).alias("assignments"),
        F.coalesce(F.sum("amount_assigned"), F.lit(0)).cast("long").alias("pieces"),
        _money(F.sum("wage")).alias("wage_due")))


def duplicate_names(roster: DataFrame, tailors: DataFrame) -> DataFrame:
    r = roster.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("roster_lines"))
    t = tailors.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("tailor_rows"))
    both = r.join(t, "name", "full")
    return (both.select("name", F.coalesce("roster_lines", F.lit(0)).alias("roster_lines"),
                        F.coalesce("tailor_rows", F.lit(0)).alias("tailor_rows"))
            .where((F.col("roster_lines") > 1) | (F.col("tailor_rows") > 1)))


def project_health(projects: DataFrame, assignments: DataFrame, tailors: DataFrame,
                   pnl: DataFrame, as_of) -> DataFrame:
    """Per ongoing project: days to deadline, pieces out and left, quota and
    expected profit."""
    import datetime as dt

    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    prog = project_progress(projects, assignments, tailors).select("id", "assigned", "remaining")
    quota = remaining_quota(projects, assignments).select("id", "quota")
    money = pnl.where(F.col("status") == "ongoing").select("id", "total_cost", "revenue", "profit")
    days_left = F.datediff(F.col("deadline"), F.lit(day))
    return (_ongoing(projects).select("id", "project_name", "amount", "deadline")
            .join(prog, "id").join(quota, "id").join(money, "id")
            .select("id", "project_name", "amount", "deadline", days_left.alias("days_left"),
                    (days_left < 0).alias("overdue"), "assigned", "remaining", "quota",
                    "total_cost", "revenue", "profit"))


def tailor_days_in_hand(tailors: DataFrame, board: DataFrame) -> DataFrame:
    """Per tailor holding open work: open pieces, daily speed and how many
    days of work that is (NULL when the speed is unknown or 0)."""
    open_ = (board.where(F.col("status") == "assigned").groupBy("tailor_id")
             .agg(F.coalesce(F.sum("amount_assigned"), F.lit(0)).cast("long").alias("open_pieces"),
                  F.count(F.lit(1)).alias("open_assignments")))
    t = tailors.select(F.col("id").alias("tailor_id"), "name", F.col("speed_clothes_per_day").alias("speed"))
    return (open_.join(t, "tailor_id")
            .select("tailor_id", "name", "open_assignments", "open_pieces", "speed",
                    F.when(F.col("speed") > 0, F.col("open_pieces") / F.col("speed")).alias("days_in_hand")))


def overdue_work(board: DataFrame, projects: DataFrame, as_of) -> DataFrame:
    """Open assignments of ongoing projects whose deadline has passed, with
    how many days late they are."""
    import datetime as dt

    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    ongoing = _ongoing(projects).select(F.col("id").alias("project_id"))
    late = F.datediff(F.lit(day), F.col("deadline"))
    return (board.where((F.col("status") == "assigned") & (F.col("deadline") < F.lit(day)))
            .join(ongoing, "project_id", "left_semi")
            .select(F.col("id").alias("assignment_id"), "project_id", "project_name", "tailor_id", "tailor_name",
                    "amount_assigned", "deadline", late.alias("days_late")))


def _first_time(log: DataFrame, status: str, name: str) -> DataFrame:
    """assignment_id and the earliest time it was given ``status``."""
    return (log.where((F.col("status") == status) & F.col("changed_at").isNotNull())
            .groupBy("assignment_id").agg(F.min("changed_at").alias(name)))


def assignment_cycle_time(log: DataFrame, assignments: DataFrame, tailors: DataFrame) -> DataFrame:
    """Per tailor, how long work takes from being handed out to its first
    payment afterwards, in days. Each payment meets only its assignment's
    start, never the other entries; repeated entries change nothing."""
    work = (assignments.where("tailor_id IS NOT NULL").select(F.col("id").alias("assignment_id"), "tailor_id")
            .join(_first_time(log, "assigned", "start"), "assignment_id"))
    paid = log.where("status = 'paid'").select("assignment_id", "changed_at")
    done = (work.join(paid, "assignment_id").where("changed_at >= start")
            .groupBy("assignment_id", "tailor_id", "start").agg(F.min("changed_at").alias("end"))
            .withColumn("days", F.timestamp_diff("MICROSECOND", "start", "end") / 86_400_000_000))
    per = done.groupBy("tailor_id").agg(F.count(F.lit(1)).alias("paid_assignments"), F.avg("days").alias("mean_days"),
                                        F.max("days").alias("longest_days"))
    names = tailors.select(F.col("id").alias("tailor_id"), F.col("name").alias("tailor_name"))
    return per.join(names, "tailor_id", "left").select(
        "tailor_id", "tailor_name", "paid_assignments", "mean_days", "longest_days")


def tailor_punctuality(log: DataFrame, assignments: DataFrame, projects: DataFrame, tailors: DataFrame,
                       roster: DataFrame) -> DataFrame:
    """Per tailor, how much work came in by the order's deadline, beside the
    rating that the roster gives them (the worst, if lines share the name)."""
    rated = roster.where("name IS NOT NULL").groupBy("name").agg(F.min("punctual").alias("rated_punctual"))
    late = F.greatest(F.lit(0), F.datediff(F.to_date("handed_in"), F.col("deadline")))
    per = (assignments.select(F.col("id").alias("assignment_id"), "tailor_id", "project_id")
           .join(_first_time(log, "submitted", "handed_in"), "assignment_id")
           .join(projects.where("deadline IS NOT NULL").select(F.col("id").alias("project_id"), "deadline"), "project_id")
           .withColumn("late", late).groupBy("tailor_id")
           .agg(F.count(F.lit(1)).alias("handed_in"), F.count_if(F.col("late") == 0).alias("on_time"),
                F.avg("late").alias("mean_days_late")))
    return (per.join(tailors.select(F.col("id").alias("tailor_id"), "name"), "tailor_id").join(rated, "name", "left")
            .select("tailor_id", "name", "handed_in", "on_time", (F.col("on_time") / F.col("handed_in")).alias("on_time_share"),
                    "mean_days_late", "rated_punctual"))
