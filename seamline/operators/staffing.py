"""Staffing open orders one after another from one pool of tailors.

Planning a request on its own (``planning``) reserves nobody. Here an order that gets a
team keeps it, so each order depends on all earlier ones. Orders of one class (``scoring``)
see the free tailors in the same order, so these are ranked once per class. The chain of
orders is then cut into rounds:

1. Orders that even all free tailors together could not finish in time are passed over.
   Nobody is freed during the run, so they never come back.
2. For the classes of the next orders in line, the first free candidates are taken from the
   ranking, as many as fit one task (``ROOM`` rows for all classes together).
3. One task hands out tailors to these orders in turn. It stops at an order whose candidates
   run out although there are more; the next round begins there.

So the sequential part never holds more than a bounded number of rows, each round's result is
written before the next one starts, and rounds follow the tailors given out, not the orders."""

from __future__ import annotations

import datetime as dt
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline import config as C
from seamline.operators.common import fan_out_join, materialize, ship_by_value, with_place, with_position
from seamline.operators.scoring import (CAPABLE_SQL, CLASS_COLS, STATUS_IDLE, STATUS_WORKING, category_speeds,
                                        request_classes, scaled_candidates, score_sql)
from seamline.session import new_work_dir

ship_by_value(__name__)

PENALTY = C.WORKING_PENALTY
AT_ONCE = 100_000
CLASSES_AT_ONCE = 500
ROOM = 6_000_000
GIVEN = "turn long, row_no long, tailor_id long, share long"


def category_of(clothes_type: str) -> Column:
    """Planning category of a garment type; NULL for types without one."""
    names = F.create_map(*[F.lit(x) for pair in zip(C.CLOTHES_TYPES, C.CATEGORIES) for x in pair])
    return names[F.col(clothes_type)]


def open_orders(projects: DataFrame, quotas: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Ongoing projects due on ``as_of`` or later with pieces left to hand out (``quotas``: id,
    quota), as requests for these pieces. Garment types without a category have none."""
    due = projects.where((F.col("status") == "ongoing") & (F.col("deadline") >= F.lit(str(as_of)).cast("date")))
    return (due.join(quotas.where("quota >= 1").select("id", "quota"), "id")
            .select(F.col("id").alias("request_id"), "project_name", category_of("clothes_type").alias("category"),
                    F.col("quota").alias("pcs"), "deadline", F.lit(None).cast("long").alias("cap")))


def shares(speeds: np.ndarray, pieces: int, cap: int) -> np.ndarray:
    """Pieces of each member of a team in rank order, as ``planning.split_pieces`` gives them."""
    n, total = len(speeds), float(np.cumsum(speeds)[-1])
    base = np.floor(np.minimum(speeds / total * pieces, cap)).astype(np.int64) if total > 0 else np.zeros(n, np.int64)
    fastest = np.argsort(-speeds, kind="stable")
    room, left, place = cap - base[fastest], pieces - int(base.sum()), np.arange(1, n + 1)
    full = np.cumsum(room) + room * (n - place) <= left
    left -= int(room[full].sum())
    more, rest = room.copy(), n - int(full.sum())
    if rest:
        more[~full] = left // rest + (np.arange(1, rest + 1) <= left % rest)
    out = base.copy()
    out[fastest] += more
    return out


def hand_out(orders: pd.DataFrame, ranked: pd.DataFrame, width: int) -> pd.DataFrame:
    """Teams for ``orders`` in turn, from the first ``width`` free candidates of each class and its
    best working ones (``place`` 0). An order gets a team if the shortest run of free candidates that is large and
    fast enough finishes in time. The last row gives the turn of the last order decided, 0 if none."""
    ranked = ranked.sort_values(["class", "place"], ignore_index=True)
    speed, row_no, merit = ranked.speed.to_numpy(), ranked.row_no.to_numpy(), ranked.merit.to_numpy(float)
    who = pd.factorize(ranked.tailor_id)[0]
    taken, begin, last = np.zeros(len(ranked), bool), {}, 0
    lines = {k: np.arange(i[0], i[-1] + 1) for k, i in ranked.groupby("class").indices.items()}
    working = {k: i[:np.count_nonzero(ranked.place.to_numpy()[i[:2]] == 0)] for k, i in lines.items()}
    turns, members, pieces = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def standing(i: int, loss: int = 0) -> tuple:
        none = np.isnan(merit[i])
        return none, 0 if none else loss - merit[i], row_no[i], speed[i]

    orders, fields = orders.sort_values("turn"), ("turn", "class", "pcs", "target", "days", "too_slow")
    for turn, group, pcs, target, days, too_slow in zip(*(orders[c].to_list() for c in fields)):
        busy, at = working.get(group, members[0]), begin.get(group, 0)
        line = lines.get(group, members[0])[len(busy):]
        while at < len(line) and taken[who[line[at]]]:
            at += 1
        begin[group], enough, look = at, [], 64
        if at < len(line):
            first = [standing(line[at]), *map(standing, busy), *(standing(i, PENALTY) for i in line[:min(at, 1)])]
            solo = min(first)[3] > too_slow
            need = -(-pcs // max(pcs // 2 if solo else pcs, 1))
            while True:
                team = line[at:at + look]
                team = team[~taken[who[team]]]
                reached = np.cumsum(speed[team])
                enough = np.flatnonzero((reached >= target) & (np.arange(1, len(team) + 1) >= need))
                if len(enough) or at + look >= len(line):
                    break
                look *= 8
        if not len(enough) and len(line) == width:
            break
        last = turn
        if at == len(line):
            continue
        size = enough[0] + 1 if len(enough) else len(team)
        if reached[size - 1] > 0 and pcs / reached[size - 1] <= days:
            share = shares(speed[team[:size]], pcs, max(pcs // 2 if solo else pcs, 1))
            team = team[:size][share > 0]
            taken[who[team]] = True
            turns += [turn] * len(team)
            members.append(team)
            pieces.append(share[share > 0])
    given = ranked.loc[np.concatenate(members), ["row_no", "tailor_id"]].assign(turn=turns, share=np.concatenate(pieces))
    end = pd.DataFrame({"turn": [last], "row_no": [-1], "tailor_id": [-1], "share": [0]})
    return pd.concat([given[end.columns], end])


def staff_orders(orders: DataFrame, roster: DataFrame, tailors: DataFrame, as_of: dt.date | str,
                 at_once: int = AT_ONCE, room: int = ROOM) -> DataFrame:
    """Members and their pieces (request_id, row_no, tailor_id, name, share) for ``orders``, which
    are served by deadline, then id. No tailor serves two orders. Roster lines whose name is not
    in ``tailors`` can't be assigned; namesakes count as one tailor, the one with the smallest id.
    An order that no team would finish in time gets none."""
    spark = orders.sparkSession
    known = tailors.where("name IS NOT NULL").groupBy("name").agg(F.min("id").alias("tailor_id"))
    lines = materialize(scaled_candidates(roster, tailors).join(known, "name", "left").withColumn(
        "status", F.when(F.col("tailor_id").isNull(), STATUS_WORKING).otherwise(F.col("status"))), "candidates")
    found = materialize(request_classes(orders.where("category IS NOT NULL"), lines, as_of), "order-classes")
    classes = materialize(found.select(*CLASS_COLS).distinct().withColumn("class", F.monotonically_increasing_id()), "classes")
    queue = materialize(with_position(
        found.join(classes, CLASS_COLS).join(orders.select("request_id", "deadline"), "request_id"),
        [F.col("deadline"), F.col("request_id")], "turn"), "orders")

    # Every candidate's merit while free and while working.
    merit = f"round({score_sql(CAPABLE_SQL)}, {C.SCORE_DECIMALS})"
    pairs = (fan_out_join(lines, classes, "key", "row_no").withColumn("free", F.col("status") == STATUS_IDLE)
             .withColumn("status", F.lit(STATUS_IDLE)).withColumn("merit", F.expr(merit))
             .withColumn("status", F.lit(STATUS_WORKING)).withColumn("busy_merit", F.expr(merit)))
    columns = ["row_no", "tailor_id", "speed", "merit", "busy_merit"]
    ranking = materialize(with_place(pairs.where("free"), "class", [F.col("merit").desc_nulls_last(), F.col("row_no")],
                                     columns, "place"), "free-candidates")
    working = materialize(pairs.where("NOT free").groupBy("class").agg(F.expr(
        "min_by(struct(0 AS place, row_no, -1L AS tailor_id, speed, busy_merit AS merit), struct(busy_merit IS NULL, -busy_merit, row_no))")
        .alias("best")).select("class", "best.*"), "best-working")

    folder, last, size, space = new_work_dir(spark, "staffing"), 0, at_once, room
    spark.createDataFrame([], GIVEN).write.parquet(f"{folder}/round=0")
    for number in count(1):
        given = spark.read.schema(GIVEN).parquet(f"{folder}/round=*")
        busy = given.where("row_no >= 0").select("tailor_id", F.lit(True).alias("gone")).distinct()
        # One row per category.
        free = materialize(lines.where(F.col("status") == STATUS_IDLE).join(busy, "tailor_id", "left").groupBy("key").agg(
            F.sum(F.when(F.col("gone").isNull(), F.greatest("speed", F.lit(0.0)))).alias("free"), F.count("gone").alias("gone")),
            "free-speed")
        batch = materialize(queue.where(F.col("turn") > last).join(F.broadcast(free), "key")
                            .where("target <= free * (1 + 1e-9D)").orderBy("turn").limit(size), "next-orders")
        # At most ``CLASSES_AT_ONCE`` classes and the turn at which one more would begin.
        begins = (batch.groupBy("class").agg(F.min("turn").alias("turn"), F.first("gone").alias("gone"))
                  .orderBy("turn").limit(CLASSES_AT_ONCE + 1).collect())
        if not begins:
            break
        if len(begins) > CLASSES_AT_ONCE:
            batch = batch.where(F.col("turn") < begins.pop().turn)
        width = max(space // len(begins), 1)
        # The first free candidates lie no deeper than all that are gone, and nobody gone behind them matters.
        near = (ranking.join(F.broadcast(batch.groupBy("class").agg(F.first("gone").alias("deep"))), "class")
                .where(F.col("place") <= F.col("deep") + width).drop("deep", "place")
                .join(busy, "tailor_id", "left").withColumn("free", F.col("gone").isNull())
                .withColumn("merit", F.when(F.col("free"), F.col("merit")).otherwise(F.col("busy_merit"))))
        ranked = (near.selectExpr("class", "free", *columns, "row_number() OVER (PARTITION BY class, free ORDER BY merit DESC NULLS LAST,"
                                  " row_no) AS place").where(f"place <= {width}").where("free OR place = 1")
                  .selectExpr("class", "CASE WHEN free THEN place ELSE 0 END AS place", "row_no", "tailor_id", "speed", "merit")
                  .unionByName(working.join(F.broadcast(batch.select("class").distinct()), "class", "left_semi")))
        path = f"{folder}/round={number}"
        (batch.select("turn", "class", "pcs", "target", "days", "too_slow").groupBy(F.lit("all")).cogroup(ranked.groupBy(F.lit("all")))
         .applyInPandas(lambda asked, rows: hand_out(asked, rows, width), GIVEN).write.parquet(path))
        decided = spark.read.schema(GIVEN).parquet(path).agg(F.max("turn")).first()[0]
        if not decided:  # the first order needs more candidates than its part of the room
            size, space = 1, space * (2 if size == 1 else 1)
        else:
            last, size, space = decided, at_once, room
    given = spark.read.schema(GIVEN).parquet(f"{folder}/round=*").where("row_no >= 0")
    names = lines.select("row_no", "tailor_id", "name").dropDuplicates(["row_no", "tailor_id"])
    return given.join(queue.select("turn", "request_id"), "turn").join(names, ["row_no", "tailor_id"]).select(
        "request_id", "row_no", "tailor_id", "name", "share")


def production_load_calendar(projects: DataFrame, assignments: DataFrame, roster: DataFrame,
                             as_of: dt.date | str) -> DataFrame:
    """Per day and garment category: the orders still being sewn, the pieces they need that day
    (what is left, spread evenly up to the deadline; all at once if that has passed) and what the
    whole roster can sew.

    Orders are summed by the day on which they end. Going back from the last day, each day's
    need is that of the day after it plus the orders that end with it, so an order counts once
    however far off its deadline is, and nothing is ever subtracted."""
    handed_in = (assignments.where("status IN ('submitted', 'paid')").groupBy(F.col("project_id").alias("id"))
                 .agg(F.sum("amount_assigned").alias("done")))
    days = F.greatest(F.lit(1), F.datediff("deadline", F.lit(str(as_of)).cast("date")))
    orders = (projects.where("status = 'ongoing' AND deadline IS NOT NULL").join(handed_in, "id", "left")
              .select(category_of("clothes_type").alias("category"), days.alias("days"),
                      (F.col("amount") - F.coalesce("done", F.lit(0))).alias("left"))
              .where("left >= 1 AND category IS NOT NULL"))
    endings = orders.groupBy("category", "days").agg(
        F.count(F.lit(1)).alias("projects"), F.sum(F.col("left") / F.col("days")).alias("demand"))
    # The days since the ending before it have the same orders.
    by_end, later = Window.partitionBy("category").orderBy("days"), Window.partitionBy("category").orderBy(F.desc("days"))
    spans = endings.select(
        "category", "days", F.coalesce(F.lag("days").over(by_end), F.lit(0)).alias("before"),
        F.sum("projects").over(later).alias("projects"), F.sum("demand").over(later).alias("demand"))
    spans = spans.withColumn("day", F.explode(F.sequence("before", F.col("days") - 1)))
    capacity = category_speeds(roster).groupBy("category").agg(F.sum("speed").alias("capacity"))
    return (spans.join(capacity, "category", "left").withColumn("capacity", F.coalesce("capacity", F.lit(0.0)))
            .select(F.date_add(F.lit(str(as_of)).cast("date"), F.col("day")).alias("day"), "category", "projects", "demand",
                    "capacity", F.try_divide("demand", "capacity").alias("load")))
