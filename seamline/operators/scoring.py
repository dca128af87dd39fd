"""Candidate scoring for allocation requests.

A request (category, pieces, deadline) is matched against every roster line.
Everything that depends only on the category (speeds, the candidate set and
its min/max scaling) is computed once per category, never per request; the
request-specific parts (mode, location band, capability threshold) are
applied when requests meet their category's candidates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline import config as C
from seamline.operators.common import PART, fan_out_join, join_first, materialize, with_place, with_running

STATUS_WORKING, STATUS_IDLE = "working", "idle"


def category_speeds(roster: DataFrame) -> DataFrame:
    """One row per roster line and category: the mean of the category's
    non-NULL speed columns, 0 when all are NULL (zeros count in the mean).
    Built with ``inline`` over an array of five structs: no join, no shuffle."""
    structs = []
    for cat, cols in C.CATEGORY_SPEED_COLUMNS.items():
        total = None
        n = None
        for c in cols:
            v = F.coalesce(F.col(c), F.lit(0.0))
            k = F.col(c).isNotNull().cast("int")
            total = v if total is None else total + v
            n = k if n is None else n + k
        speed = F.when(n > 0, total / n).otherwise(F.lit(0.0))
        structs.append(F.struct(F.lit(cat).alias("category"), speed.alias("speed")))
    return roster.select("row_no", "name", F.inline(F.array(*structs))).select(
        "row_no", "category", "name", "speed")


def roster_status(roster: DataFrame, tailors: DataFrame) -> DataFrame:
    """Status of each roster line from the tailors rows with exactly its name:
    'working' if any of them works, else 'idle' (also with no match).

    The tailors side is reduced to one row per name before the join (a
    partial aggregate, so a name repeated many times costs no hot task)."""
    by_name = (tailors.where(F.col("name").isNotNull())
               .groupBy("name")
               .agg(F.max((F.col("status") == STATUS_WORKING).cast("int")).alias("_working")))
    return (roster.select("row_no", "name")
            .join(by_name, "name", "left")
            .select("row_no", "name",
                    F.when(F.col("_working") == 1, F.lit(STATUS_WORKING))
                    .otherwise(F.lit(STATUS_IDLE)).alias("status")))


def order_targets(requests: DataFrame, as_of: dt.date | str, keep: list[str] | None = None) -> DataFrame:
    """Days left (at least 1), whether the order is due now, the daily target
    and the planning mode, for every request with pieces and a deadline."""
    day = (as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)).isoformat()
    gap = f"datediff(deadline, DATE'{day}')"
    days = f"CAST(CASE WHEN {gap} <= 0 THEN 1 ELSE {gap} END AS INT)"
    target = f"CAST(pcs AS DOUBLE) / {days}"
    return requests.where("pcs IS NOT NULL AND deadline IS NOT NULL").selectExpr(
        "request_id", f"{days} AS days", f"{gap} <= 0 AS due_now", f"{target} AS target",
        f"CASE WHEN {target} > {C.HIGH_SPEED_TARGET}D THEN 'high_speed' ELSE 'quality' END AS mode",
        *(keep or []))


def _mean_sql(cols: tuple[str, ...]) -> str:
    total = " + ".join(f"coalesce({c}, 0D)" for c in cols)
    n = " + ".join(f"CAST({c} IS NOT NULL AS INT)" for c in cols)
    return f"CASE WHEN {n} > 0 THEN ({total}) / ({n}) ELSE 0D END"


def _category_array_sql() -> str:
    """(key, speed) per category, plus the unknown-category key at speed 0."""
    parts = [f"named_struct('key', '{cat}', 'speed', {_mean_sql(cols)})"
             for cat, cols in C.CATEGORY_SPEED_COLUMNS.items()]
    parts.append(f"named_struct('key', '{C.OTHER_CATEGORY_KEY}', 'speed', 0D)")
    return "array(" + ", ".join(parts) + ")"


def _scaled_sql(x: str, lo: str, hi: str) -> str:
    """(x - min) / (max - min); 0 when max = min; NULL stays NULL."""
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0D ELSE ({x} - {lo}) / ({hi} - {lo}) END"


def minmax_scale(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Add ``<col>_scaled`` = (x - min) / (max - min) within each ``by``
    group for each of ``cols``: 0 when the group's max equals its min, NULL
    for a NULL value. The group statistics are an aggregate joined back on
    ``by`` (broadcast by the planner when small)."""
    stats = df.groupBy(by).agg(*[F.min(c).alias(f"_{c}_lo") for c in cols],
                               *[F.max(c).alias(f"_{c}_hi") for c in cols])
    out = df.join(stats, by, "left")
    return out.selectExpr(*df.columns, *[_scaled_sql(c, f"_{c}_lo", f"_{c}_hi") + f" AS {c}_scaled"
                                         for c in cols])


def scaled_candidates(roster: DataFrame, tailors: DataFrame) -> DataFrame:
    """Every (category key, roster line) candidate with its category speed,
    status and the min/max-scaled speed, age gap and distance.

    Keys are the five categories plus ``OTHER_CATEGORY_KEY`` (speed 0 for
    everyone), used for requests with an unknown category. For the hard
    category only tailors with speed above 0 are candidates. The key rows are
    generated in the same projection as the roster attributes (no self
    join); the status comes from one join on the exact name against the
    tailors reduced to one row per name. The scaling statistics have one row
    per key, a size fixed by configuration, so they are broadcast."""
    by_name = (tailors.where("name IS NOT NULL").groupBy("name")
               .agg(F.expr(f"max(CAST(status = '{STATUS_WORKING}' AS INT))").alias("_working")))
    cand = (roster.join(by_name, "name", "left")
            .selectExpr(
                "row_no", "name", "distance_km",
                f"CASE WHEN _working = 1 THEN '{STATUS_WORKING}' ELSE '{STATUS_IDLE}' END AS status",
                f"CAST(abs(age - {C.IDEAL_AGE}) AS DOUBLE) AS age_gap",
                f"neat * {C.NEAT_POINTS} + committed * {C.COMMITTED_POINTS} + punctual * {C.PUNCTUAL_POINTS}"
                " AS attitude",
                "lower(coalesce(specialty, '')) AS spec_lower",
                f"inline({_category_array_sql()})")
            .where(f"key <> '{C.HARD_CATEGORY}' OR speed > 0"))
    stats = cand.groupBy("key").agg(
        F.min("speed").alias("_s_lo"), F.max("speed").alias("_s_hi"),
        F.min("age_gap").alias("_a_lo"), F.max("age_gap").alias("_a_hi"),
        F.min("distance_km").alias("_d_lo"), F.max("distance_km").alias("_d_hi"))
    return cand.join(F.broadcast(stats), "key").selectExpr(
        "key", "row_no", "name", "status", "speed", "distance_km", "spec_lower",
        _scaled_sql("speed", "_s_lo", "_s_hi") + " AS s_speed",
        "1D - " + _scaled_sql("age_gap", "_a_lo", "_a_hi") + " AS age_score",
        _scaled_sql("distance_km", "_d_lo", "_d_hi") + " AS s_dist",
        "attitude")


def request_keys(requests: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Requests with pieces and a deadline, with their target, days, mode,
    category key and those words of the request's own category text that specialties are matched on."""
    cats = ", ".join(f"'{c}'" for c in C.CATEGORIES)
    return order_targets(requests, as_of, keep=["category", "pcs", "cap"]).selectExpr(
        "request_id", "pcs", "cap", "days", "target", "mode",
        f"CASE WHEN category IN ({cats}) THEN category ELSE '{C.OTHER_CATEGORY_KEY}' END AS key",
        "concat_ws(' ', CASE WHEN contains(lower(category), 'seragam') THEN 'seragam' END,"
        " CASE WHEN contains(lower(category), 'rok') THEN 'rok' END) AS cat_words")


def request_terms(requests: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``request_keys`` with what else the score takes from the request: its size band, whether
    speed matters most, and the speed that makes a tailor capable."""
    return request_keys(requests, as_of).selectExpr(
        "*", f"CASE WHEN pcs < {C.SMALL_ORDER_BELOW} THEN 0 WHEN pcs > {C.LARGE_ORDER_ABOVE} THEN 2 ELSE 1 END"
             " AS band",
        f"target > {C.HIGH_SPEED_TARGET}D AS fast",
        f"target * CAST({C.CAPABLE_ALLOWANCE} AS DOUBLE) AS thr")


# A request's ranking depends on the request only through these columns: the
# category key, the telling words of its own category text (specialty match), the size
# band (location score), the mode (weights) and the highest candidate speed
# that is too slow for it (-Infinity if none is; decides who is capable).
CLASS_COLS = ["key", "cat_words", "band", "fast", "too_slow"]
CAPABLE_SQL = "speed > too_slow"


def score_sql(capable: str) -> str:
    """Score of a candidate for a request, given the condition that makes it capable."""
    return (
        f"s_speed * (CASE WHEN fast THEN {C.SPEED_WEIGHT_FAST} ELSE {C.SPEED_WEIGHT_QUALITY} END)"
        f" + attitude * (CASE WHEN fast THEN {C.ATTITUDE_WEIGHT_FAST} ELSE {C.ATTITUDE_WEIGHT_QUALITY} END)"
        " + (CASE WHEN band = 0 THEN 1D - s_dist WHEN band = 2 THEN s_dist * 0.5D + 0.5D ELSE 0.5D END)"
        f" * {C.LOCATION_WEIGHT}"
        f" + age_score * {C.AGE_WEIGHT}"
        " + (CASE WHEN contains(cat_words, 'seragam') AND contains(spec_lower, 'seragam') THEN 1D"
        " WHEN contains(spec_lower, 'semua') THEN 0.9D"
        " WHEN contains(cat_words, 'rok') AND contains(spec_lower, 'rok') THEN 1D"
        f" ELSE 0.3D END) * {C.SPECIALTY_WEIGHT}"
        f" - CASE WHEN status = '{STATUS_WORKING}' THEN {C.WORKING_PENALTY} ELSE 0 END"
        f" - CASE WHEN {capable} THEN 0 ELSE {C.NOT_CAPABLE_PENALTY} END")


def below_threshold(reqs: DataFrame, levels: DataFrame, sums: dict[str, Column] | None = None,
                    maxima: dict[str, Column] | None = None) -> DataFrame:
    """``reqs`` with running totals over the speed levels of their category key that are below
    their threshold ``thr``. ``levels`` has a row per key and distinct speed.

    Levels and requests are put in one order by speed, a request before the level it equals, so
    that what has run up to a request is what lies below it: no request meets each level."""
    marks = levels.select("key", F.col("speed").alias("value"), F.struct(*levels.columns).alias("level"),
                          F.lit(None).cast(reqs.select(F.struct(*reqs.columns)).schema[0].dataType).alias("request"))
    asks = reqs.select("key", F.col("thr").alias("value"), F.lit(None).cast(marks.schema["level"].dataType).alias("level"),
                       F.struct(*reqs.columns).alias("request"))
    run = with_running(asks.unionByName(marks), ["key"],
                       [F.col("value"), F.col("request").isNull(), F.col("request.request_id")], sums=sums, maxima=maxima)
    return run.where("request IS NOT NULL").select("request.*", *(sums or {}), *(maxima or {}))


def request_classes(requests: DataFrame, cands: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Requests with pieces and a deadline, their own fields and their class."""
    found = below_threshold(request_terms(requests, as_of), cands.select("key", "speed").distinct(),
                            maxima={"slower": F.col("level.speed")})
    return found.selectExpr("request_id", "pcs", "cap", "days", "target", "mode", "key", "cat_words", "band", "fast",
                            "coalesce(slower, CAST('-Infinity' AS DOUBLE)) AS too_slow")


# Points of merit within which candidates are counted together. Scores span some 18,000 points, however long the roster.
MERIT_STEP = 50
STEP_SQL = f"floor(merit / {MERIT_STEP})"


def class_pairs(cands: DataFrame, classes: DataFrame, *columns: str) -> DataFrame:
    """Every candidate of every class with its score, and ``columns`` of the class."""
    return fan_out_join(cands, classes, "key", "row_no").selectExpr(
        "class", "row_no", "name", "status", f"{CAPABLE_SQL} AS capable", "speed", "distance_km",
        f"{score_sql(CAPABLE_SQL)} AS score", *columns).withColumn("merit", F.round("score", C.SCORE_DECIMALS))


class Ranking:
    """The candidates of every request class and the requests mapped onto them.

    ``pairs`` has one row per (class, candidate) with its score, also rounded for comparison (``merit``), ``requests`` one row per request
    with its class columns and the ``class`` they stand for. There are at most as many classes as
    requests, and usually far fewer, so the work of scoring and sorting candidates is done per
    class, not per request."""

    def __init__(self, requests: DataFrame, cands: DataFrame, classes: DataFrame):
        self.requests = requests
        self.cands, self.classes = cands, classes
        self.pairs = class_pairs(cands, classes)

    def front(self, enough: DataFrame) -> Ranking:
        """The ranking as far as it is needed to get ``enough``: per class a number of idle candidates
        (``need``) and a sum of their speeds (``target``). Classes that don't have it stay whole.

        Idle candidates are first counted by steps of merit, of which there are few, so those behind the
        step in which a class has enough are never sorted or written. With negative speeds the
        sum may fall again, so such classes stay whole too."""
        speed = F.when(F.col("status") == STATUS_IDLE, F.col("speed"))
        steps = self.pairs.groupBy("class", F.expr(STEP_SQL).alias("step")).agg(
            F.count(speed).alias("n"), F.sum(speed).alias("speed"), F.min(speed).alias("slowest"))
        upto = Window.partitionBy("class").orderBy(F.desc_nulls_last("step")).rowsBetween(Window.unboundedPreceding, 0)
        # A little more than the target, as sums in another order are rounded otherwise.
        ends = (steps.select("class", "step", F.sum("n").over(upto).alias("n"), F.sum("speed").over(upto).alias("speed"),
                             F.min("slowest").over(Window.partitionBy("class")).alias("slowest")).join(enough, "class")
                .where("slowest >= 0 AND n >= need AND speed >= target + abs(target) / 1000000")
                .groupBy("class").agg(F.max("step").alias("last_step")))
        classes = materialize(self.classes.join(ends, "class", "left"), "class-ends")
        front = Ranking(self.requests, self.cands, self.classes)
        front.pairs = materialize(class_pairs(self.cands, classes, "last_step").where(
            f"last_step IS NULL OR {STEP_SQL} >= last_step").drop("last_step"), "ranking-front")
        return front

    def top(self, n: int) -> DataFrame:
        """The first ``n`` candidates of each class. Each task keeps its own ``n`` before the
        shuffle, so no class is gathered whole."""
        place = F.row_number().over(Window.partitionBy("class").orderBy(*rank_order()))
        return self.pairs.withColumn("rank", place).where(F.col("rank") <= n)

    def ranked(self, *columns: str) -> DataFrame:
        """``columns`` of every candidate, its ``rank`` in its class and the ``part`` of the ranking it is in."""
        return with_place(self.pairs, "class", rank_order(), columns, "rank").withColumn(
            "part", F.floor((F.col("rank") - 1) / PART).cast("int"))

    def whole(self) -> DataFrame:
        """Every candidate's ``rank`` in its class, and up to it the number of idle candidates
        (``idle_position``) and their speeds (``idle_cum_speed``)."""
        ranked = self.ranked("row_no", "name", "status", "capable", "speed", "distance_km", "score")
        return with_idle_sums(ranked, idle_parts(ranked)).drop("part")

    def join_requests(self, ranked: DataFrame) -> DataFrame:
        """``ranked`` (class rows) expanded to the requests of each class."""
        return ranked.join(self.requests, "class")


def idle_parts(ranked: DataFrame) -> DataFrame:
    """Per class and part of its ranking: idle candidates, their speeds' sum, least and highest speed, whether
    the first of all is capable, and the idle candidates and speed before the part and with it."""
    speed = F.when(F.col("status") == STATUS_IDLE, F.col("speed"))
    parts = materialize(ranked.groupBy("class", "part").agg(
        F.count(speed).alias("n"), F.coalesce(F.sum(speed), F.lit(0.0)).alias("speed"), F.min(speed).alias("slowest"),
        F.max(speed).alias("fastest"), F.max(F.when(F.col("rank") == 1, F.col("capable"))).alias("solo")), "ranking-parts")
    line = Window.partitionBy("class").orderBy("part")
    return parts.select("*", *[
        F.coalesce(F.sum(c).over(line.rowsBetween(Window.unboundedPreceding, end)), F.lit(0)).alias(f"{c}_{name}")
        for c in ("n", "speed") for name, end in (("before", -1), ("upto", 0))])


def with_idle_sums(ranked: DataFrame, parts: DataFrame) -> DataFrame:
    """The candidates of ``parts`` with ``idle_position`` and ``idle_cum_speed`` (see ``Ranking.whole``)."""
    here = Window.partitionBy("class", "part").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    idle = F.col("status") == STATUS_IDLE
    speed = F.coalesce(F.sum(F.when(idle, F.col("speed"))).over(here), F.lit(0.0))
    return (ranked.join(parts.select("class", "part", "n_before", "speed_before"), ["class", "part"])
            .withColumn("idle_position", (F.col("n_before") + F.sum(idle.cast("int")).over(here)).cast("int"))
            .withColumn("idle_cum_speed", F.col("speed_before") + speed).drop("n_before", "speed_before"))


def build_ranking(requests: DataFrame, roster: DataFrame, tailors: DataFrame,
                  as_of: dt.date | str) -> Ranking:
    """Score the candidates of every request class."""
    cands = scaled_candidates(roster, tailors)
    found = materialize(request_classes(requests, cands, as_of), "request-classes")
    classes = materialize(found.select(*CLASS_COLS).distinct().withColumn("class", F.monotonically_increasing_id()), "classes")
    return Ranking(found.join(classes, CLASS_COLS), cands, classes)


RANK_ORDER_SQL = f"round(score, {C.SCORE_DECIMALS}) DESC NULLS LAST, row_no ASC"


def rank_order() -> list[Column]:
    return [F.col("merit").desc_nulls_last(), F.col("row_no").asc()]


RANKED_COLUMNS = ["request_id", "row_no", "name", "status", "capable", "speed", "distance_km", "score", "rank"]


def rank_tailors(requests: DataFrame, roster: DataFrame, tailors: DataFrame,
                 as_of: dt.date | str, keep_request_fields: bool = False) -> DataFrame:
    """All candidates of every request, ranked by score (rounded to six
    places) descending, then roster line; NULL scores last. The output is a
    product of requests and candidates by definition; it is produced by
    expanding each class's ranking to the requests of the class."""
    r = build_ranking(requests, roster, tailors, as_of)
    cols = RANKED_COLUMNS + (["pcs", "cap", "days", "target"] if keep_request_fields else [])
    ranked = r.ranked("row_no", "name", "status", "capable", "speed", "distance_km", "score").drop("part")
    sizes = ranked.groupBy("class").agg(F.max("rank").alias("candidates"))
    return join_first(r.requests.join(sizes, "class"), ranked, "class", "rank", "candidates").select(*cols)


def top_candidates(ranking: Ranking, n: int = C.TOP_N) -> DataFrame:
    """The first ``n`` ranks of every request: the top of each class's
    ranking, expanded to its requests (no request x roster product)."""
    return ranking.join_requests(ranking.top(n)).select(
        "request_id", "rank", "row_no", "name", "status", "capable", "speed", "distance_km", "score")


def speed_levels(roster: DataFrame, tailors: DataFrame) -> DataFrame:
    """Per category key and distinct speed: candidates, idle candidates and
    their speed sum. Its size is bounded by the distinct speeds, not by the
    roster, which lets capability counts avoid the request x roster product."""
    c = scaled_candidates(roster, tailors)
    idle = F.col("status") == STATUS_IDLE
    return c.groupBy("key", "speed").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(idle.cast("long")).alias("n_idle"),
        F.sum(F.when(idle, F.col("speed")).otherwise(F.lit(0.0))).alias("idle_speed"))


def request_feasibility(requests: DataFrame, roster: DataFrame, tailors: DataFrame,
                        as_of: dt.date | str) -> DataFrame:
    """Per request: candidates, how many are capable (and idle), the idle
    speed available and whether it covers the daily target. The capable ones
    are all but those whose speed level lies below the request's threshold."""
    levels = speed_levels(roster, tailors)
    per_key = levels.groupBy("key").agg(F.sum("n").alias("candidates"), F.sum("n_idle").alias("idle"),
                                        F.sum("idle_speed").alias("idle_capacity"))
    reqs = below_threshold(request_terms(requests, as_of), levels,
                           sums={"slow": F.col("level.n"), "slow_idle": F.col("level.n_idle")})
    # per_key has one row per category key, a size fixed by configuration.
    return reqs.join(F.broadcast(per_key), "key", "left").selectExpr(
        "request_id", "target", "coalesce(candidates, 0L) AS candidates",
        "coalesce(candidates, 0L) - coalesce(slow, 0L) AS capable", "coalesce(idle, 0L) - coalesce(slow_idle, 0L) AS capable_idle",
        "coalesce(idle_capacity, 0D) AS idle_capacity").withColumn("feasible", F.col("idle_capacity") >= F.col("target"))


def idle_capacity_by_category(roster: DataFrame, tailors: DataFrame) -> DataFrame:
    """Per category (always five rows): idle roster lines that can sew it
    (speed above 0) and their combined speed."""
    spark = roster.sparkSession
    cats = spark.createDataFrame([(c,) for c in C.CATEGORIES], "category string")
    status = roster_status(roster, tailors).select("row_no", "status")
    agg = (category_speeds(roster)
           .where(F.col("speed") > 0)
           .join(status, "row_no")
           .where(F.col("status") == STATUS_IDLE)
           .groupBy("category")
           .agg(F.count(F.lit(1)).alias("tailors"), F.sum("speed").alias("capacity")))
    return (cats.join(agg, "category", "left")
            .select("category", F.coalesce("tailors", F.lit(0)).cast("long").alias("tailors"),
                    F.coalesce("capacity", F.lit(0.0)).alias("capacity")))
