"""Allocation jobs: rank tailors for every request, choose teams, split the
pieces, estimate the finish and prepare the members' chat links."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.operators import planning, scoring, staffing
from seamline.operators.changes import append_rows, set_status
from seamline.operators.common import materialize, with_position
from seamline.operators.workforce import remaining_quota
from seamline.plans import AS_OF
from seamline.session import new_work_dir
from seamline.sources.tables import read_table, write_table


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "requests"), read_table(spark, root, "roster"),
            read_table(spark, root, "tailors"))


@dataclass
class Plan:
    requests: DataFrame
    tailors: DataFrame
    targets: DataFrame
    ranking: scoring.Ranking
    solo: DataFrame
    teams: planning.Teams


def build_plan(spark: SparkSession, root: str, as_of: str = AS_OF) -> Plan:
    """Rank, pick the solo candidate, select teams and deal their pieces for
    every request."""
    requests, roster, tailors = _tables(spark, root)
    ranking = scoring.build_ranking(requests, roster, tailors, as_of)
    solo = planning.solo_pick(ranking)
    teams = planning.deal_pieces(planning.choose_teams(ranking))
    targets = scoring.order_targets(requests, as_of, keep=["pcs"])
    return Plan(requests, tailors, targets, ranking, solo, teams)


def category_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Each roster line's speed for each of the five garment categories."""
    return scoring.category_speeds(read_table(spark, root, "roster"))


def roster_status(spark: SparkSession, root: str) -> DataFrame:
    """Working status of each roster line, matched on the exact name."""
    return scoring.roster_status(read_table(spark, root, "roster"), read_table(spark, root, "tailors"))


def order_targets(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Days left, daily target and planning mode per request."""
    return scoring.order_targets(read_table(spark, root, "requests"), as_of)


def rank_tailors(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Every eligible roster line per request, scored and ranked."""
    return scoring.rank_tailors(*_tables(spark, root), as_of)


def top_candidates(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The ten best-ranked candidates of every request."""
    return scoring.top_candidates(scoring.build_ranking(*_tables(spark, root), as_of))


def solo_pick(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The top candidate per request, whether they could work alone, and the team cap."""
    return planning.solo_pick(scoring.build_ranking(*_tables(spark, root), as_of))


def select_teams(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The team of idle tailors chosen for every request."""
    return planning.select_teams(scoring.build_ranking(*_tables(spark, root), as_of)).select(
        "request_id", "position", "row_no", "name", "speed", "rank")


def split_pieces(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Pieces per team member: proportional base and final share."""
    return planning.member_shares(build_plan(spark, root, as_of).teams).select(
        "request_id", "row_no", "name", "speed", "base", "share")


def team_outlook(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Team size, capacity, estimated days and allocation per request."""
    p = build_plan(spark, root, as_of)
    return planning.team_outlook(p.targets, planning.member_shares(p.teams, by_speed=True))


def plan_messages(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The planning note of every request."""
    requests = read_table(spark, root, "requests")
    return planning.plan_messages(scoring.order_targets(requests, as_of, keep=["pcs"]))


def notification_links(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Prefilled chat links for every team member; nothing is sent."""
    p = build_plan(spark, root, as_of)
    return planning.with_links(planning.member_shares(planning.with_contacts(p.teams, p.requests, p.tailors))).select(
        *planning.LINK_COLUMNS)


def request_feasibility(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Capable and idle capacity per request against its daily target."""
    return scoring.request_feasibility(*_tables(spark, root), as_of)


def idle_capacity_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Idle roster tailors and their combined speed per garment category."""
    return scoring.idle_capacity_by_category(read_table(spark, root, "roster"),
                                             read_table(spark, root, "tailors"))


def allocation_plan(spark: SparkSession, root: str, as_of: str = AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """The whole allocation run. Writes ``plan`` (one row per request and
    member, with the request's outlook repeated) and ``outlook`` (one row per
    request, with or without a team) and ``members`` (the shares) under
    ``out_dir`` (a new folder under the checkpoint root by default) and
    returns the written plan. Nothing is
    reserved and no table of the shop changes; the same ``as_of`` gives the
    same plan."""
    p = build_plan(spark, root, as_of)
    out = out_dir or new_work_dir(spark, "allocation_plan")
    # The outlook comes from the written shares. It and the contacts are added to orders and
    # members before these meet, so the plan's rows are written as they are made.
    members = spark.read.parquet(write_table(planning.member_shares(p.teams).select(
        *planning.TEAM_COLUMNS, "total", "base", "share"), out, "members"))
    outlook = spark.read.parquet(write_table(
        planning.outlook_for_all(p.requests, planning.team_outlook(p.targets, members)), out, "outlook"))
    teams = planning.with_contacts(p.teams, p.requests, p.tailors)
    teams = replace(teams, orders=teams.orders.join(
        outlook.select("request_id", "team_size", "capacity", "est_days", "on_time"), "request_id"))
    plan = planning.with_links(planning.member_shares(teams)).select(
        "request_id", "row_no", "name", "share", "team_size", "capacity", "est_days", "on_time", "link")
    return spark.read.parquet(write_table(plan, out, "plan"))


def staff_open_projects(spark: SparkSession, root: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Staff all open orders in one run, by deadline, giving no tailor two of them. Writes the
    teams (``staffing``), the next ``assignments`` and ``tailors``, and the open orders left
    without a team (``unstaffed``). Returns the teams."""
    projects, assignments, roster, tailors = (read_table(spark, root, t)
                                              for t in ("projects", "assignments", "roster", "tailors"))
    orders = materialize(staffing.open_orders(projects, remaining_quota(projects, assignments), as_of), "open-orders")
    out = out_dir or new_work_dir(spark, "staff_open_projects")
    team = staffing.staff_orders(orders, roster, tailors, as_of).withColumnRenamed("request_id", "project_id")
    team = spark.read.parquet(write_table(team, out, "staffing"))
    work = with_position(team, [F.col("project_id"), F.col("row_no")], "seq").select(
        "seq", "project_id", "tailor_id", F.col("share").alias("amount_assigned"), F.lit("assigned").alias("status"))
    write_table(append_rows("assignments", assignments, work, as_of), out, "assignments")
    write_table(set_status(tailors, team, "working"), out, "tailors")
    write_table(orders.join(team, F.col("request_id") == F.col("project_id"), "left_anti")
                .withColumnRenamed("request_id", "project_id").drop("cap"), out, "unstaffed")
    return team


def production_load_calendar(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Day by day and garment category, what open orders need against what the roster can sew."""
    return staffing.production_load_calendar(*(read_table(spark, root, t) for t in (
        "projects", "assignments", "roster")), as_of)


CATEGORY_SPEEDS_SQL = """
SELECT row_no, category, name,
       CASE WHEN n = 0 THEN 0.0 ELSE total / n END AS speed
FROM (
  SELECT row_no, name, 'Seragam Sekolah' AS category,
         coalesce(speed_white_shirt, 0) + coalesce(speed_scout_shirt, 0) AS total,
         (speed_white_shirt IS NOT NULL)::INT + (speed_scout_shirt IS NOT NULL)::INT AS n
  FROM roster
  UNION ALL
  SELECT row_no, name, 'Seragam Pramuka',
         coalesce(speed_scout_shirt, 0) + coalesce(speed_scout_trousers, 0),
         (speed_scout_shirt IS NOT NULL)::INT + (speed_scout_trousers IS NOT NULL)::INT
  FROM roster
  UNION ALL
  SELECT row_no, name, 'Rok Seragam', coalesce(speed_skirt, 0), (speed_skirt IS NOT NULL)::INT FROM roster
  UNION ALL
  SELECT row_no, name, 'Kemeja/Batik', coalesce(speed_work_shirt, 0), (speed_work_shirt IS NOT NULL)::INT FROM roster
  UNION ALL
  SELECT row_no, name, 'Custom/Gamis/Sulit', coalesce(speed_custom, 0), (speed_custom IS NOT NULL)::INT FROM roster
) s
"""

ROSTER_STATUS_SQL = """
SELECT r.row_no, r.name,
       CASE WHEN bool_or(t.status = 'working') THEN 'working' ELSE 'idle' END AS status
FROM roster r LEFT JOIN tailors t ON t.name = r.name
GROUP BY r.row_no, r.name
"""

ORDER_TARGETS_SQL = """
SELECT request_id,
       CAST(CASE WHEN g <= 0 THEN 1 ELSE g END AS INTEGER) AS days,
       g <= 0 AS due_now,
       CAST(pcs AS DOUBLE) / CASE WHEN g <= 0 THEN 1 ELSE g END AS target,
       CASE WHEN CAST(pcs AS DOUBLE) / CASE WHEN g <= 0 THEN 1 ELSE g END > 8
            THEN 'high_speed' ELSE 'quality' END AS mode
FROM (SELECT *, date_diff('day', DATE '2025-07-01', deadline) AS g FROM requests
      WHERE pcs IS NOT NULL AND deadline IS NOT NULL) q
"""

PRODUCTION_LOAD_CALENDAR_SQL = """
WITH types(clothes_type, category) AS (VALUES
  ('seragam sekolah', 'Seragam Sekolah'), ('seragam pramuka', 'Seragam Pramuka'), ('rok', 'Rok Seragam'),
  ('kemeja/batik', 'Kemeja/Batik'), ('custom/gamis/sulit', 'Custom/Gamis/Sulit')),
o AS (
  SELECT category, greatest(1, date_diff('day', DATE '2025-07-01', deadline)) AS days,
         amount - coalesce((SELECT sum(amount_assigned) FROM assignments a
                            WHERE a.project_id = p.id AND a.status IN ('submitted', 'paid')), 0) AS left_over
  FROM projects p JOIN types USING (clothes_type) WHERE status = 'ongoing' AND deadline IS NOT NULL),
d AS (SELECT category, left_over / days AS need, unnest(range(days)) AS n FROM o WHERE left_over >= 1),
c AS (SELECT category, sum(speed) AS capacity FROM (""" + CATEGORY_SPEEDS_SQL + """) s GROUP BY 1)
SELECT CAST(DATE '2025-07-01' + CAST(n AS INTEGER) AS DATE) AS day, category, count(*)::BIGINT AS projects, sum(need) AS demand,
       coalesce(capacity, 0) AS capacity, sum(need) / nullif(coalesce(capacity, 0), 0) AS load
FROM d LEFT JOIN c USING (category) GROUP BY n, category, capacity
"""

RANK_TAILORS_SQL = """
WITH st AS (""" + ROSTER_STATUS_SQL + """),
cs AS (""" + CATEGORY_SPEEDS_SQL + """),
req AS (
  SELECT q.request_id, q.pcs, t.target, lower(coalesce(q.category, '')) AS cat_lower,
         CASE WHEN q.category IN ('Seragam Sekolah', 'Seragam Pramuka', 'Rok Seragam',
                                  'Kemeja/Batik', 'Custom/Gamis/Sulit')
              THEN q.category ELSE '<other>' END AS key
  FROM requests q JOIN (""" + ORDER_TARGETS_SQL + """) t USING (request_id)
),
speeds AS (
  SELECT row_no, category AS key, speed FROM cs
  UNION ALL SELECT row_no, '<other>', 0.0 FROM roster
),
cand AS (
  SELECT s.key, r.row_no, r.name, st.status, s.speed, r.distance_km,
         CAST(abs(r.age - 40) AS DOUBLE) AS age_gap,
         30 * r.neat + 25 * r.committed + 20 * r.punctual AS attitude,
         lower(coalesce(r.specialty, '')) AS spec_lower
  FROM roster r JOIN speeds s USING (row_no) JOIN st USING (row_no)
  WHERE s.key <> 'Custom/Gamis/Sulit' OR s.speed > 0
),
stats AS (
  SELECT key, min(speed) s_lo, max(speed) s_hi, min(age_gap) a_lo, max(age_gap) a_hi,
         min(distance_km) d_lo, max(distance_km) d_hi
  FROM cand GROUP BY key
),
scaled AS (
  SELECT c.*,
    CASE WHEN s_hi = s_lo THEN 0.0 ELSE (speed - s_lo) / (s_hi - s_lo) END AS s_speed,
    1.0 - CASE WHEN age_gap IS NULL THEN NULL WHEN a_hi = a_lo THEN 0.0
               ELSE (age_gap - a_lo) / (a_hi - a_lo) END AS age_score,
    CASE WHEN distance_km IS NULL THEN NULL WHEN d_hi = d_lo THEN 0.0
         ELSE (distance_km - d_lo) / (d_hi - d_lo) END AS s_dist
  FROM cand c JOIN stats USING (key)
),
pairs AS (
  SELECT q.request_id, c.row_no, c.name, c.status, c.speed >= q.target * CAST(0.9 AS DOUBLE) AS capable,
         c.speed, c.distance_km,
         s_speed * (CASE WHEN q.target > 8 THEN 40 ELSE 15 END)
         + attitude * (CASE WHEN q.target > 8 THEN 15 ELSE 40 END)
         + (CASE WHEN q.pcs < 20 THEN 1.0 - s_dist WHEN q.pcs > 50 THEN s_dist * 0.5 + 0.5 ELSE 0.5 END) * 15
         + age_score * 10
         + (CASE WHEN contains(q.cat_lower, 'seragam') AND contains(spec_lower, 'seragam') THEN 1.0
                 WHEN contains(spec_lower, 'semua') THEN 0.9
                 WHEN contains(q.cat_lower, 'rok') AND contains(spec_lower, 'rok') THEN 1.0
                 ELSE 0.3 END) * 20
         - CASE WHEN c.status = 'working' THEN 10000 ELSE 0 END
         - CASE WHEN c.speed >= q.target * CAST(0.9 AS DOUBLE) THEN 0 ELSE 5000 END AS score
  FROM req q JOIN scaled c ON c.key = q.key
)
SELECT request_id, row_no, name, status, capable, speed, distance_km, score,
       CAST(row_number() OVER (PARTITION BY request_id
                               ORDER BY round(score, 6) DESC NULLS LAST, row_no) AS INTEGER) AS rank
FROM pairs
"""

TOP_CANDIDATES_SQL = """
SELECT request_id, rank, row_no, name, status, capable, speed, distance_km, score
FROM (""" + RANK_TAILORS_SQL + """) r WHERE rank <= 10
"""

SOLO_PICK_SQL = """
SELECT r.request_id, r.row_no, r.name, r.status, r.speed, r.capable AS solo,
       greatest(coalesce(q.cap, CASE WHEN r.capable THEN floor(q.pcs / 2) ELSE q.pcs END), 1)::BIGINT AS cap
FROM (""" + RANK_TAILORS_SQL + """) r JOIN requests q USING (request_id)
WHERE r.rank = 1
"""

SELECT_TEAMS_SQL = """
WITH solo AS (""" + SOLO_PICK_SQL + """),
idle AS (
  SELECT r.request_id, r.row_no, r.name, r.speed, r.rank, s.cap, q.pcs, t.target,
         row_number() OVER (PARTITION BY r.request_id ORDER BY r.rank) AS position
  FROM (""" + RANK_TAILORS_SQL + """) r
  JOIN solo s USING (request_id) JOIN requests q USING (request_id)
  JOIN (""" + ORDER_TARGETS_SQL + """) t USING (request_id)
  WHERE r.status = 'idle'
),
cum AS (
  SELECT *, sum(speed) OVER (PARTITION BY request_id ORDER BY position
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_speed,
         ceil(pcs / cap) AS need
  FROM idle
),
k AS (
  SELECT request_id, min(CASE WHEN position >= need AND cum_speed >= target THEN position END) AS k
  FROM cum GROUP BY request_id
)
SELECT request_id, CAST(position AS INTEGER) AS position, row_no, name, speed, rank
FROM cum JOIN k USING (request_id)
WHERE k.k IS NULL OR position <= k.k
"""

IDLE_CAPACITY_BY_CATEGORY_SQL = """
WITH cats(category) AS (VALUES ('Seragam Sekolah'), ('Seragam Pramuka'), ('Rok Seragam'),
                               ('Kemeja/Batik'), ('Custom/Gamis/Sulit')),
agg AS (
  SELECT c.category, count(*) AS tailors, sum(c.speed) AS capacity
  FROM (""" + CATEGORY_SPEEDS_SQL + """) c JOIN (""" + ROSTER_STATUS_SQL + """) s USING (row_no)
  WHERE c.speed > 0 AND s.status = 'idle'
  GROUP BY c.category
)
SELECT category, coalesce(tailors, 0)::BIGINT AS tailors, coalesce(capacity, 0.0) AS capacity
FROM cats LEFT JOIN agg USING (category)
"""

REQUEST_FEASIBILITY_SQL = """
WITH r AS (""" + RANK_TAILORS_SQL + """),
t AS (""" + ORDER_TARGETS_SQL + """)
SELECT t.request_id, t.target,
       count(r.row_no)::BIGINT AS candidates,
       count(*) FILTER (WHERE r.capable)::BIGINT AS capable,
       count(*) FILTER (WHERE r.capable AND r.status = 'idle')::BIGINT AS capable_idle,
       coalesce(sum(r.speed) FILTER (WHERE r.status = 'idle'), 0.0) AS idle_capacity,
       coalesce(sum(r.speed) FILTER (WHERE r.status = 'idle'), 0.0) >= t.target AS feasible
FROM t LEFT JOIN r USING (request_id)
GROUP BY t.request_id, t.target
"""

PLAN_MESSAGES_SQL = """
SELECT request_id, mode, pcs, days, printf('%.1f', target) AS target_text
FROM (""" + ORDER_TARGETS_SQL + """) t JOIN requests USING (request_id)
"""
