"""Tailor, assignment and workload jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seamline.operators import finance as fin
from seamline.operators import workforce as wf
from seamline.plans import AS_OF
from seamline.sources.tables import read_table

# The tailor page's sample search: names containing "sari" or "sati".
SEARCH_PATTERN = "sa(ri|ti)"


def _board(spark, root) -> DataFrame:
    return wf.assignment_board(read_table(spark, root, "assignments"), read_table(spark, root, "projects"),
                               read_table(spark, root, "tailors"))


def idle_tailors(spark: SparkSession, root: str) -> DataFrame:
    """Tailors free to take new work."""
    return wf.idle_tailors(read_table(spark, root, "tailors"))


def tailor_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every tailor with all details, speed as pieces per day."""
    return wf.tailor_directory(read_table(spark, root, "tailors"))


def search_tailors(spark: SparkSession, root: str, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Tailors whose name matches a regular expression, ignoring case."""
    return wf.search_tailors(read_table(spark, root, "tailors"), pattern)


def assignment_board(spark: SparkSession, root: str) -> DataFrame:
    """Assignments with project and tailor names and the wage owed; orphans dropped."""
    return _board(spark, root).select(*wf.BOARD_COLUMNS)


def tailor_history(spark: SparkSession, root: str) -> DataFrame:
    """Each tailor's assignments with project dates, pieces, status and pay."""
    return wf.tailor_history(_board(spark, root))


def project_progress(spark: SparkSession, root: str) -> DataFrame:
    """Pieces handed out and still to hand out per ongoing project."""
    return wf.project_progress(read_table(spark, root, "projects"), read_table(spark, root, "assignments"),
                               read_table(spark, root, "tailors"))


def remaining_quota(spark: SparkSession, root: str) -> DataFrame:
    """Per ongoing project, pieces not yet assigned in the raw assignments (overruns negative)."""
    return wf.remaining_quota(read_table(spark, root, "projects"), read_table(spark, root, "assignments"))


def workforce_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, mean speed and working and idle counts."""
    return wf.workforce_summary(read_table(spark, root, "tailors"))


def tailors_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    """Number of tailors per specialty."""
    return wf.tailors_by_specialty(read_table(spark, root, "tailors"))


def tailor_performance(spark: SparkSession, root: str) -> DataFrame:
    """Assignments, total and paid pay and mean daily rate per tailor."""
    return wf.tailor_performance(_board(spark, root))


def workload_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pieces in open work, tailors holding it and ongoing projects."""
    return wf.workload_summary(_board(spark, root), read_table(spark, root, "projects"))


def fastest_tailors(spark: SparkSession, root: str) -> DataFrame:
    """The ten fastest tailors."""
    return wf.fastest_tailors(read_table(spark, root, "tailors"))


def busiest_tailors(spark: SparkSession, root: str) -> DataFrame:
    """The ten tailor names holding the most pieces in open assignments."""
    return wf.busiest_tailors(_board(spark, root))


def tailor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Directory details joined with assignment counts, earnings, open pieces and rate."""
    return wf.tailor_scorecard(read_table(spark, root, "tailors"), _board(spark, root))


def wages_due(spark: SparkSession, root: str) -> DataFrame:
    """Pieces handed in but unpaid, and the wage owed, per tailor."""
    return wf.wages_due(_board(spark, root))


def duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Names that occur more than once in the roster or the tailors table."""
    return wf.duplicate_names(read_table(spark, root, "roster"), read_table(spark, root, "tailors"))


def project_health(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Days to deadline, pieces out and left, quota and expected profit per ongoing project."""
    projects = read_table(spark, root, "projects")
    pnl = fin.project_pnl(projects, read_table(spark, root, "purchases"))
    return wf.project_health(projects, read_table(spark, root, "assignments"),
                             read_table(spark, root, "tailors"), pnl, as_of)


BOARD_SQL = """
SELECT a.id, a.project_id, p.project_name, a.tailor_id, t.name AS tailor_name, a.amount_assigned, a.status,
       coalesce(p.tailor_fee_per_item * a.amount_assigned, 0)::DECIMAL(38,2) AS wage,
       (a.amount_assigned * p.tailor_fee_per_item)::DECIMAL(38,2) AS pay, p.order_date, p.deadline
FROM assignments a JOIN projects p ON p.id = a.project_id JOIN tailors t ON t.id = a.tailor_id
"""

IDLE_TAILORS_SQL = "SELECT id, name FROM tailors WHERE status = 'idle'"

TAILOR_DIRECTORY_SQL = """
SELECT id, name, age, distance_km, speed_clothes_per_day AS speed, specialty, status, contact FROM tailors
"""

SEARCH_TAILORS_SQL = """
SELECT id, name, speed_clothes_per_day AS speed, specialty, status FROM tailors
WHERE regexp_matches(name, 'sa(ri|ti)', 'i')
"""

ASSIGNMENT_BOARD_SQL = """
SELECT id, project_id, project_name, tailor_id, tailor_name, amount_assigned, status, wage
FROM (""" + BOARD_SQL + """) b
"""

TAILOR_HISTORY_SQL = """
SELECT tailor_id, id AS assignment_id, project_name, order_date, deadline, amount_assigned, status, pay
FROM (""" + BOARD_SQL + """) b
"""

PROJECT_PROGRESS_SQL = """
SELECT p.id, p.project_name, p.amount, coalesce(a.s, 0)::BIGINT AS assigned,
       CASE WHEN p.amount IS NOT NULL THEN greatest(0, p.amount - coalesce(a.s, 0)) END::BIGINT AS remaining
FROM projects p LEFT JOIN (SELECT project_id, sum(amount_assigned) AS s FROM (""" + BOARD_SQL + """) b
                          GROUP BY project_id) a ON a.project_id = p.id
WHERE p.status = 'ongoing'
"""

REMAINING_QUOTA_SQL = """
SELECT p.id, p.amount, coalesce(a.s, 0)::BIGINT AS assigned, (p.amount - coalesce(a.s, 0))::BIGINT AS quota
FROM projects p LEFT JOIN (SELECT project_id, sum(amount_assigned) AS s FROM assignments
                          GROUP BY project_id) a ON a.project_id = p.id
WHERE p.status = 'ongoing'
"""

WORKFORCE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS headcount, avg(speed_clothes_per_day) AS mean_speed,
       count(*) FILTER (WHERE status = 'working')::BIGINT AS working,
       count(*) FILTER (WHERE status = 'idle')::BIGINT AS idle
FROM tailors
"""

TAILORS_BY_SPECIALTY_SQL = "SELECT specialty, count(*)::BIGINT AS tailors FROM tailors GROUP BY specialty"

TAILOR_PERFORMANCE_SQL = """
SELECT tailor_id, count(DISTINCT id)::BIGINT AS assignments,
       coalesce(sum(pay), 0)::DECIMAL(38,2) AS total_pay,
       coalesce(sum(pay) FILTER (WHERE status = 'paid'), 0)::DECIMAL(38,2) AS paid_pay,
       avg(CASE WHEN deadline IS NOT NULL AND order_date IS NOT NULL
                THEN amount_assigned / greatest(1, date_diff('day', order_date, deadline)) END) AS mean_rate
FROM (""" + BOARD_SQL + """) b GROUP BY tailor_id
"""

WORKLOAD_SUMMARY_SQL = """
SELECT coalesce(sum(amount_assigned), 0)::BIGINT AS pieces,
       (count(DISTINCT tailor_name) + coalesce(max(CASE WHEN tailor_name IS NULL THEN 1 ELSE 0 END), 0))::BIGINT
         AS active_tailors,
       (SELECT count(*) FROM projects WHERE status = 'ongoing')::BIGINT AS ongoing_projects
FROM (""" + BOARD_SQL + """) b WHERE status = 'assigned'
"""

FASTEST_TAILORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY speed_clothes_per_day DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, name, speed_clothes_per_day AS speed, specialty
FROM tailors QUALIFY rank <= 10
"""

BUSIEST_TAILORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pieces DESC NULLS LAST, tailor_name COLLATE "binary") AS INTEGER) AS rank,
       tailor_name, pieces
FROM (SELECT tailor_name, sum(amount_assigned)::BIGINT AS pieces FROM (""" + BOARD_SQL + """) b
      WHERE status = 'assigned' AND tailor_name IS NOT NULL GROUP BY tailor_name) x
QUALIFY rank <= 10
"""

TAILOR_SCORECARD_SQL = """
SELECT t.id, t.name, t.status, t.specialty, t.speed_clothes_per_day AS speed,
       coalesce(p.assignments, 0)::BIGINT AS assignments,
       coalesce(p.total_pay, 0)::DECIMAL(38,2) AS total_pay,
       coalesce(p.paid_pay, 0)::DECIMAL(38,2) AS paid_pay,
       coalesce(o.open_pieces, 0)::BIGINT AS open_pieces, p.mean_rate
FROM tailors t
LEFT JOIN (""" + TAILOR_PERFORMANCE_SQL + """) p ON p.tailor_id = t.id
LEFT JOIN (SELECT tailor_id, sum(amount_assigned) AS open_pieces FROM (""" + BOARD_SQL + """) b
           WHERE status = 'assigned' GROUP BY tailor_id) o ON o.tailor_id = t.id
"""

WAGES_DUE_SQL = """
SELECT tailor_id, any_value(tailor_name) AS tailor_name, count(*)::BIGINT AS assignments,
       coalesce(sum(amount_assigned), 0)::BIGINT AS pieces, sum(wage)::DECIMAL(38,2) AS wage_due
FROM (""" + BOARD_SQL + """) b WHERE status = 'submitted' GROUP BY tailor_id
"""

DUPLICATE_NAMES_SQL = """
SELECT coalesce(r.name, t.name) AS name, coalesce(r.n, 0)::BIGINT AS roster_lines,
       coalesce(t.n, 0)::BIGINT AS tailor_rows
FROM (SELECT name, count(*) AS n FROM roster WHERE name IS NOT NULL GROUP BY name) r
FULL JOIN (SELECT name, count(*) AS n FROM tailors WHERE name IS NOT NULL GROUP BY name) t ON t.name = r.name
WHERE coalesce(r.n, 0) > 1 OR coalesce(t.n, 0) > 1
"""

PROJECT_HEALTH_SQL = """
WITH pnl AS (
  SELECT p.id,
    (CASE WHEN p.tailor_fee_per_item IS NOT NULL AND p.base_fee IS NOT NULL AND p.amount IS NOT NULL
          THEN coalesce(s.pt, 0) + p.base_fee + p.amount * p.tailor_fee_per_item
          ELSE coalesce(p.base_fee, 0) + p.amount * coalesce(p.tailor_fee_per_item, 0) END)::DECIMAL(38,2)
      AS total_cost,
    (p.amount * coalesce(p.price_per_item, 0))::DECIMAL(38,2) AS revenue
  FROM projects p LEFT JOIN (
    SELECT project_id, sum(price) AS pt FROM (SELECT DISTINCT ON (id) * FROM purchases ORDER BY id) u
    GROUP BY project_id) s ON s.project_id = p.id)
SELECT p.id, p.project_name, p.amount, p.deadline,
       CAST(date_diff('day', DATE '2025-07-01', p.deadline) AS INTEGER) AS days_left,
       date_diff('day', DATE '2025-07-01', p.deadline) < 0 AS overdue,
       g.assigned, g.remaining, q.quota, m.total_cost, m.revenue, (m.revenue - m.total_cost)::DECIMAL(38,2) AS profit
FROM projects p
JOIN (""" + PROJECT_PROGRESS_SQL + """) g ON g.id = p.id
JOIN (""" + REMAINING_QUOTA_SQL + """) q ON q.id = p.id
JOIN pnl m ON m.id = p.id
WHERE p.status = 'ongoing'
"""


def tailor_days_in_hand(spark: SparkSession, root: str) -> DataFrame:
    """Open pieces per tailor in days of work at their speed."""
    return wf.tailor_days_in_hand(read_table(spark, root, "tailors"), _board(spark, root))


def overdue_work(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Open assignments of ongoing projects past their deadline."""
    return wf.overdue_work(_board(spark, root), read_table(spark, root, "projects"), as_of)


TAILOR_DAYS_IN_HAND_SQL = """
SELECT o.tailor_id, t.name, o.open_assignments, o.open_pieces, t.speed_clothes_per_day AS speed,
       CASE WHEN t.speed_clothes_per_day > 0 THEN o.open_pieces / t.speed_clothes_per_day END AS days_in_hand
FROM (SELECT tailor_id, coalesce(sum(amount_assigned), 0)::BIGINT AS open_pieces, count(*)::BIGINT AS open_assignments
      FROM (""" + BOARD_SQL + """) b WHERE status = 'assigned' GROUP BY tailor_id) o
JOIN tailors t ON t.id = o.tailor_id
"""

OVERDUE_WORK_SQL = """
SELECT b.id AS assignment_id, b.project_id, b.project_name, b.tailor_id, b.tailor_name, b.amount_assigned,
       b.deadline, CAST(date_diff('day', b.deadline, DATE '2025-07-01') AS INTEGER) AS days_late
FROM (""" + BOARD_SQL + """) b
WHERE b.status = 'assigned' AND b.deadline < DATE '2025-07-01'
  AND b.project_id IN (SELECT id FROM projects WHERE status = 'ongoing')
"""


def assignment_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    """Days from handing work to a tailor until it is paid, per tailor."""
    return wf.assignment_cycle_time(*(read_table(spark, root, t) for t in ("assignment_log", "assignments", "tailors")))


def tailor_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """How often each tailor hands work in by the deadline, beside the roster's rating."""
    return wf.tailor_punctuality(*(read_table(spark, root, t) for t in (
        "assignment_log", "assignments", "projects", "tailors", "roster")))


ASSIGNMENT_CYCLE_TIME_SQL = """
WITH s AS (SELECT assignment_id, min(changed_at) AS start FROM assignment_log WHERE status = 'assigned' GROUP BY 1),
e AS (SELECT l.assignment_id, s.start, min(changed_at) AS paid
      FROM assignment_log l JOIN s USING (assignment_id)
      WHERE status = 'paid' AND changed_at >= s.start GROUP BY ALL)
SELECT a.tailor_id, t.name AS tailor_name, count(*)::BIGINT AS paid_assignments,
       avg(epoch(e.paid - e.start) / 86400) AS mean_days, max(epoch(e.paid - e.start) / 86400) AS longest_days
FROM assignments a JOIN e ON e.assignment_id = a.id LEFT JOIN tailors t ON t.id = a.tailor_id
WHERE a.tailor_id IS NOT NULL GROUP BY ALL
"""

TAILOR_PUNCTUALITY_SQL = """
WITH h AS (SELECT assignment_id, CAST(min(changed_at) AS DATE) AS day
           FROM assignment_log WHERE status = 'submitted' GROUP BY 1 HAVING min(changed_at) IS NOT NULL)
SELECT t.id AS tailor_id, t.name, count(*)::BIGINT AS handed_in,
       count(*) FILTER (WHERE h.day <= p.deadline)::BIGINT AS on_time,
       count(*) FILTER (WHERE h.day <= p.deadline) / count(*) AS on_time_share,
       avg(greatest(0, date_diff('day', p.deadline, h.day))) AS mean_days_late,
       (SELECT min(punctual) FROM roster r WHERE r.name = t.name) AS rated_punctual
FROM assignments a JOIN h ON h.assignment_id = a.id JOIN projects p ON p.id = a.project_id
JOIN tailors t ON t.id = a.tailor_id
WHERE p.deadline IS NOT NULL GROUP BY t.id, t.name
"""
