"""Reports on time away: absence spells, and the peaks of approved leave per department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import active_threshold
from keelson.operators import absences as A
from keelson.operators.reports import ABSENT
from keelson.plans._io import Tables, new_run
from keelson.plans.changes import upsert_current
from keelson.sources import write_version

# Walks the calendar day by day: a spell goes on over weekends and absent days.
ABSENCE_SPELLS_SQL = """
WITH w AS (
  SELECT staff_id, work_date, arg_max({'status': status}, (recorded_at, attendance_id)) AS r
  FROM attendance WHERE staff_id IS NOT NULL AND work_date IS NOT NULL GROUP BY staff_id, work_date),
a AS (SELECT staff_id, work_date FROM w WHERE r.status = 'ABSENT'),
n AS (SELECT *, lag(work_date) OVER (PARTITION BY staff_id ORDER BY work_date) AS last FROM a),
b AS (
  SELECT staff_id, work_date,
    CASE WHEN last IS NULL OR EXISTS (SELECT 1 FROM generate_series(1, work_date - last - 1) g(i) WHERE isodow(last + i::INT) < 6)
         THEN 1 ELSE 0 END AS breaks FROM n),
s AS (SELECT *, sum(breaks) OVER (PARTITION BY staff_id ORDER BY work_date) AS spell FROM b)
SELECT staff_id, min(work_date) AS first_day, max(work_date) AS last_day, count(*) AS absent_days FROM s GROUP BY staff_id, spell
"""

# Lists every day of every leave.
DEPARTMENT_LEAVE_PEAKS_SQL = """
WITH d AS (
  SELECT DISTINCT s.dept_id, l.staff_id, unnest(generate_series(l.start_date::TIMESTAMP, l.end_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
  FROM leave_records l JOIN staff s ON s.staff_id = l.staff_id
  WHERE l.status = 'Approved' AND l.end_date >= l.start_date AND s.dept_id IS NOT NULL),
c AS (SELECT dept_id, day, count(*) AS away FROM d GROUP BY dept_id, day),
p AS (SELECT dept_id, max(away) AS peak_away FROM c GROUP BY dept_id)
SELECT p.dept_id, (SELECT count(*) FROM staff s WHERE s.dept_id = p.dept_id) AS headcount, p.peak_away,
  (SELECT min(day) FROM c WHERE c.dept_id = p.dept_id AND c.away = p.peak_away) AS peak_date
FROM p
"""


def absence_spells(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken spells of absence per staff member, weekends bridged, from current attendance."""
    attendance = Tables(spark, base).attendance
    current = upsert_current(attendance.limit(0), attendance)
    return A.absence_spells(current.where(current["status"] == ABSENT).select("staff_id", "work_date"))


def department_leave_peaks(spark: SparkSession, base: str) -> DataFrame:
    """For each department, the most staff on approved leave at the same time, and when."""
    t = Tables(spark, base)
    return A.leave_peaks(t.leave_records, t.staff)


def decide_leave_requests(spark: SparkSession, base: str, rule_key: str = "MAX_LEAVE_DAYS") -> DataFrame:
    """Decide all pending leave requests within the active yearly limit; write the new leave table."""
    t, root = Tables(spark, base), new_run(spark, "decide_leave_requests")
    rule = active_threshold(t.business_limits, rule_key).first()
    decided = write_version(A.decide_requests(t.leave_records, rule["threshold"] if rule else None), f"{root}/decisions")
    new = decided.select("leave_id", F.col("status").alias("decision"))
    leave = t.leave_records.join(new, "leave_id", "left")
    write_version(leave.select(*[F.coalesce("decision", "status").alias(c) if c == "status" else F.col(c) for c in t.leave_records.columns]),
                  f"{root}/leave_records")
    return decided


def leave_types(spark: SparkSession, base: str) -> DataFrame:
    """Every leave request with the type of leave that its reason names; copies of a request stay."""
    leave = Tables(spark, base).leave_records
    return leave.select("leave_id", "staff_id", A.leave_type(F.col("reason")).alias("leave_type"))
