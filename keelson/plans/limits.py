"""Further table-driven limits: yearly leave days and weekly hours against the rules table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.totals import threshold_value
from keelson.plans._io import Tables
from keelson.plans.changes import upsert_current

LEAVE_DAYS_OVER_LIMIT_SQL = """
WITH t AS (SELECT max(threshold) AS th FROM business_limits WHERE rule_key = 'MAX_LEAVE_DAYS' AND active = 'Y'),
d AS (SELECT DISTINCT staff_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
      FROM leave_records WHERE status = 'Approved' AND end_date IS NOT NULL AND end_date >= start_date),
y AS (SELECT staff_id, year(day)::INT AS year, count(*) AS leave_days FROM d GROUP BY 1, 2)
SELECT y.staff_id, y.year, y.leave_days, t.th AS limit_days, y.leave_days > t.th AS over_limit FROM y, t
"""

WEEKLY_HOURS_OVER_LIMIT_SQL = """
WITH t AS (SELECT max(threshold) AS th FROM business_limits WHERE rule_key = 'MAX_WEEKLY_HOURS' AND active = 'Y'),
c AS (SELECT staff_id, work_date,
        arg_max({'h': hours_worked}, (recorded_at, attendance_id)).h AS hours_worked
      FROM attendance WHERE staff_id IS NOT NULL AND work_date IS NOT NULL GROUP BY 1, 2),
w AS (SELECT staff_id, date_trunc('week', work_date)::DATE AS week_start, sum(hours_worked) AS hours FROM c GROUP BY 1, 2)
SELECT w.staff_id, w.week_start, w.hours, t.th AS limit_hours FROM w, t WHERE w.hours > t.th
"""


def leave_days_over_limit(spark: SparkSession, base: str, rule_key: str = "MAX_LEAVE_DAYS") -> DataFrame:
    """Approved leave days per staff member and calendar year, and whether they exceed the active limit.

    Each approved leave (exactly 'Approved', with an end on or after its
    start) is expanded to its days; overlapping requests count a day once.
    ``limit_days`` and ``over_limit`` are NULL when the rule is not usable.
    """
    t = Tables(spark, base)
    days = (
        t.leave_records.where(
            (F.col("status") == F.lit("Approved"))
            & F.col("staff_id").isNotNull()
            & F.col("end_date").isNotNull()
            & (F.col("end_date") >= F.col("start_date"))
        )
        .select("staff_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))
        .distinct()
    )
    per_year = days.groupBy("staff_id", F.year("day").alias("year")).agg(F.count(F.lit(1)).alias("leave_days"))
    limit = threshold_value(t.business_limits, rule_key)
    return per_year.select(
        "staff_id", "year", "leave_days", limit.alias("limit_days"), (F.col("leave_days") > limit).alias("over_limit")
    )


def weekly_hours_over_limit(spark: SparkSession, base: str, rule_key: str = "MAX_WEEKLY_HOURS") -> DataFrame:
    """Staff weeks (Monday start) whose hours exceed the active weekly limit.

    Hours come from current attendance: for each staff member and day the
    record written last replaces earlier ones, so repeated or corrected rows
    are not counted twice.  No rows when the rule is not usable.
    """
    t = Tables(spark, base)
    current = upsert_current(t.attendance.limit(0), t.attendance)
    weeks = current.groupBy("staff_id", F.date_trunc("week", "work_date").cast("date").alias("week_start")).agg(
        F.sum("hours_worked").alias("hours")
    )
    limit = threshold_value(t.business_limits, rule_key)
    return weeks.where(F.col("hours") > limit).select("staff_id", "week_start", "hours", limit.alias("limit_hours"))
