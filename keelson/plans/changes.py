"""Bulk changes: each job writes the next table version to a new folder and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import changes as C
from keelson.operators import transactions as X
from keelson.operators.identity import assign_identity
from keelson.operators.running import previous_in_key, running_max
from keelson.plans._io import Tables, lasting_log, new_run
from keelson.sources import append, write_version

APPROVE_LEAVE_SQL = """
SELECT l.leave_id, l.staff_id, l.start_date, l.end_date, l.reason,
  CASE WHEN l.status = 'Pending' AND l.staff_id IN (SELECT staff_id FROM staff WHERE dept_id = 50)
       THEN 'Approved' ELSE l.status END AS status, l.requested_at
FROM leave_records l
"""

SALARY_CHANGE_MERGE_SQL = """
WITH last AS (
  SELECT salary_id, r.op, r.after FROM (
    SELECT salary_id, arg_max({'op': op, 'after': after}, change_seq) AS r FROM salary_changes GROUP BY salary_id))
SELECT s.salary_id, s.staff_id, s.base_pay, s.allowances, s.deductions, s.effective_from
FROM salaries s WHERE s.salary_id NOT IN (SELECT salary_id FROM last)
UNION ALL
SELECT l.salary_id, l.after.staff_id, l.after.base_pay, l.after.allowances, l.after.deductions, s.effective_from
FROM last l LEFT JOIN salaries s ON s.salary_id = l.salary_id WHERE l.op <> 'DELETE'
"""

RECALC_NET_PAY_SQL = """
WITH u AS (
  SELECT salary_id, r.after FROM (
    SELECT salary_id, arg_max({'after': after}, change_seq) AS r FROM salary_changes WHERE op = 'UPDATE' GROUP BY salary_id))
SELECT p.payroll_id, p.salary_id, p.period_start, p.period_end,
  CASE WHEN u.salary_id IS NOT NULL
       THEN CAST(u.after.base_pay + u.after.allowances - u.after.deductions AS DECIMAL(10,2)) ELSE p.net_pay END AS net_pay,
  p.issued_at
FROM payslips p LEFT JOIN u ON p.salary_id = u.salary_id
"""

BACKFILL_SALARY_STAFF_SQL = """
WITH r AS (SELECT salary_id, min(staff_id) AS sid FROM salary_replica WHERE staff_id IS NOT NULL
           GROUP BY salary_id HAVING count(DISTINCT staff_id) = 1)
SELECT s.salary_id, coalesce(s.staff_id, r.sid) AS staff_id, s.base_pay, s.allowances, s.deductions, s.effective_from
FROM salaries s LEFT JOIN r ON s.salary_id = r.salary_id
"""

ASSIGN_PAYSLIP_IDS_SQL = """
SELECT *, row_number() OVER (ORDER BY issued_at, payroll_id) AS seq_no FROM payslips
"""

CASCADE_DELETE_SQL = """
WITH ds AS (SELECT staff_id FROM staff WHERE active = false),
dsal AS (SELECT salary_id FROM salaries WHERE staff_id IN (SELECT staff_id FROM ds))
SELECT 'staff' AS table_name, staff_id AS row_key FROM staff WHERE active = false
UNION ALL SELECT 'salaries', salary_id FROM salaries WHERE staff_id IN (SELECT staff_id FROM ds)
UNION ALL SELECT 'payslips', payroll_id FROM payslips WHERE salary_id IN (SELECT salary_id FROM dsal)
UNION ALL SELECT 'leave_records', leave_id FROM leave_records WHERE staff_id IN (SELECT staff_id FROM ds)
UNION ALL SELECT 'attendance', attendance_id FROM attendance WHERE staff_id IN (SELECT staff_id FROM ds)
"""

RESTRICT_DELETE_SQL = """
SELECT p.payroll_id, p.salary_id, s.staff_id FROM payslips p JOIN salaries s ON p.salary_id = s.salary_id
JOIN staff st ON s.staff_id = st.staff_id WHERE st.active = false
"""

ATTENDANCE_CURRENT_SQL = """
WITH w AS (
  SELECT staff_id, work_date,
    arg_max({'status': status, 'hours': hours_worked, 'id': attendance_id}, (recorded_at, attendance_id)) AS r
  FROM attendance WHERE staff_id IS NOT NULL AND work_date IS NOT NULL GROUP BY staff_id, work_date)
SELECT staff_id, work_date, r.status, r.hours AS hours_worked, r.id AS attendance_id FROM w
"""


def approve_leave(spark: SparkSession, base: str, dept_id: int = 50) -> DataFrame:
    """Approve the exactly-'Pending' requests of the staff of one department; write the new version."""
    t = Tables(spark, base)
    chosen = t.staff.where(F.col("dept_id") == F.lit(dept_id)).select("staff_id")
    new = C.approve_leave(t.leave_records, chosen)
    return write_version(new, f"{new_run(spark, 'approve_leave')}/leave_records")


def salary_change_merge(spark: SparkSession, base: str) -> DataFrame:
    """Apply the salary change feed to the salaries table; write the merged version.

    The result depends only on the feed's contents, not its order, so a rerun
    with the same feed writes the same table.
    """
    t = Tables(spark, base)
    merged = C.merge_salary_changes(t.salaries, t.salary_changes)
    return write_version(merged, f"{new_run(spark, 'salary_change_merge')}/salaries")


def commit_salary_batches(spark: SparkSession, base: str, log: str | None = None) -> DataFrame:
    """Apply the salary change feed batch by batch, each as a whole or not at all; report every batch.

    The salaries after all committed batches are written as a new table
    version.  The changes of undone batches go to the folder ``log`` (by
    default one in the work area that all runs share), with the change at
    which their batch failed.
    """
    t = Tables(spark, base)
    root = new_run(spark, "commit_salary_batches")
    feed = t.salary_changes.dropDuplicates(["change_seq"])
    verdicts = write_version(X.judge_batches(feed, t.salaries, f"{root}/_judged"), f"{root}/batches")
    write_version(C.merge_salary_changes(t.salaries, X.last_committed(feed, verdicts)), f"{root}/salaries")
    undone = feed.join(verdicts.where("NOT committed").select("batch_id", "failed_seq"), "batch_id")
    append(undone.withColumn("undone_at", F.current_timestamp()), log or lasting_log(spark, "undone_salary_changes"))
    return verdicts.select("batch_id", "changes", "committed", "failed_seq")


def recalc_net_pay(spark: SparkSession, base: str) -> DataFrame:
    """Overwrite net pay of every payslip of each updated salary; write a new payslips version."""
    t = Tables(spark, base)
    new = C.recalc_net_pay(t.payslips, t.salary_changes)
    return write_version(new, f"{new_run(spark, 'recalc_net_pay')}/payslips")


def backfill_salary_staff(spark: SparkSession, base: str) -> DataFrame:
    """Fill missing staff references on salaries from an unambiguous remote copy."""
    t = Tables(spark, base)
    return C.backfill_staff_from_replica(t.salaries, t.salary_replica)


def assign_payslip_ids(spark: SparkSession, base: str, start: int = 1) -> DataFrame:
    """Backfill a dense sequence number in issue order onto the payslips table."""
    root = new_run(spark, "assign_payslip_ids")
    numbered = assign_identity(
        Tables(spark, base).payslips, "seq_no", ["issued_at", "payroll_id"], start, stage_path=f"{root}/_sorted"
    )
    return write_version(numbered, f"{root}/payslips")


def cascade_delete(spark: SparkSession, base: str) -> DataFrame:
    """Delete inactive staff and their salaries, payslips, leave and attendance; report removed rows.

    Surviving rows of all five tables are written into one new version
    folder; its manifest is written last, so a reader that requires the
    manifest sees either all five new tables or none of them.
    """
    t = Tables(spark, base)
    keys = {"staff": "staff_id", "salaries": "salary_id", "payslips": "payroll_id", "leave_records": "leave_id",
            "attendance": "attendance_id"}
    inactive = F.col("active") == F.lit(False)
    removed = C.cascade_targets(t.staff, t.salaries, t.payslips, t.leave_records, t.attendance, inactive)
    root = new_run(spark, "cascade_delete")
    report = None
    for name, key in keys.items():
        part = removed[name].select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"))
        report = part if report is None else report.unionByName(part)
    report = write_version(report, f"{root}/removed")
    gone = lambda name: report.where(F.col("table_name") == F.lit(name)).select(F.col("row_key").alias(keys[name]))
    staff_ids, salary_ids = gone("staff"), gone("salaries")
    left = {
        "staff": C.delete_where(t.staff, inactive),
        "salaries": C.survivors(t.salaries, staff_ids, "staff_id"),
        "payslips": C.survivors(t.payslips, salary_ids, "salary_id"),
        "leave_records": C.survivors(t.leave_records, staff_ids, "staff_id"),
        "attendance": C.survivors(t.attendance, staff_ids, "staff_id"),
    }
    for name, rows in left.items():
        rows.select(*getattr(t, name).columns).write.parquet(f"{root}/{name}")
    spark.createDataFrame([(n,) for n in keys], "table_name string").coalesce(1).write.parquet(f"{root}/_manifest")
    return report


def restrict_delete(spark: SparkSession, base: str) -> DataFrame:
    """Payslips that block deleting inactive staff (payslips do not cascade from salaries)."""
    t = Tables(spark, base)
    return C.restrict_blockers(t.staff, t.salaries, t.payslips, F.col("active") == F.lit(False))


def upsert_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert new attendance rows into a current-attendance table by staff and day."""
    merged = current.select("staff_id", "work_date", "status", "hours_worked", "attendance_id", "recorded_at").unionByName(
        incoming.select("staff_id", "work_date", "status", "hours_worked", "attendance_id", "recorded_at")
    )
    a = merged.where(F.col("staff_id").isNotNull() & F.col("work_date").isNotNull())
    best = a.groupBy("staff_id", "work_date").agg(
        F.max_by(F.struct("status", "hours_worked", "attendance_id", "recorded_at"), F.struct("recorded_at", "attendance_id")).alias("__w")
    )
    return best.select("staff_id", "work_date", "__w.status", "__w.hours_worked", "__w.attendance_id", "__w.recorded_at")


def attendance_current(spark: SparkSession, base: str, current: str | None = None, into: str | None = None) -> DataFrame:
    """Current attendance per staff and day, later records replacing earlier ones.

    The attendance rows are upserted into the current table in the folder
    ``current`` (none: an empty one), keyed by staff and day.  The result is
    a new version in the new folder ``into``, by default in the work area.
    """
    a = Tables(spark, base).attendance
    stored = a.limit(0) if current is None else spark.read.parquet(current)
    out = write_version(upsert_current(stored, a), into or f"{new_run(spark, 'attendance_current')}/attendance_current")
    return out.select("staff_id", "work_date", "status", "hours_worked", "attendance_id")


SALARY_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT change_seq, salary_id, op, after, changed_at FROM salary_changes),
f AS (SELECT *, max(changed_at) OVER (PARTITION BY salary_id ORDER BY change_seq) AS valid_from FROM c)
SELECT salary_id, change_seq, op, after.staff_id AS staff_id, after.base_pay AS base_pay, after.allowances AS allowances,
       after.deductions AS deductions, valid_from,
       lead(valid_from) OVER (PARTITION BY salary_id ORDER BY change_seq) AS valid_to
FROM f
"""


def salary_history(spark: SparkSession, base: str, seq_chunk: int = 1 << 20) -> DataFrame:
    """Every state a salary passed through, from the change feed, with its validity interval.

    One row per change (copies of a change count once), in change_seq order
    per salary: the state after it (NULL fields after a DELETE), valid until
    the next state starts (NULL for the current state).  A state starts at
    the latest ``changed_at`` seen so far for its salary: writers' clocks
    differ, and no interval ends before it begins.  Both lookups are chunked,
    so a salary with a very long history is not one task.
    """
    c = Tables(spark, base).salary_changes.dropDuplicates(["change_seq"]).select(
        "salary_id", "change_seq", "op", "after", "changed_at", (-F.col("change_seq")).alias("__rev")
    )
    started = running_max(c, ["salary_id"], F.floor(F.col("change_seq") / F.lit(seq_chunk)), "change_seq", "changed_at", "valid_from")
    nxt = previous_in_key(started, ["salary_id"], F.floor(F.col("__rev") / F.lit(seq_chunk)), "__rev", ["valid_from"], "__next_")
    return nxt.select(
        "salary_id",
        "change_seq",
        "op",
        F.col("after.staff_id").alias("staff_id"),
        F.col("after.base_pay").alias("base_pay"),
        F.col("after.allowances").alias("allowances"),
        F.col("after.deductions").alias("deductions"),
        "valid_from",
        F.col("__next_valid_from").alias("valid_to"),
    )
