"""Month-end close: one run that gates attendance, recomputes pay, audits, and republishes payroll.

Steps, each writing its output into the run folder before the next reads it:

1. load attendance recorded before the cutoff and gate it against the
   active absence limit (invalid and refused rows go to their own folder);
2. recompute attendance pay from the admitted rows, and write one audit row
   with grand totals before (rows recorded before the month) and after;
3. apply the salary change feed to salaries and recalculate net pay on the
   payslips of updated salaries;
4. publish the payroll summary and the department gross/net report from the
   recalculated payslips; the summary is the run's result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import changes as C
from keelson.operators import reports as R
from keelson.operators import totals as T
from keelson.plans._io import Tables, new_run
from keelson.sources import append, write_split, write_version


def payroll_month_close(spark: SparkSession, base: str, month: str = "2025-12-01") -> DataFrame:
    """Close pay month ``month``; return the published payroll summary."""
    t = Tables(spark, base)
    root = new_run(spark, "payroll_month_close")
    start = dt.date.fromisoformat(month)
    cutoff = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    start_ts, cutoff_ts = F.lit(f"{start.isoformat()} 00:00:00Z").cast("timestamp"), F.lit(f"{cutoff.isoformat()} 00:00:00Z").cast("timestamp")

    arrived = t.attendance.where(F.col("recorded_at") < cutoff_ts)
    decided = T.gate_attendance(arrived, t.staff, t.business_limits)
    write_split(decided, f"{root}/attendance_gated", "verdict")
    gated = spark.read.parquet(f"{root}/attendance_gated")
    admitted = gated.where(F.col("verdict") == "admitted").drop("verdict")

    before = T.attendance_pay(t.staff, admitted.where(F.col("recorded_at") < start_ts))
    after = write_version(T.attendance_pay(t.staff, admitted), f"{root}/attendance_pay")
    audit = T.audit_row(T.grand_total(before), T.grand_total(after), cutoff_ts)
    append(audit, f"{root}/payroll_audit")

    # Changes made after the month, and payslips of later periods, belong to a later close.
    changes = t.salary_changes.where(F.col("changed_at") < cutoff_ts)
    due = t.payslips.where(F.coalesce(F.col("period_start") < F.lit(cutoff), F.lit(True)))
    salaries = write_version(C.merge_salary_changes(t.salaries, changes), f"{root}/salaries")
    payslips = write_version(C.recalc_net_pay(due, changes), f"{root}/payslips")

    summary = write_version(R.summarize_payroll(payslips, salaries, t.staff, t.departments), f"{root}/payroll_summary")
    write_version(R.department_gross_net(t.departments, t.staff, salaries, payslips), f"{root}/department_gross_net")
    summary.createOrReplaceTempView("payroll_summary_closed")
    return summary
