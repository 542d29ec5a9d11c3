"""Payroll and attendance reports over the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import month_of, net_of, utc_date
from keelson.operators import reports as R
from keelson.plans._io import Tables

# Stored net pay per department name, averaged half away from zero in integer cents.
PAYROLL_SUMMARY_SQL = """
WITH j AS (
  SELECT d.dept_name, st.staff_id, p.net_pay
  FROM payslips p JOIN salaries s ON p.salary_id = s.salary_id
  JOIN staff st ON s.staff_id = st.staff_id JOIN departments d ON st.dept_id = d.dept_id
), g AS (
  SELECT dept_name, count(DISTINCT staff_id) AS staff_count, sum(net_pay) AS total_net_pay,
         CAST(round(sum(net_pay) * 100) AS HUGEINT) AS c, count(net_pay) AS n
  FROM j GROUP BY dept_name
)
SELECT dept_name, staff_count, CAST(total_net_pay AS DECIMAL(20,2)) AS total_net_pay,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 END AS avg_net_pay
FROM g
"""

PAYROLL_BY_DEPARTMENT_SQL = """
SELECT d.dept_name, st.staff_id, st.first_name, st.last_name, p.payroll_id, p.period_start, p.period_end, p.net_pay
FROM payslips p JOIN salaries s ON p.salary_id = s.salary_id
JOIN staff st ON s.staff_id = st.staff_id JOIN departments d ON st.dept_id = d.dept_id
"""

PAYROLL_BY_STAFF_SQL = """
SELECT st.staff_id, st.first_name || ' ' || st.last_name AS full_name, p.payroll_id, p.period_start, p.period_end,
       s.base_pay, p.net_pay
FROM payslips p JOIN salaries s ON p.salary_id = s.salary_id JOIN staff st ON s.staff_id = st.staff_id
"""

DEPARTMENT_GROSS_NET_SQL = """
SELECT d.dept_id, d.dept_name,
  (SELECT count(*) FROM staff st WHERE st.dept_id = d.dept_id) AS headcount,
  (SELECT sum(s.base_pay + s.allowances) FROM salaries s JOIN staff st ON s.staff_id = st.staff_id
     WHERE st.dept_id = d.dept_id) AS gross_pay,
  (SELECT sum(p.net_pay) FROM payslips p JOIN salaries s ON p.salary_id = s.salary_id
     JOIN staff st ON s.staff_id = st.staff_id WHERE st.dept_id = d.dept_id) AS net_pay
FROM departments d
"""

REPEATED_ABSENCE_SQL = """
SELECT staff_id, count(*) AS absences FROM attendance WHERE status = 'ABSENT'
GROUP BY staff_id HAVING count(*) >= 2
"""

REPEATED_ABSENCE_NAMED_SQL = """
SELECT st.staff_id, st.first_name || ' ' || st.last_name AS full_name, count(*) AS absences
FROM attendance a JOIN staff st ON a.staff_id = st.staff_id WHERE a.status = 'ABSENT'
GROUP BY st.staff_id, st.first_name, st.last_name HAVING count(*) >= 2
"""

ABSENCES_PER_STAFF_SQL = """
SELECT st.staff_id, (SELECT count(*) FROM attendance a WHERE a.staff_id = st.staff_id AND a.status = 'ABSENT')
  AS absences FROM staff st
"""

HIGHEST_BASE_PAY_SQL = """
WITH j AS (SELECT st.dept_id, s.salary_id, s.staff_id, s.base_pay FROM salaries s JOIN staff st ON s.staff_id = st.staff_id
           WHERE st.dept_id IS NOT NULL AND s.base_pay IS NOT NULL)
SELECT * FROM j WHERE base_pay = (SELECT max(base_pay) FROM j j2 WHERE j2.dept_id = j.dept_id)
"""

STAFF_NAME_SEARCH_SQL = """
SELECT staff_id, first_name, last_name FROM staff WHERE last_name LIKE 'Br%' OR last_name LIKE '%ai%'
"""

MONTHLY_ABSENCE_RATE_SQL = """
SELECT d.dept_name, date_trunc('month', a.work_date)::DATE AS month, count(*) AS recorded,
       count(*) FILTER (WHERE a.status = 'ABSENT') AS absent,
       (count(*) FILTER (WHERE a.status = 'ABSENT'))::DOUBLE / count(*) AS absence_rate
FROM attendance a JOIN staff st ON a.staff_id = st.staff_id JOIN departments d ON st.dept_id = d.dept_id
WHERE a.work_date IS NOT NULL AND a.status IN ('PRESENT', 'ABSENT', 'LEAVE')
GROUP BY 1, 2
"""

LATE_ATTENDANCE_SQL = """
SELECT date_trunc('month', work_date)::DATE AS month, count(*) AS rows,
  count(*) FILTER (WHERE (recorded_at AT TIME ZONE 'UTC')::DATE >= work_date + 2) AS late_rows,
  max((recorded_at AT TIME ZONE 'UTC')::DATE - work_date)::INT AS max_delay_days
FROM attendance WHERE work_date IS NOT NULL GROUP BY 1
"""

LEAVE_ATTENDANCE_CONFLICTS_SQL = """
SELECT a.attendance_id, a.staff_id, a.work_date, l.leave_id
FROM attendance a JOIN leave_records l ON a.staff_id = l.staff_id
WHERE a.status = 'PRESENT' AND l.status = 'Approved' AND a.work_date BETWEEN l.start_date AND l.end_date
"""

PAYSLIP_NET_MISMATCH_SQL = """
SELECT p.payroll_id, p.salary_id, p.net_pay AS stored_net, s.base_pay + s.allowances - s.deductions AS computed_net,
       p.net_pay - (s.base_pay + s.allowances - s.deductions) AS difference
FROM payslips p JOIN salaries s ON p.salary_id = s.salary_id
WHERE p.net_pay <> s.base_pay + s.allowances - s.deductions
"""

PAYSLIP_DUPLICATES_SQL = """
SELECT date_trunc('month', min(issued_at) AT TIME ZONE 'UTC')::DATE AS issue_month, payroll_id, count(*) AS copies
FROM payslips GROUP BY payroll_id HAVING count(*) >= 2
"""


def payroll_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per department name: staff paid, total and average stored net pay.

    Also registered as the temporary view ``payroll_summary``, which is a
    plan rather than a stored result, so it is evaluated afresh on every read.
    """
    t = Tables(spark, base)
    df = R.summarize_payroll(t.payslips, t.salaries, t.staff, t.departments)
    df.createOrReplaceTempView("payroll_summary")
    return df


def payroll_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Every payslip with its staff member and department, by department, staff, payslip."""
    t = Tables(spark, base)
    return R.payslips_by_department(t.payslips, t.salaries, t.staff, t.departments)


def payroll_by_staff(spark: SparkSession, base: str) -> DataFrame:
    """One line per payslip with full name, period, base pay and stored net pay."""
    t = Tables(spark, base)
    return R.payslips_by_staff(t.payslips, t.salaries, t.staff)


def department_gross_net(spark: SparkSession, base: str) -> DataFrame:
    """Per department: headcount, gross pay from pay scales, stored net pay."""
    t = Tables(spark, base)
    return R.department_gross_net(t.departments, t.staff, t.salaries, t.payslips)


def repeated_absence(spark: SparkSession, base: str) -> DataFrame:
    """Staff ids with at least two rows marked exactly ABSENT, unknown staff included."""
    return R.repeated_absence(Tables(spark, base).attendance, "ABSENT", 2)


def repeated_absence_named(spark: SparkSession, base: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Known staff with at least two absences, named, most absences first; all time, or the given work dates."""
    t = Tables(spark, base)
    return R.repeated_absence_named(t.attendance, t.staff, "ABSENT", 2, since, until)


def absences_per_staff(spark: SparkSession, base: str) -> DataFrame:
    """Absence rows for every staff member, zero when none."""
    t = Tables(spark, base)
    return R.absences_per_staff(t.staff, t.attendance)


def highest_base_pay_per_department(spark: SparkSession, base: str) -> DataFrame:
    """The salaries at each department's highest base pay, ties kept."""
    t = Tables(spark, base)
    return R.highest_base_pay(t.salaries, t.staff)


def staff_name_search(spark: SparkSession, base: str, prefix: str = "Br", fragment: str = "ai") -> DataFrame:
    """Staff whose last name starts with ``prefix`` or contains ``fragment`` (case-sensitive)."""
    return R.name_search(Tables(spark, base).staff, prefix, fragment)


def monthly_absence_rate(spark: SparkSession, base: str) -> DataFrame:
    """Absence rate per department name and month of work date."""
    t = Tables(spark, base)
    return R.monthly_absence_rate(t.attendance, t.staff, t.departments)


def late_attendance_report(spark: SparkSession, base: str) -> DataFrame:
    """Per work month: rows, rows that arrived late, and the longest delay in days."""
    return R.late_attendance(Tables(spark, base).attendance)


def leave_attendance_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Rows marked present on a day of the same person's approved leave."""
    t = Tables(spark, base)
    return R.leave_attendance_conflicts(t.attendance, t.leave_records)


def department_peers(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Up to ``n`` pairs of staff sharing a department name, self-pairs included."""
    t = Tables(spark, base)
    return R.department_peers(t.staff, t.departments, n)


def payslip_net_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Payslips whose stored net pay differs from base + allowances - deductions."""
    t = Tables(spark, base)
    s = t.salaries.select(
        "salary_id", net_of(F.col("base_pay"), F.col("allowances"), F.col("deductions")).alias("computed_net")
    )
    p = t.payslips.where(F.col("salary_id").isNotNull()).select("payroll_id", "salary_id", F.col("net_pay").alias("stored_net"))
    return (
        p.join(s, "salary_id")
        .where(F.col("stored_net") != F.col("computed_net"))
        .select(
            "payroll_id",
            "salary_id",
            "stored_net",
            "computed_net",
            (F.col("stored_net") - F.col("computed_net")).cast("decimal(13,2)").alias("difference"),
        )
    )


def payslip_duplicates_report(spark: SparkSession, base: str) -> DataFrame:
    """Payslip ids delivered more than once, with the month of issue and the number of copies."""
    counted = Tables(spark, base).payslips.groupBy("payroll_id").agg(
        F.min("issued_at").alias("issued_at"), F.count(F.lit(1)).alias("copies")
    )
    return counted.where(F.col("copies") >= 2).select(month_of(utc_date("issued_at")).alias("issue_month"), "payroll_id", "copies")
