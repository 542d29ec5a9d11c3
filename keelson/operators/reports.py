"""Payroll and attendance reports.

The fact tables (payslips, attendance) are the large inputs.  Each report
pre-aggregates a fact table on its join key before joining the smaller
dimension chain (salary -> staff -> department), so the shuffle carries one
row per key rather than one per payslip, and partial aggregation absorbs hot
keys on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import full_name, month_of, net_of

ABSENT = "ABSENT"
PRESENT = "PRESENT"
ALLOWED_STATUSES = ("PRESENT", "ABSENT", "LEAVE")


def salary_departments(salaries: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """``(salary_id, staff_id, dept_id, dept_name)`` for salaries whose chain of links all match.

    ``departments`` is a fixed-size site list, so the department join is
    broadcast; the salary-to-staff join is left to the optimizer.
    """
    s = salaries.where(F.col("staff_id").isNotNull()).select("salary_id", "staff_id")
    st = staff.where(F.col("dept_id").isNotNull()).select("staff_id", "dept_id")
    d = departments.select("dept_id", "dept_name")
    return s.join(st, "staff_id").join(F.broadcast(d), "dept_id")


def payslip_totals_by_salary(payslips: DataFrame) -> DataFrame:
    """Per salary_id: sum and count of non-NULL net pay and the number of payslip rows."""
    return (
        payslips.where(F.col("salary_id").isNotNull())
        .groupBy("salary_id")
        .agg(
            F.sum("net_pay").alias("net_sum"),
            F.count("net_pay").alias("net_n"),
            F.count(F.lit(1)).alias("slips"),
        )
    )


def round_half_away(total, count, places: int = 2):
    """Average ``total / count`` rounded half away from zero; NULL when count is 0.

    Decimal division keeps 20 fractional digits before the final rounding,
    so the result equals rounding the exact quotient.
    """
    return F.round(total / F.nullif(count, F.lit(0)), places)


def summarize_payroll(payslips: DataFrame, salaries: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department name: staff paid, total and average stored net pay.

    Two departments with the same name form one group; names are compared
    exactly as stored.  Net pay is never recomputed.
    """
    per_salary = payslip_totals_by_salary(payslips)
    chain = salary_departments(salaries, staff, departments)
    per_staff = (
        per_salary.join(chain, "salary_id")
        .groupBy("dept_name", "staff_id")
        .agg(F.sum("net_sum").alias("net_sum"), F.sum("net_n").alias("net_n"))
    )
    return (
        per_staff.groupBy("dept_name")
        .agg(
            F.count(F.lit(1)).alias("staff_count"),
            F.sum("net_sum").cast("decimal(20,2)").alias("total_net_pay"),
            F.sum("net_n").alias("net_n"),
        )
        .select(
            "dept_name",
            "staff_count",
            "total_net_pay",
            round_half_away(F.col("total_net_pay"), F.col("net_n")).cast("decimal(20,2)").alias("avg_net_pay"),
        )
    )


def payslips_by_department(payslips: DataFrame, salaries: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Every joined payslip with staff and department, ordered by department, staff, payslip."""
    s = salaries.where(F.col("staff_id").isNotNull()).select("salary_id", "staff_id")
    st = staff.where(F.col("dept_id").isNotNull()).select("staff_id", "first_name", "last_name", "dept_id")
    d = F.broadcast(departments.select("dept_id", "dept_name"))
    dims = s.join(st, "staff_id").join(d, "dept_id")
    p = payslips.where(F.col("salary_id").isNotNull()).select(
        "payroll_id", "salary_id", "period_start", "period_end", "net_pay"
    )
    return (
        p.join(dims, "salary_id")
        .select("dept_name", "staff_id", "first_name", "last_name", "payroll_id", "period_start", "period_end", "net_pay")
        .orderBy(F.col("dept_name").asc(), F.col("staff_id").asc(), F.col("payroll_id").asc())
    )


def payslips_by_staff(payslips: DataFrame, salaries: DataFrame, staff: DataFrame) -> DataFrame:
    """One line per joined payslip: full name, period, base pay and stored net pay."""
    s = salaries.where(F.col("staff_id").isNotNull()).select("salary_id", "staff_id", "base_pay")
    st = staff.select("staff_id", full_name().alias("full_name"))
    p = payslips.where(F.col("salary_id").isNotNull()).select(
        "payroll_id", "salary_id", "period_start", "period_end", "net_pay"
    )
    return p.join(s.join(st, "staff_id"), "salary_id").select(
        "staff_id", "full_name", "payroll_id", "period_start", "period_end", "base_pay", "net_pay"
    )


def department_gross_net(departments: DataFrame, staff: DataFrame, salaries: DataFrame, payslips: DataFrame) -> DataFrame:
    """Per department row: headcount (unpaid staff included), gross from pay scales, stored net.

    Each salary counts once towards gross pay however many payslips it has;
    a salary with a NULL term contributes nothing.
    """
    st = staff.where(F.col("dept_id").isNotNull()).select("staff_id", "dept_id")
    headcount = st.groupBy("dept_id").agg(F.count(F.lit(1)).alias("headcount"))
    per_salary = payslip_totals_by_salary(payslips).select("salary_id", "net_sum")
    sal = (
        salaries.where(F.col("staff_id").isNotNull())
        .select("salary_id", "staff_id", (F.col("base_pay") + F.col("allowances")).alias("gross"))
        .join(st, "staff_id")
        .join(per_salary, "salary_id", "left")
        .groupBy("dept_id")
        .agg(
            F.sum("gross").cast("decimal(21,2)").alias("gross_pay"),
            F.sum("net_sum").cast("decimal(20,2)").alias("net_pay"),
        )
    )
    return (
        departments.select("dept_id", "dept_name")
        .join(headcount, "dept_id", "left")
        .join(sal, "dept_id", "left")
        .select(
            "dept_id",
            "dept_name",
            F.coalesce(F.col("headcount"), F.lit(0).cast("bigint")).alias("headcount"),
            "gross_pay",
            "net_pay",
        )
    )


def status_counts(attendance: DataFrame, status: str = ABSENT, min_count: int = 1) -> DataFrame:
    """``(staff_id, n)`` rows whose status equals ``status`` exactly, NULL staff as one group."""
    return (
        attendance.where(F.col("status") == F.lit(status))
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(min_count))
    )


def repeated_absence(attendance: DataFrame, status: str = ABSENT, min_count: int = 2, since: str | None = None,
                     until: str | None = None) -> DataFrame:
    """Staff ids (unknown and NULL included) with at least ``min_count`` rows of ``status``.

    Over all time by default; ``since`` / ``until`` (inclusive dates) limit
    the work dates counted, which prunes the scan as well.
    """
    a = attendance
    if since is not None:
        a = a.where(F.col("work_date") >= F.lit(since).cast("date"))
    if until is not None:
        a = a.where(F.col("work_date") <= F.lit(until).cast("date"))
    return status_counts(a, status, min_count).select("staff_id", F.col("n").alias("absences"))


def repeated_absence_named(attendance: DataFrame, staff: DataFrame, status: str = ABSENT, min_count: int = 2,
                           since: str | None = None, until: str | None = None) -> DataFrame:
    """Known staff with at least ``min_count`` absences, most first, then by staff id.

    ``since`` / ``until`` limit the work dates as in :func:`repeated_absence`.
    """
    counts = repeated_absence(attendance.where(F.col("staff_id").isNotNull()), status, min_count, since, until)
    return (
        counts.join(staff.select("staff_id", full_name().alias("full_name")), "staff_id")
        .select("staff_id", "full_name", "absences")
        .orderBy(F.col("absences").desc(), F.col("staff_id").asc())
    )


def absences_per_staff(staff: DataFrame, attendance: DataFrame, status: str = ABSENT) -> DataFrame:
    """Absence rows for every staff row, 0 when there are none."""
    counts = status_counts(attendance.where(F.col("staff_id").isNotNull()), status)
    return staff.select("staff_id").join(counts, "staff_id", "left").select(
        "staff_id", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("absences")
    )


def highest_base_pay(salaries: DataFrame, staff: DataFrame) -> DataFrame:
    """Per staff department, the salaries at the maximum base pay, ties kept.

    The maximum is a partial aggregate joined back, so no window has to hold
    a whole (possibly huge) department in one task.
    """
    s = (
        salaries.where(F.col("staff_id").isNotNull() & F.col("base_pay").isNotNull())
        .select("salary_id", "staff_id", "base_pay")
        .join(staff.where(F.col("dept_id").isNotNull()).select("staff_id", "dept_id"), "staff_id")
    )
    return greatest_per_group(s, ["dept_id"], "base_pay").select("dept_id", "salary_id", "staff_id", "base_pay")


def name_search(staff: DataFrame, prefix: str, fragment: str) -> DataFrame:
    """Staff whose last name starts with ``prefix`` or contains ``fragment``, case-sensitive.

    ``startswith`` and ``contains`` push down to the Parquet scan as string filters.
    """
    ln = F.col("last_name")
    return staff.where(ln.startswith(prefix) | ln.contains(fragment)).select("staff_id", "first_name", "last_name")


def monthly_absence_rate(attendance: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Absence rate per department name and month over rows with an allowed status."""
    counted = (
        attendance.where(
            F.col("staff_id").isNotNull() & F.col("work_date").isNotNull() & F.col("status").isin(*ALLOWED_STATUSES)
        )
        .groupBy("staff_id", month_of("work_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("recorded"),
            F.count_if(F.col("status") == F.lit(ABSENT)).alias("absent"),
        )
    )
    st = staff.where(F.col("dept_id").isNotNull()).select("staff_id", "dept_id")
    d = F.broadcast(departments.select("dept_id", "dept_name"))
    return (
        counted.join(st, "staff_id")
        .join(d, "dept_id")
        .groupBy("dept_name", "month")
        .agg(F.sum("recorded").alias("recorded"), F.sum("absent").alias("absent"))
        .select(
            "dept_name",
            "month",
            "recorded",
            "absent",
            (F.col("absent").cast("double") / F.col("recorded").cast("double")).alias("absence_rate"),
        )
    )


def late_attendance(attendance: DataFrame) -> DataFrame:
    """Per work month: rows, rows recorded from the second UTC day after work, longest delay."""
    from keelson.functions import utc_date

    a = attendance.where(F.col("work_date").isNotNull()).select(
        month_of("work_date").alias("month"),
        F.datediff(utc_date("recorded_at"), F.col("work_date")).alias("delay"),
    )
    return a.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") >= F.lit(2)).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def leave_attendance_conflicts(attendance: DataFrame, leave: DataFrame) -> DataFrame:
    """Present rows on days covered by the same person's approved leave.

    A range join: each leave interval is exploded into the months it touches
    (a leave is a few months at most), so the equi-join key is
    ``(staff_id, month)`` and a heavy staff member is spread over many keys;
    the exact date test runs after the join.
    """
    a = attendance.where(
        (F.col("status") == F.lit(PRESENT)) & F.col("staff_id").isNotNull() & F.col("work_date").isNotNull()
    ).select("attendance_id", "staff_id", "work_date", month_of("work_date").alias("month"))
    lv = leave.where(
        (F.col("status") == F.lit("Approved"))
        & F.col("staff_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
    ).select(
        F.col("leave_id"),
        F.col("staff_id").alias("l_staff_id"),
        "start_date",
        "end_date",
        F.explode(
            F.sequence(month_of("start_date"), month_of("end_date"), F.expr("INTERVAL 1 MONTH"))
        ).alias("l_month"),
    )
    return a.join(
        lv,
        (a.staff_id == lv.l_staff_id)
        & (a.month == lv.l_month)
        & (a.work_date >= lv.start_date)
        & (a.work_date <= lv.end_date),
    ).select("attendance_id", "staff_id", "work_date", "leave_id")


def department_peers(staff: DataFrame, departments: DataFrame, n: int = 1000, salt_buckets: int = 64) -> DataFrame:
    """Up to ``n`` ordered pairs of staff sharing a department name, self-pairs included.

    Emitting every pair is quadratic in the department size, so each
    department contributes only a bounded pair set: its first ``L = min(s, n)``
    members (by staff id) paired with its first ``R = min(s, ceil(n / L))``,
    which always holds at least ``min(n, s * s)`` pairs.  The first ``n``
    members are found with a salted two-level top-n, so no task ranks a whole
    large department.
    """
    named = staff.where(F.col("dept_id").isNotNull()).select("staff_id", "dept_id").join(
        F.broadcast(departments.select("dept_id", "dept_name")), "dept_id"
    ).select("staff_id", "dept_name")
    salted = named.withColumn("salt", F.pmod(F.xxhash64("staff_id"), F.lit(salt_buckets)))
    w1 = Window.partitionBy("dept_name", "salt").orderBy("staff_id")
    local_top = salted.withColumn("r", F.row_number().over(w1)).where(F.col("r") <= n).drop("r", "salt")
    w2 = Window.partitionBy("dept_name").orderBy("staff_id")
    ranked = local_top.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= n)
    sizes = named.groupBy("dept_name").agg(F.count(F.lit(1)).alias("size"))
    ranked = ranked.join(F.broadcast(sizes), "dept_name")
    left_n = F.least(F.col("size"), F.lit(n))
    right_n = F.least(F.col("size"), F.ceil(F.lit(n) / left_n))
    lhs = ranked.select("dept_name", "staff_id")
    rhs = ranked.where(F.col("rank") <= right_n).select("dept_name", F.col("staff_id").alias("peer_id"))
    return (
        lhs.join(rhs, "dept_name")
        .select("staff_id", "peer_id", "dept_name")
        .orderBy("dept_name", "staff_id", "peer_id")
        .limit(n)
    )


def greatest_per_group(df: DataFrame, key: list[str], measure: str) -> DataFrame:
    """Rows at their group's maximum of ``measure``, ties kept; NULL measures never qualify.

    The maximum is a partial aggregate joined back on ``(key, measure)``, so
    no task has to hold a whole group the way a ranking window would.
    """
    present = df.where(F.col(measure).isNotNull())
    top = present.groupBy(*key).agg(F.max(measure).alias(measure))
    return present.join(top, [*key, measure], "left_semi")
