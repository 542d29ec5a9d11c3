"""Reports, fragments and validations on small hand-built tables (including odd rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from keelson.operators import reports as R
from keelson.sources import SCHEMAS


def _staff(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["staff"])


def payroll_tables(spark):
    departments = spark.createDataFrame(
        [(1, "Finance", "A", None), (2, "Information Technology", "B", None), (3, "Engineering", "C", None),
         (4, "Economics", "D", None), (5, "Health and Medicine", "E", None)],
        SCHEMAS["departments"],
    )
    depts = [1, 2, 1, 3, 4, 2, 3, 5, 4, 1]
    staff = _staff(spark, [(i + 1, f"F{i + 1}", f"L{i + 1}", "Lecturer", None, None, d, True, None, None) for i, d in enumerate(depts)])
    sal = [(1, None, "3000", "500", "200"), (2, 1, "4500", "700", "300"), (3, 2, "5000", "800", "400"),
           (4, 4, "6000", "1000", "500"), (5, 3, "5500", "900", "450")]
    salaries = spark.createDataFrame(
        [(a, b, Decimal(c), Decimal(d), Decimal(e), dt.date(2025, 1, 1)) for a, b, c, d, e in sal], SCHEMAS["salaries"]
    )
    nets = ["7500000", "5500000", "680000", "700000", "800000"]
    payslips = spark.createDataFrame(
        [(i + 1, i + 1, dt.date(2025, 10, 1), dt.date(2025, 10, 15), Decimal(n), dt.datetime(2025, 10, 16)) for i, n in enumerate(nets)],
        SCHEMAS["payslips"],
    )
    return departments, staff, salaries, payslips


def test_payroll_summary_trace(spark):
    departments, staff, salaries, payslips = payroll_tables(spark)
    got = {tuple(r) for r in R.summarize_payroll(payslips, salaries, staff, departments).collect()}
    assert got == {
        ("Engineering", 1, Decimal("700000.00"), Decimal("700000.00")),
        ("Finance", 2, Decimal("6300000.00"), Decimal("3150000.00")),
        ("Information Technology", 1, Decimal("680000.00"), Decimal("680000.00")),
    }


def test_payroll_by_department_order(spark):
    departments, staff, salaries, payslips = payroll_tables(spark)
    got = [r["staff_id"] for r in R.payslips_by_department(payslips, salaries, staff, departments).collect()]
    assert got == [4, 1, 3, 2]


def test_average_rounds_half_away_from_zero(spark):
    departments, staff, salaries, _ = payroll_tables(spark)
    payslips = spark.createDataFrame(
        [(1, 2, dt.date(2025, 1, 1), None, Decimal("0.01"), dt.datetime(2025, 1, 2)),
         (2, 2, dt.date(2025, 2, 1), None, Decimal("0.00"), dt.datetime(2025, 2, 2)),
         (3, 2, dt.date(2025, 3, 1), None, None, dt.datetime(2025, 3, 2)),
         (4, 5, dt.date(2025, 3, 1), None, Decimal("-0.03"), dt.datetime(2025, 3, 2)),
         (5, 5, dt.date(2025, 3, 1), None, Decimal("0.02"), dt.datetime(2025, 3, 2))],
        SCHEMAS["payslips"],
    )
    row = R.summarize_payroll(payslips, salaries, staff, departments).collect()[0]
    # 0.01 + 0.00 - 0.03 + 0.02 = 0.00 over four values; staff 1 and 3 in Finance.
    assert row["dept_name"] == "Finance" and row["staff_count"] == 2
    assert row["total_net_pay"] == Decimal("0.00") and row["avg_net_pay"] == Decimal("0.00")
    one = payslips.where(F.col("payroll_id") <= 2)
    assert R.summarize_payroll(one, salaries, staff, departments).collect()[0]["avg_net_pay"] == Decimal("0.01")


def attendance_rows(spark):
    rows = []
    pattern = {11: "PAA", 2: "PPA", 3: "P", 4: "APA"}
    aid = 1
    for staff_id, marks in pattern.items():
        for j, m in enumerate(marks):
            status = "Present" if m == "P" else "Absent"
            rows.append((aid, staff_id, dt.date(2025, 10, 1 + j), status, 8 if m == "P" else 0, dt.datetime(2025, 10, 1 + j, 18)))
            aid += 1
    return spark.createDataFrame(rows, SCHEMAS["attendance"])


def test_repeated_absence_trace(spark):
    _, staff, _, _ = payroll_tables(spark)
    att = attendance_rows(spark)
    assert {tuple(r) for r in R.repeated_absence(att, "Absent", 2).collect()} == {(4, 2), (11, 2)}
    named = R.repeated_absence_named(att, staff, "Absent", 2).collect()
    assert [(r["staff_id"], r["full_name"], r["absences"]) for r in named] == [(4, "F4 L4", 2)]
    # Only 2025-10-02 onwards: staff 11 keeps two absences, staff 4 one.
    assert {tuple(r) for r in R.repeated_absence(att, "Absent", 2, since="2025-10-02").collect()} == {(11, 2)}
    # Exact text: 'ABSENT' never matches 'Absent'.
    assert R.repeated_absence(att, "ABSENT", 1).count() == 0


def test_department_peers_bounded_and_valid(spark):
    departments = spark.createDataFrame([(1, "Big", "x", None), (2, "Small", "y", None), (3, "Big", "z", None)], SCHEMAS["departments"])
    rows = [(i, "a", "b", "r", None, None, 1 if i < 300 else (3 if i < 310 else 2), True, None, None) for i in range(320)]
    staff = _staff(spark, rows)
    for n in (1, 7, 50, 1000, 200000):
        got = R.department_peers(staff, departments, n).collect()
        total_pairs = 310 * 310 + 10 * 10
        assert len(got) == min(n, total_pairs)
        assert len({(r["staff_id"], r["peer_id"]) for r in got}) == len(got)
        for r in got:
            name = lambda s: "Big" if s < 310 else "Small"
            assert name(r["staff_id"]) == name(r["peer_id"]) == r["dept_name"]


def test_name_search_pushes_filters(spark, tmp_dir):
    staff = _staff(spark, [(1, "a", "Brown", "r", None, None, None, True, None, None),
                           (2, "a", " Brown", "r", None, None, None, True, None, None),
                           (3, "a", "Blaine", "r", None, None, None, True, None, None),
                           (4, "a", None, "r", None, None, None, True, None, None)])
    staff.write.parquet(f"{tmp_dir}/staff.parquet")
    from keelson.sources import read_table

    df = R.name_search(read_table(spark, tmp_dir, "staff"), "Br", "ai")
    assert sorted(r["staff_id"] for r in df.collect()) == [1, 3]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(last_name,Br)" in plan and "PushedFilters" in plan
