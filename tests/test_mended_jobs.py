"""Limits, units and closings at their edges."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from keelson.operators import hierarchy as H
from keelson.operators import reports as R
from keelson.operators import totals as T
from keelson.operators.stage import Stager
from keelson.plans import changes, month_close
from keelson.plans._io import Tables
from tests.conftest import as_multiset


def test_any_number_of_rules(spark):
    rules = spark.range(10_050).select(F.col("id").cast("string").alias("rule_key"), F.lit(1).alias("threshold"), F.lit("Y").alias("active"))
    absences = spark.createDataFrame([(1, 7, "ABSENT"), (2, 8, "PRESENT")], "attendance_id long, staff_id long, status string")
    assert T.active_rule_pairs(absences, rules).count() == 10_050


def test_gate_has_no_window_over_all_rows_of_a_member(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 1, dt.date(2025, 1, 1), "ABSENT" if i % 2 else "PRESENT", 8, start + dt.timedelta(minutes=i)) for i in range(200)]
    rows += [rows[21]] * 3  # exact copies of the row that reaches the limit
    att = spark.createDataFrame(rows, "attendance_id long, staff_id long, work_date date, status string, hours_worked int, recorded_at timestamp")
    staff = spark.createDataFrame([(1,)], "staff_id long")
    limits = spark.createDataFrame([("MAX_ABSENCE", 12, "Y")], "rule_key string, threshold int, active string")
    got = {(r.attendance_id, r.verdict): r["count"] for r in T.gate_attendance(att, staff, limits).groupBy("attendance_id", "verdict").count().collect()}
    assert got[(21, "admitted")] == 2 and got[(21, "rejected")] == 2
    assert (20, "admitted") in got and (22, "rejected") in got and (199, "rejected") in got
    prior = spark.createDataFrame([(1, 12)], "staff_id long, absences long")
    assert T.gate_attendance(att, staff, limits, prior=prior).where("verdict <> 'rejected'").isEmpty()


def test_month_close_ignores_what_came_later(spark, sf001):
    month_close.payroll_month_close(spark, sf001, "2024-06-01")
    early = spark.table("payroll_summary_closed").agg(F.sum(F.col(spark.table("payroll_summary_closed").columns[-1]).cast("double"))).first()[0]
    month_close.payroll_month_close(spark, sf001, "2025-12-01")
    late = spark.table("payroll_summary_closed").agg(F.sum(F.col(spark.table("payroll_summary_closed").columns[-1]).cast("double"))).first()[0]
    assert early < late


def test_current_attendance_continues_from_the_stored_table(spark, sf001, tmp_dir):
    first = changes.attendance_current(spark, sf001, into=f"{tmp_dir}/one")
    again = changes.attendance_current(spark, sf001, current=f"{tmp_dir}/one", into=f"{tmp_dir}/two")
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_salary_states_never_end_before_they_begin(spark, sf001):
    history = changes.salary_history(spark, sf001, seq_chunk=50)
    assert history.where("valid_to < valid_from").isEmpty()
    assert as_multiset(history.collect()) == as_multiset(changes.salary_history(spark, sf001).collect())


def test_cascade_leaves_rows_of_the_remaining_staff(spark, sf001):
    t = Tables(spark, sf001)
    removed = changes.cascade_delete(spark, sf001)
    root = removed.inputFiles()[0].split("/removed")[0]
    kept = {n: spark.read.parquet(f"{root}/{n}") for n in ("staff", "salaries", "payslips", "leave_records", "attendance")}
    gone = {r.table_name: r["count"] for r in removed.groupBy("table_name").count().collect()}
    for name, rows in kept.items():
        assert rows.columns == getattr(t, name).columns
        assert rows.count() == getattr(t, name).count() - gone.get(name, 0)
    inactive = t.staff.where(~F.col("active")).select("staff_id")
    assert gone["staff"] == inactive.count() > 0
    for name in ("staff", "salaries", "leave_records", "attendance"):
        assert kept[name].join(inactive, "staff_id", "left_semi").isEmpty()
    assert {r.table_name for r in spark.read.parquet(f"{root}/_manifest").collect()} == set(kept)


def test_only_edges_between_loops_are_searched_for_cycles(spark, tmp_path):
    loops = [(1, 2), (2, 1), (2, 5), (5, 6), (6, 5), (9, 9)]
    chains = [(10, 1), (11, 10), (6, 20), (20, 21), (30, 31)]
    edges = spark.createDataFrame(loops + chains, "child long, parent long")
    left = H.looping_edges(edges, Stager(str(tmp_path)))
    assert sorted(map(tuple, left.collect())) == sorted(loops)
    assert H.looping_edges(edges.where("child >= 10"), Stager(str(tmp_path))).isEmpty()


def test_named_absences_of_a_period(spark):
    staff = spark.createDataFrame([(1, "A", "B"), (2, "C", "D")], "staff_id long, first_name string, last_name string")
    days = [(1, dt.date(2025, 1, 1)), (1, dt.date(2025, 2, 1)), (2, dt.date(2025, 2, 1)), (2, dt.date(2025, 2, 28))]
    att = spark.createDataFrame([(s, d, "ABSENT") for s, d in days], "staff_id long, work_date date, status string")
    named = lambda **period: [r.staff_id for r in R.repeated_absence_named(att, staff, **period).collect()]
    assert named() == [1, 2]
    assert named(since="2025-02-01", until="2025-02-28") == [2]
