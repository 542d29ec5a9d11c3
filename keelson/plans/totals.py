"""Derived totals with an audit trail, and table-driven limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import bills as B
from keelson.operators import totals as T
from keelson.plans._io import Tables, lasting_log, new_run
from keelson.sources import append, write_split, write_version

RECALC_ATTENDANCE_PAY_SQL = """
SELECT st.staff_id, count(a.staff_id) AS present_rows,
       CAST(greatest(1, count(a.staff_id) * 1000) AS DECIMAL(18,2)) AS total_pay
FROM staff st LEFT JOIN attendance a ON a.staff_id = st.staff_id AND a.status = 'PRESENT'
GROUP BY st.staff_id
"""

PAYROLL_AUDIT_SQL = """
WITH c AS (
  SELECT st.staff_id,
    count(a.staff_id) FILTER (WHERE a.recorded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS b,
    count(a.staff_id) AS n
  FROM staff st LEFT JOIN attendance a ON a.staff_id = st.staff_id AND a.status = 'PRESENT' GROUP BY st.staff_id)
SELECT CAST(sum(greatest(1, b * 1000)) AS DECIMAL(28,2)) AS bef_total,
       CAST(sum(greatest(1, n * 1000)) AS DECIMAL(28,2)) AS aft_total,
       TIMESTAMP '2026-01-01 00:00:00' AS changed_at, 'ALL' AS key_col
FROM c
"""

LIMIT_ALERT_SQL = """
WITH t AS (SELECT max(threshold) AS th FROM business_limits WHERE rule_key = 'MAX_ABSENCE' AND active = 'Y'),
c AS (SELECT st.staff_id, count(a.staff_id) AS absences
      FROM staff st LEFT JOIN attendance a ON a.staff_id = st.staff_id AND a.status = 'ABSENT' GROUP BY st.staff_id)
SELECT c.staff_id, c.absences, c.absences >= t.th AS alert FROM c, t
"""

SHOULD_ALERT_SQL = """
WITH t AS (SELECT max(threshold) AS th FROM business_limits WHERE rule_key = 'MAX_ABSENCE' AND active = 'Y'),
c AS (SELECT st.staff_id, count(a.staff_id) AS absences
      FROM staff st LEFT JOIN attendance a ON a.staff_id = st.staff_id AND a.status = 'ABSENT' GROUP BY st.staff_id)
SELECT c.staff_id, c.absences >= t.th AS should_alert FROM c, t
"""

ACTIVE_RULE_JOIN_SQL = """
SELECT a.attendance_id, a.staff_id, b.rule_key, b.threshold
FROM attendance a, business_limits b WHERE a.status = 'ABSENT' AND b.active = 'Y'
"""

LIMIT_GATE_SQL = """
WITH t AS (SELECT max(threshold) AS th FROM business_limits WHERE rule_key = 'MAX_ABSENCE' AND active = 'Y'),
v AS (SELECT a.*, (a.staff_id IS NOT NULL AND (a.status IS NULL OR a.status IN ('PRESENT', 'ABSENT', 'LEAVE'))
                  AND a.staff_id IN (SELECT staff_id FROM staff)) AS ok FROM attendance a),
r AS (SELECT attendance_id, staff_id, coalesce(count(*) FILTER (WHERE status = 'ABSENT') OVER (
        PARTITION BY staff_id ORDER BY recorded_at, attendance_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM v WHERE ok)
SELECT attendance_id, staff_id, CASE WHEN t.th IS NOT NULL AND before >= t.th THEN 'rejected' ELSE 'admitted' END AS verdict
FROM r, t
UNION ALL SELECT attendance_id, staff_id, 'invalid' FROM v WHERE NOT coalesce(ok, false)
"""

RECALC_BILL_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM bill_events),
last AS (SELECT item_id, r.op, r.bill_id, r.amount FROM (
           SELECT item_id, arg_max({'op': op, 'bill_id': bill_id, 'amount': amount}, event_seq) AS r
           FROM e GROUP BY item_id)),
bills AS (SELECT DISTINCT bill_id FROM e)
SELECT b.bill_id, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(22,2)) AS total, count(l.item_id) AS item_count
FROM bills b LEFT JOIN last l ON l.bill_id = b.bill_id AND l.op <> 'DELETE' GROUP BY b.bill_id
"""


def recalc_attendance_pay(spark: SparkSession, base: str, rate: int = 1000, floor: int = 1) -> DataFrame:
    """Recompute each employee's pay from PRESENT rows and write the refreshed pay table."""
    t = Tables(spark, base)
    pay = T.attendance_pay(t.staff, t.attendance, rate, floor)
    return write_version(pay, f"{new_run(spark, 'recalc_attendance_pay')}/pay")


def payroll_audit(spark: SparkSession, base: str, cutoff: str = "2025-01-01 00:00:00Z",
                  as_of: str = "2026-01-01 00:00:00Z", log: str | None = None) -> DataFrame:
    """One audit row: grand total pay before (rows recorded before ``cutoff``) and after all rows.

    Both states are written as pay tables of their own, so the before state
    stays readable, and the totals are taken from them.  The row is appended
    to the audit log in the folder ``log`` (by default one in the work area
    that all runs share); only this run's row is returned.
    """
    t = Tables(spark, base)
    root = new_run(spark, "payroll_audit")
    before_pay = T.attendance_pay(t.staff, t.attendance.where(F.col("recorded_at") < F.lit(cutoff).cast("timestamp")))
    before = write_version(before_pay, f"{root}/pay_before")
    after = write_version(T.attendance_pay(t.staff, t.attendance), f"{root}/pay")
    row = T.audit_row(T.grand_total(before), T.grand_total(after), F.lit(as_of).cast("timestamp"))
    row = write_version(row, f"{root}/payroll_audit")
    append(row, log or lasting_log(spark, "payroll_audit"))
    return row


def limit_alert(spark: SparkSession, base: str) -> DataFrame:
    """Per employee: absences and whether they reach the active absence limit."""
    t = Tables(spark, base)
    return T.limit_alert(t.staff, t.attendance, t.business_limits)


def active_rule_join(spark: SparkSession, base: str) -> DataFrame:
    """Every absence row paired with every active business rule."""
    t = Tables(spark, base)
    return T.active_rule_pairs(t.attendance, t.business_limits)


def limit_gate(spark: SparkSession, base: str) -> DataFrame:
    """Admit attendance rows in arrival order against the active absence limit.

    The rows are written once, partitioned by verdict: ``verdict=admitted``
    is the stored attendance table, ``verdict=rejected`` and
    ``verdict=invalid`` hold the refused rows with their verdict.
    """
    t = Tables(spark, base)
    path = f"{new_run(spark, 'limit_gate')}/attendance_gated"
    write_split(T.gate_attendance(t.attendance, t.staff, t.business_limits), path, "verdict")
    return spark.read.parquet(path).select("attendance_id", "staff_id", "verdict")


def register_should_alert(spark: SparkSession, attendance: DataFrame, limits: DataFrame,
                          name: str = "should_alert", rule_key: str = "MAX_ABSENCE") -> None:
    """Register SQL function ``name(emp BIGINT) -> BOOLEAN``: has the employee reached the limit?

    True when the employee's exactly-ABSENT rows reach the threshold of the
    active rule, false below it, NULL when there is no usable rule.  Called
    over a table, Spark decorrelates the subqueries into one aggregate join.
    """
    att_view, lim_view = f"{name}__attendance", f"{name}__limits"
    attendance.createOrReplaceTempView(att_view)
    limits.createOrReplaceTempView(lim_view)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(emp BIGINT) RETURNS BOOLEAN
        RETURN (SELECT count(*) FROM {att_view} a WHERE a.staff_id = emp AND a.status = 'ABSENT')
             >= (SELECT max(threshold) FROM {lim_view} r
                 WHERE r.rule_key = '{rule_key}' AND r.active = 'Y' AND r.threshold IS NOT NULL)
        """
    )


def should_alert(spark: SparkSession, base: str) -> DataFrame:
    """Register the ``should_alert`` SQL function and apply it to every staff row."""
    t = Tables(spark, base)
    register_should_alert(spark, t.attendance, t.business_limits)
    t.staff.createOrReplaceTempView("should_alert__staff")
    return spark.sql("SELECT staff_id, should_alert(staff_id) AS should_alert FROM should_alert__staff")


def recalc_bill_totals(spark: SparkSession, base: str) -> DataFrame:
    """Bill totals from the bill-item change feed; only touched bills are re-summed.

    Starting from an empty state, the whole feed is one increment; the item
    state and the totals are written as new versions.
    """
    events = Tables(spark, base).bill_events
    root = new_run(spark, "recalc_bill_totals")
    items, totals = B.refresh_bill_totals(None, None, events)
    write_version(items, f"{root}/bill_items")
    return write_version(totals, f"{root}/bill_totals")


def bill_audit(spark: SparkSession, base: str, log: str | None = None) -> DataFrame:
    """Per change batch, each touched bill's total before and after it.

    The rows are appended to the audit log in the folder ``log`` (by default
    one in the work area that all runs share); only this run's are returned.
    """
    audit = write_version(B.bill_audit(Tables(spark, base).bill_events), f"{new_run(spark, 'bill_audit')}/bill_audit")
    append(audit, log or lasting_log(spark, "bill_audit"))
    return audit
