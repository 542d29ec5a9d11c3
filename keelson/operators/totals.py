"""Derived totals with an audit trail, and table-driven business limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import active_threshold
from keelson.operators.integrity import attendance_rules, verdict
from keelson.operators.reports import ABSENT, PRESENT
from keelson.operators.spread import PART, busy_keys, look_up

PAY_TYPE = "decimal(18,2)"


def attendance_pay(staff: DataFrame, attendance: DataFrame, rate: int = 1000, floor: int | None = 1) -> DataFrame:
    """Per staff row: rows marked exactly PRESENT and pay ``greatest(floor, rows * rate)``.

    Rows are counted, not days; a staff member without attendance has 0 rows.
    ``floor=None`` gives plain ``rows * rate``.
    """
    present = (
        attendance.where((F.col("status") == F.lit(PRESENT)) & F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return pay_from_counts(staff.select("staff_id").join(present, "staff_id", "left"), "__n", rate, floor)


def pay_from_counts(df: DataFrame, count_col: str, rate: int, floor: int | None) -> DataFrame:
    rows = F.coalesce(F.col(count_col), F.lit(0).cast("bigint"))
    pay = rows * F.lit(rate)
    if floor is not None:
        pay = F.greatest(F.lit(floor).cast("bigint"), pay)
    return df.select("staff_id", rows.alias("present_rows"), pay.cast(PAY_TYPE).alias("total_pay"))


def grand_total(pay: DataFrame, column: str = "total_pay", out_type: str = "decimal(28,2)") -> DataFrame:
    """One row: the sum of ``column``, NULL on empty input."""
    return pay.agg(F.sum(column).cast(out_type).alias("total"))


def payroll_audit(staff: DataFrame, attendance: DataFrame, cutoff: str, as_of: str, rate: int = 1000,
                  floor: int | None = 1) -> DataFrame:
    """One audit row: grand total pay before (rows recorded before ``cutoff``) and after (all rows).

    Both states come from one pass over attendance: each staff row gets its
    PRESENT count before the cutoff and in total.
    """
    present = (
        attendance.where((F.col("status") == F.lit(PRESENT)) & F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(
            F.count_if(F.col("recorded_at") < F.lit(cutoff).cast("timestamp")).alias("__before"),
            F.count(F.lit(1)).alias("__after"),
        )
    )
    per_staff = staff.select("staff_id").join(present, "staff_id", "left")

    def pay(c: str) -> Column:
        rows = F.coalesce(F.col(c), F.lit(0).cast("bigint")) * F.lit(rate)
        return (F.greatest(F.lit(floor).cast("bigint"), rows) if floor is not None else rows).cast(PAY_TYPE)

    return per_staff.agg(
        F.sum(pay("__before")).cast("decimal(28,2)").alias("bef_total"),
        F.sum(pay("__after")).cast("decimal(28,2)").alias("aft_total"),
    ).select("bef_total", "aft_total", F.lit(as_of).cast("timestamp").alias("changed_at"), F.lit("ALL").alias("key_col"))


def audit_row(before_total: DataFrame, after_total: DataFrame, as_of: Column, key: str = "ALL") -> DataFrame:
    """One audit row from two one-row totals, each read as a scalar subquery."""
    spark = before_total.sparkSession
    return spark.range(1).select(
        before_total.select("total").scalar().alias("bef_total"),
        after_total.select("total").scalar().alias("aft_total"),
        as_of.alias("changed_at"),
        F.lit(key).alias("key_col"),
    )


def threshold_value(limits: DataFrame, rule_key: str = "MAX_ABSENCE") -> Column:
    """The usable threshold of a rule as a scalar subquery column (NULL when there is none)."""
    return active_threshold(limits, rule_key).agg(F.max("threshold")).scalar()


def limit_alert(staff: DataFrame, attendance: DataFrame, limits: DataFrame, rule_key: str = "MAX_ABSENCE") -> DataFrame:
    """Per staff row: absences and whether they reach the active limit (NULL when no usable rule)."""
    absent = (
        attendance.where((F.col("status") == F.lit(ABSENT)) & F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    n = F.coalesce(F.col("__n"), F.lit(0).cast("bigint"))
    return staff.select("staff_id").join(absent, "staff_id", "left").select(
        "staff_id", n.alias("absences"), (n >= threshold_value(limits, rule_key)).alias("alert")
    )


def active_rule_pairs(attendance: DataFrame, limits: DataFrame) -> DataFrame:
    """Every exactly-ABSENT row paired with every rule whose ``active`` is exactly ``'Y'``.

    The pairs are the result asked for; Spark picks the join by the size of the rules table.
    """
    rules = limits.where(F.col("active") == F.lit("Y")).select("rule_key", "threshold")
    absences = attendance.where(F.col("status") == F.lit(ABSENT)).select("attendance_id", "staff_id")
    return absences.crossJoin(rules).select("attendance_id", "staff_id", "rule_key", "threshold")


def limit_cutoffs(absences: DataFrame, limit: Column, span: Column, prior: DataFrame | None = None) -> DataFrame:
    """The row at which each staff member reaches ``limit``: ``(of, cutoff, copies, left)``.

    Absences are counted per ``span`` of arrival time; only those of the span
    that crosses the limit are ranked one by one.  ``cutoff`` is the row's
    ``(recorded_at, attendance_id)``, ``copies`` how often it occurs and
    ``left`` how many of these copies are still admitted.  A NULL ``cutoff``
    marks a limit reached before (``prior``).
    """
    folded = absences.groupBy("staff_id", F.struct("recorded_at", "attendance_id").alias("at"), span.alias("span")).agg(
        F.count(F.lit(1)).alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = folded.groupBy("staff_id", "span").agg(F.sum("n").alias("n")).withColumn(
        "before", before(Window.partitionBy("staff_id").orderBy("span")))
    due = limit.cast("bigint")
    if prior is not None:
        spans = spans.join(prior.select("staff_id", F.col("absences").alias("prior")), "staff_id", "left").withColumn(
            "before", F.col("before") + F.coalesce(F.col("prior"), F.lit(0)))
    crossing = spans.where((F.col("before") < due) & (F.col("before") + F.col("n") >= due)).select(
        F.col("staff_id").alias("of"), F.col("span").alias("in_span"), "before")
    inside = folded.join(crossing, (F.col("staff_id") == F.col("of")) & F.col("span").eqNullSafe(F.col("in_span")))
    ranked = inside.withColumn("seen", F.col("before") + before(Window.partitionBy("of").orderBy("at")))
    found = ranked.where((F.col("seen") < due) & (F.col("seen") + F.col("n") >= due)).select(
        "of", F.col("at").alias("cutoff"), F.col("n").alias("copies"), (due - F.col("seen")).alias("left"))
    if prior is None:
        return found
    reached = prior.where(F.col("absences") >= due).select(
        F.col("staff_id").alias("of"), F.lit(None).cast(found.schema["cutoff"].dataType).alias("cutoff"),
        F.lit(0).cast("bigint").alias("copies"), F.lit(0).cast("bigint").alias("left"))
    return found.unionByName(reached)


def gate_attendance(attendance: DataFrame, staff: DataFrame, limits: DataFrame, rule_key: str = "MAX_ABSENCE",
                    chunk: Column | None = None, prior: DataFrame | None = None) -> DataFrame:
    """Admit attendance rows in arrival order against the absence limit.

    Invalid rows (failing an attendance rule) never count.  Valid rows of a
    staff member are taken by ``recorded_at`` then ``attendance_id``; a row is
    rejected when the ABSENT rows admitted before it (``prior`` ones,
    ``(staff_id, absences)``, included) reach the threshold.  So each staff
    member has one row after which all others are refused.  It is found from
    counts per hour of arrival (``chunk``) and joined back, and no task
    holds all rows of a busy staff member.  A limit of 0 refuses every row.
    Returns every input row with ``verdict`` in admitted / rejected / invalid.
    """
    busy = busy_keys(attendance, "staff_id")

    def check(rows: DataFrame) -> DataFrame:
        return verdict(*attendance_rules(rows, staff, busy), [*attendance.columns, PART])

    limit = threshold_value(limits, rule_key)
    span = chunk if chunk is not None else F.date_trunc("hour", F.col("recorded_at"))
    absences = check(attendance.where(F.col("status") == F.lit(ABSENT))).where("accepted")
    cutoffs = limit_cutoffs(absences, limit, span, prior)
    at = F.struct("recorded_at", "attendance_id")
    split = F.col("accepted") & F.coalesce(
        (F.col("status") == F.lit(ABSENT)) & (at == F.col("cutoff")) & (F.col("copies") > F.col("left")), F.lit(False))
    refused = F.coalesce(limit <= 0, F.lit(False)) | (F.col("of").isNotNull() & (F.col("cutoff").isNull() | (at > F.col("cutoff"))))
    label = F.when(~F.col("accepted"), "invalid").when(refused, "rejected").otherwise("admitted")
    plain = look_up(check(attendance), "staff_id", cutoffs, "of", busy).where(~split).select(*attendance.columns, label.alias("verdict"))
    # Exact copies of the cutoff row are counted one by one.
    copy = F.row_number().over(Window.partitionBy("staff_id").orderBy("attendance_id"))
    copies = look_up(absences, "staff_id", cutoffs, "of", busy).where(split).withColumn("copy", copy).select(
        *attendance.columns, F.when(F.col("copy") > F.col("left"), "rejected").otherwise("admitted").alias("verdict"))
    return plain.unionByName(copies)


def admitted_absences(decided: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Per staff member: admitted ABSENT rows, added to ``prior`` counts, as ``(staff_id, absences)``."""
    new = (
        decided.where((F.col("verdict") == F.lit("admitted")) & (F.col("status") == F.lit(ABSENT)))
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    if prior is None:
        return new.select("staff_id", F.col("__n").alias("absences"))
    return prior.join(new, "staff_id", "full_outer").select(
        "staff_id",
        (F.coalesce(F.col("absences"), F.lit(0).cast("bigint")) + F.coalesce(F.col("__n"), F.lit(0).cast("bigint"))).alias("absences"),
    )
