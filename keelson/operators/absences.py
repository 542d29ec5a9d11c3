"""Time away from work: spells of absence, and how many people of a department are away at once."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weekdays_before(day: Column) -> Column:
    """Weekdays from Monday 1969-12-29 up to, but not including, a date."""
    days = F.unix_date(day) + 3
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def absence_spells(days: DataFrame) -> DataFrame:
    """Unbroken spells of the absent days ``(staff_id, work_date)``, one row per person and date.

    Two absent days belong together when no weekday lies between them that
    isn't absent itself; weekends never break a spell.  The windows hold one
    row per absent date of a person, which the calendar bounds.
    """
    ordered = Window.partitionBy("staff_id").orderBy("work_date")
    last = F.lag("work_date").over(ordered)
    breaks = F.when(last.isNull() | (weekdays_before(F.col("work_date")) > weekdays_before(F.date_add(last, 1))), 1).otherwise(0)
    numbered = days.select("staff_id", "work_date", breaks.alias("breaks")).withColumn("spell", F.sum("breaks").over(ordered))
    return numbered.groupBy("staff_id", "spell").agg(
        F.min("work_date").alias("first_day"), F.max("work_date").alias("last_day"), F.count(F.lit(1)).alias("absent_days")
    ).drop("spell")


def merged_intervals(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The dates that each key's intervals cover, as intervals that don't overlap.

    Intervals with equal starts are folded first, so a key's window holds one
    row per start date, however many rows the key has.
    """
    folded = df.groupBy(key, start).agg(F.max(end).alias(end))
    ordered = Window.partitionBy(key).orderBy(start)
    reached = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    # The part up to the latest end so far is covered already.
    return folded.withColumn(start, F.greatest(F.col(start), F.date_add(reached, 1))).where(F.col(start) <= F.col(end))


def leave_peaks(leave: DataFrame, staff: DataFrame) -> DataFrame:
    """Per department with approved leave, the most people away on one date and the first such date.

    Each person's leave is merged first.  What remains are two events per
    interval, one more person away from its start and one less after its end,
    summed per department and date; a running sum over those dates gives the
    numbers without listing the days between.
    """
    members = staff.where(F.col("dept_id").isNotNull()).select("staff_id", "dept_id")
    counted = leave.where((F.col("status") == "Approved") & (F.col("end_date") >= F.col("start_date")))
    away = merged_intervals(counted, "staff_id", "start_date", "end_date").join(members.distinct(), "staff_id")
    event = lambda date, step: F.struct(date.alias("date"), F.lit(step).cast("long").alias("step"))
    steps = away.select("dept_id", F.inline(F.array(
        event(F.col("start_date"), 1), event(F.date_add("end_date", 1), -1)))).groupBy("dept_id", "date").agg(F.sum("step").alias("step"))
    running = steps.select("dept_id", "date", F.sum("step").over(Window.partitionBy("dept_id").orderBy("date")).alias("away"))
    peaks = running.groupBy("dept_id").agg(F.max(F.struct("away", (-F.unix_date("date")).alias("soonest"))).alias("peak"))
    heads = members.groupBy("dept_id").agg(F.count(F.lit(1)).alias("headcount"))
    return peaks.join(heads, "dept_id").select(
        "dept_id", "headcount", F.col("peak.away").alias("peak_away"),
        F.date_from_unix_date((-F.col("peak.soonest")).cast("int")).alias("peak_date"))


def decide_requests(leave: DataFrame, limit: int | None) -> DataFrame:
    """``(leave_id, staff_id, status)`` of pending requests, decided in the order they were made.

    A request is approved when the person's distinct days of approved leave,
    its own included, stay within ``limit`` in every calendar year it touches;
    without a limit all are.  Requests that cover no date stay pending.  Each
    decision depends on the last, so a person's requests pass one by one, from
    sorted rows; only the days taken so far are held in memory.
    """
    covers = F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(False))
    taken = merged_intervals(leave.where((F.col("status") == "Approved") & covers), "staff_id", "start_date", "end_date").select(
        "staff_id", F.lit(None).cast("timestamp").alias("requested_at"), F.lit(None).cast("long").alias("leave_id"), "start_date", "end_date")
    asked = leave.where(F.col("status") == "Pending").select("staff_id", "requested_at", "leave_id", "start_date", "end_date").distinct()
    order = ["staff_id", F.col("leave_id").isNotNull(), "requested_at", "leave_id"]
    rows = asked.where(covers).unionByName(taken).repartition("staff_id").sortWithinPartitions(*order)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        person, days, per_year = None, set(), Counter()
        for batch in batches:
            out = []
            for staff_id, leave_id, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if staff_id != person:
                    person, days, per_year = staff_id, set(), Counter()
                new = [d for d in range(start.toordinal(), end.toordinal() + 1) if d not in days]
                more = Counter(dt.date.fromordinal(d).year for d in new)
                touched = range(start.year, end.year + 1)
                fits = leave_id is None or limit is None or all(per_year[y] + more[y] <= limit for y in touched)
                if fits:
                    days.update(new)
                    per_year += more
                if leave_id is not None:
                    out.append((leave_id, staff_id, "Approved" if fits else "Rejected"))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["leave_id", "staff_id", "status"])

    decided = rows.select("staff_id", "leave_id", "start_date", "end_date").mapInArrow(decide, "leave_id long, staff_id long, status string")
    return decided.unionByName(asked.where(~covers).select("leave_id", "staff_id", F.lit("Pending").alias("status")))


#: Leave types and words that name them.
LEAVE_TYPES = {
    "sick": ["sick", "medical", "病假"], "parental": ["parental", "maternity", "paternity"], "bereavement": ["bereavement", "funeral"],
    "study": ["study", "exam"], "civic": ["jury"], "business": ["conference"], "family": ["family event", "moving"],
    "annual": ["annual", "holiday", "vacation", "urlaub"],
}


def leave_type(reason: Column) -> Column:
    """The type of leave that a free-text reason names: ``unstated`` without any text, ``other`` without a known word.

    Reasons begin with what matters, so the earliest known word decides.
    """
    text = F.lower(F.trim(reason))
    places = [F.struct(F.instr(text, word).alias("at"), F.lit(kind).alias("kind")) for kind, words in LEAVE_TYPES.items() for word in words]
    found = F.array_min(F.filter(F.array(*places), lambda p: p["at"] > 0))["kind"]
    return F.when(F.coalesce(text, F.lit("")).isin("", "n/a"), F.lit("unstated")).otherwise(F.coalesce(found, F.lit("other")))
