"""Spatial search, bill totals, limits, identities, sampling and sources on small built inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from keelson.operators import bills as B
from keelson.operators.identity import assign_identity
from keelson.operators.running import running_sum_before
from keelson.operators.totals import gate_attendance
from keelson.sources import SCHEMAS


def bill_events(spark, rows):
    return spark.createDataFrame(
        [(seq, b, op, item, bill, None if amt is None else Decimal(amt), dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq))
         for seq, b, op, item, bill, amt in rows],
        SCHEMAS["bill_events"],
    )


BILL_ROWS = [
    (1, 1, "INSERT", 100, 1, "10"), (2, 1, "INSERT", 101, 1, "20"), (3, 1, "INSERT", 102, 2, "5"),
    (4, 1, "INSERT", 103, 3, "7"), (5, 1, "INSERT", 104, 4, "9"),
    (6, 2, "UPDATE", 101, 2, "20"), (7, 2, "DELETE", 103, 3, None),
    (7, 2, "DELETE", 103, 3, None),  # delivered twice
    (8, 3, "DELETE", 555, 9, None),  # unknown item: nothing happens
    (9, 3, "UPDATE", 556, 5, None),  # unknown item with no amount: created
]


def test_bill_audit_trace(spark):
    audit = {(r["batch_id"], r["bill_id"]): (r["old_total"], r["new_total"]) for r in B.bill_audit(bill_events(spark, BILL_ROWS)).collect()}
    assert audit[(2, 1)] == (Decimal("30.00"), Decimal("10.00"))
    assert audit[(2, 2)] == (Decimal("5.00"), Decimal("25.00"))
    assert audit[(2, 3)] == (Decimal("7.00"), Decimal("0.00"))
    assert (2, 4) not in audit and (3, 9) not in audit
    assert audit[(3, 5)] == (Decimal("0.00"), Decimal("0.00"))


def test_bill_totals_incremental_equals_once(spark):
    events = bill_events(spark, BILL_ROWS)
    _, once = B.refresh_bill_totals(None, None, events)
    items, totals = None, None
    for lo, hi in ((0, 3), (3, 7), (7, 100)):
        part = events.where((F.col("event_seq") > lo) & (F.col("event_seq") <= hi))
        items, totals = B.refresh_bill_totals(totals, items, part)
        items, totals = items.cache(), totals.cache()
    want = {tuple(r) for r in once.collect()}
    assert {tuple(r) for r in totals.collect()} == want
    assert want == {(1, Decimal("10.00"), 1), (2, Decimal("25.00"), 2), (3, Decimal("0.00"), 0),
                    (4, Decimal("9.00"), 1), (9, Decimal("0.00"), 0), (5, Decimal("0.00"), 1)}


def gate_model(rows, staff_ids, threshold):
    valid_status = {"PRESENT", "ABSENT", "LEAVE", None}
    out, counts = {}, {}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][5], rows[i][0]))
    for i in order:
        aid, sid, _, status, _, _ = rows[i]
        if sid is None or sid not in staff_ids or status not in valid_status:
            out[i] = "invalid"
        elif threshold is not None and counts.get(sid, 0) >= threshold:
            out[i] = "rejected"
        else:
            out[i] = "admitted"
            counts[sid] = counts.get(sid, 0) + (status == "ABSENT")
    return sorted((rows[i][0], rows[i][1], v) for i, v in out.items())


def test_gate_matches_row_by_row_model(spark):
    rng = random.Random(3)
    staff_ids = {1, 2, 3}
    rows = []
    for aid in range(400):
        sid = rng.choice([1, 1, 1, 1, 2, 3, 7, None])
        status = rng.choice(["ABSENT", "ABSENT", "PRESENT", "LEAVE", None, "Absent", " ABSENT"])
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        rows.append((aid, sid, ts.date(), status, 8, ts))
    rows += rows[:20]  # exact repeats
    staff = spark.createDataFrame([(s, "a", "b", "r", None, None, None, True, None, None) for s in staff_ids], SCHEMAS["staff"])
    att = spark.createDataFrame(rows, SCHEMAS["attendance"])
    for threshold in (None, 1, 5, 40):
        limits = spark.createDataFrame(
            [("MAX_ABSENCE", threshold, "Y"), ("max_absence", 1, "y")], SCHEMAS["business_limits"]
        )
        got = gate_attendance(att, staff, limits, chunk=F.date_trunc("hour", "recorded_at"))
        got = sorted((r["attendance_id"], r["staff_id"], r["verdict"]) for r in got.collect())
        assert got == gate_model(rows, staff_ids, threshold)


def test_running_sum_equals_plain_window(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(rng.choice([1, 2, 2, 2]), i, rng.randrange(3)) for i in range(300)], "k bigint, t bigint, v bigint")
    got = running_sum_before(df, ["k"], F.floor(F.col("t") / 17), [F.col("t")], F.col("v"), "before")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert sorted(map(tuple, got.select("k", "t", "before").collect())) == sorted(map(tuple, want.select("k", "t", "before").collect()))


def test_assign_identity_dense_in_order(spark, tmp_dir):
    rng = random.Random(11)
    rows = [(rng.randrange(50), rng.randrange(1000)) for _ in range(500)]
    rows += rows[:30]
    df = spark.createDataFrame(rows, "issued bigint, id bigint").repartition(5)
    out = assign_identity(df, "seq_no", ["issued", "id"], start=1, stage_path=f"{tmp_dir}/s", partitions=4).collect()
    seqs = sorted(r["seq_no"] for r in out)
    assert seqs == list(range(1, len(rows) + 1))
    ordered = [(r["issued"], r["id"]) for r in sorted(out, key=lambda r: r["seq_no"])]
    assert ordered == sorted(rows)


def test_bill_audit_chunking_does_not_change_result(spark):
    events = bill_events(spark, BILL_ROWS)
    whole = sorted(map(tuple, B.bill_audit(events).collect()))
    for chunk in (1, 2, 3):
        assert sorted(map(tuple, B.bill_audit(events, seq_chunk=chunk).collect())) == whole


def test_previous_in_key_equals_plain_lag(spark):
    from keelson.operators.running import previous_in_key

    rng = random.Random(8)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i * 3 + rng.randrange(3), rng.choice(["a", "b", None])) for i in range(400)]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v string")
    w = Window.partitionBy("k").orderBy("seq")
    want = sorted(map(tuple, df.select("k", "seq", F.lag("v").over(w).alias("p"), F.lag("seq").over(w).alias("ps")).collect()), key=repr)
    for chunk in (1, 5, 64, 10_000):
        got = previous_in_key(df, ["k"], F.floor(F.col("seq") / chunk), "seq", ["v", "seq"], "prev_")
        assert sorted(map(tuple, got.select("k", "seq", "prev_v", "prev_seq").collect()), key=repr) == want
