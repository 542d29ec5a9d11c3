"""Hospital bill totals maintained from a bill-item change feed.

An item's state after a set of events is its last event (highest
``event_seq``): INSERT or UPDATE leave it live on that event's bill with
that amount, DELETE removes it.  Totals are re-summed only for the bills an
event touched, and the audit trail is built from per-event deltas, so no task
ever replays a whole bill's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.running import previous_in_key, running_sum_before

TOTAL_TYPE = "decimal(22,2)"
ITEM_STATE_DDL = "item_id bigint, event_seq bigint, live boolean, bill_id bigint, amount decimal(12,2)"


def item_state(events: DataFrame) -> DataFrame:
    """Last state of each item: ``(item_id, event_seq, live, bill_id, amount)``.

    Copies of an event share its ``event_seq``, so the maximum ignores them.
    """
    return events.groupBy("item_id").agg(
        F.max_by(F.struct("event_seq", "op", "bill_id", "amount"), "event_seq").alias("__s")
    ).select(
        "item_id",
        F.col("__s.event_seq").alias("event_seq"),
        (F.col("__s.op") != F.lit("DELETE")).alias("live"),
        F.col("__s.bill_id").alias("bill_id"),
        F.col("__s.amount").alias("amount"),
    )


def merge_item_state(current: DataFrame, events: DataFrame) -> DataFrame:
    """Apply new events to a stored item state; a later ``event_seq`` always wins."""
    new = item_state(events)
    both = current.unionByName(new)
    return item_state(
        both.select("item_id", "event_seq", F.when(F.col("live"), F.lit("UPDATE")).otherwise(F.lit("DELETE")).alias("op"),
                    "bill_id", "amount")
    )


def bill_totals(items: DataFrame, bills: DataFrame) -> DataFrame:
    """Totals for the bills in ``bills`` (one column ``bill_id``): live item sum (0 if none) and count."""
    live = items.where(F.col("live")).join(bills, "bill_id", "left_semi").groupBy("bill_id").agg(
        F.sum("amount").alias("__sum"), F.count(F.lit(1)).alias("__n")
    )
    return bills.join(live, "bill_id", "left").select(
        "bill_id",
        F.coalesce(F.col("__sum"), F.lit(0)).cast(TOTAL_TYPE).alias("total"),
        F.coalesce(F.col("__n"), F.lit(0).cast("bigint")).alias("item_count"),
    )


def touched_bills(events: DataFrame, previous_items: DataFrame | None = None) -> DataFrame:
    """Bills named by new events, plus the bills their items were on before them."""
    named = events.select("bill_id")
    if previous_items is not None:
        prior = previous_items.where(F.col("live")).join(events.select("item_id").distinct(), "item_id", "left_semi").select("bill_id")
        named = named.unionByName(prior)
    return named.where(F.col("bill_id").isNotNull()).distinct()


def adjusted_totals(totals: DataFrame, before: DataFrame, after: DataFrame, bills: DataFrame) -> DataFrame:
    """``(bill_id, total, item_count, old_total)`` for ``bills``, from their stored ``totals`` and the items that changed.

    ``before`` and ``after`` hold the states of the changed items.
    """
    sides = [items.where("live").select("bill_id", (F.coalesce("amount", F.lit(0)) * sign).alias("amount"), F.lit(sign).alias("n"))
             for items, sign in ((before, -1), (after, 1))]
    moved = sides[0].unionByName(sides[1]).groupBy("bill_id").agg(F.sum("amount").alias("moved"), F.sum("n").alias("n"))
    zero, old = F.lit(0), F.coalesce("total", F.lit(0))
    return bills.join(totals, "bill_id", "left").join(moved, "bill_id", "left").select(
        "bill_id", (old + F.coalesce("moved", zero)).cast(TOTAL_TYPE).alias("total"),
        (F.coalesce("item_count", zero) + F.coalesce("n", zero)).cast("long").alias("item_count"), old.cast(TOTAL_TYPE).alias("old_total"))


def refresh_bill_totals(totals: DataFrame | None, items: DataFrame | None, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Incremental step: new item state and totals with only the touched bills re-summed."""
    spark = events.sparkSession
    if items is None:
        items = spark.createDataFrame([], ITEM_STATE_DDL)
    new_items = merge_item_state(items, events)
    touched = touched_bills(events, items)
    fresh = bill_totals(new_items, touched)
    if totals is None:
        return new_items, fresh
    kept = totals.join(touched, "bill_id", "left_anti")
    return new_items, kept.unionByName(fresh)


def event_deltas(events: DataFrame, seq_chunk: int = 1 << 20) -> DataFrame:
    """Per event, its effect on bill totals: ``(batch_id, event_seq, bill_id, delta)`` rows.

    Each event looks up the item's previous event (chunked by sequence
    number, so an item with a huge history still spreads over tasks).  It
    removes the old amount from the bill the item was on, if the item was
    live, and adds the new amount to its new bill unless it is a DELETE;
    either side is a touched bill even when its delta is 0.  Copies of an
    event share its ``event_seq`` and are dropped first.
    """
    ev = events.dropDuplicates(["event_seq"]).select("batch_id", "event_seq", "item_id", "op", "bill_id", "amount")
    prev = previous_in_key(
        ev, ["item_id"], F.floor(F.col("event_seq") / F.lit(seq_chunk)), "event_seq", ["op", "bill_id", "amount"], "__p"
    ).withColumnRenamed("__pbill_id", "__pbill")
    was_live = F.col("__pop").isNotNull() & (F.col("__pop") != F.lit("DELETE"))
    zero = F.lit(0).cast("decimal(12,2)")
    out_side = prev.where(was_live).select(
        "batch_id", "event_seq", F.col("__pbill").alias("bill_id"), (-F.coalesce(F.col("__pamount"), zero)).alias("delta")
    )
    in_side = prev.where(F.col("op") != F.lit("DELETE")).select(
        "batch_id", "event_seq", "bill_id", F.coalesce(F.col("amount"), zero).alias("delta")
    )
    return out_side.unionByName(in_side)


def bill_audit(events: DataFrame, seq_chunk: int = 1 << 20) -> DataFrame:
    """Per (batch, touched bill): the bill's total just before and just after the batch.

    Batches apply in order of their smallest ``event_seq``.  The old total is
    a running sum of the earlier batches' deltas on that bill, computed in
    chunks of ``seq_chunk`` sequence numbers so a hot bill is not one task.
    """
    deltas = event_deltas(events, seq_chunk)
    order = events.groupBy("batch_id").agg(F.min("event_seq").alias("__first"))
    per_batch = (
        deltas.groupBy("batch_id", "bill_id").agg(F.sum("delta").alias("__delta")).join(order, "batch_id")
    )
    with_before = running_sum_before(
        per_batch,
        ["bill_id"],
        F.floor(F.col("__first") / F.lit(seq_chunk)),
        [F.col("__first"), F.col("batch_id")],
        F.col("__delta"),
        "__before",
    )
    return with_before.select(
        "batch_id",
        "bill_id",
        F.col("__before").cast(TOTAL_TYPE).alias("old_total"),
        (F.col("__before") + F.col("__delta")).cast(TOTAL_TYPE).alias("new_total"),
    )
