"""Approximate queries within their error bounds, and the bill audit against a replay of the feed."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest

from keelson.plans import totals
from tests.conftest import data_root, duck

FOLDERS = ["sf0.01", "odd"]


def replay_audit(events):
    """Apply events batch by batch in plain Python; record each touched bill's totals."""
    by_seq = {}
    for e in events:
        by_seq[e[0]] = e
    ordered = sorted(by_seq.values(), key=lambda e: e[0])
    batches = {}
    for e in ordered:
        batches.setdefault(e[1], []).append(e)
    items, out = {}, {}

    def total(bill):
        return sum((a for b, a in items.values() if b == bill and a is not None), Decimal("0"))

    for batch_id in sorted(batches, key=lambda b: batches[b][0][0]):
        touched = []
        for seq, _, op, item, bill, amount in batches[batch_id]:
            if item in items:
                touched.append(items[item][0])
            if op == "DELETE":
                items.pop(item, None)
            else:
                items[item] = (bill, amount)
                touched.append(bill)
        for b in dict.fromkeys(touched):
            old = out.get(("__current", b), Decimal("0"))
            new = total(b)
            out[(batch_id, b)] = (old, new)
            out[("__current", b)] = new
    return {k: v for k, v in out.items() if k[0] != "__current"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_bill_audit_matches_replay(spark, folder):
    base = os.path.join(data_root(), folder)
    events = duck(base).execute("SELECT event_seq, batch_id, op, item_id, bill_id, amount FROM bill_events").fetchall()
    got = {(r["batch_id"], r["bill_id"]): (r["old_total"], r["new_total"]) for r in totals.bill_audit(spark, base).collect()}
    assert got == replay_audit(events)
