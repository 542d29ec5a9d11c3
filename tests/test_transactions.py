"""Batches of salary changes commit as a plain replay of the feed commits them."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from keelson.operators import transactions as X
from keelson.plans import changes
from tests.conftest import data_root


def replay(state: dict, feed: list) -> tuple[dict, dict]:
    """Apply ``(seq, batch, writer, op, key, value)`` in order; return the verdicts and the final state."""
    batches: dict = {}
    for row in sorted(set(feed), key=lambda r: r[0]):
        batches.setdefault(row[1], []).append(row)
    verdicts = {}
    for batch, rows in sorted(batches.items(), key=lambda b: b[1][0][0]):
        new, writers, failed = dict(state), {}, None
        for seq, _, writer, op, key, value in rows:
            if (op == "INSERT") == (key in new) or writers.get(key, {writer}) != {writer}:
                failed = seq
                break
            writers.setdefault(key, set()).add(writer)
            if op == "DELETE":
                del new[key]
            else:
                new[key] = value
        verdicts[batch] = (len(rows), failed is None, failed)
        state = new if failed is None else state
    return verdicts, state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_commits_like_a_replay(spark, tmp_dir, folder, monkeypatch):
    base = os.path.join(data_root(), folder)
    runs = []
    monkeypatch.setattr(changes, "new_run", lambda *_: runs.append(f"{tmp_dir}/run") or runs[-1])
    got = changes.commit_salary_batches(spark, base, f"{tmp_dir}/log")
    # A change without an image leaves all four columns NULL.
    feed = [(r.change_seq, r.batch_id, r.writer, r.op, r.salary_id, tuple(r.after or [None] * 4))
            for r in spark.read.parquet(f"{base}/salary_changes.parquet").collect()]
    stored = {r.salary_id: (r.staff_id, r.base_pay, r.allowances, r.deductions)
              for r in spark.read.parquet(f"{base}/salaries.parquet").collect()}
    verdicts, state = replay(stored, feed)
    assert {r.batch_id: (r.changes, r.committed, r.failed_seq) for r in got.collect()} == verdicts
    assert not all(v[1] for v in verdicts.values())
    after = spark.read.parquet(f"{runs[0]}/salaries").collect()
    assert {r.salary_id: (r.staff_id, r.base_pay, r.allowances, r.deductions) for r in after} == state
    assert len(after) == len(state)
    undone = {r.change_seq for r in spark.read.parquet(f"{tmp_dir}/log").collect()}
    assert undone == {row[0] for row in feed if not verdicts[row[1]][1]}


def test_failures_that_follow_from_one_another(spark, tmp_dir, monkeypatch):
    # Few keys, interleaved batches and many inserts and deletes: most verdicts hang on earlier ones.
    monkeypatch.setattr(X, "CHUNK", 16)
    chance = random.Random(5)
    feed = [(seq, seq // 3 + chance.randrange(3), chance.choice(["a", "a", "a", "a", None]),
             chance.choice(["INSERT", "UPDATE", "DELETE"]), chance.randrange(12), seq) for seq in range(300)]
    rows = spark.createDataFrame(feed, "change_seq long, batch_id long, writer string, op string, salary_id long, after long")
    stored = spark.range(6).withColumnRenamed("id", "salary_id")
    verdicts, state = replay({k: -1 for k in range(6)}, feed)
    judged = X.judge_batches(rows, stored, f"{tmp_dir}/judged")
    assert {r.batch_id: (r.changes, r.committed, r.failed_seq) for r in judged.collect()} == verdicts
    assert 10 < sum(v[1] for v in verdicts.values()) < len(verdicts) - 10
    last = {r.salary_id: r.after for r in X.last_committed(rows, judged).where(F.col("op") != "DELETE").collect()}
    assert last == {k: v for k, v in state.items() if v >= 0}


def test_empty_feed(spark, tmp_dir):
    rows = spark.createDataFrame([], "change_seq long, batch_id long, writer string, op string, salary_id long, after long")
    assert X.judge_batches(rows, spark.range(3).withColumnRenamed("id", "salary_id"), f"{tmp_dir}/judged").isEmpty()
