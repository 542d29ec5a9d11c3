"""Targets by repeated resharing, and copies near them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keelson.llm import mixing
from tests.llm.conftest import SCHEMA, rows


def targets(sizes: dict) -> dict:
    """Share by weight, stop at three times the size, share the excess again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        free = [s for s in order if s not in full]
        left = sum(sizes.values()) - sum(full.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_mix(spark, stage):
    r = random.Random(3)
    texts = ["w " * r.choice([1, 5, 20, 50]) for _ in range(900)]
    data = [(i, t, None, r.choice(["a", "a", "a", "a", "b", "Z", "é", None, ""]), 0) for i, t in enumerate(texts)] + [(901, "only this", None, "tiny", 0), (902, None, None, "void", None)]
    docs = spark.createDataFrame(data, SCHEMA)
    got = mixing.mix_report(docs, stage).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(data)
    sizes: dict = {}
    for x in got:
        sizes[x.source] = sizes.get(x.source, 0) + x.size
        assert x.taken <= 3 * x.size and (x.size == 0 or x.taken % x.size == 0)
    want = targets(sizes)
    for s, size in sizes.items():
        mine = [x for x in got if x.source == s]
        assert {x.source_size for x in mine} == {size}
        assert all(abs(x.target - want[s]) < 1e-6 * (1 + want[s]) for x in mine)
        assert abs(sum(x.taken for x in mine) - want[s]) <= max(x.size for x in mine)
    again = mixing.mix_report(docs.repartition(5), stage).select("doc_id", "taken").collect()
    assert sorted(again) == sorted((x.doc_id, x.taken) for x in got)
    mixed = mixing.mix(docs, stage)
    words = mixed.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()
    assert mixed.schema == docs.schema and all(abs(x.n - want[x.source]) <= 50 for x in words)


def test_odd_rows(spark, stage):
    docs = spark.createDataFrame(rows(["a b c"] * 3 + [None, ""]) + [(1, "a b c", "en", "s0", 5)] * 40, SCHEMA)
    got = mixing.mix_report(docs, stage)
    assert got.count() == docs.count() and got.where("taken > 3 * size").isEmpty()
    assert mixing.mix(docs.withColumnRenamed("lang", "row_digest"), stage).count() > 0
    assert mixing.mix_report(docs.limit(0), stage).count() == 0 == mixing.mix(docs.limit(0), stage).count()


def test_mix_keeps_columns_with_working_names(spark, stage):
    docs = spark.createDataFrame(rows(["a b c", "d e", "f"] * 5), SCHEMA).withColumnRenamed("lang", "same_rows").withColumn("__rows", F.lit(1))
    got = mixing.mix(docs, stage)
    assert got.columns == docs.columns and got.count() > 0
