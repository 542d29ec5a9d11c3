"""Held-out accuracy of the toxicity model."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keelson.llm import jobs, toxicity
from keelson.sources import read_table
from tests.conftest import data_root
from tests.llm.conftest import SCHEMA, prose, rows


def test_held_out_accuracy(spark):
    base = os.path.join(data_root(), "sf0.1")
    scored = jobs.toxicity_scores(spark, base).join(read_table(spark, base, "labels"), "doc_id").where("held_out").toPandas()
    toxic, clean = scored[scored.toxic == 1].score.values, scored[scored.toxic == 0].score.values
    assert (toxic[:, None] > clean[None]).mean() > 0.95
    assert (toxic >= 0.5).mean() > 0.7 and (clean >= 0.5).mean() < 0.02


def test_odd_rows(spark):
    docs = spark.createDataFrame(rows([None, "", prose(1, 5), prose(2, 9000)]), SCHEMA).withColumnRenamed("lang", "toxicity")
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = toxicity.score(docs, model).select("doc_id", F.col("toxicity")).collect()
    assert len(got) == 4 and all(0 <= r.toxicity <= 1 for r in got)
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels.limit(0))).count() == 0
