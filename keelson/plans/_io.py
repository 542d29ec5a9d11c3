"""Shared job plumbing: table loading and run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.session import run_dir, work_root
from keelson.sources import read_table


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).staff``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def lasting_log(spark: SparkSession, name: str) -> str:
    """The folder of a log in the shared work area that every run appends to."""
    return f"{work_root(spark)}/logs/{name}"


def new_run(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` in the shared work area."""
    return run_dir(spark, job)
