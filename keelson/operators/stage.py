"""Materialize intermediate results of iterative jobs to cut their lineage.

Iterative graph jobs grow a plan per round.  Writing each round's frontier to
a folder in the shared work area (never a machine-local folder) keeps the
plan short and lets a lost executor's work be recomputed from the last
written round instead of from the start.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class Stager:
    """Writes DataFrames under ``root`` (a shared folder) and reads them back.

    ``stage`` writes a one-off result; ``add_level`` writes one level of a
    result that grows level by level into ``<table>/<column>=<n>``, and
    ``levels`` reads all levels written so far, so earlier levels are never
    rewritten.
    """

    def __init__(self, root: str):
        self.root = f"{root.rstrip('/')}/{uuid.uuid4().hex[:12]}"
        self._n = itertools.count()

    def __call__(self, df: DataFrame, name: str = "step") -> DataFrame:
        path = f"{self.root}/{name}-{next(self._n):05d}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def add_level(self, df: DataFrame, table: str, column: str, level: int) -> DataFrame:
        path = f"{self.root}/{table}/{column}={level}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def levels(self, df_like: DataFrame, table: str, column: str) -> DataFrame:
        """All levels of ``table``; ``df_like`` gives the data columns, ``column`` the level number."""
        schema = T.StructType(df_like.schema.fields + [T.StructField(column, T.IntegerType())])
        return df_like.sparkSession.read.schema(schema).parquet(f"{self.root}/{table}")
