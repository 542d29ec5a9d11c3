"""An append-only table of runs, where a run counts as a whole or not at all.

Each run writes its rows to a folder of its own and then one row to the list
of finished runs.  Readers take only listed runs, so what a broken run left
behind is never seen, and doing the run again adds no row twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Ledger:
    """The runs under ``root``, a folder of shared storage; ``schema`` is that of their rows."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def finished(self) -> list[str]:
        """Names of the finished runs, oldest first."""
        try:
            runs = self.spark.read.schema("run string, finished_at timestamp").parquet(f"{self.root}/runs")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [r["run"] for r in runs.orderBy("finished_at", "run").collect()]

    def read(self) -> DataFrame:
        """The rows of all finished runs."""
        runs = self.finished()
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/rows/{run}" for run in runs])

    def append(self, rows: DataFrame) -> DataFrame:
        """Add ``rows`` as a new run, and return them as written."""
        run = uuid.uuid4().hex
        path = f"{self.root}/rows/{run}"
        rows.select(*self.schema.names).write.parquet(path)
        listed = self.spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished_at"))
        listed.coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        return self.spark.read.schema(self.schema).parquet(path)
