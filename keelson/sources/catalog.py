"""Catalog tables and views over Parquet folders.

Tables are external: their data lives at a location the caller names (a
shared folder), and the catalog only records name, columns and location.
Parquet tables carry no constraints; the integrity rules are operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_database(spark: SparkSession, name: str) -> None:
    """A namespace standing for one site, created if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str, replace: bool = False) -> DataFrame:
    """An empty external Parquet table with ``schema`` at ``location``; ``replace`` drops it first."""
    if replace:
        drop_table(spark, name)
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    return spark.table(name)


def clone_table(spark: SparkSession, like: DataFrame, name: str, location: str) -> DataFrame:
    """An empty table with the columns, names and types of ``like`` and no constraints."""
    return create_table(spark, name, like.schema, location)


def drop_table(spark: SparkSession, name: str) -> None:
    """Forget a table if it exists; the files of an external table stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def append_to_table(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table, matching columns by name; each task writes its own files."""
    target = df.sparkSession.table(name)
    df.select(*target.columns).write.insertInto(name)


def create_view(df: DataFrame, name: str) -> None:
    """A replaceable view: the plan is stored, not the rows, so each read evaluates it afresh."""
    df.createOrReplaceTempView(name)
