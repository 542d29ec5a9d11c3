"""Writers: new table versions, appends and empty clones.

Parquet files are immutable, so a change never rewrites the folder a plan is
still reading: each job writes the next version to a fresh folder and reads it
back, which also cuts the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table version at ``path`` and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else df.sparkSession.read.parquet(path)


def write_split(df: DataFrame, path: str, column: str, mode: str = "errorifexists") -> None:
    """Write ``df`` to ``path`` with a folder for each of the few values of ``column``.

    Every task keeps one file open per value.  By default, Spark would first
    sort all rows of a task by the value, which takes memory for all of them.
    """
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, "8")
    try:
        df.write.mode(mode).partitionBy(column).parquet(path)
    finally:
        conf.set(writers, before)


def append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``; every task writes its own files."""
    df.write.mode("append").parquet(path)


def clone_empty(df: DataFrame, path: str) -> None:
    """Create an empty table with the columns, names and types of ``df`` and no constraints."""
    df.limit(0).write.mode("errorifexists").parquet(path)
