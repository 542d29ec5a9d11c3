"""Lookup joins that stay parallel when one key holds a large share of the rows.

A join sends all rows of a key to one task.  Here the rows of a busy key are
dealt into parts of a bounded size, and the lookup table has the busy key's
row once per part.  All other keys have one part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that are joined together.
PART_ROWS = 250_000

#: The part that a row belongs to.
PART = "__part"


def busy_keys(df: DataFrame, column: str, part_rows: int | None = None) -> DataFrame:
    """Keys with more than ``part_rows`` rows and their number of parts: ``(__busy, __parts)``.  NULL may be one."""
    size = part_rows or PART_ROWS
    counts = df.groupBy(F.col(column).alias("__busy")).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") > size).select("__busy", F.ceil(F.col("__n") / size).alias("__parts"))


def deal(df: DataFrame, column: str, busy: DataFrame) -> DataFrame:
    """Add ``PART``; the rows of a busy key are dealt out in turn, copies included."""
    turn = F.when(F.col("__parts").isNotNull(), F.monotonically_increasing_id() % F.col("__parts")).otherwise(F.lit(0))
    return df.join(F.broadcast(busy), F.col(column).eqNullSafe(F.col("__busy")), "left").withColumn(
        PART, turn.cast("bigint")).drop("__busy", "__parts")


def look_up(dealt: DataFrame, column: str, table: DataFrame, key: str, busy: DataFrame) -> DataFrame:
    """``dealt`` left-joined to the row of ``table`` whose unique ``key`` equals ``column``."""
    parts = F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("__parts"), F.lit(1).cast("bigint")) - 1)
    copies = table.join(F.broadcast(busy), F.col(key) == F.col("__busy"), "left").withColumn(
        "__of_part", F.explode(parts)).drop("__busy", "__parts")
    return dealt.join(copies, (F.col(column) == F.col(key)) & (F.col(PART) == F.col("__of_part")), "left").drop("__of_part")
