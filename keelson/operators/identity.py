"""Dense identity numbers without a single-task global sort.

A global ``row_number()`` puts every row into one task.  Instead the rows are
range-partitioned on the order keys and sorted within partitions; the position
inside each partition is the low part of ``monotonically_increasing_id``, and
each partition's offset is the running sum of the earlier partitions' counts
(one row per partition, so that window is tiny).  The tagged rows are
materialized once, so counting and numbering see the same partitioning.
Equal keys are split by scan position, so even a run of identical rows
holding a large share of the table is spread over several partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOW_BITS = 33


def assign_identity(df: DataFrame, col: str, order: list[str], start: int = 1, stage_path: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Add ``col`` numbered ``start .. start + n - 1`` in ``order``; ties numbered consecutively."""
    spark = df.sparkSession
    # Scan position breaks ties, so a large run of equal keys can span partitions.
    keyed = df.withColumn("__scan", F.monotonically_increasing_id())
    sort = [*order, "__scan"]
    # Without an explicit count, adaptive execution sizes the ranges (merging adjacent ones keeps order).
    ranged = keyed.repartitionByRange(partitions, *sort) if partitions else keyed.repartitionByRange(*sort)
    tagged = (
        ranged.sortWithinPartitions(*sort)
        .withColumn("__mono", F.monotonically_increasing_id())
    )
    if stage_path:
        tagged.write.parquet(stage_path)
        tagged = spark.read.parquet(stage_path)
    else:
        tagged = tagged.checkpoint()
    tagged = tagged.withColumn("__part", F.shiftright(F.col("__mono"), LOW_BITS)).withColumn(
        "__pos", F.col("__mono") - F.shiftleft(F.col("__part"), LOW_BITS)
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .alias("__offset"),
    )
    return tagged.join(F.broadcast(offsets), "__part").select(
        *df.columns, (F.lit(start) + F.col("__offset") + F.col("__pos")).cast("bigint").alias(col)
    )
