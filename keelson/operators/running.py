"""Running counts per key that stay parallel when one key holds most rows.

A window ``partitionBy(key).orderBy(...)`` sends all rows of a key to one
task.  Here the ordered rows of a key are cut into chunks (a coarse ordering
column such as the hour of a timestamp): a chunk-local running sum runs in a
window over ``(key, chunk)``, and each chunk's offset is the sum of the
earlier chunks' totals, taken from a window over one pre-aggregated row per
chunk.  Every task sees one chunk, however hot the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum_before(df: DataFrame, key: list[str], chunk: Column, order: list[Column], value: Column,
                       out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same key that come strictly before.

    ``chunk`` must be non-decreasing along ``order`` within a key.
    """
    tagged = df.withColumn("__chunk", chunk).withColumn("__v", value)
    totals = tagged.groupBy(*key, "__chunk").agg(F.sum("__v").alias("__chunk_sum"))
    before = Window.partitionBy(*key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, "__chunk", F.coalesce(F.sum("__chunk_sum").over(before), F.lit(0)).alias("__offset"))
    local = Window.partitionBy(*key, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = tagged.withColumn("__local", F.coalesce(F.sum("__v").over(local), F.lit(0)))
    joined = with_local.join(offsets, [*key, "__chunk"])
    return joined.withColumn(out, F.col("__offset") + F.col("__local")).drop("__chunk", "__v", "__offset", "__local")


def running_max(df: DataFrame, key: list[str], chunk: Column, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` on this row and the earlier ones of the same key.

    ``chunk`` must be non-decreasing along ``order`` within a key.
    """
    tagged = df.withColumn("__chunk", chunk)
    earlier = Window.partitionBy(*key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = tagged.groupBy(*key, "__chunk").agg(F.max(value).alias("__max")).select(
        *key, "__chunk", F.max("__max").over(earlier).alias("__carry")
    )
    local = Window.partitionBy(*key, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = tagged.withColumn("__local", F.max(value).over(local)).join(carried, [*key, "__chunk"])
    return joined.withColumn(out, F.greatest("__local", "__carry")).drop("__chunk", "__local", "__carry")


def previous_in_key(df: DataFrame, key: list[str], chunk: Column, order: str, cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + col`` for each of ``cols``: the values on the previous row of the same key.

    Rows are ordered by ``order`` (unique within a key).  Inside a chunk a
    plain ``lag`` finds the previous row; the first row of a chunk takes the
    last row of the key's nearest earlier non-empty chunk, found from one
    pre-aggregated row per chunk.  No task sees more than one chunk of a key.
    """
    tagged = df.withColumn("__chunk", chunk)
    local = Window.partitionBy(*key, "__chunk").orderBy(order)
    packed = F.struct(*[F.col(c) for c in cols])
    with_local = tagged.withColumn("__prev", F.lag(packed).over(local))
    last = tagged.groupBy(*key, "__chunk").agg(F.max_by(packed, F.col(order)).alias("__last"))
    over_chunks = Window.partitionBy(*key).orderBy("__chunk")
    carried = last.select(*key, "__chunk", F.lag("__last").over(over_chunks).alias("__carry"))
    joined = with_local.join(carried, [*key, "__chunk"])
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    out = joined
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", prev[c])
    return out.drop("__chunk", "__prev", "__carry")
