"""Apply a change feed as transactions: a batch takes effect as a whole or not at all.

Whether a batch commits depends on which earlier ones did.  Instead of
replaying the feed row by row, all batches are judged at once against a guess
of which ones fail, and the judgement becomes the next guess until it repeats.
A batch depends on earlier ones only, so every pass settles at least the first
batch that was still wrong, and the repeated guess is the result of the replay.
Passes follow the longest run of batches that fail because of one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.running import running_max

#: Width of the ranges of ``change_seq`` into which the history of one key is cut.
CHUNK = 1 << 16


def batch_steps(changes: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """What each batch needs of each key, and what it leaves behind.

    One row per ``batch_id`` and key: ``began``, the batch's smallest
    ``change_seq``; ``first_seq`` and ``n``, the first and the number of its
    changes to the key; ``needs`` and ``leaves``, whether the key must exist
    before and exists after; ``broken_seq``, the first change that fails
    whatever happened before the batch; ``stored``, whether the table has the key.
    """
    within = Window.partitionBy("batch_id", key).orderBy("change_seq")
    exists = F.lag("op").over(within) != "DELETE"
    rival = ~F.col("writer").eqNullSafe(F.first("writer").over(within))
    fails = exists.isNotNull() & (rival | ((F.col("op") == "INSERT") == exists))
    steps = changes.withColumn("fails", fails).groupBy("batch_id", key).agg(
        F.min("change_seq").alias("first_seq"),
        F.count(F.lit(1)).alias("n"),
        (F.min_by("op", "change_seq") != "INSERT").alias("needs"),
        (F.max_by("op", "change_seq") != "DELETE").alias("leaves"),
        F.min(F.when(F.col("fails"), F.col("change_seq"))).alias("broken_seq"),
    )
    began = changes.groupBy("batch_id").agg(F.min("change_seq").alias("began"))
    known = stored.select(key).distinct().withColumn("stored", F.lit(True))
    return steps.join(began, "batch_id").join(known, key, "left").withColumn("stored", F.coalesce("stored", F.lit(False)))


def failing_steps(steps: DataFrame, failed: DataFrame, key: str) -> DataFrame:
    """Steps that don't find their key as they need it, if exactly the ``failed`` batches are undone.

    Only steps that create or remove a key change what later ones find.
    """
    reads = steps.select("batch_id", key, "first_seq", "needs", "stored", (F.col("began") * 2).alias("at"),
                         F.lit(None).cast("long").alias("state"))
    writes = steps.where("needs <> leaves").join(failed, "batch_id", "left_anti").select(
        "batch_id", key, "first_seq", "needs", "stored", (F.col("began") * 2 + 1).alias("at"),
        (F.col("began") * 2 + F.col("leaves").cast("long")).alias("state"))
    seen = running_max(reads.unionByName(writes), [key], F.floor(F.col("at") / (2 * CHUNK)), "at", "state", "last")
    exists = F.coalesce(F.pmod("last", F.lit(2)) == 1, F.col("stored"))
    return seen.where((F.col("at") % 2 == 0) & (F.col("needs") != exists)).select("batch_id", "first_seq")


def judge_batches(changes: DataFrame, stored: DataFrame, stage: str, key: str = "salary_id") -> DataFrame:
    """One row per batch: ``batch_id, began, changes, committed, failed_seq``.

    ``changes`` has one row per ``change_seq``.  A change fails when it
    inserts an existing key, updates or deletes a missing one, or when another
    writer changed the key earlier in the same batch (NULL is a writer too).
    Batches follow one another by their smallest ``change_seq``.  Each pass
    writes its list of failed batches to the new folder ``stage``.
    """
    spark = changes.sparkSession
    batch_steps(changes, stored, key).write.parquet(f"{stage}/steps")
    steps = spark.read.parquet(f"{stage}/steps")
    # Keys that no batch creates or removes are as stored all along and need one look only.
    moving = steps.where("needs <> leaves").select(key).distinct()
    still = steps.join(moving, key, "left_anti").where("needs <> stored").select("batch_id", "first_seq")
    broken = steps.where("broken_seq IS NOT NULL").select("batch_id", F.col("broken_seq").alias("first_seq"))
    first = lambda df: df.groupBy("batch_id").agg(F.min("first_seq").alias("failed_seq"))
    first(still.unionByName(broken)).write.parquet(f"{stage}/certain")
    steps.join(moving, key, "left_semi").write.parquet(f"{stage}/moving")
    certain, moved = spark.read.parquet(f"{stage}/certain"), spark.read.parquet(f"{stage}/moving")

    guess, turn = certain, 0
    while True:
        found = failing_steps(moved, guess.select("batch_id"), key)
        first(found.unionByName(certain.withColumnRenamed("failed_seq", "first_seq"))).write.parquet(f"{stage}/pass_{turn}")
        failed = spark.read.parquet(f"{stage}/pass_{turn}")
        other = failed.join(guess, "batch_id", "left_anti").unionByName(guess.join(failed, "batch_id", "left_anti"))
        if other.isEmpty():
            break
        guess, turn = failed, turn + 1
    batches = steps.groupBy("batch_id").agg(F.min("began").alias("began"), F.sum("n").alias("changes"))
    return batches.join(failed, "batch_id", "left").select(
        "batch_id", "began", "changes", F.col("failed_seq").isNull().alias("committed"), "failed_seq")


def last_committed(changes: DataFrame, verdicts: DataFrame, key: str = "salary_id") -> DataFrame:
    """The change that each key ends with: the last one of the last committed batch that has the key."""
    kept = changes.join(verdicts.where("committed").select("batch_id", "began"), "batch_id")
    order = F.struct("began", "change_seq")
    return kept.groupBy(key).agg(F.max_by(F.struct("change_seq", "op", "after"), order).alias("last")).select(key, "last.*")
