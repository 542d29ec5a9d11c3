"""Search a set of query vectors against all vectors, block by block.

Vectors are dealt by a hash of their id into blocks of bounded size, and each
block of queries meets each block of vectors in one task.  A kernel gets the
two blocks as arrays and returns the best hits between them; the hits of all
blocks then compete per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and queries, of one block on average.
BASE_ROWS, QUERY_ROWS = 4096, 1024


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector)`` with one vector of doubles per id.

    Left out are rows without id, NULL vectors, vectors with NULL or
    non-finite components, and those whose length isn't the most frequent one
    (of equally frequent lengths, the smallest).  An id with several different
    vectors keeps the smallest in array order.
    """
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    whole = df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    common = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("vector") == (common["n"] if common else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """A list column whose rows have equal lengths as a two-dimensional array."""
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def best_hits(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best hits of each query: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, queries))
    ranked = queries[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, int)
    place = np.arange(len(ranked)) - np.repeat(first, np.diff(np.append(first, len(ranked))))
    return order[place < k]


def search(queries: DataFrame, base: DataFrame, k: int, score_type: str,
           kernel: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """The ``k`` best hits per query over all pairs of blocks: ``(query_id, rank, vec_id, score)``.

    Both tables have a unique ``id`` and the columns that ``kernel`` reads.
    It returns the query ids, vector ids and scores of the best hits between
    two blocks and leaves out each query's own row.
    """
    n_queries, n_base = queries.count(), base.count()
    q_blocks, b_blocks = -(-max(n_queries, 1) // QUERY_ROWS), -(-max(n_base, 1) // BASE_ROWS)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every: Callable[[int], Column] = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("q_block", block(q_blocks)).withColumn("b_block", every(b_blocks))
    held = base.withColumn("b_block", block(b_blocks)).withColumn("q_block", every(q_blocks))
    score = pa.float64() if score_type == "double" else pa.int64()

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        hits = kernel(left, right) if left.num_rows and right.num_rows else ([], [], [])
        return pa.table({"query_id": pa.array(hits[0], pa.int64()), "vec_id": pa.array(hits[1], pa.int64()),
                         "score": pa.array(hits[2], score)})

    found = asked.groupBy("q_block", "b_block").cogroup(held.groupBy("q_block", "b_block")).applyInArrow(
        meet, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
