"""Exact top-k search by inner product with a table of pivot distances.

The distance of every vector to a few dozen pivots is stored with it.  By the
triangle inequality, the difference between a query's and a vector's distance
to a pivot is a lower bound of the distance between the two, and the largest
over all pivots is a good one; it caps their inner product.  Each query looks
at the vectors in the order of these caps and stops when the next cap is
below its k-th best product: nothing later can be better.

Vectors are integers (``floor(scale * x)``), so products are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.vectors import best_hits, matrix, search, usable_vectors

#: Pivots, and the vectors from which they are chosen.
PIVOTS, PIVOT_SAMPLE = 32, 1024

#: Queries treated at once within a block, and the vectors that each looks at in the first step.
STRIP, FIRST_LOOK = 128, 64


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far apart from each other: each is the one farthest from those chosen before."""
    chosen = [0]
    near = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)) and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot."""
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_in_block(asked: pa.Table, held: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and products of the best hits between two blocks."""
    q_ids, ids = asked["id"].to_numpy(), held["id"].to_numpy()
    queries, vectors = matrix(asked, "vector"), matrix(held, "vector")
    to_pivots, squares = matrix(held, "to_pivots"), (vectors.astype(np.float64) ** 2).sum(axis=1)
    found = []
    for i in range(0, len(queries), STRIP):
        q, own, q_pivots = queries[i : i + STRIP], q_ids[i : i + STRIP], matrix(asked, "to_pivots")[i : i + STRIP]
        apart = np.zeros((len(q), len(ids)))
        for p in range(to_pivots.shape[1]):
            np.maximum(apart, np.abs(q_pivots[:, p, None] - to_pivots[None, :, p]), out=apart)
        both = (q.astype(np.float64) ** 2).sum(axis=1)[:, None] + squares[None]
        cap = (both - apart**2) / 2 + 1e-6 * both + 1  # the margin covers rounding in the distances
        cap[own[:, None] == ids[None]] = -np.inf
        order = np.argsort(-cap, axis=1, kind="stable")
        going, bar, at, step = np.arange(len(q)), np.full(len(q), -np.inf), 0, FIRST_LOOK
        rows, cols, scores = [], [], []
        while len(going) and at < len(ids):
            look = order[going][:, at : at + step]
            row = np.repeat(going, look.shape[1])
            col = look.ravel()
            real = cap[row, col] >= np.maximum(bar[row], -1e300)
            row, col = row[real], col[real]
            score = np.einsum("ij,ij->i", q[row], vectors[col])
            rows.append(row), cols.append(col), scores.append(score)
            row, col, score = map(np.concatenate, (rows, cols, scores))
            best = best_hits(row, ids[col], score, k)
            rows, cols, scores = [row[best]], [col[best]], [score[best]]
            full = np.bincount(rows[0], minlength=len(q)) >= k
            lowest = np.full(len(q), np.inf)
            np.minimum.at(lowest, rows[0], scores[0])
            bar = np.where(full, lowest, -np.inf)
            at, step = at + step, step * 2
            if at < len(ids):
                going = going[cap[going, order[going, at]] >= np.maximum(bar[going], -1e300)]
        found.append((own[rows[0]], ids[cols[0]], scores[0]))
    return tuple(np.concatenate(x) for x in zip(*found))


def build_table(df: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """Integer vectors with their pivot distances: ``(id, vector, to_pivots)``.

    The pivots come from a sample of ``PIVOT_SAMPLE`` vectors, the first by a
    hash of their id.
    """
    whole = usable_vectors(df, key, vector).select(
        "id", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    sample = whole.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").toArrow()
    pivots = choose_pivots(matrix(sample, "vector").astype(np.float64)) if sample.num_rows else None

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                far = distances(matrix(pa.table(batch), "vector").astype(np.float64), pivots)
                table = pa.FixedSizeListArray.from_arrays(pa.array(far.ravel()), far.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, table.cast(pa.list_(pa.float64()))],
                                                 names=["id", "vector", "to_pivots"])

    return whole.mapInArrow(run, "id long, vector array<long>, to_pivots array<double>")


def top_k(table: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest products per query: ``(query_id, rank, vec_id, score)``.

    ``table`` comes from ``build_table`` and ``queries`` has rows of it.  Fewer
    vectors than ``k`` give all; equal scores go to the smaller id.
    """
    return search(queries, table, k, "long", lambda a, b: best_in_block(a, b, k))
