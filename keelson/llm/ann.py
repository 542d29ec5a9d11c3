"""Approximate nearest neighbours by inner product, from randomly rotated one-bit codes.

Each vector is turned by a random rotation in a space of more dimensions and
keeps one bit per dimension, the sign, with two scalars: its length and how
well the signs point along it.  The inner product with a query follows from
counting bits, up to an error whose size is known and shrinks with more bits.
Per query, the vectors with the k best estimates are compared exactly.  The
lowest of these products is a bar for all others: only vectors whose estimate
plus error reaches it are compared exactly, too.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.vectors import best_hits, matrix, search, usable_vectors

#: Standard deviations of the estimate within which the true product is taken to lie.
CERTAINTY = 3.0

#: Bits to which a turned query is rounded for counting.
QUERY_BITS = 4

#: Least number of bits of a code.
CODE_BITS = 256

#: Queries compared at once within a block.
STRIP = 128


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation of vectors that are padded with zeros to a whole number of words."""
    size = max(-(-dimensions // 64) * 64, CODE_BITS)
    turn, scale = np.linalg.qr(np.random.default_rng(64).standard_normal((size, size)))
    return (turn * np.sign(np.diag(scale)))[:dimensions]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs (64-bit words), lengths, and the cosine between each turned vector and its signs."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]) @ rotation(vectors.shape[1])
    words = np.packbits(turned > 0, axis=1, bitorder="little").view(np.uint64)
    return words, length, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(queries: np.ndarray, words: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of queries with unit vectors, and their errors per unit of query length."""
    turned = queries @ rotation(queries.shape[1])
    size = turned.shape[1]
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-30)
    level = np.rint((turned - low) / step).astype(np.uint8)
    total = (low[:, 0] * size + step[:, 0] * level.sum(axis=1))[:, None]
    shared = np.zeros((len(queries), len(words)), np.uint16)
    for bit in range(QUERY_BITS):
        plane = np.packbits(level >> bit & 1, axis=1, bitorder="little").view(np.uint64)
        for w in range(words.shape[1]):
            shared += np.bitwise_count(plane[:, w, None] & words[None, :, w]).astype(np.uint16) << bit
    positive = low * np.bitwise_count(words).sum(axis=1, dtype=np.float64)[None] + step * shared
    error = CERTAINTY * np.sqrt(np.maximum(1 - cosine**2, 0) / (size - 1)) / cosine
    return (2 * positive - total) / np.sqrt(size) / cosine, error


def nearest_in_block(asked: pa.Table, held: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and exact inner products of the best hits between two blocks."""
    q_ids, ids = asked["id"].to_numpy(), held["id"].to_numpy()
    queries, vectors = matrix(asked, "vector"), matrix(held, "vector")
    words = np.ascontiguousarray(matrix(held, "code")).view(np.uint64)
    length, cosine = held["length"].to_numpy(), held["cosine"].to_numpy()
    products = lambda q, row, col: np.concatenate([
        np.einsum("ij,ij->i", q[row[j : j + 65536]], vectors[col[j : j + 65536]]) for j in range(0, len(row), 65536)] or [np.zeros(0)])
    found = []
    for i in range(0, len(queries), STRIP):
        q, own = queries[i : i + STRIP], q_ids[i : i + STRIP]
        middle, error = estimate(q, words, cosine)
        middle *= length
        itself = own[:, None] == ids[None]
        middle[itself] = -np.inf
        bar = np.full(len(q), -np.inf)
        if len(ids) > k:
            best = np.argpartition(middle, -k, axis=1)[:, -k:]
            bar = products(q, np.repeat(np.arange(len(q)), k), best.ravel()).reshape(-1, k).min(axis=1)
            bar[np.isneginf(np.take_along_axis(middle, best, axis=1)).any(axis=1)] = -np.inf
        middle += np.linalg.norm(q, axis=1)[:, None] * (error * length)[None]
        row, col = np.nonzero((middle >= bar[:, None]) & ~itself)
        score = products(q, row, col)
        best = best_hits(row, ids[col], score, k)
        found.append((own[row[best]], ids[col[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def build_index(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Codes of all usable vectors but zero: ``(id, vector, code, length, cosine)``."""
    usable = usable_vectors(df, key, vector).where(F.exists("vector", lambda x: x != 0))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                words, length, cosine = encode(matrix(pa.table(batch), "vector"))
                code = pa.FixedSizeListArray.from_arrays(pa.array(words.view(np.int64).ravel()), words.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, code.cast(pa.list_(pa.int64())), pa.array(length), pa.array(cosine)],
                    names=["id", "vector", "code", "length", "cosine"])

    return usable.mapInArrow(run, "id long, vector array<double>, code array<long>, length double, cosine double")


def nearest(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest found per query by inner product: ``(query_id, rank, vec_id, score)``.

    ``index`` comes from ``build_index`` and ``queries`` has rows of it.  Fewer
    vectors than ``k`` give all; equal scores go to the smaller id.
    """
    return search(queries.select("id", "vector"), index, k, "double", lambda a, b: nearest_in_block(a, b, k))
