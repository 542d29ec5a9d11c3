"""Whitening of embeddings from exact integer cross-products.

Entries are rounded down to steps of 1/64 and counted as integers.  Each task
writes the bits of its rows as planes, one per dimension and bit, packed
across rows into 64-bit words: the rows where two planes both have a one are
found by an AND and a population count, and weighted by the two bits' values
they add up to the exact cross-products.  The sums of all tasks are centred
as integers too, so an offset shared by all entries costs no precision.  Only
then follow floating-point eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.texts import add_columns

#: Steps per unit, and the largest size of an entry; vectors with larger entries don't take part.
STEPS, LARGEST = 64, 2.0**31

#: Rows whose planes are counted at once.
PLANE_ROWS = 8192


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector can take part, as doubles in the column ``vector``.

    Left out are NULL and empty vectors, those with NULL, non-finite or too
    large entries, and those whose length isn't the most frequent one (of
    equally frequent lengths, the smallest).
    """
    fits: Column = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    whole = df.withColumn(vector, F.col(vector).cast("array<double>")).where((F.size(vector) > 0) & fits)
    common = whole.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("rows")).orderBy(
        F.desc("rows"), "length").first()
    return whole.where(F.size(vector) == (common["length"] if common else 0))


def steps(column: pa.Array) -> np.ndarray:
    """Entries as whole steps, one row per vector."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * STEPS).astype(np.int64).reshape(len(column), -1)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of every two columns of non-negative integers, by bit planes."""
    count, size = rows.shape
    bits = max(int(rows.max()).bit_length(), 1)
    planes = (rows.T[:, None, :] >> np.arange(bits)[None, :, None] & 1).astype(np.uint8).reshape(size * bits, count)
    packed = np.packbits(np.pad(planes, ((0, 0), (0, -count % 64))), axis=1).view(np.uint64)
    both = np.empty((size * bits, size * bits), np.int64)
    for i, plane in enumerate(packed):
        both[i, i:] = both[i:, i] = np.bitwise_count(plane & packed[i:]).sum(axis=1, dtype=np.int64)
    # Python integers take over where 64 bits could overflow.
    kind = np.int64 if 2 * bits + count.bit_length() < 62 else object
    value = np.array([1 << b for b in range(bits)], kind)
    return np.tensordot(np.tensordot(both.astype(kind).reshape(size, bits, size, bits), value, (3, 0)), value, (1, 0))


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with ``sums`` of steps per dimension, and the axes (columns) with their variances.

    Variances are in squared steps, ``explained`` their shares of the whole
    variance.  ``identity_error`` is the largest entry of the covariance of
    the whitened vectors minus the identity; whitening is linear, so that
    covariance follows from the fitted one.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(df: DataFrame, vector: str, components: int) -> Whitening:
    """The ``components`` axes of the largest variance of all vectors that can take part.

    Axes without variance are left out, so there may be fewer; without
    vectors, or with equal ones only, there is none.  What reaches the driver
    is one number per pair of dimensions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, PLANE_ROWS):
                x = steps(batch.column(0).slice(at, PLANE_ROWS))
                low = x.min(axis=0)
                shifted = x - low
                part, low = shifted.sum(axis=0).astype(object), low.astype(object)
                n += len(x)
                sums = sums + part + len(x) * low
                products = products + cross_products(shifted) + np.outer(low, part) + np.outer(part, low) + len(x) * np.outer(low, low)
        if n:
            i, j = np.triu_indices(len(sums))
            total = [n, *sums, *products[i, j]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1, *[-1] * len(sums), *i], pa.int32()), pa.array([-1, *range(len(sums)), *j], pa.int32()),
                 pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))], names=["i", "j", "total"])

    found = whole_vectors(df.select(vector), vector).mapInArrow(run, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(
        F.sum("total").alias("total"))
    total = {(r["i"], r["j"]): int(r["total"]) for r in found.collect()}
    n, size = total.get((-1, -1), 0), max((j for _, j in total), default=-1) + 1
    sums = np.array([total[-1, j] for j in range(size)], object)
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * total[i, j] - sums[i] * sums[j]) / n**2
    variances, axes = np.linalg.eigh(covariance) if size else (np.zeros(0), np.zeros((0, 0)))
    keep = [k for k in range(size)[::-1] if variances[k] > variances[-1] * size * np.finfo(float).eps][:components]
    variances, axes = variances[keep], axes[:, keep]
    scaled = axes / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(keep))).max(initial=0.0)
    return Whitening(n, sums, axes, variances, variances / (np.trace(covariance) or 1.0), float(error))


def whiten(df: DataFrame, model: Whitening, vector: str) -> DataFrame:
    """Vectors that can take part, with ``whitened`` (one number per axis) and ``deviation``.

    ``deviation`` is the exact sum over dimensions of the squared distance
    from the mean, in steps and times ``n`` squared.  Other columns stay;
    columns of these two names are replaced.
    """
    def make(column: pa.Array) -> dict[str, pa.Array]:
        x = steps(column)
        # Times n, so that the mean is a whole number; Python integers where 64 bits could overflow.
        reach = model.n * int(np.abs(x).max(initial=0)) + int(max(map(abs, model.sums), default=0))
        kind = np.int64 if len(model.sums) * reach**2 < 2**62 else object
        centred = x.astype(kind) * model.n - model.sums.astype(kind)
        away = pa.array([Decimal(int(v)) for v in (centred * centred).sum(axis=1)], pa.decimal128(38, 0))
        out = (centred / model.n).astype(float) @ (model.axes / np.sqrt(model.variances))
        rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel(), pa.float64()))
        return {"deviation": away, "whitened": rows}

    return add_columns(whole_vectors(df, vector), vector, make, [
        T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
