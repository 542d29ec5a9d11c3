"""Near-duplicate embeddings by p-stable hashing, confirmed by exact cosines.

Vectors of one label are brought to length one and projected on random
directions; steps of a fixed width cut each projection into intervals.  A few
projections together name a cell, and similar vectors share cells more often
than others.  Several tables of cells, each with its own directions, leave
almost no similar pair without a common cell.  Within a cell all vectors are
compared exactly, as matrices.

A cell may hold many vectors that really are similar, so pairs are never
written out: each pair counts in the first table where it meets, and a task
returns one count and one link per vector.  Large cells are cut into blocks,
and each two blocks meet in a task of their own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.hierarchy import connected_components
from keelson.operators.stage import Stager

#: Rows of a cell that are compared in one piece, and of a task on average.
BLOCK, TASK_ROWS = 2048, 8192


def meeting_chance(width: float, distance: float) -> float:
    """How likely two points this far apart lie in one interval of a random projection."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


@dataclass(frozen=True)
class Tables:
    """``count`` tables of cells, each from ``projections`` directions cut into intervals of ``width``."""

    count: int
    projections: int
    width: float = 2.0

    @staticmethod
    def fitting(rows: int, cosine: float, width: float = 2.0, cell_rows: int = 256, missed: float = 0.001) -> Tables:
        """Cells with about ``cell_rows`` of ``rows`` unrelated vectors, in so many tables that a pair at ``cosine`` is missed with a chance of ``missed``."""
        near, far = meeting_chance(width, math.sqrt(2 - 2 * cosine)), meeting_chance(width, math.sqrt(2))
        projections = max(1, math.ceil(math.log(max(rows, 1) / cell_rows) / -math.log(far)))
        return Tables(math.ceil(math.log(missed) / math.log(1 - near**projections)), projections, width)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector (of any length but zero) in each table, as one number."""
        random = np.random.default_rng(vectors.shape[1])
        lines = random.standard_normal((vectors.shape[1], self.count * self.projections))
        shift = random.uniform(0, self.width, self.count * self.projections)
        mix = random.integers(1, 1 << 62, self.projections) | 1
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        at = np.floor((unit @ lines + shift) / self.width).astype(np.int64)
        return (at.reshape(len(vectors), self.count, self.projections) * mix).sum(axis=2)


def rows_of(column: pa.Array, kind: type) -> np.ndarray:
    """Lists of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def linked_in_cell(ids: np.ndarray, side: np.ndarray, copies: np.ndarray, cells: np.ndarray, vectors: np.ndarray, table: int,
                   cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors with links in one cell: ids, how many vectors they link to for the first time, and a smallest id linked with them.

    Rows of side 0 meet those of side 1; rows of side 2 meet each other.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    a, b = np.nonzero(unit[left] @ unit[right].T >= cosine)
    a, b = left[a], right[b]
    a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
    new = ~(cells[a, :table] == cells[b, :table]).any(axis=1) if table else np.ones(len(a), bool)
    links = np.bincount(a[new], copies[b[new]], len(ids))
    links += np.bincount(b[new], copies[a[new]], len(ids)) * (side != 2)
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            break
    some = np.unique(np.concatenate([a, b]))
    return ids[some], links[some].astype(np.int64), root[some]


def similar_vectors(df: DataFrame, key: str, vector: str, label: str, stage: Stager, cosine: float = 0.93) -> DataFrame:
    """``(key, n_links, component_id, kept)``: each vector's links and the smallest id that links lead to.

    Vectors are linked when their labels are equal and their cosine, in double
    precision, is at least ``cosine``.  Those without label or of length zero,
    and with NULL or non-finite entries, link with nothing, nor do vectors of
    different lengths.  A link at exactly the threshold is missed with a
    chance of 0.1 %, closer ones less often.  An id with several rows counts
    once, with the smallest of them; rows without id are left out.
    """
    given = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"))).alias("row")).select("id", "row.*")
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Copies, with equal labels and vectors, share two hashes.
    rows = stage(given.withColumn("usable", usable).withColumn("f", F.xxhash64("label", "vector")).withColumn(
        "g", F.xxhash64("vector", "label", F.lit(1))), "rows")
    single = rows.where("usable").groupBy("f", "g").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "label", "vector")).alias("row"))
    single = single.select("row.*", "copies", "f", "g")

    largest = rows.where("usable").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables = Tables.fitting(largest, cosine)

    def name_cells(batches):
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                cells = tables.cells(rows_of(part.column("vector"), float))
                yield part.append_column("cells", pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), tables.count).cast(pa.list_(pa.int64())))

    index = stage(single.mapInArrow(name_cells, T.StructType([*single.schema.fields, T.StructField("cells", T.ArrayType(T.LongType()))])), "index")
    in_table = index.select("id", "copies", "cells", "vector", F.posexplode("cells").alias("table", "number"), "label")
    entries = in_table.withColumn("cell", F.xxhash64("label", F.size("vector"), "table", "number")).drop("label", "number")
    sizes = entries.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    cut = stage(sizes.select("cell", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks")), "sizes")
    tasks = max(1, index.count() * tables.count // TASK_ROWS)

    # Every block of a cell meets every other one, and itself, once.
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    met = entries.join(cut, "cell").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("own") == other, 2).when(F.col("own") < other, 0).otherwise(1)
    pair = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    met = met.select("id", "copies", "cells", "vector", "table", side.alias("side"), pair.alias("part"),
                     F.when(F.col("blocks") == 1, F.pmod(F.col("cell"), F.lit(tasks))).otherwise(-F.abs(F.shiftright(pair, 1)) - 1).alias("task"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("part").combine_chunks()
        part = group["part"].to_numpy()
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        found = []
        for at, end in zip(starts, [*starts[1:], len(part)]):
            piece = group.slice(at, end - at)
            columns = [piece[c].to_numpy() for c in ("id", "side", "copies")]
            lists = [piece[c].combine_chunks() for c in ("cells", "vector")]
            found.append(linked_in_cell(*columns, rows_of(lists[0], np.int64), rows_of(lists[1], float), piece["table"][0].as_py(), cosine))
        ids, links, roots = (np.concatenate(x) for x in zip(*found))
        return pa.table({"id": ids, "links": links, "root": roots})

    found = stage(met.groupBy("task").applyInArrow(compare, "id long, links long, root long"), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    pairs = found.where("id <> root").select(F.col("id").alias("child"), F.col("root").alias("parent")).distinct()
    parts = connected_components(pairs, links.select(F.col("id").alias("node")), stage).withColumnRenamed("node", "first")
    groups = index.select("f", "g", F.col("id").alias("first"), "copies").join(links.withColumnRenamed("id", "first"), "first", "left").join(
        parts, "first", "left").where("copies > 1 OR links IS NOT NULL")
    joined = rows.select("id", "usable", "f", "g").join(groups.withColumn("usable", F.lit(True)), ["usable", "f", "g"], "left")
    component = F.coalesce("component", "first", "id")
    return joined.select(F.col("id").alias(key), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                         component.alias("component_id"), (F.col("id") == component).alias("kept"))
