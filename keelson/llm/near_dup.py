"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its word shingles.  Its signature has one byte per
hash order; two signatures agree at about the share of places that is the
sets' similarity.  The forest sorts the signatures several times, each time
beginning at another place, so that neighbours share the longest prefixes:
where many documents are alike the order looks as deep into the signature as
it needs to tell them apart, elsewhere a few places do.  Neighbours are
candidates.  In a region of many documents with a common prefix, those
nearest to the region's consensus are compared with all of its members too,
because copies that were edited independently resemble their original more
than each other.

Batches and partitions may cut such a region apart.  So members of regions with
more documents than an entry has neighbours are searched by their rarest shared
shingles as well, wherever they lie.  An original has none of the shingles that
edits added, so of all sets with a shingle it has the fewest rarer ones: each
set is compared with that one for every shingle in question.  What is then
still in different groups is compared pair by pair where a shared shingle
leaves room for enough similarity, so no link between such regions' groups is
missed.

Candidates are linked only if their full sets are similar enough.  Documents
with equal sets stand for each other from the start, so a large group of
copies is one entry everywhere.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.shingles import shingle_sets
from keelson.llm.texts import flat_bytes, free_name
from keelson.operators.hierarchy import connected_components
from keelson.operators.stage import Stager


@dataclass(frozen=True)
class Forest:
    """Settings of the search.

    Documents are linked if ``100 * |A and B| >= percent * |A or B|`` for their
    sets of ``width``-word shingles.  ``trees`` sorted orders begin ``depth``
    places apart.  Each entry meets its ``neighbours`` next entries and the
    ``centres`` of its region; a region shares ``region_depth`` places, or more
    in large collections (``for_rows``).
    """

    width: int = 5
    percent: int = 80
    trees: int = 10
    depth: int = 9
    neighbours: int = 3
    centres: int = 16
    region_depth: int = 3

    def for_rows(self, rows: int) -> Forest:
        """With regions so deep that of ``rows`` unrelated documents hardly any share one by chance."""
        return replace(self, region_depth=max(self.region_depth, math.ceil(math.log(max(20 * rows, 1), 256))))

    @property
    def places(self) -> int:
        return self.trees * self.depth

    @property
    def least_agreement(self) -> int:
        """Equal places below which a pair this similar is not to be expected (four standard deviations)."""
        p = self.percent / 100
        return int(self.places * p - 4 * (self.places * p * (1 - p)) ** 0.5)


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """One row of ``places`` bytes for each non-empty set."""
    random = np.random.default_rng(9)
    flip = random.integers(0, 1 << 32, places, np.uint32)
    factor = random.integers(0, 1 << 31, places, np.uint32) * np.uint32(2) + np.uint32(1)
    flat = np.concatenate(sets)
    flat = (flat >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), places), np.uint8)
    for k in range(places):
        least = np.minimum.reduceat((flat ^ flip[k]) * factor[k], starts)
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def sign(docs: DataFrame, key: str, text: str, how: Forest) -> DataFrame:
    """``(key, text_id, n_shingles, set_id, signature)`` per document.

    ``set_id`` is equal for equal sets and NULL for empty ones; ``text_id`` is a hash of the text.
    """
    given = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    schema = (f"key {given.schema['key'].dataType.simpleString()}, text_id long, n_shingles long, "
              "set_id binary, signature binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                sets = shingle_sets(*flat_bytes(part.column(2)), how.width)
                full = [s for s in sets if len(s)]
                signed = iter(signatures(full, how.places) if full else ())
                ids = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary())],
                    names=["key", "text_id", "n_shingles", "set_id", "signature"])

    return given.mapInArrow(run, schema)


def _region_pairs(rows: np.ndarray, how: Forest) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions: each member of a larger region with the members nearest to its consensus."""
    same = (rows[1:, : how.region_depth] == rows[:-1, : how.region_depth]).all(axis=1)
    first = np.flatnonzero(np.append(True, ~same))
    size = np.diff(np.append(first, len(rows)))
    for begin, n in zip(first[size > how.neighbours + 1].tolist(), size[size > how.neighbours + 1].tolist()):
        region = rows[begin : begin + n]
        counts = np.zeros((region.shape[1], 256), np.int32)
        np.add.at(counts, (np.arange(region.shape[1])[None], region), 1)
        alike = (region == counts.argmax(axis=1)[None]).sum(axis=1)
        for centre in np.argsort(-alike, kind="stable")[: how.centres]:
            yield np.arange(begin, begin + n), np.full(n, begin + centre)


def candidates(signed: DataFrame, how: Forest) -> DataFrame:
    """Pairs ``(a, b, agreement)`` of different sets, ``a < b``, found side by side in the sorted orders."""
    sets = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("signature").alias("signature"))
    turned = lambda t: F.concat(F.substring("signature", t * how.depth + 1, how.places), F.substring("signature", 1, t * how.depth))
    orders = sets.select("set_id", F.posexplode(F.array(*map(turned, range(how.trees)))).alias("tree", "prefix"))
    ranged = orders.repartitionByRange("tree", "prefix", "set_id").sortWithinPartitions("tree", "prefix", "set_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if carried is not None:
                table = pa.concat_tables([carried, table]).combine_chunks()
            carried = table.slice(max(table.num_rows - how.neighbours, 0))
            if table.num_rows < 2:
                continue
            ids, tree = table["set_id"].combine_chunks(), table["tree"].to_numpy()
            rows = flat_bytes(table["prefix"].combine_chunks())[0].reshape(table.num_rows, how.places)
            n = np.arange(len(rows))
            pairs = [(n[:-k], n[k:]) for k in range(1, how.neighbours + 1)] + list(_region_pairs(rows, how))
            left, right = (np.concatenate(x) for x in zip(*pairs))
            agree = np.concatenate([(rows[left[i : i + 65536]] == rows[right[i : i + 65536]]).sum(axis=1)
                                    for i in range(0, len(left), 65536)])
            good = (agree >= how.least_agreement) & (tree[left] == tree[right]) & (left != right)
            if good.any():
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(left[good])), ids.take(pa.array(right[good])), pa.array(agree[good], pa.int32())],
                    names=["a", "b", "agreement"])

    found = ranged.mapInArrow(run, "a binary, b binary, agreement int")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "agreement").distinct()


def crowded(signed: DataFrame, how: Forest) -> DataFrame:
    """``set_id`` of the sets that share ``region_depth`` places with more sets than an entry has neighbours."""
    starts = range(1, how.places - how.region_depth + 2, how.region_depth)
    sets = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("signature").alias("signature"))
    parts = sets.select("set_id", F.posexplode(F.array(*[
        F.substring("signature", i, how.region_depth) for i in starts])).alias("at", "part"))
    regions = parts.groupBy("at", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > how.neighbours + 1)
    return parts.join(regions, ["at", "part"], "left_semi").select("set_id").distinct()


def full_sets(wanted: DataFrame, signed: DataFrame, docs: DataFrame, text: str, how: Forest) -> DataFrame:
    """``(set_id, shingles)`` of the wanted sets, with the sorted hashes as bytes."""
    sources = signed.groupBy("set_id").agg(F.min("text_id").alias("text_id")).join(wanted, "set_id")
    texts = docs.select(F.xxhash64(text).alias("text_id"), F.col(text).alias("text")).join(sources, "text_id")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                sets = shingle_sets(*flat_bytes(part.column(1)), how.width)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_id", "shingles"])

    found = texts.select("set_id", "text").mapInArrow(gather, "set_id binary, shingles binary")
    return found.groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def rare_shingles(sets: DataFrame, how: Forest, stage: Stager) -> DataFrame:
    """The rarest shingles of each set that others have too: ``(shingle, set_id, size, rest)``.

    ``rest`` counts the set's shingles from this one on, rarest first.  Two sets
    that are similar enough have at least one of these shingles in common.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 32):
                part = batch.slice(i, 32)
                raw, offsets = flat_bytes(part.column(1))
                size = np.diff(offsets) // 8
                row = np.repeat(np.arange(part.num_rows), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(raw.tobytes(), np.int64)), part.column(0).take(pa.array(row)),
                     pa.array(size[row], pa.int32())], names=["shingle", "set_id", "size"])

    each = sets.select("set_id", "shingles").mapInArrow(spread, "shingle long, set_id binary, size int")
    shared = stage(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared")
    order = Window.partitionBy("set_id").orderBy(F.desc("n"), F.desc("shingle"))
    return each.join(shared, "shingle").withColumn("rest", F.row_number().over(order)).where(
        F.col("rest") * 100 >= F.col("size") * how.percent).select("shingle", "set_id", "size", "rest")


def _meet(one: DataFrame, other: DataFrame, how: Forest, only: str = "true") -> DataFrame:
    """Pairs ``(a, b)`` of sets with a shingle in common after which enough is left for them to be similar."""
    pairs = one.alias("x").join(other.alias("y"), F.expr(
        f"x.shingle = y.shingle AND x.set_id != y.set_id AND {only} AND "
        f"{100 + how.percent}L * least(x.rest, y.rest) >= {how.percent}L * (x.size + y.size)"))
    return pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def with_originals(rare: DataFrame, how: Forest) -> DataFrame:
    """Pairs ``(a, b)`` of each set with those that have the fewest rarer shingles before a shared one."""
    first = rare.groupBy("shingle").agg(F.min(F.struct((F.col("size") - F.col("rest")).alias("before"), "set_id", "size", "rest")).alias("one"))
    return _meet(rare, first.select("shingle", "one.*"), how)


def between_groups(rare: DataFrame, groups: DataFrame, how: Forest, stage: Stager) -> DataFrame:
    """All pairs ``(a, b)`` of sets in different groups that can be similar enough.

    Of the groups that share a shingle, the largest is never compared with itself.
    """
    sizes = groups.groupBy("linked_id").agg(F.count(F.lit(1)).alias("members"))
    placed = rare.join(groups.join(sizes, "linked_id"), "set_id", "left").select(
        "shingle", "set_id", "size", "rest", F.struct(F.coalesce("members", F.lit(1)).alias("members"),
                                                      F.coalesce("linked_id", "set_id").alias("id")).alias("of"))
    split = placed.groupBy("shingle").agg(F.min("of").alias("least"), F.max("of").alias("main")).where("least != main")
    apart = stage(placed.join(split.select("shingle", "main"), "shingle"), "apart")
    return _meet(apart.where("of != main"), apart, how, "x.of != y.of")


def confirm(pairs: DataFrame, sets: DataFrame, how: Forest) -> DataFrame:
    """Those of the candidate pairs whose full sets are similar enough, as ``(a, b)``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                place = np.searchsorted(y, x)
                both = int((y[np.minimum(place, len(y) - 1)] == x).sum())
                similar.append(100 * both >= how.percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(similar))

    one, other = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    return pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", "a_set", "b_set").mapInArrow(
        compare, "a binary, b binary")


def _groups(links: DataFrame, stage: Stager) -> DataFrame:
    """``(set_id, linked_id)`` of all linked sets."""
    ends = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    return connected_components(links.select(F.col("a").alias("child"), F.col("b").alias("parent")), ends, stage).toDF("set_id", "linked_id")


def group_documents(docs: DataFrame, stage: Stager, key: str = "doc_id", text: str = "text",
                    how: Forest = Forest()) -> DataFrame:
    """The group of each document: ``(key, text_id, n_shingles, set_id, group_id)``.

    ``group_id`` is the same for documents that are linked directly or through
    others, and NULL for those without words, which are linked with nothing.
    """
    signed = stage(sign(docs, key, text, how), "signed")
    how = how.for_rows(signed.count())
    pairs = stage(candidates(signed, how).select("a", "b"), "candidates")
    crowd = stage(crowded(signed, how), "crowded")
    wanted = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).unionByName(crowd)
    sets = stage(full_sets(wanted.distinct(), signed, docs, text, how), "sets")
    rare = stage(rare_shingles(sets.join(crowd, "set_id", "left_semi"), how, stage), "rare")
    pairs = pairs.unionByName(with_originals(rare, how)).distinct()
    links = stage(confirm(pairs, sets, how), "linked")
    groups = stage(_groups(links, stage), "groups")
    more = stage(confirm(between_groups(rare, groups, how, stage), sets, how), "linked")
    if not more.isEmpty():
        groups = _groups(links.unionByName(more), stage)
    return signed.drop("signature").join(groups, "set_id", "left").select(
        "key", "text_id", "n_shingles", "set_id", F.coalesce("linked_id", "set_id").alias("group_id"))


def report(docs: DataFrame, stage: Stager, key: str = "doc_id", text: str = "text", how: Forest = Forest()) -> DataFrame:
    """One row per document: ``(key, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest key of the document's group and ``kept``
    tells whether it is the document's own.  NULL and empty texts have no
    shingles and are kept.
    """
    grouped = stage(group_documents(docs, stage, key, text, how), "grouped")
    # Only groups of several documents need their smallest key looked up.
    least = grouped.where("group_id IS NOT NULL").groupBy(F.col("group_id").alias("of")).agg(
        F.min("key").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    joined = grouped.join(least, F.col("group_id") == F.col("of"), "left")
    component = F.coalesce("least", "key")
    return joined.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                         F.col("key").eqNullSafe(component).alias("kept"))


def keep_one(docs: DataFrame, stage: Stager, key: str = "doc_id", text: str = "text", how: Forest = Forest()) -> DataFrame:
    """``docs`` with one document left of each group, the one with the smallest key.

    All columns are kept.  Documents without words all stay.  Of rows equal in
    key and text one stays.
    """
    grouped = stage(group_documents(docs, stage, key, text, how).where("group_id IS NOT NULL"), "grouped")
    rank = F.struct(F.col("key").isNull(), "key", "text_id")
    best = grouped.groupBy(F.col("group_id").alias("of")).agg(
        F.min(rank).alias("best"), F.count(F.lit(1)).alias("members")).where("members > 1")
    members = grouped.join(best, F.col("group_id") == F.col("of")).groupBy("key", "text_id").agg(
        F.max(F.expr("struct(key IS NULL, key, text_id) = best")).alias("stays"), F.count(F.lit(1)).alias("n"))
    names = [free_name(docs, n) for n in ("member_key", "member_text", "stays", "same_rows")]
    joined = docs.join(members.toDF(*names), F.col(f"`{key}`").eqNullSafe(F.col(names[0]))
                       & (F.xxhash64(f"`{text}`") == F.col(names[1])), "left")
    single = joined.where(F.col(names[3]).isNull() | (F.col(names[2]) & (F.col(names[3]) == 1)))
    several = joined.where(F.col(names[2]) & (F.col(names[3]) > 1)).dropDuplicates([names[0], names[1]])
    return single.unionByName(several).select(*[F.col(f"`{c}`") for c in docs.columns])
