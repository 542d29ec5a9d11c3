"""The prefix trie of conversations: which beginnings are shared, and what sharing them saves.

Every distinct turn (role and text) has an id of 16 bytes, and a conversation
is the string of its turns' ids.  The strings are sorted over the cluster, and
each task builds an adaptive radix tree of its range: nodes grow from 4 over
16 and 48 to 256 children, and bytes without a branch are kept as one path.
Only places where a whole number of turns ends count as nodes of the trie.

A node whose conversations lie in one task is finished there.  The others lie
on the way to the first or last string of a task; their parts are added up,
minus what neighbouring tasks both counted.  Those are few: at most two ways a
task, however many conversations share a beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.stage import Stager

#: Bytes of a turn's id, and turns and conversations sorted into one task on average.
WIDTH, TASK_TURNS = 16, 100_000

WORD = r"[^\x20\x09-\x0D]+"

#: Conversation ids passed on together.
ID_CHUNK = 1000

PARTS = """kind string, node binary, depth long, conv_id long, parent binary, parent_conv_id long, n_convs long, n_children long,
    n_leaves long, saved_tokens long, ends_sha256 string, ids array<long>, task int, first_key binary, last_key binary, words array<long>"""


class RadixNode:
    """A node of an adaptive radix tree: ``path`` leads to it from its parent's branch, ``ends`` lists strings that end here.

    Up to 16 children lie in the order of their ``keys``; up to 48, ``keys``
    maps each byte to a place among them; beyond that, the byte is the place.
    """

    __slots__ = ("path", "keys", "kids", "room", "ends")

    def __init__(self, path: bytes):
        self.path, self.keys, self.kids, self.room, self.ends = path, bytearray(), [], 4, []

    def child(self, byte: int) -> RadixNode | None:
        if self.room <= 16:
            at = self.keys.find(byte)
            return self.kids[at] if at >= 0 else None
        if self.room == 48:
            return self.kids[self.keys[byte] - 1] if self.keys[byte] else None
        return self.kids[byte]

    def add(self, byte: int, node: RadixNode) -> None:
        """Add a child, or replace the one that the byte leads to."""
        if self.room <= 16:
            at = self.keys.find(byte)
            if at >= 0:
                self.kids[at] = node
            elif len(self.kids) < self.room:
                at = sum(k < byte for k in self.keys)
                self.keys.insert(at, byte)
                self.kids.insert(at, node)
            else:
                self.grow()
                self.add(byte, node)
        elif self.room == 48:
            if self.keys[byte]:
                self.kids[self.keys[byte] - 1] = node
            elif len(self.kids) < 48:
                self.kids.append(node)
                self.keys[byte] = len(self.kids)
            else:
                self.grow()
                self.kids[byte] = node
        else:
            self.kids[byte] = node

    def grow(self) -> None:
        old = list(self.branches())
        self.room = {4: 16, 16: 48, 48: 256}[self.room]
        if self.room == 48:
            self.keys, self.kids = bytearray(256), [n for _, n in old]
            for place, (byte, _) in enumerate(old):
                self.keys[byte] = place + 1
        elif self.room == 256:
            self.keys, self.kids = bytearray(), [None] * 256
            for byte, node in old:
                self.kids[byte] = node

    def branches(self) -> Iterator[tuple[int, RadixNode]]:
        """Bytes and children in ascending order."""
        if self.room <= 16:
            yield from zip(self.keys, self.kids)
        elif self.room == 48:
            yield from ((b, self.kids[at - 1]) for b, at in enumerate(self.keys) if at)
        else:
            yield from ((b, n) for b, n in enumerate(self.kids) if n is not None)


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def build_tree(keys: list[bytes]) -> RadixNode:
    """The radix tree of the strings; its root has an empty path."""
    root = RadixNode(b"")
    for row, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                leaf = RadixNode(key[at + 1 :])
                node.add(key[at], leaf)
                node = leaf
                break
            same = shared_bytes(below.path, key[at + 1 : at + 1 + len(below.path)])
            if same < len(below.path):  # the path splits: a new node takes its beginning
                upper = RadixNode(below.path[:same])
                upper.add(below.path[same], below)
                below.path = below.path[same + 1 :]
                node.add(key[at], upper)
                below = upper
            node, at = below, at + 1 + same
        node.ends.append(row)
    return root


def way_ids(key: bytes) -> list[bytes]:
    """An id for each beginning of a whole number of turns, the empty one first."""
    out, state = [hashlib.md5().digest()], hashlib.md5()
    for at in range(0, len(key), WIDTH):
        state.update(key[at : at + WIDTH])
        out.append(state.digest())
    return out


def ends_digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def trie_parts(keys: list[bytes], ids: list[int], words: list[list[int]], task: int) -> Iterator[dict]:
    """Rows of ``PARTS`` for sorted strings: finished nodes, parts of nodes at the borders, and the border itself."""
    last_row = len(keys) - 1
    first_way, last_way = way_ids(keys[0]), way_ids(keys[-1])
    yield {"kind": "border", "task": task, "first_key": keys[0], "last_key": keys[-1], "words": words[0]}

    def settle(node: RadixNode, begin: int, end: int, below: list[tuple]) -> Iterator[tuple]:
        """Nodes of the trie on the path that ends at byte ``end``; what is open goes up in one tuple."""
        tops = [t for b in below for t in b[0]]
        count = sum(b[1] for b in below) + len(node.ends)
        least = min([b[2] for b in below] + [ids[r] for r in node.ends[:1]])
        leaves, saved = sum(b[3] for b in below), sum(b[4] for b in below)
        low, high = min([b[5] for b in below] + node.ends[:1]), max([b[6] for b in below] + node.ends[-1:])
        for depth in range(end // WIDTH, -(-begin // WIDTH) - 1, -1):
            if depth:
                saved += (count - 1) * words[low][depth - 1]
            leaves = leaves if tops else 1
            own = node.ends if depth * WIDTH == end else []
            name = first_way[depth] if low == 0 else last_way[depth] if high == last_row else None
            row = {"kind": "part" if name else "node", "node": name, "depth": depth, "conv_id": least, "n_convs": count,
                   "n_children": len(tops), "n_leaves": leaves, "saved_tokens": saved}
            for top in tops:
                top["parent"], top["parent_conv_id"] = name, None if name else least
                yield top
            if name:
                for at in range(0, len(own), ID_CHUNK):
                    yield {"kind": "ends", "node": name, "ids": [ids[r] for r in own[at : at + ID_CHUNK]]}
            else:
                row["ends_sha256"] = ends_digest([ids[r] for r in own])
            tops = [row]
        yield tops, count, least, leaves, saved, low, high

    # Children before parents, without recursion: conversations may be long.
    root = build_tree(keys)
    stack = [(root, 0, 0, root.branches(), [])]
    while stack:
        node, begin, end, rest, below = stack[-1]
        step = next(rest, None)
        if step is not None:
            kid = step[1]
            stack.append((kid, end + 1, end + 1 + len(kid.path), kid.branches(), []))
            continue
        stack.pop()
        for out in settle(node, begin, end, below):
            if isinstance(out, dict):
                yield out
            elif stack:
                stack[-1][4].append(out)
            else:
                yield from out[0]


def border_overlap(last: bytes, first: bytes, words: list[int]) -> Iterator[dict]:
    """What two neighbouring tasks both counted, to be added to the parts: ``last`` ends one, ``first`` begins the next."""
    depth = shared_bytes(last, first) // WIDTH
    went_on = depth * WIDTH == len(last)  # the last string of the first task looked like a leaf
    again, way = 0, way_ids(first[: depth * WIDTH])
    for d in range(depth, -1, -1):
        again += words[d - 1] if d else 0
        yield {"node": way[d], "depth": d, "n_children": -(d < depth), "n_leaves": -went_on, "saved_tokens": again}


def sequences(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """``(conv_id, key, words)``: turns in order (NULL first; equal ones by content), as one string of ids."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The length keeps role and text apart.
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    ordered = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", turn_id.alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("t")
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if everyone is not None:
        ordered = everyone.where("conv_id IS NOT NULL").select("conv_id").distinct().join(ordered, "conv_id", "left")
    return ordered.select("conv_id", F.coalesce(F.unhex(F.array_join("t.id", "")), F.lit(b"")).alias("key"),
                          F.coalesce("t.words", F.array().cast("array<long>")).alias("words"))


def prefix_trie(turns: DataFrame, stage: Stager, everyone: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations ``(conv_id, turn, role, text)``.

    NULL roles and texts count as empty; rows without ``conv_id`` are left
    out.  ``everyone`` may name further conversations, which have no turns.
    The columns: ``conv_id``, the smallest conversation with this beginning;
    ``depth``, its turns; ``parent_conv_id`` (NULL for the root); ``n_convs``;
    ``n_children``; ``n_leaves`` and ``saved_tokens`` over the subtree, the
    latter the words that needn't be read again when each beginning is read
    once; ``ends_sha256``, a digest of the conversations that end here.
    No conversations give no rows.
    """
    spark = turns.sparkSession
    whole = stage(sequences(turns, everyone), "sequences")
    size = whole.agg(F.coalesce(F.sum(F.size("words") + 1), F.lit(0))).first()[0]
    ranged = whole.repartitionByRange(max(1, -(-size // TASK_TURNS)), "key", "conv_id").sortWithinPartitions("key", "conv_id")

    parts_type = spark.createDataFrame([], PARTS)
    names = parts_type.columns
    arrow = pa.schema([(f, t) for f, t in zip(names, [
        pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5, pa.string(), pa.list_(pa.int64()), pa.int32(),
        pa.binary(), pa.binary(), pa.list_(pa.int64())])])

    def batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        held = []
        for row in rows:
            held.append(row)
            if len(held) == 5000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, words = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            keys += batch.column(1).to_pylist()
            words += batch.column(2).to_pylist()
        if keys:
            yield from batched(trie_parts(keys, ids, words, TaskContext.get().partitionId()), arrow)

    parts = stage(ranged.select("conv_id", "key", "words").mapInArrow(build, PARTS), "parts")

    counted = "node binary, depth long, n_children long, n_leaves long, saved_tokens long"
    border = pa.schema([("node", pa.binary()), *[(n, pa.int64()) for n in ("depth", "n_children", "n_leaves", "saved_tokens")]])

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for last, first, words in zip(*(c.to_pylist() for c in batch.columns)):
                yield from batched(border_overlap(last, first, words), border)

    # One row per task of the sorted table.
    before = F.lag("last_key").over(Window.orderBy("task"))
    twice = parts.where("kind = 'border'").select(before.alias("last"), "first_key", "words").where("last IS NOT NULL").mapInArrow(
        overlaps, counted)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of a node come in ascending order, possibly over several batches."""
        now, state = None, None
        done = lambda: pa.RecordBatch.from_pydict({"node": [now], "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node != now:
                    if state:
                        yield done()
                    now, state = node, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids)).encode())
        if state:
            yield done()

    ends = parts.where("kind = 'ends'").select("node", "ids").repartition("node").sortWithinPartitions("node", F.col("ids")[0]).mapInArrow(
        digests, "node binary, ends_sha256 string")
    sums = ["n_children", "n_leaves", "saved_tokens"]
    split = parts.where("kind = 'part'").select("node", "depth", "conv_id", "parent", "n_convs", *sums).unionByName(
        twice, allowMissingColumns=True).groupBy("node", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.sum("n_convs").alias("n_convs"),
            *[F.sum(c).alias(c) for c in sums])
    nobody = F.lit(ends_digest([]))
    split = stage(split.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)), "split")

    columns = ["conv_id", "depth", "n_convs", *sums, "ends_sha256"]
    inner = parts.where("kind = 'node'").select("parent", "parent_conv_id", *columns)
    heads = split.select(F.col("node").alias("parent"), F.col("conv_id").alias("head"))
    under = inner.where("parent IS NOT NULL").drop("parent_conv_id").unionByName(split.select("parent", *columns)).join(heads, "parent", "left")
    return inner.where("parent IS NULL").drop("parent").unionByName(
        under.withColumnRenamed("head", "parent_conv_id").drop("parent")).select(
            "conv_id", "depth", "parent_conv_id", "n_convs", *sums, "ends_sha256")
