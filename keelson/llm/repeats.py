"""Find and remove every string of a given length that occurs more than once.

This is the part of a suffix array that such a search needs.  Positions are
ranked by a hash of the text that begins there, Spark brings equal ranks
together, positions whose rank is unique drop out, and the rest are ranked
again by a hash of a longer string, until the strings are as long as asked
for.  Prefix doubling would sort pairs of earlier ranks instead, with an entry
for every position; hashing the text anew allows for far fewer entries.

Neighbouring positions inside a repeated passage always stay together, so
they are ranked as one block.  Blocks hang on anchors: the anchor of a string
is the place of its smallest hash of ``GRAM`` bytes, which is the same in
every copy of the string.  A block holds start positions with one anchor and
is ranked by the bytes that all its strings have in common.  Blocks that
share this rank with different surroundings are split into smaller ones,
whose common strings are longer, down to single positions.  Blocks equal as a
whole are settled at once.

Ranks are 64-bit hashes; only their equality matters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.shingles import mix
from keelson.llm.texts import add_columns, flat_bytes, free_name
from keelson.operators.stage import Stager

#: Bytes whose hash makes an anchor.
GRAM = 16

#: Start positions ranked at once.
PIECE = 1 << 19

_PLACE = np.uint64((1 << 21) - 1)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and the powers of the hash's base and of its inverse."""
    powers = [np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(1 << 21, x, np.uint64)])) for x in (_BASE, _INVERSE)]
    return np.random.default_rng(4).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1), *powers


class Hashes:
    """Hashes of any substring of a piece of text of up to 2 MB."""

    def __init__(self, raw: np.ndarray):
        letter, power, self.inverse = _tables()
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(letter[raw] * power[: len(raw)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.inverse[begin])


def anchors(hashes: Hashes, count: int, length: int) -> np.ndarray:
    """The anchor of the string of ``length`` bytes at each of the first ``count`` positions."""
    gram = min(GRAM, length)
    width = length - gram + 1
    sums, n = hashes.sums, count + width - 1
    value = mix((sums[gram : gram + n] - sums[:n]) * hashes.inverse[:n]) & ~_PLACE | np.arange(n, dtype=np.uint64)
    grid = np.full(-(-n // width) * width, ~np.uint64(0))
    grid[:n] = value
    grid = grid.reshape(-1, width)
    ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(grid, axis=1).ravel()
    return (np.minimum(ahead[:count], behind[width - 1 : width - 1 + count]) & _PLACE).astype(np.int64)


def split_blocks(start: np.ndarray, size: np.ndarray, ahead: np.ndarray, cell: int) -> tuple[np.ndarray, ...]:
    """Split blocks so that the distances to the anchor within a block have the same quotient by ``cell``.

    Returns the positions of the blocks that the new ones come from, and the
    new ``start``, ``size`` and ``ahead``, the first position's distance.
    """
    first, last = ahead // cell, (ahead - size + 1) // cell
    parts = first - last + 1
    source = np.repeat(np.arange(len(start)), parts)
    quotient = first[source] - (np.arange(len(source)) - np.repeat(np.cumsum(parts) - parts, parts))
    top = np.minimum(ahead[source], quotient * cell + cell - 1)
    bottom = np.maximum((ahead - size + 1)[source], quotient * cell)
    return source, start[source] + ahead[source] - top, top - bottom + 1, top


def rank_blocks(hashes: Hashes, start: np.ndarray, size: np.ndarray, ahead: np.ndarray, cell: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what the strings of a block have in common, and of the whole block."""
    quotient, anchor = ahead // cell, start + ahead
    low = anchor - quotient * cell
    common = hashes.of(low, low - cell + 1 + length) + mix(quotient.astype(np.uint64) + np.uint64(1))
    whole = hashes.of(start, start + size - 1 + length) + mix((ahead * 4096 + size).astype(np.uint64))
    return mix(common).view(np.int64), mix(whole).view(np.int64)


def first_cell(length: int) -> int:
    """Start positions of the first blocks: a power of two of which the strings share at least a third of their bytes."""
    return 1 << max(0, (2 * length // 3).bit_length() - 1)


def first_blocks(raw: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Blocks of all start positions of the texts in ``raw``; ``row`` is the text and ``start`` counts from its beginning."""
    cell = first_cell(length)
    for at in range(0, len(raw) - length + 1, PIECE):
        count = min(PIECE, len(raw) - length + 1 - at)
        hashes = Hashes(raw[at : at + count + length - 1])
        anchor = anchors(hashes, count, length)
        # A string must not reach into the next text.
        cuts = offsets[(offsets > at) & (offsets < at + count + length)] - at
        blocked = np.zeros(count + 1, np.int32)
        np.add.at(blocked, np.clip(cuts - length + 1, 0, count), 1)
        np.add.at(blocked, np.clip(cuts, 0, count), -1)
        valid = np.cumsum(blocked[:-1]) == 0
        change = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])]))
        size = np.diff(np.append(change, count))
        change, size = change[valid[change]], size[valid[change]]
        _, start, size, ahead = split_blocks(change, size, anchor[change] - change, cell)
        common, whole = rank_blocks(hashes, start, size, ahead, cell, length)
        row = np.searchsorted(offsets, start + at, side="right") - 1
        yield {"row": row, "start": start + at - offsets[row], "size": size, "ahead": ahead, "common": common, "whole": whole}


BLOCK = "text_id long, start long, size int, ahead int, common long, whole long"


def _table(text_id: pa.Array, blocks: dict[str, np.ndarray]) -> list[pa.Array]:
    return [text_id, pa.array(blocks["start"], pa.int64()), pa.array(blocks["size"], pa.int32()),
            pa.array(blocks["ahead"], pa.int32()), pa.array(blocks["common"]), pa.array(blocks["whole"])]


NAMES = ["text_id", "start", "size", "ahead", "common", "whole"]


def _in_common(blocks: DataFrame, stage: Stager) -> DataFrame:
    """Blocks whose common string others have too, unless all of these are known.

    The strings are written before they are joined: Spark deals the blocks of
    a very common string to several tasks only if both sides of a join are
    plain tables.
    """
    shared = blocks.groupBy("common").agg(F.count(F.lit(1)).alias("n"), F.min("known").alias("all_known")).where(
        "n > 1 AND NOT all_known").select("common")
    return blocks.join(stage(shared, "common"), "common", "left_semi")


def _settle(blocks: DataFrame, stage: Stager) -> tuple[DataFrame, DataFrame]:
    """One round: the start positions found to repeat, and the blocks to rank again.

    Blocks that are equal as a whole repeat.  One of them stays in play, marked
    ``known``, as others may share a part of it.  Blocks whose common string
    nobody else has, or only blocks that are all known, are done.
    """
    one = ["text_id", "start", "size", "ahead", "common"]
    wholes = stage(blocks.groupBy("whole").agg(
        F.count(F.lit(1)).alias("n"), F.max("known").alias("known"), *[F.first(c).alias(c) for c in one]), "wholes")
    repeated = wholes.where("n > 1").select("whole")
    found = stage(blocks.where("NOT known").join(repeated, "whole", "left_semi").select("text_id", "start", "size"), "found")
    rest = wholes.select(*one, (F.col("known") | (F.col("n") > 1)).alias("known"))
    return found, stage(_in_common(rest, stage).drop("common"), "live")


def find_repeats(docs: DataFrame, length: int, stage: Stager, text: str = "text") -> DataFrame:
    """Where strings of ``length`` bytes begin that also begin elsewhere: ``(text_id, start, size)``.

    Each row is a run of ``size`` start positions in the texts whose
    ``xxhash64`` is ``text_id``.  All whole texts are searched as UTF-8 bytes,
    and elsewhere may be in the same text.  Runs don't overlap.
    """
    given = docs.where(F.octet_length(text) >= length).select(F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))

    def rank_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in first_blocks(*flat_bytes(batch.column(1)), length):
                yield pa.RecordBatch.from_arrays(_table(batch.column(0).take(pa.array(part["row"])), part), names=NAMES)

    blocks = stage(given.mapInArrow(rank_all, BLOCK), "blocks")
    blocks = stage(_in_common(blocks.withColumn("known", F.lit(False)), stage), "shared")
    found, live = _settle(blocks, stage)
    spans, cell = [found], first_cell(length)
    if cell == 1:
        return found

    # From here on only the bytes around live blocks are needed.
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = flat_bytes(batch.column(1))
            blocks = batch.column(2)
            counts = blocks.value_lengths().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), counts)
            entries = blocks.flatten()
            start, size = entries.field("start").to_numpy(), entries.field("size").to_numpy()
            begin = offsets[row] + start
            for i in range(0, len(row), 4096):
                pieces = [raw[b : b + s - 1 + length].tobytes() for b, s in zip(begin[i : i + 4096], size[i : i + 4096])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[i : i + 4096])), pa.array(start[i : i + 4096]), pa.array(pieces, pa.binary())],
                    names=["text_id", "origin", "piece"])

    wanted = live.groupBy("text_id").agg(F.collect_list(F.struct("start", "size")).alias("blocks"))
    pieces = given.join(wanted, "text_id").select("text_id", "text", "blocks").mapInArrow(
        cut, "text_id long, origin long, piece binary")
    # Copies of a text may have blocks that begin together and end apart: the longest piece serves them all.
    pieces = stage(pieces.groupBy("text_id", "origin").agg(F.max_by("piece", F.length("piece")).alias("piece")), "pieces")
    live = live.withColumn("origin", F.col("start"))

    while cell > 1:
        cell = max(cell // 4, 1)

        def rank_again(batches: Iterator[pa.RecordBatch], cell: int = cell) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows, 1024):
                    part = batch.slice(i, 1024)
                    raw, offsets = flat_bytes(part.column(2))
                    counts = part.column(3).value_lengths().to_numpy()
                    row = np.repeat(np.arange(part.num_rows), counts)
                    entries = part.column(3).flatten()
                    start, size, ahead = (entries.field(n).to_numpy().astype(np.int64) for n in ("start", "size", "ahead"))
                    shift = offsets[row] - part.column(1).to_numpy()[row]
                    source, begin, size, ahead = split_blocks(start + shift, size, ahead, cell)
                    common, whole = rank_blocks(Hashes(raw), begin, size, ahead, cell, length)
                    row = row[source]
                    made = {"start": begin - shift[source], "size": size, "ahead": ahead, "common": common, "whole": whole}
                    yield pa.RecordBatch.from_arrays(
                        [*_table(part.column(0).take(pa.array(row)), made), part.column(1).take(pa.array(row)),
                         entries.field("known").take(pa.array(source))], names=[*NAMES, "origin", "known"])

        wanted = live.groupBy("text_id", "origin").agg(
            F.collect_list(F.struct("start", "size", "ahead", "known")).alias("blocks"))
        blocks = stage(pieces.join(wanted, ["text_id", "origin"]).select("text_id", "origin", "piece", "blocks").mapInArrow(
            rank_again, f"{BLOCK}, origin long, known boolean"), "blocks")
        found, live = _settle(blocks, stage)
        spans.append(found)
        live = live.join(blocks.select("text_id", "start", "origin").distinct(), ["text_id", "start"])
    return reduce(DataFrame.unionByName, spans)


def covered(starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal runs of bytes covered by strings of ``length`` bytes at the given start positions."""
    order = np.argsort(starts, kind="stable")
    begin, end = starts[order], (starts + sizes - 1 + length)[order]
    end = np.maximum.accumulate(end)
    new = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
    return begin[new], end[np.append(new[1:], len(begin)) - 1]


def with_spans(docs: DataFrame, length: int, stage: Stager, text: str = "text", into: str = "repeats") -> DataFrame:
    """``docs`` with the runs of start positions of repeated strings as an array in ``into`` (NULL: none)."""
    names = [free_name(docs, n) for n in ("spans_of", into)]
    spans = find_repeats(docs, length, stage, text).groupBy("text_id").agg(
        F.collect_set(F.struct("start", "size")).alias("spans")).toDF(*names)
    return docs.join(spans, F.xxhash64(f"`{text}`") == F.col(names[0]), "left").drop(names[0])


def _runs(spans: pa.Scalar, length: int) -> list[tuple[int, int]]:
    if not spans.is_valid or not len(spans.values):
        return []
    begin, end = covered(spans.values.field("start").to_numpy(), spans.values.field("size").to_numpy().astype(np.int64), length)
    return list(zip(begin.tolist(), end.tolist()))


def _left(raw: bytes, runs: list[tuple[int, int]]) -> bytes:
    at, kept = 0, []
    for begin, end in runs:
        kept.append(raw[at:begin])
        at = end
    return b"".join([*kept, raw[at:]])


def _text_left(raw: bytes, runs: list[tuple[int, int]]) -> str:
    """The text without the characters that lie wholly inside the runs."""
    inner = lambda at: at < len(raw) and raw[at] & 0xC0 == 0x80
    whole = []
    for begin, end in runs:
        while inner(begin):
            begin += 1
        while inner(end):
            end -= 1
        if begin < end:
            whole.append((begin, end))
    return _left(raw, whole).decode()


def report(docs: DataFrame, length: int, stage: Stager, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What removing all repeated strings does to each document.

    ``(key, n_bytes, n_removed, n_spans, kept_sha256, text)``: bytes before,
    bytes removed, maximal removed runs, the digest of the bytes left, and the
    text left, where a character that is only partly covered stays.  A byte
    goes if any string of ``length`` bytes that covers it occurs elsewhere
    too.  NULL texts are empty.
    """
    marked = with_spans(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), length, stage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, spans in zip(batch.column(1), batch.column(2)):
                raw = value.as_buffer().to_pybytes() if value.is_valid else b""
                runs = _runs(spans, length)
                rows.append((len(raw), sum(e - b for b, e in runs), len(runs), hashlib.sha256(_left(raw, runs)).hexdigest(),
                             _text_left(raw, runs)))
            made = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    kind = marked.schema["key"].dataType.simpleString()
    return marked.select("key", "text", "repeats").mapInArrow(
        run, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string").withColumnRenamed("key", key)


def cut_repeats(docs: DataFrame, length: int, stage: Stager, text: str = "text", size: str | None = None) -> DataFrame:
    """``docs`` without the characters covered by repeated strings; all rows and columns stay.

    A character that is only partly covered is kept, so texts stay valid.
    ``size`` may name a column of text lengths in characters to bring up to date.
    """
    marked = with_spans(docs, length, stage, text, "repeats")
    spans = next(c for c in marked.columns if c not in docs.columns)
    source = free_name(marked, "source_text")
    packed = marked.select(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.struct(
        F.col(f"`{text}`").alias("text"), F.col(spans).alias("spans")).alias(source))

    def make(column: pa.Array) -> dict[str, pa.Array]:
        out = []
        for value, repeats in zip(column.field("text"), column.field("spans")):
            runs = _runs(repeats, length) if value.is_valid else []
            if not runs:
                out.append(value.as_py())
                continue
            out.append(_text_left(value.as_buffer().to_pybytes(), runs))
        return {text: pa.array(out, pa.string())}

    cleaned = add_columns(packed, source, make, [T.StructField(text, T.StringType())])
    return cleaned.select(*[
        F.when(F.col(f"`{text}`").isNotNull(), F.char_length(f"`{text}`")).cast(docs.schema[c].dataType).alias(c)
        if c == size else F.col(f"`{c}`") for c in docs.columns])
