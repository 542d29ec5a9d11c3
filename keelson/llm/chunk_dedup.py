"""Drop repeated passages by content-defined chunks.

A rolling gear hash over the bytes decides where a text is cut, so the cuts
depend on the last 32 bytes only: text inserted in front of a passage moves
its chunks but doesn't change them.  Equal chunks are found by their digest,
wherever they are, and all but the first are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.texts import flat_bytes
from keelson.operators.stage import Stager

GEAR = np.random.default_rng(2).integers(0, 1 << 32, 256, np.uint32)


@dataclass(frozen=True)
class Chunking:
    """Chunk sizes in bytes: at least ``least`` (but for the end of a text), ``least + 2 ** bits`` on average, at most ``most``."""

    least: int = 32
    bits: int = 5
    most: int = 512


def gear_cuts(raw: np.ndarray, bits: int) -> np.ndarray:
    """Positions after which the gear hash of the last 32 bytes ends in ``bits`` zeros at its upper end."""
    value = GEAR[raw]
    for k in range(5):  # after each step the value covers twice as many bytes
        step = 1 << k
        value[step:] = value[step:] + (value[:-step] << np.uint32(step))
    return np.flatnonzero(value >> np.uint32(32 - bits) == 0) + 1


def chunk_ends(cuts: list[int], begin: int, end: int, how: Chunking) -> list[int]:
    """End of each chunk of the text from ``begin`` to ``end``, given the possible cuts in it."""
    ends, last = [], begin
    for cut in [*cuts, end]:
        while cut - last > how.most:
            last += how.most
            ends.append(last)
        if cut - last >= how.least or (cut == end and cut > last):
            ends.append(cut)
            last = cut
    return ends


def chunk(raw: np.ndarray, offsets: np.ndarray, how: Chunking) -> list[list[int]]:
    """Ends of the chunks of every text in ``raw``, as positions in ``raw`` between characters."""
    out = []
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text = raw[begin:end]
        cuts = [gear_cuts(text[max(i - 31, 0) : i + (1 << 20)], how.bits) + max(i - 31, 0) for i in range(0, len(text), 1 << 20)]
        cuts = np.unique(np.concatenate(cuts)) if cuts else np.zeros(0, int)
        # The first 31 bytes have no full window: a cut there would depend on where the text begins.
        ends = np.array(chunk_ends((cuts[(cuts >= 32) & (cuts < len(text))] + begin).tolist(), begin, end, how), int)
        for _ in range(3):  # a cut inside a character moves to its end
            ends[ends < end] += raw[ends[ends < end]] & 0xC0 == 0x80
        out.append(ends.tolist())
    return out


def drop_repeated_chunks(docs: DataFrame, stage: Stager, key: str = "doc_id", text: str = "text",
                         how: Chunking = Chunking()) -> DataFrame:
    """Each document without the chunks that occurred before.

    Returns ``(key, text, n_chunks, n_repeated, n_bytes, removed_bytes,
    repeats_of)``.  ``n_repeated`` counts the chunks that occur elsewhere too,
    ``removed_bytes`` is what was dropped: of equal chunks, the first by key
    and place stays.  ``repeats_of`` lists the documents that hold the first
    copies.  Chunks shorter than ``how.least`` (ends of texts) always stay.
    NULL texts are empty; repeated rows count as copies of each other.
    """
    given = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text")), "texts")
    kind = given.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                raw, offsets = flat_bytes(part.column(2))
                owner, place, digest = [], [], []
                data = raw.tobytes()
                for row, (begin, ends) in enumerate(zip(offsets.tolist(), chunk(raw, offsets, how))):
                    for k, end in enumerate(ends):
                        if end - begin >= how.least:
                            owner.append(row), place.append(k)
                            digest.append(hashlib.blake2b(data[begin:end], digest_size=12).digest())
                        begin = end
                at = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(at), part.column(1).take(at), pa.array(place, pa.int32()), pa.array(digest, pa.binary())],
                    names=["row", "key", "place", "digest"])

    chunks = stage(given.mapInArrow(cut, f"row long, key {kind}, place int, digest binary"), "chunks")
    repeated = chunks.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(
        F.struct(F.col("key").isNull().alias("unnamed"), "key", "row", "place")).alias("first")).where("n > 1").drop("n")
    marks = chunks.join(repeated, "digest").groupBy("row").agg(
        F.collect_list(F.when((F.col("row") != F.col("first.row")) | (F.col("place") != F.col("first.place")), F.col("place"))).alias("dropped"),
        F.count(F.lit(1)).alias("n_repeated"),
        F.array_sort(F.collect_set(F.when(F.col("row") != F.col("first.row"), F.col("first.key")))).alias("repeats_of"))
    marked = given.join(marks, "row", "left").select(
        "key", "text", "dropped", F.coalesce("n_repeated", F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("repeats_of", F.array().cast(f"array<{kind}>")).alias("repeats_of"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                raw, offsets = flat_bytes(part.column(1))
                data, texts, counts, removed = raw.tobytes(), [], [], []
                for begin, ends, dropped in zip(offsets.tolist(), chunk(raw, offsets, how), part.column(2).to_pylist()):
                    gone, kept, start = set(dropped or ()), [], begin
                    for k, end in enumerate(ends):
                        if k not in gone:
                            kept.append(data[begin:end])
                        begin = end
                    left = b"".join(kept)
                    texts.append(left.decode())
                    counts.append(len(ends)), removed.append(begin - start - len(left))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), part.column(3),
                     pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), part.column(4)],
                    names=["key", "text", "n_chunks", "n_repeated", "n_bytes", "removed_bytes", "repeats_of"])

    return marked.mapInArrow(
        drop, f"key {kind}, text string, n_chunks long, n_repeated long, n_bytes long, removed_bytes long, repeats_of array<{kind}>"
    ).withColumnRenamed("key", key)
