"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows worked on at once, so that a task holds the results of few texts besides its input.
SLICE_ROWS = 500


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column in one array, and the ``n + 1`` offsets of its rows (NULL: empty)."""
    if column.null_count:
        column = column.fill_null("")
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        width = np.int64
    else:
        width = np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case of letters)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def add_columns(df: DataFrame, column: str, make: Callable[[pa.Array], dict[str, pa.Array]],
                fields: list[T.StructField]) -> DataFrame:
    """``df`` with the columns ``fields`` computed by ``make`` from Arrow batches of ``column``.

    A column of ``df`` with the name of a new one is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new]
    source = free_name(df, "source_text")
    width = len(kept)
    given = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{column}`").alias(source))
    schema = T.StructType([df.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(i, SLICE_ROWS)
                made = make(part.column(width))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:width], *[made[f.name] for f in fields]], names=[*kept, *[f.name for f in fields]]
                )
        # The worker process lives on for later tasks: give back the memory that Arrow holds for reuse.
        pa.default_memory_pool().release_unused()

    return given.mapInArrow(run, schema)
