"""Tables that the streaming jobs keep up to date, one version per micro-batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_if_present(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None) -> DataFrame | None:
    """The Parquet rows at ``path`` (a pattern may be given), or None when nothing is there.

    Only a missing path counts as "nothing there"; any other failure is
    raised, so an unreadable table never passes for an empty one.
    """
    reader = spark.read.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class KeyedTable:
    """A table with one row per key, kept as the rows that each micro-batch changed.

    Micro-batch ``n`` writes only its changed rows, to ``<root>/changes/v=<n>``;
    a reader takes the latest row of each key.  Every ``every`` batches the
    whole table is written to ``<root>/whole/v=<n>``, so readers never look at
    many changes.  Batch ids of one checkpoint are consecutive, so batch ``n``
    builds on version ``n - 1``, and repeating a batch rewrites what it wrote.
    ``initial`` holds the rows before the first batch.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str], initial: DataFrame | None = None,
                 every: int = 16):
        self.spark, self.root, self.schema, self.key, self.every = spark, root.rstrip("/"), schema, key, every
        self.initial = spark.createDataFrame([], schema) if initial is None else initial.select(*schema.names)
        self._made: dict[int, list[str]] = {}

    def _read(self, version: int, base: int, keys: DataFrame | None) -> DataFrame:
        """Version ``version``, from the whole table of version ``base`` (negative: the initial rows) and the changes since."""
        chosen = lambda df: df if keys is None else df.join(keys, self.key, "left_semi")
        whole = chosen(self.initial if base < 0 else self.spark.read.schema(self.schema).parquet(f"{self.root}/whole/v={base}"))
        if version == max(base, -1):
            return whole.select(*self.schema.names)
        versioned = T.StructType([*self.schema.fields, T.StructField("v", T.IntegerType())])
        changes = chosen(self.spark.read.schema(versioned).option("basePath", f"{self.root}/changes").parquet(
            *[f"{self.root}/changes/v={n}" for n in range(max(base, -1) + 1, version + 1)]))
        latest = changes.groupBy(*self.key).agg(F.max_by(F.struct(*self.schema.names), "v").alias("row")).select("row.*")
        return whole.join(latest, self.key, "left_anti").select(*self.schema.names).unionByName(latest)

    def read(self, version: int, keys: DataFrame | None = None) -> DataFrame:
        """The rows after batch ``version`` (-1: before the first), of all keys or those in ``keys``."""
        return self._read(version, (version + 1) // self.every * self.every - 1, keys)

    def write(self, changed: DataFrame, version: int) -> None:
        """Store the rows that batch ``version`` changed, one per key."""
        self._write(changed, "changes", version)
        if (version + 1) % self.every == 0:
            self._write(self._read(version, version - self.every, None), "whole", version)
            # A repeated batch still builds on the last whole table; what came before it is of no use.
            for old in [n for n in self._made if n < version - self.every]:
                for path in self._made.pop(old):
                    self._remove(path)

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        path = f"{self.root}/{kind}/v={version}"
        df.select(*self.schema.names).write.mode("overwrite").parquet(path)
        self._made.setdefault(version, []).append(path)

    def _remove(self, path: str) -> None:
        """Delete a folder that this object wrote."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def latest(self) -> int | None:
        """Newest version with rows, found by partition discovery; None before the first."""
        versioned = T.StructType([*self.schema.fields, T.StructField("v", T.IntegerType())])
        found = [read_if_present(self.spark, f"{self.root}/{kind}", versioned) for kind in ("changes", "whole")]
        return max((v for df in found if df is not None and (v := df.agg(F.max("v")).first()[0]) is not None), default=None)


def run_available(query: StreamingQuery) -> int | None:
    """Process everything available, stop, and return the last batch id (None if no batch ran)."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    ids = [p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0]
    return max(ids) if ids else None
