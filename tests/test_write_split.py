"""Tables split into folders by a column are written as their rows arrive."""

from __future__ import annotations

import glob
import time

from pyspark.sql import functions as F

from keelson.sources import write_split


def test_files_grow_before_the_last_row_is_read(spark, tmp_dir):
    path = f"{tmp_dir}/split"

    def wait_for_files(batches):
        yield from batches
        end = time.time() + 30
        while not glob.glob(f"{path}/**/*.parquet", recursive=True, include_hidden=True):
            assert time.time() < end, "all rows were held back"
            time.sleep(0.1)

    df = spark.range(0, 100_000, 1, 1).mapInArrow(wait_for_files, "id long")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_split(df.withColumn("kind", F.expr("CASE id % 3 WHEN 0 THEN 'a' WHEN 1 THEN 'b' END")), path, "kind")
    assert {tuple(r) for r in spark.read.parquet(path).groupBy("kind").count().collect()} == {("a", 33334), ("b", 33333), (None, 33333)}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
