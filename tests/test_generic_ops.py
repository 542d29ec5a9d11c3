"""Generic rules, changes and generators on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from keelson.operators.reports import greatest_per_group
from keelson.sources import SCHEMAS


def leave_table(spark):
    rows = [(1, 4, "Approved"), (2, 2, "Pending"), (3, 5, "Pending"), (5, 3, "Pending"), (4, 4, "Pending"), (7, 6, "Pending")]
    return spark.createDataFrame(
        [(i, s, dt.date(2025, 10, 1), dt.date(2025, 10, 3), "reason", st, dt.datetime(2025, 9, 1)) for i, s, st in rows],
        SCHEMAS["leave_records"],
    )


def test_greatest_per_group_keeps_ties(spark):
    df = spark.createDataFrame([(1, 10, 5), (1, 11, 5), (1, 12, 3), (2, 13, None), (2, 14, 1), (3, 15, None)], "g int, id int, v int")
    assert sorted(r["id"] for r in greatest_per_group(df, ["g"], "v").collect()) == [10, 11, 14]


def test_catalog_archive_rerun_duplicates(spark, tmp_dir):
    from keelson.sources.catalog import append_to_table, clone_table, create_view, drop_table

    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id bigint, v string")
    archive = clone_table(spark, src, "archive_case", f"{tmp_dir}/archive")
    assert archive.count() == 0 and archive.schema == src.schema
    append_to_table(src.select("v", "id"), "archive_case")
    assert sorted(map(tuple, spark.table("archive_case").collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)
    append_to_table(src, "archive_case")
    assert spark.table("archive_case").count() == 6
    create_view(spark.table("archive_case").groupBy("id").count(), "archive_counts")
    append_to_table(src, "archive_case")
    assert {r["id"]: r["count"] for r in spark.sql("SELECT * FROM archive_counts").collect()} == {1: 6, 2: 3}
    drop_table(spark, "archive_case")
