"""keelson: staff, payroll, attendance and hospital-billing analytics on Apache Spark.

Every job is a DataFrame-in / DataFrame-out function.  ``keelson.operators``
holds the reusable operators, ``keelson.plans`` the named jobs that read a
folder of Parquet tables, ``keelson.streaming`` the Structured Streaming jobs,
``keelson.sources`` the table schemas, readers and writers, and
``keelson.functions`` the column expressions they share.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
