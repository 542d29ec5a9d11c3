"""Structured Streaming jobs: continuous versions of the load, gate, totals and merge jobs.

Each job reads a landing folder of Parquet files as a stream, keeps its
progress in a checkpoint folder, and writes every micro-batch's output to a
folder named by the batch id, overwriting it: ``foreachBatch`` is
at-least-once, so a replayed batch rewrites, never duplicates, its output.
"""
