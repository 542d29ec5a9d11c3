"""Jobs that apply each operator to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import ann, bpe, chunk_dedup, exact_topk, mixing, near_dup, near_vectors, repeats, toxicity, warc, whitening
from keelson.operators.stage import Stager
from keelson.session import run_dir
from keelson.sources import read_table

#: Bytes of a string that counts as repeated text.
REPEAT_BYTES = 400


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _stage(spark: SparkSession, job: str) -> Stager:
    return Stager(run_dir(spark, job))


def repeated_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the content-defined chunks that an earlier one has."""
    return chunk_dedup.drop_repeated_chunks(read_table(spark, base, "documents"), _stage(spark, "repeated_chunks"))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, base, "documents"), tokenizer_file())


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What removing every repeated string of 400 bytes takes from each document."""
    return repeats.report(read_table(spark, base, "documents"), REPEAT_BYTES, _stage(spark, "repeated_strings"))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC archives and report the records read back from them."""
    return warc.archive_pages(read_table(spark, base, "pages"), run_dir(spark, "page_archives"), "2026-01-01T00:00:00Z")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by inner product."""
    stage = _stage(spark, "similar_vectors")
    index = stage(ann.build_index(read_table(spark, base, "embeddings"), "vec_id", "embedding"), "index")
    return ann.nearest(index, index.where(F.col("id") % 20 == 0), 20)


def best_products(spark: SparkSession, base: str) -> DataFrame:
    """The 5 highest integer inner products for every fiftieth vector, exactly."""
    stage = _stage(spark, "best_products")
    table = stage(exact_topk.build_table(read_table(spark, base, "embeddings"), "vec_id", "embedding"), "table")
    return exact_topk.top_k(table, table.where(F.col("id") % 50 == 0), 5)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by a model learnt from the labels outside the held-out fifth."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, base, "labels"))
    return toxicity.score(docs, model, into="score").select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of each document, linked where sets of three-word shingles are at least 85 % alike."""
    return near_dup.report(read_table(spark, base, "documents"), _stage(spark, "near_duplicates"),
                           how=near_dup.Forest(width=3, percent=85))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix_report(read_table(spark, base, "documents"), _stage(spark, "source_mix"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on the 32 axes of the largest variance, scaled to unit variance."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, "embedding", components=32)
    rows = whitening.whiten(vectors, model, "embedding").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened"))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    # A deviation beyond 64 bits is NULL.
    return rows.select("vec_id", (F.col("axis") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.col("deviation").try_cast("long").alias("deviation"), "whitened", shares[F.col("axis")].alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))


def linked_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings that have equal labels and a cosine of 0.93 or more."""
    return near_vectors.similar_vectors(read_table(spark, base, "embeddings"), "vec_id", "embedding", "label", _stage(spark, "linked_vectors"))
