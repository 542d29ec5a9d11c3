"""From raw documents to tokens: drop toxic ones, near-duplicates and repeated passages, mix the sources, encode.

Each stage takes ``(spark, docs, base)``: the documents that the stage before
it left, and the folder of the other tables.  ``run`` writes every stage's
result to the shared work area, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import bpe, mixing, near_dup, repeats, toxicity
from keelson.llm.jobs import tokenizer_file
from keelson.llm.texts import free_name
from keelson.operators.stage import Stager
from keelson.session import run_dir
from keelson.sources import read_table

#: Bytes of a string that counts as a repeated passage: well under fifty words.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity is below one half; the model learns from the table ``labels``."""
    model = toxicity.train(docs, read_table(spark, base, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.score(docs, model, into=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are at least 80 % alike."""
    return near_dup.keep_one(docs, Stager(run_dir(spark, "drop_near_duplicates")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    return repeats.cut_repeats(docs, PASSAGE_BYTES, Stager(run_dir(spark, "cut_repeated_passages")), size="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of words."""
    return mixing.mix(docs, Stager(run_dir(spark, "mix_sources")))


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packed token ids of every document, with the text that they decode to."""
    return bpe.encode(docs, tokenizer_file(), decoded="text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    stage, docs = Stager(run_dir(spark, "corpus_pipeline")), read_table(spark, base, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, base), name)
    return docs
