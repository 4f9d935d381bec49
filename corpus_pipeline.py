"""Prepares the documents of a data folder for training a language model.

Five stages run one after the other, each on all documents that the one before
kept: documents of poor quality go, one document of each group of near copies
stays, documents that hold benchmark passages go, secrets are masked, and the
sources are mixed to their target weights.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import jobs
from tillbook.llm.decontamination import find_leaks, without_leaks
from tillbook.llm.mixing import mixed_documents, plan_mix
from tillbook.llm.near_duplicates import keep_one_of_each, near_duplicates
from tillbook.llm.secrets import known_secrets, mask_spans, random_strings
from tillbook.session import new_run_dir


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with their length, if they have it, as it is after a change of text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return docs.filter(jobs.quality_of(docs, labels) >= jobs.LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs, near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MOST_BITS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without benchmark passages."""
    return without_leaks(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    known = docs.withColumn("__known", known_secrets(F.col("text")))
    spans = F.array_sort(F.concat("__known", random_strings(F.col("text"), F.col("__known"))))
    masked = known.withColumn("__spans", spans).withColumn("text", mask_spans(F.col("text"), F.col("__spans")))
    return _counted(masked).select([F.col(f"`{c}`") for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents in their shards' order, repeated as often
    as the mix takes them."""
    return _counted(mixed_documents(docs, plan_mix(docs, jobs.cycling_weights, jobs.MIX_SHARE, jobs.MOST_REPEATS)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, each written to the session's shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/stage{i}")
        docs = spark.read.parquet(f"{out}/stage{i}")
    return docs
