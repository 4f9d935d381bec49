"""The corpus operators applied to a data folder.

Each job reads whole tables of ``<folder>/<name>.parquet`` and returns one
result row per document, page or match.  Models are fitted anew on a bounded
sample of the labelled rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import language, quality, toxicity
from tillbook.llm.alignment import align_tokens
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.extraction import extract_main_text
from tillbook.llm.hosts import judge_hosts
from tillbook.llm.mixing import plan_mix
from tillbook.llm.near_duplicates import near_duplicates
from tillbook.llm.samples import fold, sample_classes
from tillbook.llm.secrets import KINDS, known_secrets, random_strings, spell_spans
from tillbook.llm.tokens import share_tokenizer, token_counts
from tillbook.llm.topk import top_k

#: Labelled rows of each class that a model is fitted on, and their longest text.
SAMPLE_ROWS = 1500
SAMPLE_CHARS = 20_000
#: One labelled row in so many is held out of the fit.
LABEL_FOLDS = 5
LANGUAGE_FOLDS = 3
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.5
TOKEN_LIMIT = 2048
SHINGLE_WORDS = 4
MOST_BITS = 4
MIX_SHARE = 1.5
MOST_REPEATS = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cycling_weights(sources: list[str | None]) -> list[float]:
    """The mix's recipe: sources weigh 3, 1 and 2 in turn."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the target mix takes of each document, and the output
    shard of each time that it takes it."""
    plan = plan_mix(_table(spark, folder, "documents"), cycling_weights, MIX_SHARE, MOST_REPEATS)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"])
    return plan.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
                       F.col("draws.shard").alias("shards"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, small edits allowed."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("row_key")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length."""
    return (extract_main_text(_table(spark, folder, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def count_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, whether it is over the limit, and how
    much of it fits.  ``tokenizer``: a tokenizer file on the driver, by default
    the word tokenizer in the folder that TOKENIZER_DIR names."""
    name = share_tokenizer(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = F.coalesce("text", F.lit(""))
    return (_table(spark, folder, "documents")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_counts(F.col("text"), name, TOKEN_LIMIT).alias("t"))
            .select("doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                    "t.kept_chars"))


def _labelled(labels: DataFrame, docs: DataFrame, label: str) -> list[tuple[str, str]]:
    """A bounded sample of labelled texts, none of the held-out fold."""
    rows = labels.filter(fold("doc_id", LABEL_FOLDS) != 0).select("doc_id", F.col(label).alias("cls"))
    return sample_classes(rows, docs, SAMPLE_ROWS, SAMPLE_CHARS)


def quality_of(docs: DataFrame, labels: DataFrame) -> Column:
    """The quality score as a column over ``docs``, learnt from ``labels``."""
    return quality.quality_score(F.col("text"), quality.fit(_labelled(labels, docs, "quality")))


def _scored(docs: DataFrame, score: Column, least: float, *others: str) -> DataFrame:
    return (docs.select("doc_id", (fold("doc_id", LABEL_FOLDS) == 0).alias("held_out"), score.alias("s"))
            .select("doc_id", "held_out", F.col("s.score" if others else "s").alias("score"),
                    *[F.col(f"s.{c}") for c in others])
            .withColumn("predicted", (F.col("score") >= least).cast("int")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = _table(spark, folder, "documents")
    return _scored(docs, quality_of(docs, _table(spark, folder, "labels")), LEAST_QUALITY)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, and its toxic spans."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(_labelled(_table(spark, folder, "labels"), docs, "toxic"))
    return _scored(docs, toxicity.toxicity(F.col("text"), model), LEAST_TOXICITY, "spans")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = _table(spark, folder, "documents")
    held_out = fold("doc_id", LANGUAGE_FOLDS) == 1
    known = docs.filter(~held_out).select("doc_id", F.col("lang").alias("cls"))
    model = language.fit(sample_classes(known, docs, SAMPLE_ROWS, SAMPLE_CHARS))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches, by inner product of the rounded vectors, of every
    50th embedding."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (_table(spark, folder, "embeddings").filter(F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")))
    return top_k(rows.filter("vec_id % 50 = 0"), rows, 5)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts of the known forms, and all
    spans."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return (_table(spark, folder, "documents")
            .select("doc_id", "text", known_secrets(F.col("text")).alias("known"))
            .select("doc_id", "known", random_strings(F.col("text"), F.col("known")).alias("random"))
            .select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                    F.sha2(spell_spans(F.col("known")), 256).alias("base_sha256"),
                    spell_spans(F.array_sort(F.concat("known", "random"))).alias("spans")))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies."""
    found = near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MOST_BITS).drop("root", "row_key")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judge_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document, and whether it and its source
    pass the quality rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return judge_hosts(docs, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate")


def align_tokenizers(spark: SparkSession, folder: str, byte_level: str | None = None,
                     pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a
    digest of the groups.  The tokenizers' files are by default the byte-level
    and the piece tokenizer in the folder that TOKENIZER_DIR names."""
    a = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    digest = lambda spelled: F.when(spelled == "", "").otherwise(F.sha2(spelled, 256))
    return align_tokens(_table(spark, folder, "documents"), a, b, digest).withColumnRenamed("groups", "groups_sha256")
