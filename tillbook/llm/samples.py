"""Bounded training samples of labelled texts.

A model is fitted on the driver, so what it reads must have a size bound that
does not depend on the corpus: at most about ``rows_per_class`` rows of each
class, none longer than ``max_chars``.  Which rows are drawn depends only on
the row's id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1 << 30


def fold(doc_id: str, folds: int) -> Column:
    """The row's fold: crc32 of the id's decimal text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % folds


def sample_classes(keys: DataFrame, docs: DataFrame, rows_per_class: int,
                   max_chars: int) -> list[tuple[str, str]]:
    """About ``rows_per_class`` (class, text) pairs of each class, in id order.

    ``keys`` has columns ``doc_id`` and ``cls``; rows with a null in either
    take no part.  ``docs`` has ``doc_id`` and ``text``; null, empty and
    over-long texts are left out.  The drawn keys are at most a few thousand
    rows, which bounds the broadcast and the collect."""
    keys = keys.select("doc_id", F.col("cls").cast("string").alias("cls")).dropna()
    counts = {r["cls"]: r["n"] for r in keys.groupBy("cls").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return []
    # A few rows more than asked for make up for the over-long texts.
    share = F.lit(0)
    for cls, n in counts.items():
        share = F.when(F.col("cls") == cls, int(min(1.0, 1.1 * rows_per_class / n) * HASH_STEPS)
                       ).otherwise(share)
    drawn = (keys.filter(F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")),
                                F.lit(HASH_STEPS)) < share)
             .groupBy("doc_id").agg(F.min("cls").alias("cls")))
    rows = (docs.select("doc_id", "text")
            .filter((F.length("text") > 0) & (F.length("text") <= max_chars))
            .join(F.broadcast(drawn), "doc_id")
            .select("cls", "doc_id", "text").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    taken: dict[str, int] = {}
    out = []
    for r in rows:
        taken[r["cls"]] = taken.get(r["cls"], 0) + 1
        if taken[r["cls"]] <= 2 * rows_per_class:
            out.append((r["cls"], r["text"]))
    return out
