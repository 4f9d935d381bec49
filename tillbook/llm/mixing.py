"""Mixing the sources of a corpus to target weights.

Every source's documents are laid out in one random order, as a line of words,
and the line is cut into blocks of equal length.  The mix takes each source's
line from its start up to the source's target; a target beyond the line's end
starts it again.  Sources thus get their exact number of words, whatever the
lengths of their documents.

A splitting tree deals the blocks out to output shards: the root holds all
sources' block counts, and each node gives its left half a random draw from
them (a multivariate hypergeometric draw) and its right half the rest.  Every
shard so gets disjoint blocks in the mix's proportions, and its documents are
shuffled within it.  Nodes draw from their own seeds, so any task can follow a
block from the root to its shard without a table of all blocks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillbook.llm.rowkeys import row_key

#: Parts that a source's random order is divided into for running sums.
ORDER_PARTS = 4096


def count_words(text: Column) -> Column:
    """Runs of characters other than the space and tab to carriage return;
    0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sizes: list[int], weights: list[float], total: float, most_repeats: float) -> list[float]:
    """Share ``total`` by weight, no target above ``most_repeats`` times its
    size; what a capped source leaves goes to the others by weight."""
    caps = [float(most_repeats * n) for n in sizes]
    targets = [0.0] * len(sizes)
    open_ = [i for i in range(len(sizes)) if weights[i] > 0]
    left = min(total, sum(caps[i] for i in open_))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * share >= caps[i]]
        for i in full or open_:
            targets[i] = caps[i] if full else weights[i] * share
        if not full:
            break
        left -= sum(caps[i] for i in full)
        open_ = [i for i in open_ if weights[i] * share < caps[i]]
    return targets


#: The random draw can't take more blocks; those of a larger mix are longer.
MOST_BLOCKS = 500_000_000


@dataclass(frozen=True)
class SplittingTree:
    """Deals each source's blocks out to ``shards`` output shards."""

    blocks: tuple[int, ...]
    shards: int
    seed: int = 0

    def follow(self) -> Callable[[int, int], int]:
        """A function from a source's number and a block's place in it to the
        block's shard.  Nodes are drawn once, when a block first comes by."""
        drawn: dict[tuple[int, int], np.ndarray] = {}

        def left_half(low: int, high: int, here: np.ndarray) -> np.ndarray:
            if (low, high) not in drawn:
                size = int(here.sum()) * ((low + high) // 2 - low) // (high - low)
                rng = np.random.default_rng((self.seed, low, high))
                drawn[low, high] = rng.multivariate_hypergeometric(here, size, method="marginals")
            return drawn[low, high]

        def shard(source: int, place: int) -> int:
            low, high, here = 0, self.shards, np.array(self.blocks, dtype=np.int64)
            while high - low > 1:
                left = left_half(low, high, here)
                if place < left[source]:
                    high, here = (low + high) // 2, left
                else:
                    place -= int(left[source])
                    low, here = (low + high) // 2, here - left
            return low

        return shard


def _offsets(docs: DataFrame) -> DataFrame:
    """Add ``before``, the words of the source's documents that come earlier in
    its random order.  The order is divided into parts, so a large source is
    summed up by many tasks."""
    part = F.shiftrightunsigned("__place", 64 - ORDER_PARTS.bit_length() + 1)
    docs = docs.withColumn("__part", part)
    totals = docs.groupBy("__source", "__part").agg(F.sum("size").alias("__n"))
    earlier = Window.partitionBy("__source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("__source", "__part",
                           F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__base"))
    inner = (Window.partitionBy("__source", "__part").orderBy("__place", "size")
             .rowsBetween(Window.unboundedPreceding, -1))
    return (docs.withColumn("__in_part", F.coalesce(F.sum("size").over(inner), F.lit(0)))
            .join(totals, ["__source", "__part"])
            .withColumn("before", F.col("__base") + F.col("__in_part"))
            .drop("__part", "__in_part", "__base"))


def plan_mix(docs: DataFrame, weights: Callable[[list[str | None]], list[float]], total_share: float,
             most_repeats: int, block_words: int = 4096, shard_words: int = 4_000_000,
             seed: int = 0) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``source``, ``text``): ``doc_id``,
    ``source``, ``size`` in words, ``source_size``, the source's ``target``, the
    row's ``row_key`` and ``draws``, an array of (shard, place, words), one for each time that the mix
    takes the document.

    ``weights`` gets the sources in code-point order, null last, and returns
    their weights: the recipe of a mix, one entry per source, is held by the
    driver.  The mix has ``total_share`` times the words of all documents.
    Only the last document that is drawn from a source can be taken in part:
    its first words.  Null and empty texts are never drawn.  Repeated rows
    count as documents of their own; other columns only count for the key."""
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("__place"),
                        row_key(docs).alias("row_key"))
    found = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in found]
    targets = fill_targets(sizes, weights([r["source"] for r in found]), total_share * sum(sizes),
                           most_repeats)
    quotas = [round(t) for t in targets]
    block_words = max(block_words, -(-sum(quotas) // MOST_BLOCKS))
    blocks = tuple(-(-q // block_words) for q in quotas)
    tree = SplittingTree(blocks, max(1, -(-sum(quotas) // shard_words)), seed)

    recipe = docs.sparkSession.createDataFrame(
        [(i, r["source"], r["n"], t, q) for i, (r, t, q) in enumerate(zip(found, targets, quotas))],
        "__source int, __name string, source_size long, target double, __quota long")
    named = (sized.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("__name"))).drop("__name"))
    laid = _offsets(named)

    start = lambda k: F.col("before") + k * F.col("source_size")
    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k: F.struct(
        F.floor(start(k) / block_words).alias("block"), F.xxhash64("__place", k).alias("place"),
        F.greatest(F.lit(0), F.least("size", F.col("__quota") - start(k))).alias("words"))),
        lambda d: d["words"] > 0)

    @F.pandas_udf("array<int>")
    def shards(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shard = tree.follow()
        for sources, places in batches:
            yield pd.Series([[shard(s, int(b)) for b in row] for s, row in zip(sources, places)])

    return (laid.withColumn("__draws", draws)
            .withColumn("__shards", shards("__source", F.col("__draws.block")))
            .select("doc_id", "source", "size", "source_size", "target", "row_key", F.zip_with(
                "__shards", "__draws", lambda s, d: F.struct(
                    s.alias("shard"), d["place"].alias("place"), d["words"].alias("words"))).alias("draws")))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(pieces, 1, words.cast("int")), "")


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``docs`` with ``mix_shard`` and
    ``mix_place``, one row for each time that a document is taken.  Shards are
    laid out one after the other, each shuffled within.  Of rows that are equal
    in every column, one stands for all and is taken as often as they are.
    Columns that already have these two names, from an earlier mix, are replaced."""
    taken = (plan.select(F.col("row_key").alias("__key"), "size", F.explode("draws").alias("draw"))
             .select("__key", F.col("draw.shard").alias("__shard"), F.col("draw.place").alias("__place"),
                     F.col("draw.words").alias("__words"), (F.col("draw.words") < F.col("size")).alias("__part")))
    single = docs.withColumn("__row", row_key(docs)).dropDuplicates(["__row"]).drop("mix_shard", "mix_place")
    text = F.when(F.col("__part"), first_words(F.col("text"), F.col("__words"))).otherwise(F.col("text"))
    return (single.join(taken, F.col("__row") == F.col("__key"))
            .withColumn("text", text).drop("__row", "__key", "__part", "__words")
            .withColumnsRenamed({"__shard": "mix_shard", "__place": "mix_place"})
            .repartitionByRange("mix_shard", "mix_place").sortWithinPartitions("mix_shard", "mix_place"))
