"""Exact top-k search by inner product over norm buckets.

Vectors are grouped by length.  A query first scores the longest vectors of a
block, which gives a lower limit for its k-th best score.  In every further
bucket that limit, divided by the lengths of the query and of the bucket's
longest vector, is a limit for the cosine.  Above 1, the whole bucket is left
out.  Otherwise each bucket uses the cheaper of two tests: a low cosine limit
only rules out vectors that are too short; a high one also bounds the
coordinates, as two unit vectors of cosine c agree in each coordinate within
what the rest of them allows.  The products of what is left are verified.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of one block of candidates and of one block of queries.
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4096
#: Vectors of a bucket differ in length by at most this factor.
BUCKET_RATIO = 1.02
#: From this cosine limit on, coordinates rule out enough vectors to pay.
COORDINATE_LIMIT = 0.7
FOCUS_COORDINATES = 4


def _buckets(lengths: np.ndarray, least: int) -> list[slice]:
    """Runs of vectors of similar length, at least ``least`` each; lengths
    are sorted, the longest first."""
    out, start = [], 0
    while start < len(lengths):
        end = int(np.searchsorted(-lengths, -lengths[start] / BUCKET_RATIO, side="right"))
        end = min(len(lengths), max(end, start + least))
        out.append(slice(start, end))
        start = end
    return out


def _passes(unit: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can have that cosine with the unit query, judged by
    the query's largest coordinates: with q and v the coordinate's values, the
    rest adds at most sqrt((1 - q^2)(1 - v^2))."""
    focus = np.argsort(-np.abs(query))[:FOCUS_COORDINATES]
    q, v = query[focus], unit[:, focus]
    most = v * q + np.sqrt((1 - q * q) * np.maximum(0.0, 1 - v * v))
    return (most >= cosine - 1e-9).all(axis=1)


def search_block(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray],
                 k: int) -> list[tuple[int, int, int]]:
    """(query id, row id, score) of each query's k best rows of one block, ties
    to the smaller id.  Both sides are ids and whole-number vectors."""
    (query_ids, query_vectors), (ids, vectors) = queries, rows
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    unit = vectors / np.maximum(lengths, 1e-12)[:, None]
    buckets = _buckets(lengths, 4 * k)
    out = []
    for own, query in zip(query_ids, query_vectors):
        length = float(np.linalg.norm(query))
        limit, found_ids, found = -np.inf, ids[:0], np.zeros(0)
        for bucket in buckets:
            reach = length * lengths[bucket.start]
            if limit > reach * (1 + 1e-12):
                break
            keep = np.arange(bucket.start, bucket.stop)
            cosine = limit / reach if reach else 0.0
            if cosine >= COORDINATE_LIMIT:
                keep = keep[_passes(unit[bucket], query / length, cosine)]
            elif cosine > 0:
                keep = keep[lengths[bucket] * length >= limit * (1 - 1e-12)]
            keep = keep[ids[keep] != own]
            scores = np.concatenate((found, vectors[keep] @ query))
            places = np.concatenate((found_ids, ids[keep]))
            best = np.lexsort((places, -scores))[:k]
            found, found_ids = scores[best], places[best]
            if len(found) == k:
                limit = found[-1]
        out += zip([own] * len(found), found_ids.tolist(), found.tolist())
    return out


def top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best rows by inner product, but for the row of its own
    id: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go
    by the smaller id.  Both tables have ``vec_id`` long and ``vector``, an array
    of whole numbers; all vectors have the same dimension.

    Null vectors, vectors with a null and null ids take no part.  Repeated rows
    are rows of their own, repeated queries count once.  Fewer than ``k`` rows
    give a shorter list.  Other columns are ignored.

    Rows and queries are dealt out in blocks, and every pair of blocks is one
    task's work; only a block's best rows leave it."""
    whole = lambda df: df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    queries, rows = whole(queries).dropDuplicates(["vec_id"]), whole(rows)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    row_blocks = max(1, -(-rows.count() // CANDIDATE_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("vec_id", "vector", block(query_blocks).alias("q"), each(row_blocks).alias("r"))
    held = rows.select("vec_id", "vector", each(query_blocks).alias("q"), block(row_blocks).alias("r"))

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(others):
            sides = [(df["vec_id"].to_numpy(), np.stack(df["vector"].to_numpy())) for df in (own, others)]
            found = search_block(*sides, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = (asked.groupBy("q", "r").cogroup(held.groupBy("q", "r"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
