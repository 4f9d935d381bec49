"""Near duplicates by SimHash fingerprints and pivot distance tables.

A text's 64-bit fingerprint takes, bit by bit, the majority of the hashes of
its word shingles; texts whose fingerprints differ in few bits are near
copies.  Links between fingerprints are found in three steps:

1. Fingerprints that differ in at most k of 64 bits agree on at least two of
   k + 2 blocks of bits.  Every fingerprint is listed under each pair of its
   blocks, so linked fingerprints meet under at least one of these keys.
2. Under each key a few members are leaders.  Members within k bits of a leader
   are linked with it, and links merge into classes.  This joins a large group
   of near copies without comparing its members with each other.
3. What is left are pairs of different classes under one key.  Every fingerprint
   carries a table of its distances to fixed reference fingerprints (pivots).
   Two fingerprints are never closer than the largest difference in their
   tables, which discards most pairs; the survivors are compared bit by bit.

No link is lost: steps 1 and 3 are exact, and step 2 only adds true links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.llm.hotkeys import look_up
from tillbook.llm.rowkeys import row_key
from tillbook.session import materialize

HASH_SEED = 42
#: Leaders chosen under each key.
LEADERS = 4
#: Reference fingerprints; one byte of the table each.
PIVOTS = 8
#: Fingerprints under one key that one task compares with those of other classes.
KEY_PART = 50_000
_SMALL_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of one text as a signed long; 0 without a word."""
    found = (text or "").encode("utf-8", "replace").translate(_SMALL_LETTERS).split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        spans = [(0, len(joined))]
    else:
        ends = np.cumsum([len(w) + 1 for w in found])
        starts = np.concatenate(([0], ends[:-words])).tolist()
        spans = zip(starts, (ends[words - 1:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """The SimHash fingerprint, a long, over shingles of ``words`` words."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return of(text)


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _pivot_table(own: Column) -> Column:
    """Distances to the reference fingerprints, as an array of bytes."""
    pivots = np.random.default_rng(HASH_SEED).integers(-2**63, 2**63 - 1, PIVOTS, dtype=np.int64)
    return F.array(*[_distance(own, F.lit(int(p))).cast("byte") for p in pivots])


def _keys(own: Column, max_bits: int) -> Column:
    """One hash for each pair of blocks of the fingerprint."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [F.shiftrightunsigned(own, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
              for a, b in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), a, b)
                     for i, (a, b) in enumerate(combinations(blocks, 2))])


def link_fingerprints(found: DataFrame, max_bits: int) -> DataFrame:
    """``found`` has one column of distinct fingerprints.  Returns ``node`` and
    ``root`` for every fingerprint that is linked with another, over any chain
    of links of at most ``max_bits`` bits."""
    own = F.col("f")
    listed = found.toDF("f").select("f", F.explode(_keys(own, max_bits)).alias("key"))
    total = found.count() * comb(max_bits + 2, 2)
    leaders = (listed.groupBy("key")
               .agg(F.struct(*[F.min(F.struct(F.xxhash64("f", F.lit(i)), "f")).getField("f").alias(f"l{i}")
                               for i in range(LEADERS)]).alias("leaders"), F.count("*").alias("n"))
               .filter("n > 1"))
    shared = materialize(look_up(listed, leaders, total).filter("leaders is not null")
                         .select("key", "f", "leaders.*"), "fingerprints")
    near = reduce(Column.__or__, [_distance(own, F.col(f"l{i}")).between(1, max_bits)
                                  for i in range(LEADERS)])
    to_leaders = (shared.filter(near)
                  .select("f", F.explode(F.array(*[f"l{i}" for i in range(LEADERS)])).alias("g"))
                  .filter(_distance(own, F.col("g")).between(1, max_bits)))
    classes = connected_components(to_leaders)

    members = (shared.select("key", "f").join(classes.toDF("f", "root"), "f", "left")
               .select("key", "f", F.coalesce("root", "f").alias("c")))
    # The class of most leaders' choice is the key's own; only members of other
    # classes are still to be compared, with all members under the key.
    mixed = (members.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high"),
                                        F.min(F.struct(F.xxhash64("f", F.lit(0)), "c"))
                                        .getField("c").alias("main"), F.count("*").alias("n"))
             .filter("low < high")
             .select("key", F.struct("main", F.ceil(F.col("n") / KEY_PART).alias("parts")).alias("own"), "n"))
    members = materialize(look_up(members, mixed, total).filter("own is not null")
                          .select("key", "f", "c", "own.*", _pivot_table(own).alias("t")), "classes")
    # A key with very many members is divided into parts; the members to be
    # compared go to each of them.
    a = members.filter("c <> main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("a")
    b = members.withColumn("part", F.pmod(F.xxhash64("f"), "parts")).alias("b")
    apart = reduce(Column.__and__, [
        F.abs(F.col("a.t")[i] - F.col("b.t")[i]) <= max_bits for i in range(PIVOTS)])
    between = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.part") == F.col("b.part"))
                      & (F.col("a.c") != F.col("b.c")) & apart
                      & (_distance(F.col("a.f"), F.col("b.f")) <= max_bits))
               .select(F.col("a.c").alias("a"), F.col("b.c").alias("b")).distinct())
    return connected_components(classes.toDF("a", "b").union(between))


def near_duplicates(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text``): ``doc_id``,
    ``fingerprint``, ``component_id``, the smallest id that is reachable over
    links of at most ``max_bits`` bits, ``root``, a fingerprint that only this
    component has, and the row's ``row_key``.

    Null, empty and blank texts have fingerprint 0 and are linked like others.
    Repeated rows give repeated results.  A null id is never a component's id
    unless no member has another: components without any id differ in their
    ``root``.  Other columns only count for the key."""
    own = materialize(docs.select("doc_id", fingerprint(F.col("text"), words).alias("f"),
                                  row_key(docs).alias("row_key")), "simhash")
    total = own.count()
    found = materialize(own.groupBy("f").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")), "simhash")
    roots = link_fingerprints(found.select("f"), max_bits).toDF("f", "root")
    found = materialize(found.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f")), "simhash")
    ids = found.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
    found = materialize(look_up(found, ids, total)
                        .select("f", F.struct("component_id", "root").alias("c"), "n"), "simhash")
    return look_up(own, found, total).select("doc_id", F.col("f").alias("fingerprint"), "c.*", "row_key")


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The document with the smallest id of each component, with all columns
    of ``docs``; where several rows of a component have that id, or none has
    an id, one of them."""
    kept = (groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min("row_key").alias("__key"), F.count("*").alias("n")))
    keyed = docs.withColumn("__row", row_key(docs))
    once, again = (keyed.join(kept.filter(rows).select("__key"), F.col("__row") == F.col("__key"), "left_semi")
                   for rows in ("n = 1", "n > 1"))
    return once.unionByName(again.dropDuplicates(["__row"])).drop("__row")
