"""Connected components of a graph given as links between 64-bit ids.

Every round points each id at the smallest id among its neighbours, first
among all of them and then among the smaller ones.  The links turn into stars
around each component's smallest id after a few rounds, however large a
component is.  No step gathers an id's neighbours: they are only aggregated
and joined, and an id with very many of them is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.hotkeys import look_up
from tillbook.session import materialize


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Point the larger neighbours of every id at its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count_if(F.col("b") > F.col("a")).alias("n"))
    return (look_up(both.filter("b > a"), least, total)
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Point every id and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    moved = (look_up(links, least, total).filter("b <> m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of non-null longs, in either order; links of an
    id with itself count for nothing.  Returns ``node`` and ``root``, the
    smallest id of its component, for every id with a link to another."""
    x, y = (F.col(c) for c in links.columns)
    links = materialize(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                        .filter("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = materialize(_small_star(_large_star(links, state[0]), state[0]), "links")
