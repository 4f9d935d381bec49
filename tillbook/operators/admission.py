"""In-order stock admission of whole baskets.

Baskets are taken in ``seq`` order; a basket is accepted only if every one of
its constrained products still has enough stock after the baskets accepted
before it, and a rejected basket takes nothing.  Accepting or rejecting a
basket changes what later baskets see, so one running sum is not enough.

The job iterates instead.  Each round, for every (basket, product) row, the
stock used by earlier baskets is bounded from below and above:

* ``low``  = accepted demand + the negative demand of undecided baskets,
* ``high`` = accepted demand + the positive demand of undecided baskets.

A basket is accepted when each constrained row fits even under ``high``, and
rejected when some row fails even under ``low``.  The earliest undecided
baskets, up to a fixed number, are decided one at a time in one task: nothing before
them is open.  So a chain of baskets that depend on each other takes a round for each
such slice, not for each basket.  Only undecided rows and the rows
accepted in the round before are carried on: each undecided row remembers the
accepted demand before it.  Products whose total positive demand fits their
stock can never reject anything and are set aside before the first round.  Running sums use :func:`~tillbook.operators.numbering.prefix_sums`,
so a product holding a large share of the rows is still split over tasks.
Every round's rows are written to the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.numbering import prefix_sums
from tillbook.session import ensure_checkpoint_dir, materialize

ACCEPTED, REJECTED, UNDECIDED = "A", "R", "U"

#: Undecided baskets that one task decides in order.
SLICE_SIZE = 100_000

log = logging.getLogger(__name__)


def _in_order(rows: DataFrame) -> DataFrame:
    """``(seq, status)`` of the earliest undecided baskets, decided one at a time."""
    def decide(part: pd.DataFrame) -> pd.DataFrame:
        used, out = defaultdict(int), []
        ordered = part.sort_values("seq")[["seq", "product_id", "delta", "constrained", "left"]].itertuples(index=False, name=None)
        for seq, basket in groupby(ordered, key=lambda row: row[0]):
            basket = list(basket)
            fits = all(delta <= left - used[p] for _, p, delta, constrained, left in basket if constrained)
            out.append((seq, ACCEPTED if fits else REJECTED))
            if fits:
                for _, p, delta, _, _ in basket:
                    used[p] += delta
        return pd.DataFrame(out, columns=["seq", "status"])

    return (rows.select("seq", "product_id", "delta", "constrained", (F.col("stock") - F.col("taken")).alias("left"))
            .groupBy().applyInPandas(decide, "seq bigint, status string"))


def _round(rows: DataFrame, last: int | None) -> DataFrame:
    """One round over the carried rows: the undecided ones, each with its
    basket's new status and the accepted demand before it so far.  Baskets up to
    ``last`` are decided in order; if it is None all are, and only ``seq`` and
    ``status`` are returned."""
    undecided = F.col("status") == UNDECIDED
    open_delta = F.when(undecided, F.col("delta")).otherwise(F.lit(0))
    sums = prefix_sums(rows, ["product_id"], "seq", {
        "new": F.when(undecided, F.lit(0)).otherwise(F.col("delta")),
        "high": F.greatest(open_delta, F.lit(0)),
        "low": F.least(open_delta, F.lit(0)),
    })
    left = F.col("stock") - F.col("taken")
    open_rows = sums.where(undecided).withColumn("taken", F.col("taken") + F.col("new"))
    if last is None:
        return _in_order(open_rows)
    open_rows = materialize(open_rows, "open")
    fits = ~F.col("constrained") | (F.col("delta") <= left - F.col("high"))
    fails = F.col("constrained") & (F.col("delta") > left - F.col("low"))
    decided = (open_rows.where(F.col("seq") > last).groupBy("seq").agg(F.bool_and(fits).alias("fits"), F.bool_or(fails).alias("fails"))
               .select("seq", F.when(F.col("fails"), F.lit(REJECTED)).when(F.col("fits"), F.lit(ACCEPTED))
                       .otherwise(F.lit(UNDECIDED)).alias("status"))
               .unionByName(_in_order(open_rows.where(F.col("seq") <= last))))
    return open_rows.drop("new", "high", "low", "status").join(decided, "seq")


def admit_in_order(demand: DataFrame, stock: DataFrame, materialize_input: bool = True,
                   slice_size: int = SLICE_SIZE) -> DataFrame:
    """Decide baskets in order against stock.

    ``demand``: ``(seq, product_id, delta, constrained)``, one row per
    (seq, product); ``delta`` is the stock the basket takes (negative when it
    gives stock back) and ``constrained`` says whether the row must fit.
    Every product must be present in ``stock`` (``product_id, stock``).
    Returns ``(seq, accepted)`` for every basket in ``demand``.  Callers
    whose ``demand`` is a cheap step over an already written table may pass
    ``materialize_input=False``.  ``slice_size``: about how many baskets one task
    decides in order.
    """
    spark = demand.sparkSession
    ensure_checkpoint_dir(spark)
    demand = demand.select("seq", "product_id", "delta", "constrained")
    if materialize_input:
        demand = materialize(demand, "demand")
    rows = demand.join(stock.select("product_id", "stock"), "product_id", "inner")
    positive = (rows.groupBy("product_id")
                .agg(F.sum(F.greatest("delta", F.lit(0))).alias("positive_total")))
    tight = materialize(rows.join(positive, "product_id", "inner")
                        .where(F.col("positive_total") > F.col("stock"))
                        .select("seq", "product_id", "delta", "constrained", "stock"), "tight")
    open_baskets = tight.where("constrained").select("seq").distinct().withColumn("open", F.lit(True))
    rows = (tight.join(open_baskets, "seq", "left").withColumn("taken", F.lit(0).cast("bigint"))
            .withColumn("status", F.when(F.col("open"), F.lit(UNDECIDED)).otherwise(F.lit(ACCEPTED)))
            .drop("open"))
    baskets = demand.select("seq").distinct()
    rejected: list[DataFrame] = []
    undecided = open_baskets.count()
    while undecided:
        log.info("stock admission round %d: %d baskets undecided", len(rejected) + 1, undecided)
        last = None
        if undecided > slice_size:
            last = (rows.where(F.col("status") == UNDECIDED)
                    .agg(F.percentile_approx("seq", slice_size / undecided)).first()[0])
        decided = materialize(_round(rows, last), "round")
        rejected.append(decided.where(F.col("status") == REJECTED).select("seq"))
        if last is None:
            break
        rows = decided.where(F.col("status") != REJECTED)
        undecided = rows.where(F.col("status") == UNDECIDED).select("seq").distinct().count()
    if not rejected:
        return baskets.withColumn("accepted", F.lit(True))
    refused = reduce(DataFrame.union, rejected).distinct().withColumn("refused", F.lit(True))
    return (baskets.join(refused, "seq", "left")
            .select("seq", F.col("refused").isNull().alias("accepted")))


def claim_in_order(requests: DataFrame, keys: list[str]) -> DataFrame:
    """Requests that each claim their values of ``keys``, decided in ``seq``
    order: one is refused if an earlier accepted one claimed the same value of
    the same key.  Returns ``(seq, accepted)``.  A value is stock of one piece."""
    claims = requests.select("seq", F.explode(F.array(*[
        F.concat(F.lit(f"{k} "), F.col(k).cast("string")) for k in keys])).alias("product_id"))
    demand = claims.withColumn("delta", F.lit(1).cast("bigint")).withColumn("constrained", F.lit(True))
    stock = claims.select("product_id").distinct().withColumn("stock", F.lit(1).cast("bigint"))
    return admit_in_order(demand, stock)


def stock_before(demand: DataFrame, accepted: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock each (seq, product) row saw: current stock minus what the
    accepted baskets before it took.  ``accepted``: ``(seq, accepted)``;
    rows whose product is unknown get null."""
    rows = demand.join(accepted, "seq", "left")
    sums = prefix_sums(rows, ["product_id"], "seq", {
        "taken": F.when(F.coalesce("accepted", F.lit(False)), F.col("delta"))
        .otherwise(F.lit(0))})
    return (sums.join(stock.select("product_id", "stock"), "product_id", "left")
            .withColumn("available", F.col("stock") - F.col("taken"))
            .drop("taken", "accepted"))
