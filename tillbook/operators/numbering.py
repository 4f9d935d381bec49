"""Ordered numbering and running sums that stay parallel under skew.

A window without ``partitionBy`` runs in one task, and a window partitioned by
a hot key (one product, one day) puts all of that key's rows into one task.
Both helpers here split the order column into fixed-width buckets:

1. aggregate per ``(key, bucket)`` (map-side combined, so skew-safe);
2. run the window over that small aggregate to get each bucket's offset;
3. finish with a window per ``(key, bucket)``, which holds at most ``width``
   distinct order values.

The result is exact: the same numbers as a single ordered pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKET_WIDTH = 1 << 16


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def consecutive_rank(df: DataFrame, order_col: str, out_col: str = "rank",
                     partition_cols: Sequence[str] = (),
                     width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row by ``order_col`` within
    ``partition_cols`` (the whole frame if empty).  ``order_col`` must be a
    unique integer within each partition."""
    parts = list(partition_cols)
    b = "__bucket"
    keyed = df.withColumn(b, _bucket(order_col, width))
    counts = keyed.groupBy(*parts, b).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, b, F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__offset"))
    inner = Window.partitionBy(*parts, b).orderBy(order_col)
    return (keyed.join(offsets, on=[*parts, b], how="inner")
            .withColumn(out_col, F.col("__offset") + F.row_number().over(inner))
            .drop(b, "__offset"))


def prefix_sums(df: DataFrame, key_cols: Sequence[str], order_col: str,
                values: dict[str, Column], inclusive: bool = False,
                width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add one running-sum column per entry of ``values``: the sum of the value
    over rows with the same ``key_cols`` and a smaller ``order_col`` (or equal
    too, when ``inclusive``).  ``(key_cols, order_col)`` must be unique."""
    keys = list(key_cols)
    b = "__bucket"
    tmp = {name: f"__v_{name}" for name in values}
    keyed = df.withColumn(b, _bucket(order_col, width))
    for name, expr in values.items():
        keyed = keyed.withColumn(tmp[name], expr)
    totals = keyed.groupBy(*keys, b).agg(*[F.sum(tmp[n]).alias(f"__t_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, b, *[
        F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in values])
    end = 0 if inclusive else -1
    inner = Window.partitionBy(*keys, b).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, end)
    out = keyed.join(offsets, on=[*keys, b], how="inner")
    for name in values:
        out = out.withColumn(name, F.col(f"__o_{name}")
                             + F.coalesce(F.sum(tmp[name]).over(inner), F.lit(0)))
    return out.drop(b, *tmp.values(), *[f"__o_{n}" for n in values])


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str,
                  flag_col: str = "is_first") -> DataFrame:
    """Flag the row with the smallest ``order_col`` per key.

    Uses an aggregate plus a join instead of a window, so a hot key is
    combined map-side rather than sorted in one task."""
    keys = list(key_cols)
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias("__first"))
    return (df.join(firsts, on=keys, how="left")
            .withColumn(flag_col, F.coalesce(F.col(order_col) == F.col("__first"), F.lit(False)))
            .drop("__first"))
