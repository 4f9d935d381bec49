"""Joins for keys that can hold a large share of all rows.

A shuffle sends all rows of one key to one task.  Keys with more than a
thousandth of the rows are fewer than a thousand, so their values fit into a
broadcast of known size, and only the rows of all other keys meet by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it has more than one in so many rows.
HOT_SHARE = 1000


def look_up(rows: DataFrame, table: DataFrame, total: int) -> DataFrame:
    """``rows`` with the value that ``table`` has for their key; null without one.

    ``table`` has three columns: a key of type long, which is also a column of
    ``rows``, once each; its value; and the number of its rows.  ``total`` is
    at least the sum of these numbers."""
    key, value, count = table.columns
    hot = table.filter(F.col(count) * HOT_SHARE > total).select(key, F.struct(value).alias("__hot"))
    # Rows of hot keys are spread by their own hash: what they meet is ignored.
    known = F.col("__hot").isNotNull()
    marked = rows.join(F.broadcast(hot), key, "left").withColumn(
        "__key", F.when(known, F.xxhash64(*rows.columns)).otherwise(F.col(key)))
    others = table.select(F.col(key).alias("__key"), F.col(value).alias("__value"))
    return marked.join(others, "__key", "left").select(
        *rows.columns, F.when(known, F.col("__hot")[value]).otherwise(F.col("__value")).alias(value))
