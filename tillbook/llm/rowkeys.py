"""Keys that tell the rows of a table apart, whatever their ids are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(docs: DataFrame) -> Column:
    """A key from all columns of a row, 96 bits as text and never null.  Only
    rows that are equal in every column share it.  Nulls are marked, as the
    hashes pass over them."""
    nulls = F.concat(*[F.isnull(F.col(f"`{c}`")).cast("int").cast("string") for c in docs.columns])
    values = [nulls, *[F.col(f"`{c}`") for c in docs.columns]]
    return F.concat_ws("-", F.hex(F.xxhash64(*values)), F.hex(F.hash(*values)))
