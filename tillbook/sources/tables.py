"""Reading the ledger with its declared schemas.

A data folder holds one table per name: ``<folder>/<name>.parquet`` by
default, or ``<name>.csv`` / ``<name>.json`` (a file or a folder of parts)
for exports from other systems.  Reads always pass the declared schema, so
nothing is inferred, and for Parquet column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.clock import PARTITION_DATE
from tillbook.sources import schemas
from tillbook.sources.storage import is_missing_path
from tillbook.sources.versions import Layer, read_layers

FORMATS = ("parquet", "csv", "json")

# Text layout of timestamps in CSV and JSON tables (zone-less UTC).
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


# CSV layout: a header row, values kept exactly (padding included), quoted
# values may span lines, \N marks null so that an empty field stays an empty
# string.
CSV_OPTIONS = {
    "nullValue": "\\N",
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    "timestampNTZFormat": TEXT_TIMESTAMP_FORMAT,
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    CSV tables have a header row; CSV cannot hold the nested basket column,
    so request tables with baskets are read from Parquet or JSON."""
    schema = schema or schemas.ALL_TABLES[name]
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; use one of {FORMATS}")
    reader = spark.read.schema(schema)
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return reader.options(mode="FAILFAST", **CSV_OPTIONS).csv(path)
    if fmt == "json":
        return (reader.option("mode", "FAILFAST")
                .option("timestampNTZFormat", TEXT_TIMESTAMP_FORMAT).json(path))
    return reader.parquet(path)


def write_table(df: DataFrame, data_dir: str, name: str, fmt: str = "parquet") -> None:
    """Write ``df`` as table ``name`` of ``data_dir`` in ``fmt``; never overwrites."""
    writer = df.write.mode("errorifexists")
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.option("timestampNTZFormat", TEXT_TIMESTAMP_FORMAT).json(path)
    else:
        writer.parquet(path)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_stored_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail unless every part of the Parquet data at ``path`` has every declared
    column with its declared type.  Types are compared over all footers.  A
    part that lacks a column reads as nulls, so the footers of parts that hold
    nothing but nulls in a column are looked at one by one."""
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path).schema
    except PySparkException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise
        raise SchemaMismatch(f"{path}: {error}") from error
    stored = {f.name: f.dataType for f in merged.fields}
    problems = []
    for fld in schema.fields:
        if fld.name not in stored:
            problems.append(f"missing column {fld.name}")
        elif stored[fld.name] != fld.dataType:
            problems.append(f"column {fld.name} is {stored[fld.name].simpleString()}, "
                            f"declared {fld.dataType.simpleString()}")
    if not problems:
        names = schema.fieldNames()
        parts = (spark.read.schema(schema).parquet(path).groupBy(F.input_file_name().alias("part"))
                 .agg(F.least(*[F.count(c) for c in names], F.count(F.lit(1))).alias("least"))
                 .where("least = 0").select("part").collect())
        for row in parts:
            own = spark.read.parquet(row["part"]).columns
            problems += [f"missing column {c} in {row['part']}" for c in names if c not in own]
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


@dataclass
class Ledger:
    """The six ledger tables of one shop, read lazily from a data folder or from
    a version that a change job published."""

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            parts = [layer.rows(read_table(self.spark, layer.root, name, layer.schema(schemas.ALL_TABLES[name]), self.fmt))
                     for layer in self.layers(name)]
            if not all(PARTITION_DATE in part.columns for part in parts):
                parts = [part.drop(PARTITION_DATE) for part in parts]
            self._cache[name] = reduce(DataFrame.unionByName, parts)
        return self._cache[name]

    @cached_property
    def _layers(self) -> dict[str, list[Layer]]:
        return read_layers(self.spark, self.data_dir)

    def layers(self, name: str) -> list[Layer]:
        """Where the table lies."""
        return self._layers.get(name, [Layer(self.data_dir)])

    @property
    def config(self) -> DataFrame:
        return self.table("pos_config")

    @property
    def users(self) -> DataFrame:
        return self.table("pos_users")

    @property
    def products(self) -> DataFrame:
        return self.table("pos_products")

    @property
    def sales(self) -> DataFrame:
        return self.table("pos_sales")

    @property
    def items(self) -> DataFrame:
        return self.table("pos_sale_items")

    @property
    def audit(self) -> DataFrame:
        return self.table("pos_audit_logs")

    def has(self, name: str) -> bool:
        """Whether the table is stored at all."""
        try:
            self.table(name)
        except AnalysisException as error:
            if is_missing_path(error):
                return False
            raise
        return True

    def records(self, name: str) -> DataFrame:
        """A table of the till's records beside the ledger; empty if the
        folder has none."""
        return self.table(name) if self.has(name) else self.spark.createDataFrame([], schemas.TILL_RECORDS[name])

    @property
    def sale_counters(self) -> DataFrame:
        return self.records("pos_sale_counters")


def distinct_requests(requests: DataFrame, key: str = "seq", ops: tuple[str, ...] | None = None
                      ) -> DataFrame:
    """Requests of the given ops, one row per ``key``.

    Client retries are exact copies of an earlier row with the same key, so
    keeping any one row per key is exact.
    """
    if ops is not None:
        requests = requests.where(F.col("op").isin(*ops))
    return requests.dropDuplicates([key])
