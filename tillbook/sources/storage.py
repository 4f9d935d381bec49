"""Writing job outputs as one unit, backups, restores and report files.

Plain Parquet has no multi-table transaction.  A change job therefore writes
every table it produced into a fresh folder and writes a manifest last; a
reader only trusts a folder whose manifest exists, so the tables are seen
together or not at all.  Writers never overwrite an existing folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_manifest"


class IncompleteOutput(RuntimeError):
    """The folder has no manifest: its writer did not finish."""


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there.  Any other
    failure must not be taken for an empty table."""
    return error.getCondition() == "PATH_NOT_FOUND"


def publish(tables: dict[str, DataFrame], out_dir: str,
            partition_by: dict[str, list[str]] | None = None,
            count: bool = True, suffix: str = "") -> dict[str, int | None]:
    """Write each table to ``out_dir/<name><suffix>``, then the manifest.
    With ``count``, the manifest records each written table's row count (read
    back from the written files); the counts are returned.  With ``suffix``
    ``.parquet`` the folder is itself a data folder the jobs can read."""
    partition_by = partition_by or {}
    spark = next(iter(tables.values())).sparkSession
    counts: dict[str, int | None] = {}
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        path = f"{out_dir.rstrip('/')}/{name}{suffix}"
        writer.parquet(path)
        counts[name] = spark.read.parquet(path).count() if count else None
    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(n, c, stamp) for n, c in counts.items()],
                           "table_name string, row_count bigint, written_at timestamp_ntz")
     .coalesce(1).write.mode("errorifexists").json(f"{out_dir.rstrip('/')}/{MANIFEST}"))
    return counts


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir.rstrip('/')}/{MANIFEST}"
    try:
        return spark.read.schema(
            "table_name string, row_count bigint, written_at timestamp_ntz").json(path)
    except AnalysisException as exc:
        if is_missing_path(exc):
            raise IncompleteOutput(f"{out_dir} has no manifest") from exc
        raise


def read_published(spark: SparkSession, out_dir: str, name: str, suffix: str = "") -> DataFrame:
    """One table of a completed output folder; ``suffix`` as it was published."""
    names = {r["table_name"] for r in read_manifest(spark, out_dir).collect()}
    if name not in names:
        raise IncompleteOutput(f"{out_dir} does not hold {name}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}{suffix}")


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a report as one CSV file with a header, its rows by the first
    column (reports are bounded by their row limit, so a single output file
    is intended)."""
    df.coalesce(1).sortWithinPartitions(df.columns[0]).write.mode("errorifexists").option("header", True).csv(path)
