"""Table lifecycle jobs: ingest, backup, restore, seeding, counts and ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.operators.ledger import assign_ids
from tillbook.session import new_run_dir
from tillbook.sources import lifecycle as LC
from tillbook.sources import schemas
from tillbook.sources.storage import read_manifest
from tillbook.sources.tables import Ledger, distinct_requests, read_table


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six tables with exactly their declared columns (a date-partitioned
    sales folder also exposes its partition column, which is dropped here)."""
    led = Ledger(spark, data_dir)
    return {name: led.table(name).select(*schema.fieldNames())
            for name, schema in schemas.LEDGER_TABLES.items()}


def ingest_ledger_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Load and check the six tables and store them for the other jobs."""
    counts = LC.ingest_ledger(spark, data_dir, out_dir or new_run_dir(spark, "ingest"), tz)
    return LC.counts_frame(spark, counts)


def dataset_backup(spark: SparkSession, data_dir: str, out_dir: str | None = None
                   ) -> DataFrame:
    """Copy the six tables to a new location; row counts of the copy."""
    counts = LC.backup_ledger(_tables(spark, data_dir), out_dir or new_run_dir(spark, "backup"))
    return LC.counts_frame(spark, counts)


def dataset_restore(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    backup: bool = False) -> DataFrame:
    """Restore working tables from the copy in ``data_dir``; row counts.  With
    ``backup``, the folder must be a completed output of ``dataset_backup``."""
    if backup:
        read_manifest(spark, data_dir)
    counts = LC.restore_ledger(_tables(spark, data_dir), out_dir or new_run_dir(spark, "restore"))
    return LC.counts_frame(spark, counts)


def seed_catalog_if_empty(spark: SparkSession, data_dir: str, seed_dir: str | None = None
                          ) -> DataFrame:
    """The catalog, or the seed catalog (``seed_dir/pos_products``) when the
    catalog has no rows; without a seed folder the seed is empty."""
    products = Ledger(spark, data_dir).products
    seed = (read_table(spark, seed_dir, "pos_products") if seed_dir
            else spark.createDataFrame([], schemas.PRODUCTS))
    return LC.seed_if_empty(products, seed)


def table_row_counts(spark: SparkSession, data_dir: str, sku_prefix: str = "BRG-"
                     ) -> DataFrame:
    """Rows per ledger table and products with a SKU prefix."""
    return LC.table_row_counts(_tables(spark, data_dir), sku_prefix)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for new account rows after the users table's highest id."""
    reqs = distinct_requests(read_table(spark, data_dir, "account_requests"), ops=("create",))
    return assign_ids(reqs.select("seq"), Ledger(spark, data_dir).users, "seq", "id") \
        .select("seq", F.col("id").cast("bigint").alias("id"))


def backup_restore_drill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Back up the ledger, restore it from that backup alone, and compare the
    restored tables with the source row by row."""
    out_dir = (out_dir or new_run_dir(spark, "drill")).rstrip("/")
    dataset_backup(spark, data_dir, f"{out_dir}/backup")
    dataset_restore(spark, f"{out_dir}/backup", f"{out_dir}/restored", backup=True)
    source, restored = _tables(spark, data_dir), _tables(spark, f"{out_dir}/restored")
    return reduce(DataFrame.unionByName, [LC.compare_tables(n, source[n], restored[n]) for n in source])
