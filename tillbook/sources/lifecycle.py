"""Ingest, backup, restore and seeding of the six ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.functions.clock import local_date
from tillbook.sources import schemas
from tillbook.sources.storage import publish
from tillbook.sources.tables import check_stored_schema, read_table, table_path


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def ingest_ledger(spark: SparkSession, data_dir: str, out_dir: str,
                  tz: str = settings.SHOP_TIME_ZONE) -> dict[str, int]:
    """Check each stored table against its declared schema (a missing or
    differently typed column fails the job), read it with that schema and
    store it under ``out_dir`` as a data folder the other jobs read; sales are
    partitioned by local date (``local_date``, sorted by time inside each
    date) and lines by their sale's, so the reports' period filters skip whole
    date folders.  Lines without a sale have a partition of their own."""
    tables = {}
    for name, schema in schemas.LEDGER_TABLES.items():
        check_stored_schema(spark, table_path(data_dir, name), schema)
        tables[name] = read_table(spark, data_dir, name)
    # Partition by local date, and keep each date's rows in time order so
    # row-group statistics let time-range filters skip data inside a date.
    # Range partitioning on (date, time) spreads a busy date over several
    # writers instead of one.
    sales = tables["pos_sales"].withColumn("local_date", local_date("created_at", tz))
    tables["pos_sales"] = (sales.repartitionByRange("local_date", "created_at")
                           .sortWithinPartitions("local_date", "created_at"))
    dates = sales.select(F.col("id").alias("sale_id"), "local_date")
    tables["pos_sale_items"] = (tables["pos_sale_items"].join(dates, "sale_id", "left")
                                .select(*schemas.SALE_ITEMS.fieldNames(), "local_date")
                                .repartitionByRange("local_date", "sale_id")
                                .sortWithinPartitions("local_date", "sale_id"))
    return publish(tables, out_dir, partition_by={n: ["local_date"] for n in ("pos_sales", "pos_sale_items")},
                   suffix=".parquet")


def backup_ledger(tables: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Copy the six tables to ``out_dir``; the manifest is written after the
    last table, so an interrupted copy is never taken for a complete one."""
    return publish({name: tables[name] for name in schemas.LEDGER_TABLES}, out_dir,
                   suffix=".parquet")


def restore_ledger(copy: dict[str, DataFrame], out_dir: str,
                   default_name: str = settings.DEFAULT_APP_NAME,
                   default_description: str = settings.DEFAULT_APP_DESCRIPTION
                   ) -> dict[str, int]:
    """New working tables from a copy.  They go to a new folder and count only
    once its manifest is written, after the whole copy has been read.  Sales get
    the schema backfill and the settings the missing default keys."""
    from tillbook.operators.masterdata import config_defaults_fill
    from tillbook.operators.quality import sales_schema_backfill
    read = {name: copy[name] for name in schemas.LEDGER_TABLES}
    read["pos_sales"] = sales_schema_backfill(read["pos_sales"])
    read["pos_config"] = config_defaults_fill(read["pos_config"], default_name,
                                              default_description)
    return publish(read, out_dir, suffix=".parquet")


def seed_if_empty(table: DataFrame, seed: DataFrame) -> DataFrame:
    """``table`` unchanged when it has any row, else ``seed``.  The test is
    an uncorrelated EXISTS over at most one row of ``table`` (no columns
    read, no count taken, no join)."""
    return table.unionByName(seed.where(~table.select(F.lit(1)).limit(1).exists()))


def table_row_counts(tables: dict[str, DataFrame], sku_prefix: str = "BRG-") -> DataFrame:
    """Rows per ledger table (copies included) and products whose SKU starts
    with ``sku_prefix`` (case-sensitive)."""
    parts = [tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("name"), "row_count")
             for name in schemas.LEDGER_TABLES]
    parts.append(tables["pos_products"]
                 .agg(F.count(F.when(F.col("sku").startswith(sku_prefix), F.lit(1)))
                      .cast("bigint").alias("row_count"))
                 .select(F.lit("products_with_prefix").alias("name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_tables(name: str, source: DataFrame, restored: DataFrame) -> DataFrame:
    """One row: the row counts of both tables, and the rows that only one of
    them has.  Copies are matched one to one, and null equals null."""
    sides = source.withColumn("__side", F.lit(1)).unionByName(restored.withColumn("__side", F.lit(-1)))
    each = sides.groupBy(*source.columns).agg(F.count_if(F.col("__side") == 1).alias("a"),
                                              F.count_if(F.col("__side") == -1).alias("b"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return each.select("a", "b").agg(
        total(F.col("a")).alias("row_count"), total(F.col("b")).alias("restored_count"),
        total(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("lost_rows"),
        total(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("added_rows")
    ).select(F.lit(name).alias("table_name"), "*")
