"""Data-quality and validation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import quality as Q
from tillbook.operators import validation as V
from tillbook.sources import schemas
from tillbook.sources.tables import Ledger, read_table


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every breach of the ledger's declared constraints."""
    led = Ledger(spark, data_dir)
    return Q.constraint_violations({name: led.table(name) for name in schemas.LEDGER_TABLES})


def ledger_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and lines that break the ledger arithmetic or linkage."""
    led = Ledger(spark, data_dir)
    return Q.ledger_invariant_check(led.sales, led.items)


def sales_schema_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales brought up to the current schema and its defaults."""
    return Q.sales_schema_backfill(Ledger(spark, data_dir).sales)


def sale_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale and role: edit, finalize and delete rights."""
    return Q.sale_permissions(Ledger(spark, data_dir).sales)


def validate_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned product requests with their first failing check."""
    return V.validate_products(read_table(spark, data_dir, "catalog_requests"))


def validate_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned account requests with their first failing check."""
    return V.validate_users(read_table(spark, data_dir, "account_requests"))
