"""Master-data change jobs: products, accounts and settings.  Each publishes
its changed table and outcomes together and returns the outcomes (or, for
settings, the resulting table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.functions.clock import PARTITION_DATE, local_date
from tillbook.operators import masterdata as M
from tillbook.operators.ledger import LedgerChange
from tillbook.session import joins_by_key, materialize, new_run_dir
from tillbook.sources import schemas
from tillbook.sources.storage import publish, read_published
from tillbook.sources.tables import Ledger, read_table
from tillbook.sources.versions import publish_version


def _run(spark: SparkSession, job: str, change: LedgerChange, out_dir: str | None,
         result: str = "outcomes") -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, job)
    publish({"outcomes": change.outcomes, **change.tables}, out_dir, count=False)
    return read_published(spark, out_dir, result)


@joins_by_key
def create_products(spark: SparkSession, data_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Insert valid new products; the first use of a SKU wins."""
    change = M.create_products(read_table(spark, data_dir, "catalog_requests"),
                               Ledger(spark, data_dir).products)
    change.tables.pop("new_products")
    return _run(spark, "create_products", change, out_dir)


@joins_by_key
def update_products(spark: SparkSession, data_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Replace product fields by id."""
    change = M.update_products(read_table(spark, data_dir, "catalog_requests"),
                               Ledger(spark, data_dir).products)
    return _run(spark, "update_products", change, out_dir)


@joins_by_key
def delete_products(spark: SparkSession, data_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Delete products no sale line refers to."""
    led = Ledger(spark, data_dir)
    change = M.delete_products(read_table(spark, data_dir, "catalog_requests"), led.products,
                               led.items)
    return _run(spark, "delete_products", change, out_dir)


@joins_by_key
def create_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert new accounts with unique usernames."""
    change = M.create_users(read_table(spark, data_dir, "account_requests"),
                            Ledger(spark, data_dir).users)
    return _run(spark, "create_users", change, out_dir)


@joins_by_key
def update_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace username and role of accounts; keep the credential unless a new one is given."""
    change = M.update_users(read_table(spark, data_dir, "account_requests"),
                            Ledger(spark, data_dir).users)
    return _run(spark, "update_users", change, out_dir)


@joins_by_key
def delete_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete accounts that are not protected, not the actor and not referenced."""
    led = Ledger(spark, data_dir)
    change = M.delete_users(read_table(spark, data_dir, "account_requests"), led.users,
                            led.sales, led.audit)
    return _run(spark, "delete_users", change, out_dir)


def upsert_config(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply setting updates; returns the resulting settings table."""
    change = M.upsert_config(read_table(spark, data_dir, "config_requests"),
                             Ledger(spark, data_dir).config)
    return _run(spark, "upsert_config", change, out_dir, result="pos_config")


def config_defaults_fill(spark: SparkSession, data_dir: str,
                         default_name: str = settings.DEFAULT_APP_NAME,
                         default_description: str = settings.DEFAULT_APP_DESCRIPTION
                         ) -> DataFrame:
    """Settings with the default keys added where missing."""
    return M.config_defaults_fill(Ledger(spark, data_dir).config, default_name,
                                  default_description)


def merge_duplicate_products(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Merge products that were entered more than once into the one with the lowest
    id, which takes over their stock and sale lines.

    Publishes a new version of the ledger (see :mod:`tillbook.sources.versions`).
    Of lines stored by date, only the days with a moved line are written again."""
    led, out_dir = Ledger(spark, data_dir), out_dir or new_run_dir(spark, "merge_duplicate_products")
    merges = materialize(M.duplicate_products(led.products), "merges")
    moved = led.items.join(merges, "product_id", "left_semi")
    counts = moved.groupBy("product_id").agg(F.count(F.lit(1)).alias("moved_lines"))
    outcomes = merges.join(counts, "product_id", "left").fillna(0, ["moved_lines"])
    if PARTITION_DATE in led.items.columns:
        # No more dates than days of trade.
        dates = [r[0] for r in moved.select(PARTITION_DATE).distinct().collect()]
        day = F.col(PARTITION_DATE)
        lines = led.items.where(day.isin(*dates) | (day.isNull() if None in dates else F.lit(False)))
    else:
        dates = None
        of_sale = led.sales.select(F.col("id").alias("sale_id"), local_date("created_at", tz).alias(PARTITION_DATE))
        lines = led.items.join(of_sale, "sale_id", "left")
    lines = M.merge_lines(merges, lines).repartitionByRange(PARTITION_DATE, "sale_id").sortWithinPartitions(PARTITION_DATE, "sale_id")
    layers = {name: led.layers(name) for name in schemas.LEDGER_TABLES}
    if led.has("pos_sale_counters"):
        layers["pos_sale_counters"] = led.layers("pos_sale_counters")
    publish_version(spark, layers, out_dir, others={"outcomes": outcomes},
                    whole={"pos_products": M.merge_products(merges, led.products)},
                    days={"pos_sale_items": (lines, dates)} if dates != [] else {})
    return read_published(spark, out_dir, "outcomes")
