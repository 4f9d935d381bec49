"""The audit job for change requests: one audit event per change that the
change jobs accepted, read from the outcomes they published."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.operators import ledger as L
from tillbook.operators import masterdata as M
from tillbook.operators.audit import change_events
from tillbook.session import joins_by_key, new_run_dir
from tillbook.sources.storage import publish, read_published
from tillbook.sources.tables import Ledger, distinct_requests, read_table


def _accepted(outcomes: DataFrame | None, requests: DataFrame, source: int, action: str, entity: str,
              entity_id: str, details) -> DataFrame | None:
    """Change events of accepted outcomes joined back to their requests."""
    if outcomes is None:
        return None
    req = requests.dropDuplicates(["seq"]).select(
        "seq", "created_at", "actor_id", "actor_role",
        *[c for c in ("sku", "username") if c in requests.columns])
    keep = ["seq", entity_id] + (["invoice_no"] if "invoice_no" in outcomes.columns else [])
    acc = outcomes.where("accepted").select(*dict.fromkeys(keep)).join(req, "seq", "inner")
    return acc.select(F.lit(source).alias("source"), "seq", "created_at", "actor_id",
                      "actor_role", F.lit(action).alias("action"), F.lit(entity).alias("entity"),
                      F.col(entity_id).cast("string").alias("entity_id"),
                      (details if details is not None else F.lit(None).cast("string"))
                      .alias("details"))


def change_audit_events(spark: SparkSession, data_dir: str, tz: str = settings.SHOP_TIME_ZONE,
                        runs: Mapping[str, str] | None = None) -> DataFrame:
    """Audit rows for the accepted changes of all request tables.

    ``runs`` names the output folder of each change job that was run, by the
    job's name; the events are then those of the outcomes published there, and
    jobs that it doesn't name add none.  Without it, every job's requests are
    decided against the tables in ``data_dir``."""
    from tillbook.functions.text import unicode_trim
    led = Ledger(spark, data_dir)
    catalog = read_table(spark, data_dir, "catalog_requests")
    accounts = read_table(spark, data_dir, "account_requests")
    sales = read_table(spark, data_dir, "sale_requests")
    config = read_table(spark, data_dir, "config_requests")
    sku = F.concat(F.lit("SKU: "), F.coalesce(unicode_trim("sku"), F.lit("")))
    uname = F.concat(F.lit("Username: "), F.coalesce(unicode_trim("username"), F.lit("")))
    invoice = F.concat(F.lit("Invoice: "), F.coalesce(F.col("invoice_no"), F.lit("-")))

    def outcomes(job: str, decide: Callable[[], L.LedgerChange]) -> DataFrame | None:
        if runs is None:
            return decide().outcomes
        return read_published(spark, runs[job], "outcomes") if job in runs else None

    amended = outcomes("amend_sales", lambda: L.amend_sales(sales, led.products, led.sales, led.items))
    if amended is not None:
        amended = amended.join(led.sales.select(F.col("id").alias("sale_id"), "invoice_no"),
                               "sale_id", "left")
    config_changes = outcomes("upsert_config", lambda: M.upsert_config(config, led.config))
    if config_changes is not None:
        config_changes = config_changes.withColumn("config_id", F.lit(None).cast("string"))
    parts = [
        _accepted(outcomes("create_products", lambda: M.create_products(catalog, led.products)),
                  catalog, 1, "CREATE_PRODUCT", "products", "product_id", sku),
        _accepted(outcomes("update_products", lambda: M.update_products(catalog, led.products)),
                  catalog, 2, "UPDATE_PRODUCT", "products", "product_id", sku),
        _accepted(outcomes("delete_products",
                           lambda: M.delete_products(catalog, led.products, led.items)),
                  catalog, 3, "DELETE_PRODUCT", "products", "product_id", None),
        _accepted(outcomes("create_users", lambda: M.create_users(accounts, led.users)),
                  accounts, 4, "CREATE_USER", "users", "user_id", uname),
        _accepted(outcomes("update_users", lambda: M.update_users(accounts, led.users)),
                  accounts, 5, "UPDATE_USER", "users", "user_id", uname),
        _accepted(outcomes("delete_users",
                           lambda: M.delete_users(accounts, led.users, led.sales, led.audit)),
                  accounts, 6, "DELETE_USER", "users", "user_id", None),
        _accepted(outcomes("post_checkouts", lambda: L.post_checkouts(
            sales, led.products, led.sales, led.users, led.items, tz, led.sale_counters)),
                  sales, 7, "CREATE_SALE", "sales", "sale_id", invoice),
        _accepted(amended, sales, 8, "UPDATE_SALE", "sales", "sale_id", invoice),
        _accepted(outcomes("finalize_sales", lambda: L.finalize_sales(sales, led.sales)),
                  sales, 9, "FINALIZE_SALE", "sales", "sale_id", None),
        _accepted(outcomes("void_sales",
                           lambda: L.void_sales(sales, led.sales, led.items, led.products)),
                  sales, 10, "DELETE_SALE", "sales", "sale_id", None),
        _accepted(config_changes, distinct_requests(config), 11, "UPDATE_APP_CONFIG", "app_config", "config_id", None),
    ]
    return change_events([p for p in parts if p is not None], led.users, led.audit)


@joins_by_key
def append_audit_events(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        tz: str = settings.SHOP_TIME_ZONE,
                        runs: Mapping[str, str] | None = None) -> DataFrame:
    """Append the change events to the audit trail; returns the new events.
    ``runs``: the output folders of the change jobs, see
    :func:`change_audit_events`."""
    events = change_audit_events(spark, data_dir, tz, runs)
    out_dir = out_dir or new_run_dir(spark, "append_audit_events")
    publish({"new_audit_logs": events}, out_dir)
    return read_published(spark, out_dir, "new_audit_logs")
