"""Cleaning and first-failure checks of raw requests.

Each check yields a reason code; the first failing check decides.  Raw
amounts are doubles so that fractional input is visible; they become bigint
only when they hold a whole number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.functions.text import non_negative_whole, normalize_method, role_of, unicode_trim
from tillbook.sources.tables import distinct_requests


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The code of the first check whose condition is true, else null."""
    expr = None
    for cond, code in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def _is_empty(items: Column) -> Column:
    return items.isNull() | (F.size(items) == 0)


def _line_is_valid(x: Column) -> Column:
    qty_whole = x["qty"].try_cast("bigint")
    return F.coalesce((x["product_id"] > 0) & (qty_whole > 0)
                      & (qty_whole.cast("double") == x["qty"]), F.lit(False))


def has_invalid_line(items: Column) -> Column:
    """A line with no product id, a non-positive id, or a quantity that is
    null, fractional or not positive."""
    return F.coalesce(F.exists(items, lambda x: ~_line_is_valid(x)), F.lit(False))


def checkout_checks(requests: DataFrame) -> DataFrame:
    """Adds ``method`` and ``reason`` (basket shape, user and method checks;
    catalog and stock are not consulted)."""
    method = normalize_method("payment_method")
    return (requests.withColumn("method", method)
            .withColumn("reason", first_reason(
                (_is_empty(F.col("items")), "EMPTY_CART"),
                (has_invalid_line(F.col("items")), "INVALID_ITEM"),
                (F.col("actor_id").isNull() | (F.col("actor_id") <= 0), "INVALID_USER"),
                (~F.col("method").isin(*settings.PAYMENT_METHODS), "INVALID_METHOD"))))


def validate_checkouts(sale_requests: DataFrame) -> DataFrame:
    reqs = distinct_requests(sale_requests, ops=("create",))
    return checkout_checks(reqs).select("seq", "method", "reason")


def clean_product_fields(requests: DataFrame) -> DataFrame:
    """Trimmed SKU and name (null stays null) and whole price and stock."""
    return requests.select(
        "*",
        unicode_trim("sku").alias("clean_sku"),
        unicode_trim("name").alias("clean_name"),
        non_negative_whole("price").alias("clean_price"),
        non_negative_whole("stock").alias("clean_stock"))


def product_field_reason() -> list[tuple[Column, str]]:
    missing = (F.col("clean_sku").isNull() | (F.col("clean_sku") == "")
               | F.col("clean_name").isNull() | (F.col("clean_name") == ""))
    return [(missing, "MISSING_FIELD"),
            (F.col("clean_price").isNull(), "INVALID_PRICE"),
            (F.col("clean_stock").isNull(), "INVALID_STOCK")]


def validate_products(catalog_requests: DataFrame) -> DataFrame:
    reqs = clean_product_fields(distinct_requests(catalog_requests, ops=("create", "update")))
    return reqs.select("seq", F.col("clean_sku").alias("sku"), F.col("clean_name").alias("name"),
                       F.col("clean_price").alias("price"), F.col("clean_stock").alias("stock"),
                       first_reason(*product_field_reason()).alias("reason"))


def clean_user_fields(requests: DataFrame) -> DataFrame:
    return requests.select("*", unicode_trim("username").alias("clean_username"),
                           role_of("role").alias("clean_role"))


def user_missing_field(require_password: Column) -> Column:
    no_name = F.col("clean_username").isNull() | (F.col("clean_username") == "")
    no_password = F.col("password").isNull() | (F.col("password") == "")
    return no_name | (require_password & no_password)


def validate_users(account_requests: DataFrame) -> DataFrame:
    reqs = clean_user_fields(distinct_requests(account_requests, ops=("create", "update")))
    reason = first_reason((user_missing_field(F.col("op") == "create"), "MISSING_FIELD"))
    return reqs.select("seq", F.col("clean_username").alias("username"),
                       F.col("clean_role").alias("role"), reason.alias("reason"))

