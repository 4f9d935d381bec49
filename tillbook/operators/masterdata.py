"""Master-data changes: products, user accounts and shop settings.

Requests are applied as if one at a time in ``seq`` order.  Where an earlier
request can only affect a later one through a key it claims (a SKU, a
username, an id it deletes), "first eligible request per key wins" is the
exact serial outcome, computed with an aggregate per key and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.functions.text import WHITE_SPACE_CLASS, unicode_trim
from tillbook.operators.admission import claim_in_order
from tillbook.operators.ledger import LedgerChange, apply_stock, assign_ids
from tillbook.operators.numbering import first_per_key
from tillbook.operators.validation import (clean_product_fields, clean_user_fields, first_reason,
                                           product_field_reason, user_missing_field)
from tillbook.session import materialize
from tillbook.sources import schemas
from tillbook.sources.tables import distinct_requests


def _bad_id() -> F.Column:
    return F.col("id").isNull() | (F.col("id") <= 0)


def _first_flag(df: DataFrame, key: str, eligible: F.Column, flag: str) -> DataFrame:
    """``flag`` is true on the smallest-seq eligible row per non-null key."""
    df = df.withColumn("__eligible", F.coalesce(eligible, F.lit(False)))
    yes = first_per_key(df.where("__eligible"), [key], "seq", flag)
    no = df.where(~F.col("__eligible")).withColumn(flag, F.lit(False))
    return yes.unionByName(no).drop("__eligible")


def _settle_updates(reqs: DataFrame, key: str) -> DataFrame:
    """Decide updates in order.  ``reqs`` has ``pre``, the reason that a request
    fails by itself, and ``owned``, whether its ``key`` belongs to another row.
    An accepted update claims its id and its key; adds the final ``reason``."""
    reqs = materialize(reqs, "updates")
    able = reqs.where(F.col("pre").isNull() & F.col("owned").isNull())
    won = able.join(claim_in_order(able, ["id", key]).where("accepted"), "seq", "left_semi")
    won = materialize(won.select("seq", "id", key), "claims")
    reqs = (reqs.join(won.select("id", F.col("seq").alias("__id_by")), "id", "left")
            .join(won.select(key, F.col("seq").alias("__key_by")), key, "left"))
    return reqs.withColumn("reason", F.coalesce("pre", first_reason(
        (F.col("seq") > F.col("__id_by"), "DUPLICATE_IN_BATCH"),
        (F.col("owned").isNotNull() | (F.col("seq") > F.col("__key_by")), "DUPLICATE_KEY"))))


# ---------------------------------------------------------------- products

def create_products(requests: DataFrame, products: DataFrame) -> LedgerChange:
    """New products from ``create`` requests.  Checks: MISSING_FIELD,
    INVALID_PRICE, INVALID_STOCK, DUPLICATE_KEY (SKU taken by the catalog or
    by an earlier accepted request, case-sensitively)."""
    reqs = clean_product_fields(distinct_requests(requests, ops=("create",)))
    taken = products.select(F.col("sku").alias("clean_sku"), F.lit(True).alias("taken")).distinct()
    reqs = (reqs.withColumn("field_reason", first_reason(*product_field_reason()))
            .join(taken, "clean_sku", "left"))
    reqs = _first_flag(reqs, "clean_sku",
                       F.col("field_reason").isNull() & F.col("taken").isNull(), "wins")
    ruled = reqs.withColumn("reason", F.coalesce(
        "field_reason", F.when(~F.col("wins"), F.lit("DUPLICATE_KEY"))))
    accepted = assign_ids(ruled.where(F.col("reason").isNull()), products, "seq", "product_id")
    outcomes = (ruled.join(accepted.select("seq", "product_id"), "seq", "left")
                .select("seq", F.col("reason").isNull().alias("accepted"), "reason", "product_id",
                        *[F.when(F.col("reason").isNull(), F.col(f"clean_{c}")).alias(c)
                          for c in ("sku", "name", "price", "stock")]))
    new_rows = accepted.select(F.col("product_id").alias("id"), F.col("clean_sku").alias("sku"),
                               F.col("clean_name").alias("name"),
                               F.col("clean_price").alias("price"),
                               F.col("clean_stock").alias("stock"), "created_at")
    return LedgerChange(outcomes, {"pos_products": products.unionByName(new_rows),
                                   "new_products": new_rows})


def update_products(requests: DataFrame, products: DataFrame) -> LedgerChange:
    """Replace SKU, name, price and stock by id.  Checks: INVALID_ID,
    MISSING_FIELD, INVALID_PRICE, INVALID_STOCK, NOT_FOUND,
    DUPLICATE_IN_BATCH (an earlier accepted request names the id), DUPLICATE_KEY (SKU
    of another product before the run, or claimed by an earlier accepted
    request for another id)."""
    reqs = clean_product_fields(distinct_requests(requests, ops=("update",)))
    ids = products.select("id", F.lit(True).alias("found"))
    owners = products.select(F.col("sku").alias("clean_sku"), F.col("id").alias("owner"))
    reqs = (reqs.withColumn("field_reason", first_reason(*product_field_reason()))
            .join(ids, "id", "left"))
    other_owner = (reqs.select("seq", "id", "clean_sku").join(owners, "clean_sku", "inner")
                   .where(F.col("owner") != F.col("id"))
                   .select("seq").distinct().withColumn("owned", F.lit(True)))
    reqs = reqs.join(other_owner, "seq", "left")
    pre = first_reason((_bad_id(), "INVALID_ID"), (F.col("field_reason").isNotNull(), "FIELD"),
                       (F.col("found").isNull(), "NOT_FOUND"))
    pre = F.when(pre == "FIELD", F.col("field_reason")).otherwise(pre)
    ruled = _settle_updates(reqs.withColumn("pre", pre), "clean_sku")
    outcomes = ruled.select("seq", F.col("id").alias("product_id"),
                            F.col("reason").isNull().alias("accepted"), "reason")
    changes = ruled.where(F.col("reason").isNull()).select(
        "id", F.col("clean_sku").alias("new_sku"), F.col("clean_name").alias("new_name"),
        F.col("clean_price").alias("new_price"), F.col("clean_stock").alias("new_stock"))
    updated = (products.join(changes, "id", "left")
               .select("id", *[F.coalesce(f"new_{c}", c).alias(c)
                               for c in ("sku", "name", "price", "stock")], "created_at"))
    return LedgerChange(outcomes, {"pos_products": updated})


def delete_products(requests: DataFrame, products: DataFrame, items: DataFrame) -> LedgerChange:
    """Delete products no sale line refers to.  Checks: INVALID_ID, IN_USE,
    NOT_FOUND (unknown, or deleted by an earlier request)."""
    reqs = distinct_requests(requests, ops=("delete",))
    used = items.select(F.col("product_id").alias("id")).distinct().withColumn("used", F.lit(True))
    ids = products.select("id", F.lit(True).alias("found"))
    reqs = reqs.join(used, "id", "left").join(ids, "id", "left")
    reqs = _first_flag(reqs, "id", ~_bad_id() & F.col("used").isNull() & F.col("found"), "first")
    ruled = reqs.withColumn("reason", first_reason(
        (_bad_id(), "INVALID_ID"), (F.col("used"), "IN_USE"),
        (F.col("found").isNull() | ~F.col("first"), "NOT_FOUND")))
    outcomes = ruled.select("seq", F.col("id").alias("product_id"),
                            F.col("reason").isNull().alias("accepted"), "reason")
    gone = ruled.where(F.col("reason").isNull()).select("id")
    return LedgerChange(outcomes, {"pos_products": products.join(gone, "id", "left_anti")})


# ---------------------------------------------------------------- users

def create_users(requests: DataFrame, users: DataFrame) -> LedgerChange:
    """New accounts.  Checks: MISSING_FIELD (name, or credential), then
    DUPLICATE_KEY (name of an existing user or of an earlier accepted
    request, case-sensitively).  The credential is stored as given."""
    reqs = clean_user_fields(distinct_requests(requests, ops=("create",)))
    taken = users.select(F.col("username").alias("clean_username"),
                         F.lit(True).alias("taken")).distinct()
    reqs = (reqs.withColumn("field_reason",
                            first_reason((user_missing_field(F.lit(True)), "MISSING_FIELD")))
            .join(taken, "clean_username", "left"))
    reqs = _first_flag(reqs, "clean_username",
                       F.col("field_reason").isNull() & F.col("taken").isNull(), "wins")
    ruled = reqs.withColumn("reason", F.coalesce(
        "field_reason", F.when(~F.col("wins"), F.lit("DUPLICATE_KEY"))))
    accepted = assign_ids(ruled.where(F.col("reason").isNull()), users, "seq", "user_id")
    outcomes = (ruled.join(accepted.select("seq", "user_id"), "seq", "left")
                .select("seq", F.col("reason").isNull().alias("accepted"), "reason", "user_id",
                        F.when(F.col("reason").isNull(), F.col("clean_username")).alias("username"),
                        F.when(F.col("reason").isNull(), F.col("clean_role")).alias("role")))
    new_rows = accepted.select(F.col("user_id").alias("id"),
                               F.col("clean_username").alias("username"), "password",
                               F.col("clean_role").alias("role"), "created_at")
    return LedgerChange(outcomes, {"pos_users": users.unionByName(new_rows)})


def update_users(requests: DataFrame, users: DataFrame) -> LedgerChange:
    """Replace name and role by id; a non-empty credential replaces the stored
    one.  Checks: INVALID_ID, MISSING_FIELD, NOT_FOUND, DUPLICATE_IN_BATCH,
    DUPLICATE_KEY."""
    reqs = clean_user_fields(distinct_requests(requests, ops=("update",)))
    ids = users.select("id", F.lit(True).alias("found"))
    owners = users.select(F.col("username").alias("clean_username"), F.col("id").alias("owner"))
    reqs = reqs.join(ids, "id", "left")
    other_owner = (reqs.select("seq", "id", "clean_username")
                   .join(owners, "clean_username", "inner")
                   .where(F.col("owner") != F.col("id"))
                   .select("seq").distinct().withColumn("owned", F.lit(True)))
    reqs = reqs.join(other_owner, "seq", "left")
    pre = first_reason((_bad_id(), "INVALID_ID"),
                       (user_missing_field(F.lit(False)), "MISSING_FIELD"),
                       (F.col("found").isNull(), "NOT_FOUND"))
    ruled = _settle_updates(reqs.withColumn("pre", pre), "clean_username")
    new_password = F.col("password").isNotNull() & (F.col("password") != "")
    outcomes = ruled.select("seq", F.col("id").alias("user_id"),
                            F.col("reason").isNull().alias("accepted"), "reason",
                            F.when(F.col("reason").isNull(), new_password)
                            .alias("password_changed"))
    changes = ruled.where(F.col("reason").isNull()).select(
        "id", F.col("clean_username").alias("new_username"), F.col("clean_role").alias("new_role"),
        F.when(new_password, F.col("password")).alias("new_password"))
    updated = (users.join(changes, "id", "left")
               .select("id", F.coalesce("new_username", "username").alias("username"),
                       F.coalesce("new_password", "password").alias("password"),
                       F.coalesce("new_role", "role").alias("role"), "created_at"))
    return LedgerChange(outcomes, {"pos_users": updated})


def delete_users(requests: DataFrame, users: DataFrame, sales: DataFrame,
                 audit: DataFrame) -> LedgerChange:
    """Delete accounts.  Checks: INVALID_ID, SELF_DELETE, PROTECTED_USER
    (user 1), NOT_FOUND (unknown, or deleted by an earlier request), IN_USE
    (named by a sale or an audit event)."""
    reqs = distinct_requests(requests, ops=("delete",))
    ids = users.select("id", F.lit(True).alias("found"))
    used = (sales.select(F.col("user_id").alias("id"))
            .unionByName(audit.select(F.col("user_id").alias("id")))
            .where(F.col("id").isNotNull()).distinct().withColumn("used", F.lit(True)))
    reqs = reqs.join(ids, "id", "left").join(used, "id", "left")
    self_delete = F.col("id") == F.col("actor_id")
    protected = F.col("id") == 1
    eligible = ~_bad_id() & ~F.coalesce(self_delete, F.lit(False)) & ~protected & F.col("found")
    reqs = _first_flag(reqs, "id", eligible, "first")
    in_use = F.coalesce(F.col("used"), F.lit(False))
    ruled = reqs.withColumn("reason", first_reason(
        (_bad_id(), "INVALID_ID"), (self_delete, "SELF_DELETE"), (protected, "PROTECTED_USER"),
        (F.col("found").isNull(), "NOT_FOUND"), (~F.col("first") & ~in_use, "NOT_FOUND"),
        (in_use, "IN_USE")))
    outcomes = ruled.select("seq", F.col("id").alias("user_id"),
                            F.col("reason").isNull().alias("accepted"), "reason")
    gone = ruled.where(F.col("reason").isNull()).select("id")
    return LedgerChange(outcomes, {"pos_users": users.join(gone, "id", "left_anti")})


# ---------------------------------------------------------------- settings

def config_defaults_fill(config: DataFrame, default_name: str = settings.DEFAULT_APP_NAME,
                         default_description: str = settings.DEFAULT_APP_DESCRIPTION
                         ) -> DataFrame:
    """Settings plus each default key that is missing entirely."""
    spark = config.sparkSession
    defaults = spark.createDataFrame([("app_name", default_name),
                                      ("app_description", default_description)],
                                     schemas.CONFIG)
    return config.unionByName(defaults.join(config.select("key"), "key", "left_anti"))


def upsert_config(requests: DataFrame, config: DataFrame) -> LedgerChange:
    """Apply setting updates in order: each request sets both the shop name
    and description (trimmed), unless either is blank, which rejects it.
    The last accepted request decides; other keys are untouched."""
    from tillbook.functions.text import unicode_trim
    reqs = distinct_requests(requests).select(
        "seq", unicode_trim("app_name").alias("name"),
        unicode_trim("app_description").alias("description"))
    blank = (F.col("name").isNull() | (F.col("name") == "") | F.col("description").isNull()
             | (F.col("description") == ""))
    ruled = reqs.withColumn("reason", F.when(blank, F.lit("MISSING_FIELD")))
    last = (ruled.where(F.col("reason").isNull())
            .agg(F.max_by(F.struct("name", "description"), "seq").alias("v")))
    pairs = last.where(F.col("v").isNotNull()).select(F.inline(F.array(
        F.struct(F.lit("app_name").alias("key"), F.col("v.name").alias("value")),
        F.struct(F.lit("app_description").alias("key"), F.col("v.description").alias("value")))))
    updated = config.join(pairs.select("key"), "key", "left_anti").unionByName(pairs)
    outcomes = ruled.select("seq", F.col("reason").isNull().alias("accepted"), "reason")
    return LedgerChange(outcomes, {"pos_config": updated})


def duplicate_products(products: DataFrame) -> DataFrame:
    """``(product_id, kept_id, moved_stock)`` of every product whose name, apart
    from letter case and white space, is that of a product with a lower id.
    Products without a name have no duplicates."""
    name = F.lower(F.regexp_replace(unicode_trim("name"), f"{WHITE_SPACE_CLASS}+", " "))
    named = products.select(F.col("id").alias("product_id"), F.col("stock").alias("moved_stock"), name.alias("name")).where("name <> ''")
    kept = named.groupBy("name").agg(F.min("product_id").alias("kept_id"))
    return named.join(kept, "name").where("product_id <> kept_id").select("product_id", "kept_id", "moved_stock")


def merge_products(merges: DataFrame, products: DataFrame) -> DataFrame:
    """The catalog after ``merges``: the kept products take over the stock."""
    left = products.join(merges.select(F.col("product_id").alias("id")), "id", "left_anti")
    return apply_stock(left, merges.select(F.col("kept_id").alias("product_id"), (-F.col("moved_stock")).alias("taken")))


def merge_lines(merges: DataFrame, items: DataFrame) -> DataFrame:
    """Sale lines with the kept product's id in place of a removed one."""
    return (items.join(merges.select("product_id", "kept_id"), "product_id", "left")
            .withColumn("product_id", F.coalesce("kept_id", "product_id")).select(*items.columns))
