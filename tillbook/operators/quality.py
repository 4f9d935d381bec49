"""Data-quality checks: declared constraints, ledger arithmetic, schema
backfill and per-role permissions.

Parquet cannot enforce NOT NULL, CHECK, UNIQUE or foreign keys, so the ledger's
declared rules are evaluated as jobs.  Row-level rules run in one scan per
table; uniqueness first counts keys and compares whole rows only for keys
seen twice; foreign keys are anti-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.sources import schemas

# Columns each table declares NOT NULL.
REQUIRED_COLUMNS = {
    "pos_config": ["key", "value"],
    "pos_users": ["id", "username", "password", "role", "created_at"],
    "pos_products": ["id", "sku", "name", "price", "stock", "created_at"],
    "pos_sales": ["id", "invoice_no", "payment_method", "total", "payment", "change_amount",
                  "is_finalized", "created_at"],
    "pos_sale_items": ["id", "sale_id", "product_id", "name", "price", "qty", "subtotal"],
    "pos_audit_logs": ["username", "role", "action", "entity", "created_at"],
}

# Unique columns besides the primary key.
UNIQUE_COLUMNS = {
    "pos_config": ["key"],
    "pos_users": ["id", "username"],
    "pos_products": ["id", "sku"],
    "pos_sales": ["id", "invoice_no"],
    "pos_sale_items": ["id"],
    "pos_audit_logs": ["id"],
}


def _row_id(table: str) -> Column:
    return (F.col("key") if table == "pos_config" else F.col("id").cast("string"))


def _check_rules(table: str) -> list[tuple[Column, str]]:
    c = F.col
    rules: list[tuple[Column, str]] = []
    if table == "pos_users":
        rules.append((c("role").isNotNull() & ~c("role").isin(*settings.ROLES), "CHECK:role"))
    if table == "pos_products":
        rules += [(c("price") < 0, "CHECK:price"), (c("stock") < 0, "CHECK:stock")]
    if table == "pos_sales":
        rules += [(c("payment_method").isNotNull()
                   & ~c("payment_method").isin(*settings.PAYMENT_METHODS), "CHECK:payment_method"),
                  (c("total") < 0, "CHECK:total"), (c("payment") < 0, "CHECK:payment"),
                  (c("change_amount") < 0, "CHECK:change_amount")]
    if table == "pos_sale_items":
        rules += [(c("price") < 0, "CHECK:price"), (c("qty") <= 0, "CHECK:qty"),
                  (c("subtotal") < 0, "CHECK:subtotal")]
    return rules


def _row_rules(table: str, df: DataFrame) -> DataFrame:
    rules = [(F.col(col).isNull(), f"NOT_NULL:{col}") for col in REQUIRED_COLUMNS[table]]
    rules += _check_rules(table)
    tags = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule))
                                     for cond, rule in rules]))
    return df.select(F.lit(table).alias("table_name"), _row_id(table).alias("row_id"),
                     F.explode(tags).alias("rule"))


def _unique_rules(table: str, df: DataFrame) -> DataFrame:
    """Rows whose unique column value is shared with a different row.

    Two phases, both exact: count rows per value (only the value moves, and
    counts combine map-side), then compare whole rows only for values that
    occur more than once, so exact copies are not reported."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    out = None
    for col in UNIQUE_COLUMNS[table]:
        repeated = (df.where(F.col(col).isNotNull()).groupBy(col).count()
                    .where(F.col("count") > 1).select(col))
        candidates = df.join(repeated, col, "left_semi")
        clashing = (candidates.groupBy(col)
                    .agg(F.min(whole).alias("lo"), F.max(whole).alias("hi"))
                    .where(F.col("lo") != F.col("hi")).select(col))
        found = (candidates.join(clashing, col, "left_semi")
                 .select(F.lit(table).alias("table_name"), _row_id(table).alias("row_id"),
                         F.lit(f"UNIQUE:{col}").alias("rule")))
        out = found if out is None else out.unionByName(found)
    return out


def _fk(table: str, df: DataFrame, col: str, parent: DataFrame) -> DataFrame:
    keys = parent.select(F.col("id").alias(col)).where(F.col(col).isNotNull()).distinct()
    return (df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
            .select(F.lit(table).alias("table_name"), _row_id(table).alias("row_id"),
                    F.lit(f"FK:{col}").alias("rule")))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_id, rule)`` for every NOT_NULL, CHECK, UNIQUE and
    FK breach of the six ledger tables."""
    parts = []
    for name in schemas.LEDGER_TABLES:
        df = tables[name]
        parts += [_row_rules(name, df), _unique_rules(name, df)]
    users, sales, products = tables["pos_users"], tables["pos_sales"], tables["pos_products"]
    parts += [_fk("pos_sales", sales, "user_id", users),
              _fk("pos_audit_logs", tables["pos_audit_logs"], "user_id", users),
              _fk("pos_sale_items", tables["pos_sale_items"], "sale_id", sales),
              _fk("pos_sale_items", tables["pos_sale_items"], "product_id", products)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def ledger_invariant_check(sales: DataFrame, items: DataFrame) -> DataFrame:
    """``(rule, sale_id, line_id)`` for each break of the ledger arithmetic:
    line subtotals, sale totals, change, empty sales and orphan lines."""
    line_bad = (items.where(~F.col("subtotal").eqNullSafe(F.try_multiply("price", "qty")))
                .select(F.lit("LINE_SUBTOTAL").alias("rule"), "sale_id",
                        F.col("id").alias("line_id")))
    per_sale = items.groupBy("sale_id").agg(F.sum("subtotal").alias("lines_total"),
                                            F.count(F.lit(1)).alias("n_lines"))
    s = sales.join(per_sale, sales["id"] == per_sale["sale_id"], "left")
    expected_change = F.try_subtract("payment", "total")
    tags = F.array_compact(F.array(
        F.when(~F.col("total").eqNullSafe(F.coalesce("lines_total", F.lit(0))),
               F.lit("SALE_TOTAL")),
        F.when(~F.col("change_amount").eqNullSafe(expected_change)
               | (F.col("change_amount") < 0), F.lit("SALE_CHANGE")),
        F.when(F.col("n_lines").isNull(), F.lit("EMPTY_SALE"))))
    sale_bad = s.select(F.explode(tags).alias("rule"), sales["id"].alias("sale_id"),
                        F.lit(None).cast("bigint").alias("line_id"))
    orphans = (items.join(sales.select(F.col("id").alias("sale_id")), "sale_id", "left_anti")
               .select(F.lit("ORPHAN_LINE").alias("rule"), "sale_id",
                       F.col("id").alias("line_id")))
    return line_bad.unionByName(sale_bad).unionByName(orphans)


def sales_schema_backfill(sales: DataFrame) -> DataFrame:
    """Sales on the current schema: a missing flag means not finalized and a
    missing method means cash; ``user_id`` stays null."""
    for name, dtype in ((f.name, f.dataType) for f in schemas.SALES.fields):
        if name not in sales.columns:
            sales = sales.withColumn(name, F.lit(None).cast(dtype))
    return sales.select(
        "id", "invoice_no", "user_id",
        F.coalesce("payment_method", F.lit(settings.DEFAULT_PAYMENT_METHOD)).alias("payment_method"),
        "total", "payment", "change_amount",
        F.coalesce("is_finalized", F.lit(False)).alias("is_finalized"), "created_at")


def sale_permissions(sales: DataFrame) -> DataFrame:
    """Per sale and role: may edit (admin, or a draft), finalize (a draft),
    delete (admin only)."""
    draft = ~F.coalesce(F.col("is_finalized"), F.lit(False))
    return (sales.select(F.col("id").alias("sale_id"), draft.alias("draft"),
                         F.explode(F.array(*[F.lit(r) for r in settings.ROLES])).alias("role"))
            .select("sale_id", "role",
                    ((F.col("role") == "admin") | F.col("draft")).alias("can_edit"),
                    F.col("draft").alias("can_finalize"),
                    (F.col("role") == "admin").alias("can_delete")))
