"""Till carts: reopening a sale as a cart, stock allowances and replaying
cart edit events into final carts.

A cart edit only ever touches one product, and the allowance is per (cart,
product), so a cart's final content is an independent fold per (cart,
product).  Each fold runs JVM-side as a higher-order ``aggregate`` over that
pair's events sorted by event id; the pair's events are one till operator's
edits of one product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def editing_sales(events: DataFrame) -> DataFrame:
    """``(cart_id, editing_sale_id)``: a cart's smallest editing sale id."""
    return (events.where(F.col("editing_sale_id").isNotNull())
            .groupBy("cart_id").agg(F.min("editing_sale_id").alias("editing_sale_id")))


def _held_by_sale(items: DataFrame) -> DataFrame:
    return (items.groupBy("sale_id", "product_id").agg(F.sum("qty").alias("held")))


def stock_allowance(events: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Per distinct (cart, product) of the events: current stock (0 when the
    product is unknown) plus what the cart's editing sale already holds."""
    pairs = events.select("cart_id", "product_id").distinct()
    editing = editing_sales(events)
    held = _held_by_sale(items.join(editing.select(F.col("editing_sale_id").alias("sale_id")),
                                    "sale_id", "left_semi"))
    stock = products.select(F.col("id").alias("product_id"), "stock")
    return (pairs.join(editing, "cart_id", "left")
            .join(stock, "product_id", "left")
            .join(held.withColumnRenamed("sale_id", "editing_sale_id"),
                  ["editing_sale_id", "product_id"], "left")
            .select("cart_id", "product_id",
                    (F.coalesce("stock", F.lit(0)) + F.coalesce("held", F.lit(0)))
                    .cast("bigint").alias("allowance")))


def reopen_cart(events: DataFrame, sales: DataFrame, items: DataFrame,
                products: DataFrame) -> DataFrame:
    """Lines of the sales reopened for editing, at the product's current name
    and price, falling back to the stored copies for deleted products."""
    reopened = (events.select(F.col("editing_sale_id").alias("sale_id"))
                .where(F.col("sale_id").isNotNull()).distinct()
                .join(sales.select(F.col("id").alias("sale_id")), "sale_id", "left_semi"))
    current = products.select(F.col("id").alias("product_id"), F.col("name").alias("cur_name"),
                              F.col("price").alias("cur_price"))
    return (items.join(reopened, "sale_id", "left_semi")
            .join(current, "product_id", "left")
            .select("sale_id", F.col("id").alias("line_id"), "product_id",
                    F.coalesce("cur_name", "name").alias("name"),
                    F.coalesce("cur_price", "price").alias("price"), "qty"))


def cart_replay(events: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Final carts: ``(cart_id, product_id, qty)`` for products still held.

    ``add`` applies to a known product with a whole qty > 0 when the held
    qty plus it stays within the allowance; ``set`` applies to a product
    already held with a whole qty > 0 within the allowance; ``remove`` drops
    it.  Carts reopened from a sale start with that sale's quantities."""
    distinct = events.dropDuplicates(["event_id"])
    editing = editing_sales(distinct)
    start = (_held_by_sale(items.join(editing.select(F.col("editing_sale_id").alias("sale_id")),
                                      "sale_id", "left_semi"))
             .join(editing.withColumnRenamed("editing_sale_id", "sale_id"), "sale_id", "inner")
             .select("cart_id", "product_id", F.col("held").alias("start_qty")))
    allowance = stock_allowance(distinct, products, items)
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    folded_events = (distinct.groupBy("cart_id", "product_id")
                     .agg(F.array_sort(F.collect_list(F.struct("event_id", "op", "qty")))
                          .alias("edits")))
    pairs = (folded_events.join(start, ["cart_id", "product_id"], "full")
             .join(allowance, ["cart_id", "product_id"], "left")
             .join(known, "product_id", "left"))

    def step(held, e):
        q = e["qty"].try_cast("bigint")
        whole_pos = q.isNotNull() & (q.cast("double") == e["qty"]) & (q > 0)
        limit = F.coalesce(F.col("allowance"), F.lit(0))
        add_ok = (F.coalesce(F.col("known"), F.lit(False)) & whole_pos
                  & (F.coalesce(held, F.lit(0)) + q <= limit))
        set_ok = held.isNotNull() & whole_pos & (q <= limit)
        return (F.when((e["op"] == "add") & F.coalesce(add_ok, F.lit(False)),
                       F.coalesce(held, F.lit(0)) + q)
                .when((e["op"] == "set") & F.coalesce(set_ok, F.lit(False)), q)
                .when(e["op"] == "remove", F.lit(None).cast("bigint"))
                .otherwise(held))

    final = F.aggregate(F.coalesce("edits", F.array().cast(
        "array<struct<event_id:bigint,op:string,qty:double>>")),
        F.col("start_qty").cast("bigint"), step)
    return (pairs.select("cart_id", "product_id", final.alias("qty"))
            .where(F.col("qty").isNotNull()))
