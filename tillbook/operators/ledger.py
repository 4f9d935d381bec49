"""The sales and stock ledger as set-based changes.

Each change takes the current tables and a table of requests ordered by a
unique ``seq``, and returns a :class:`LedgerChange`: one outcome row per
request plus the tables it rewrote.  Requests behave as if applied one at a
time in ``seq`` order: stock left by earlier accepted requests is what later
ones see (see :mod:`tillbook.operators.admission`), ids continue after the
table's highest id, and invoice serials continue each local day's serial.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.functions.clock import local_time
from tillbook.functions.text import normalize_method, whole_number
from tillbook.operators.admission import admit_in_order, stock_before
from tillbook.operators.numbering import consecutive_rank, first_per_key, prefix_sums
from tillbook.operators.validation import checkout_checks, first_reason, has_invalid_line
from tillbook.session import materialize
from tillbook.sources import schemas
from tillbook.sources.tables import distinct_requests


@dataclass
class SaleChanges:
    """What a change job did to the sales: the ``sales`` and ``lines`` that are
    new or changed; ``replaced``, the stored sales that are changed or gone, as
    ``(sale_id, lines_too)``, with whether their stored lines go too; the catalog
    with its new stock, if it changed; one row with the highest sale id ever
    given out, if new ones were; and, where a job has them at hand, stored sales and
    lines as they were, those of all replaced sales among them."""

    sales: DataFrame
    lines: DataFrame
    replaced: DataFrame
    products: DataFrame | None = None
    last_sale_id: DataFrame | None = None
    old_sales: DataFrame | None = None
    old_lines: DataFrame | None = None


@dataclass
class LedgerChange:
    """Outcome rows of one change job, the tables it rewrote, and for changes to
    sales the rows that differ."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    changes: SaleChanges | None = None


# ---------------------------------------------------------------- pricing

def basket_lines(requests: DataFrame) -> DataFrame:
    """``(seq, position, product_id, qty)``: one row per basket element,
    ``position`` 1-based; null or empty baskets give no rows."""
    return (requests.select("seq", F.posexplode("items").alias("pos0", "line"))
            .select("seq", (F.col("pos0") + 1).cast("int").alias("position"),
                    F.col("line.product_id").alias("product_id"),
                    F.col("line.qty").alias("qty")))


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Adds the product's current ``name`` and ``price``, ``known`` and
    ``subtotal`` (price times a whole quantity; null otherwise)."""
    catalog = products.select(F.col("id").alias("product_id"), "name", "price",
                              F.lit(True).alias("__known"))
    qty = whole_number("qty")
    return (lines.join(catalog, "product_id", "left")
            .withColumn("known", F.coalesce("__known", F.lit(False)))
            .withColumn("subtotal", F.when(F.col("known") & qty.isNotNull(),
                                           F.try_multiply(F.col("price"), qty)))
            .drop("__known"))


def _valid_basket(requests: DataFrame) -> Column:
    return (F.col("items").isNotNull() & (F.size("items") > 0)
            & ~has_invalid_line(F.col("items")))


def known_whole_baskets(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Requests whose basket is non-empty and whose every line names a known
    product with a whole quantity > 0."""
    valid = requests.where(_valid_basket(requests))
    unknown = (basket_lines(valid)
               .join(products.select(F.col("id").alias("product_id")), "product_id", "left_anti")
               .select("seq").distinct())
    return valid.join(unknown, "seq", "left_anti")


def basket_totals(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Total, change due and underpayment of each priceable basket."""
    baskets = known_whole_baskets(requests, products)
    totals = (price_lines(basket_lines(baskets), products)
              .groupBy("seq").agg(F.sum("subtotal").cast("bigint").alias("total")))
    payment = F.coalesce(F.col("payment"), F.lit(0.0))
    return (baskets.select("seq", "payment").join(totals, "seq", "inner")
            .select("seq", "total", (payment - F.col("total")).cast("double").alias("change_due"),
                    (whole_number(payment).isNull() | (payment < F.col("total")))
                    .alias("underpaid")))


def stock_table(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), "stock")


def summed_demand(lines: DataFrame) -> DataFrame:
    """Quantity per (seq, product) from whole-quantity lines."""
    return (lines.groupBy("seq", "product_id")
            .agg(F.sum(whole_number("qty")).alias("delta"))
            .withColumn("constrained", F.lit(True)))


def stock_admission(requests: DataFrame, products: DataFrame) -> DataFrame:
    """``(seq, accepted)`` for each basket that is non-empty, names only known
    products and has whole quantities > 0, deciding in order against stock."""
    baskets = known_whole_baskets(requests, products)
    return admit_in_order(summed_demand(basket_lines(baskets)), stock_table(products))


# ---------------------------------------------------------------- numbering

def invoice_prefix(ts: Column | str, tz: str = settings.SHOP_TIME_ZONE) -> Column:
    """``INV/yy/MM/dd/`` of the local date."""
    return F.concat(F.lit("INV/"), F.date_format(local_time(ts, tz), "yy/MM/dd"), F.lit("/"))


def invoice_serial_base(sales: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per prefix: the serial of the highest-id sale whose invoice carries
    that prefix (0 if none).  Only the ``(id, invoice_no)`` columns of the
    sales are read, and only prefixes being numbered are kept."""
    stored = sales.select(
        "id",
        F.regexp_extract("invoice_no", r"^(.*/)", 1).alias("prefix"),
        F.substring_index("invoice_no", "/", -1).try_cast("bigint").alias("serial"))
    last = (stored.join(prefixes, "prefix", "left_semi")
            .groupBy("prefix").agg(F.max_by("serial", "id").alias("base")))
    return (prefixes.join(last, "prefix", "left")
            .select("prefix", F.coalesce("base", F.lit(0)).alias("base")))


def number_invoices(new_sales: DataFrame, sales: DataFrame,
                    tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Adds ``invoice_no`` to rows ``(seq, created_at, ...)``: the serial
    continues the day's highest-id stored sale, in ``seq`` order; five
    digits, zero-padded, never cut."""
    keyed = new_sales.withColumn("prefix", invoice_prefix("created_at", tz))
    bases = invoice_serial_base(sales, keyed.select("prefix").distinct())
    ranked = consecutive_rank(keyed, "seq", "__day_rank", partition_cols=["prefix"])
    return (ranked.join(bases, "prefix", "left")
            .withColumn("invoice_no", F.concat(
                F.col("prefix"),
                F.format_string("%05d", F.coalesce("base", F.lit(0)) + F.col("__day_rank"))))
            .drop("prefix", "base", "__day_rank"))


def sales_digest(sales: DataFrame) -> DataFrame:
    """The rows of ``sales`` that later numbering depends on: per invoice
    prefix, the highest-id sale (which includes the overall highest id).
    Posting against the digest gives the same ids and invoice numbers as
    posting against the whole table; its size is the number of days."""
    keyed = sales.select("id", "invoice_no",
                         F.regexp_extract("invoice_no", r"^(.*/)", 1).alias("__prefix"))
    last = keyed.groupBy("__prefix").agg(F.max_by(F.struct("id", "invoice_no"), "id").alias("s"))
    return last.select(*[F.col(f"s.{c}").alias(c) if c in ("id", "invoice_no")
                         else F.lit(None).cast(t).alias(c)
                         for c, t in ((f.name, f.dataType) for f in schemas.SALES.fields)])


def items_digest(items: DataFrame) -> DataFrame:
    """One line row holding the highest line id (what new line ids continue from)."""
    return items.agg(F.max("id").alias("id")).where(F.col("id").isNotNull()).select(
        *[F.col(c) if c == "id" else F.lit(None).cast(t).alias(c)
          for c, t in ((f.name, f.dataType) for f in schemas.SALE_ITEMS.fields)])


def invoice_numbers(requests: DataFrame, sales: DataFrame,
                    tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    reqs = distinct_requests(requests, ops=("create",)).select("seq", "created_at")
    return number_invoices(reqs, sales, tz).select("seq", "invoice_no")


def high_water(df: DataFrame, col: str = "id") -> Column:
    """Largest ``col`` of ``df`` (0 when empty) as a scalar subquery."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()


def assign_ids(rows: DataFrame, table: DataFrame, order_col: str = "seq",
               out_col: str = "id", highest: Column | None = None) -> DataFrame:
    """Consecutive ids after the table's highest id (or ``highest``), in
    ``order_col`` order."""
    highest = high_water(table) if highest is None else highest
    return (consecutive_rank(rows, order_col, "__k")
            .withColumn(out_col, highest + F.col("__k")).drop("__k"))


def last_sale_id(sales: DataFrame, counters: DataFrame | None) -> Column:
    """The highest sale id ever given out.  After the last sales were voided
    only the till's counter still knows it."""
    stored = high_water(sales)
    return stored if counters is None else F.greatest(stored, high_water(counters, "last_sale_id"))


def _line_ids(lines: DataFrame, items: DataFrame) -> DataFrame:
    """New line ids after the highest stored line id, in (seq, position)
    order: each basket's offset is the running count of earlier lines."""
    counts = lines.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
    offsets = prefix_sums(counts, [], "seq", {"before": F.col("n")}).select("seq", "before")
    return (lines.join(offsets, "seq", "inner")
            .withColumn("id", high_water(items) + F.col("before") + F.col("position"))
            .drop("before"))


def apply_stock(products: DataFrame, deltas: DataFrame) -> DataFrame:
    """Products with ``stock - taken`` (``deltas``: ``product_id, taken``)."""
    per_product = deltas.groupBy("product_id").agg(F.sum("taken").alias("__taken"))
    return (products.join(per_product, products["id"] == per_product["product_id"], "left")
            .withColumn("stock", F.col("stock") - F.coalesce("__taken", F.lit(0)))
            .select(*schemas.PRODUCTS.fieldNames()))


# ---------------------------------------------------------------- post

def _replaced(sales: DataFrame, lines_too: bool) -> DataFrame:
    return sales.select("sale_id", F.lit(lines_too).alias("lines_too"))


def _stored_columns(sales: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales and lines without the date column that a partitioned folder adds."""
    return (sales.select(*schemas.SALES.fieldNames()), items.select(*schemas.SALE_ITEMS.fieldNames()))


def post_checkouts(requests: DataFrame, products: DataFrame, sales: DataFrame,
                   users: DataFrame, items: DataFrame,
                   tz: str = settings.SHOP_TIME_ZONE,
                   counters: DataFrame | None = None) -> LedgerChange:
    """Checkout requests (op ``create``) in ``seq`` order.

    Checks, first failure wins: EMPTY_CART, INVALID_ITEM, INVALID_USER,
    INVALID_METHOD; line by line UNKNOWN_PRODUCT or INSUFFICIENT_STOCK; then
    UNDERPAID, UNKNOWN_USER and INSUFFICIENT_STOCK for a product's lines
    together.  Accepted sales are appended as drafts with their lines
    (unmerged, name and price copied) and stock goes down.  Their ids go on
    after the highest ever given out, which ``counters`` (readings of the
    till's sale id counter) may know better than the stored sales."""
    sales, items = _stored_columns(sales, items)
    reqs = materialize(checkout_checks(distinct_requests(requests, ops=("create",))))
    valid = reqs.where(F.col("reason").isNull())
    lines = materialize(price_lines(basket_lines(valid), products))
    demand = summed_demand(lines.where("known"))

    payment = F.coalesce(F.col("payment"), F.lit(0.0))
    per_basket = (lines.groupBy("seq")
                  .agg(F.bool_and("known").alias("all_known"),
                       F.sum("subtotal").cast("bigint").alias("total")))
    user_ids = users.select(F.col("id").alias("actor_id"), F.lit(True).alias("user_known"))
    baskets = (valid.join(per_basket, "seq", "inner")
               .join(user_ids, "actor_id", "left")
               .withColumn("underpaid", whole_number(payment).isNull()
                           | (payment < F.col("total")) | F.col("total").isNull())
               .withColumn("user_known", F.coalesce("user_known", F.lit(False))))
    candidates = baskets.where(F.col("all_known") & ~F.col("underpaid") & F.col("user_known"))
    decided = admit_in_order(demand.join(candidates.select("seq"), "seq", "left_semi"),
                             stock_table(products), materialize_input=False)

    seen = stock_before(demand, decided, stock_table(products))
    short = (seen.where(F.col("delta") > F.col("available"))
             .select("seq", "product_id", F.lit(True).alias("sum_short")))
    line_check = (lines.join(seen.select("seq", "product_id", "available"),
                             ["seq", "product_id"], "left")
                  .withColumn("code", F.when(~F.col("known"), F.lit("UNKNOWN_PRODUCT"))
                              .when(whole_number("qty") > F.col("available"),
                                    F.lit("INSUFFICIENT_STOCK")))
                  .where(F.col("code").isNotNull())
                  .groupBy("seq").agg(F.min_by("code", "position").alias("line_reason")))
    any_short = short.groupBy("seq").agg(F.lit(True).alias("sum_short"))

    ruled = materialize(
        reqs.join(baskets.select("seq", "total", "underpaid", "user_known"), "seq", "left")
              .join(line_check, "seq", "left")
              .join(any_short, "seq", "left")
              .withColumn("reason", F.coalesce(
                  F.col("reason"), F.col("line_reason"),
                  first_reason((F.col("underpaid"), "UNDERPAID"),
                               (~F.col("user_known"), "UNKNOWN_USER"),
                               (F.col("sum_short"), "INSUFFICIENT_STOCK"))))
              .withColumn("accepted", F.col("reason").isNull()), "ruled")

    accepted = ruled.where("accepted")
    numbered = materialize(
        number_invoices(assign_ids(accepted, sales, "seq", "sale_id",
                                   last_sale_id(sales, counters)), sales, tz))
    pay = whole_number(payment)
    outcome_cols = numbered.select("seq", "sale_id", "invoice_no", "total",
                                   (pay - F.col("total")).alias("change_amount"))
    outcomes = (ruled.select("seq", "accepted", "reason")
                .join(outcome_cols, "seq", "left")
                .select("seq", "accepted", "reason", "sale_id", "invoice_no", "total",
                        "change_amount"))

    new_sales = numbered.select(
        F.col("sale_id").alias("id"), "invoice_no", F.col("actor_id").alias("user_id"),
        F.col("method").alias("payment_method"), "total", pay.alias("payment"),
        (pay - F.col("total")).alias("change_amount"), F.lit(False).alias("is_finalized"),
        "created_at")
    sale_of = numbered.select("seq", "sale_id")
    accepted_lines = lines.join(sale_of, "seq", "inner")
    new_lines = _line_ids(accepted_lines, items).select(
        "id", "sale_id", "product_id", "name", "price",
        whole_number("qty").alias("qty"), "subtotal")
    taken = accepted_lines.select("product_id", whole_number("qty").alias("taken"))
    return LedgerChange(outcomes, {
        "pos_sales": sales.unionByName(new_sales),
        "pos_sale_items": items.unionByName(new_lines),
        "pos_products": apply_stock(products, taken),
        "new_sales": new_sales,
        "new_sale_items": new_lines,
    }, SaleChanges(new_sales, new_lines, _replaced(numbered.limit(0), True), apply_stock(products, taken),
                   numbered.agg(F.coalesce(F.max("sale_id"), last_sale_id(sales, counters)).alias("last_sale_id"))))


# ---------------------------------------------------------------- amend

def amend_sales(requests: DataFrame, products: DataFrame, sales: DataFrame,
                items: DataFrame) -> LedgerChange:
    """Amendments (op ``update``) in ``seq`` order.

    Checks: INVALID_ID, EMPTY_CART, INVALID_ITEM, INVALID_METHOD, NOT_FOUND,
    DUPLICATE_IN_BATCH (an earlier accepted request names the same sale), FINALIZED
    (unless the actor is an admin), UNKNOWN_PRODUCT (old or new line),
    INSUFFICIENT_STOCK (new quantity above stock plus the sale's old quantity,
    after earlier accepted amendments), UNDERPAID.  An accepted amendment
    returns the old quantities, takes the new ones, reprices every line at the
    current name and price under new line ids, and rewrites total, payment,
    change and method; id, invoice, cashier, time and flag stay."""
    sales, items = _stored_columns(sales, items)
    reqs = distinct_requests(requests, ops=("update",))
    method = normalize_method("payment_method")
    stored = sales.select(F.col("id").alias("sale_id"), F.lit(True).alias("found"),
                          F.col("is_finalized").alias("final_flag"))
    reqs = (reqs.withColumn("method", method)
            .join(stored, "sale_id", "left")
            .withColumn("found", F.coalesce("found", F.lit(False))))

    valid_basket = _valid_basket(reqs)
    new_lines = price_lines(basket_lines(reqs.where(valid_basket)), products)
    old_lines = materialize(items.join(reqs.select("sale_id").where(F.col("sale_id").isNotNull())
                                       .distinct(), "sale_id", "left_semi")
                            .select("sale_id", "product_id", "qty"), "held")
    catalog_ids = products.select(F.col("id").alias("product_id"), F.lit(True).alias("pk"))
    old_unknown = (old_lines.join(catalog_ids, "product_id", "left")
                   .where(F.col("pk").isNull()).select("sale_id").distinct()
                   .withColumn("old_unknown", F.lit(True)))
    new_summary = (new_lines.groupBy("seq")
                   .agg((~F.bool_and("known")).alias("new_unknown"),
                        F.sum("subtotal").cast("bigint").alias("total")))
    payment = F.coalesce(F.col("payment"), F.lit(0.0))
    reqs = (reqs.join(old_unknown, "sale_id", "left").join(new_summary, "seq", "left")
            .withColumn("underpaid", whole_number(payment).isNull()
                        | (payment < F.col("total")) | F.col("total").isNull()))
    request_reason = first_reason(
        (F.col("sale_id").isNull() | (F.col("sale_id") <= 0), "INVALID_ID"),
        (F.col("items").isNull() | (F.size("items") == 0), "EMPTY_CART"),
        (has_invalid_line(F.col("items")), "INVALID_ITEM"),
        (~F.col("method").isin(*settings.PAYMENT_METHODS), "INVALID_METHOD"),
        (~F.col("found"), "NOT_FOUND"))
    sale_reason = first_reason(
        (F.coalesce(F.col("final_flag"), F.lit(False)) & (F.col("actor_role") != "admin")
         | (F.coalesce(F.col("final_flag"), F.lit(False)) & F.col("actor_role").isNull()),
         "FINALIZED"),
        (F.coalesce("old_unknown", F.lit(False)) | F.coalesce("new_unknown", F.lit(False)),
         "UNKNOWN_PRODUCT"))
    reqs = materialize(reqs.withColumn("request_reason", request_reason)
                       .withColumn("sale_reason", sale_reason)
                       .withColumn("pre_reason", F.coalesce("request_reason", "sale_reason")))
    new_lines = materialize(new_lines)

    # Net demand per (seq, product): new minus old quantity; only products on
    # new lines must fit.
    reach = reqs.where(F.col("pre_reason").isNull()).select("seq", "sale_id")
    new_q = (new_lines.join(reach.select("seq"), "seq", "left_semi")
             .groupBy("seq", "product_id").agg(F.sum(whole_number("qty")).alias("new_qty")))
    old_q = (old_lines.join(reach, "sale_id", "inner")
             .groupBy("seq", "product_id").agg(F.sum("qty").alias("old_qty")))
    net = (new_q.join(old_q, ["seq", "product_id"], "full")
           .select("seq", "product_id",
                   (F.coalesce("new_qty", F.lit(0)) - F.coalesce("old_qty", F.lit(0)))
                   .alias("delta"), F.col("new_qty").isNotNull().alias("constrained")))
    candidates = reqs.where(F.col("pre_reason").isNull() & ~F.col("underpaid")).select("seq", "sale_id")
    # A sale can be amended once: it counts as stock of one piece, under its
    # negative id, which no product has.
    amended = candidates.select("seq", (-F.col("sale_id")).alias("product_id"),
                                F.lit(1).cast("bigint").alias("delta"), F.lit(True).alias("constrained"))
    once = amended.select("product_id").distinct().withColumn("stock", F.lit(1).cast("bigint"))
    decided = materialize(admit_in_order(net.join(candidates, "seq", "left_semi").unionByName(amended),
                                         stock_table(products).unionByName(once)), "decided")
    holders = (candidates.join(decided.where("accepted"), "seq", "left_semi")
               .select("sale_id", F.col("seq").alias("amended_by")))
    seen = stock_before(net, decided, stock_table(products))
    short = (seen.where(F.col("constrained") & (F.col("delta") > F.col("available")))
             .groupBy("seq").agg(F.lit(True).alias("short")))

    ruled = materialize(
        reqs.join(short, "seq", "left").join(holders, "sale_id", "left")
              .withColumn("reason", F.coalesce(
                  "request_reason", F.when(F.col("seq") > F.col("amended_by"), F.lit("DUPLICATE_IN_BATCH")),
                  "sale_reason", first_reason((F.col("short"), "INSUFFICIENT_STOCK"),
                                             (F.col("underpaid"), "UNDERPAID"))))
              .withColumn("accepted", F.col("reason").isNull()), "ruled")
    pay = whole_number(payment)
    outcomes = ruled.select(
        "seq", "sale_id", "accepted", "reason",
        F.when(F.col("accepted"), F.col("total")).alias("total"),
        F.when(F.col("accepted"), pay - F.col("total")).alias("change_amount"))

    acc = ruled.where("accepted").select("seq", "sale_id", "total",
                                          pay.alias("new_payment"), "method")
    rewritten = (sales.join(acc.select(F.col("sale_id").alias("id"), "total", "new_payment",
                                       "method").withColumnRenamed("total", "new_total"),
                            "id", "left")
                 .select("id", "invoice_no", "user_id",
                         F.coalesce("method", "payment_method").alias("payment_method"),
                         F.coalesce("new_total", "total").alias("total"),
                         F.coalesce("new_payment", "payment").alias("payment"),
                         F.when(F.col("new_total").isNotNull(),
                                F.col("new_payment") - F.col("new_total"))
                         .otherwise(F.col("change_amount")).alias("change_amount"),
                         "is_finalized", "created_at"))
    replaced_lines = (new_lines.join(acc.select("seq", "sale_id"), "seq", "inner"))
    fresh = _line_ids(replaced_lines, items).select(
        "id", "sale_id", "product_id", "name", "price", whole_number("qty").alias("qty"),
        "subtotal")
    kept = items.join(acc.select("sale_id"), "sale_id", "left_anti")
    taken = (net.join(acc.select("seq"), "seq", "left_semi")
             .select("product_id", F.col("delta").alias("taken")))
    return LedgerChange(outcomes, {
        "pos_sales": rewritten,
        "pos_sale_items": kept.unionByName(fresh),
        "pos_products": apply_stock(products, taken),
    }, SaleChanges(rewritten.join(acc.select(F.col("sale_id").alias("id")), "id", "left_semi"), fresh,
                   _replaced(acc, True), apply_stock(products, taken)))


# ---------------------------------------------------------------- finalize / void

def finalize_sales(requests: DataFrame, sales: DataFrame) -> LedgerChange:
    """Finalize requests: INVALID_ID, NOT_FOUND, else accepted (repeats too)."""
    reqs = distinct_requests(requests, ops=("finalize",))
    ids = sales.select(F.col("id").alias("sale_id"), F.lit(True).alias("found")).distinct()
    ruled = materialize(
        reqs.join(ids, "sale_id", "left")
        .withColumn("reason", first_reason(
            (F.col("sale_id").isNull() | (F.col("sale_id") <= 0), "INVALID_ID"),
            (F.col("found").isNull(), "NOT_FOUND")))
        .select("seq", "sale_id", F.col("reason").isNull().alias("accepted"), "reason"), "ruled")
    done = ruled.where("accepted").select(F.col("sale_id").alias("id")).distinct() \
        .withColumn("__final", F.lit(True))
    updated = (sales.join(done, "id", "left")
               .withColumn("is_finalized", F.when(F.col("__final"), F.lit(True))
                           .otherwise(F.col("is_finalized")))
               .select(*schemas.SALES.fieldNames()))
    return LedgerChange(ruled, {"pos_sales": updated}, SaleChanges(
        updated.join(done, "id", "left_semi"), sales.sparkSession.createDataFrame([], schemas.SALE_ITEMS),
        _replaced(done.withColumnRenamed("id", "sale_id"), False)))


def _voidable(requests: DataFrame, sales: DataFrame, items: DataFrame,
              products: DataFrame) -> DataFrame:
    """Void requests with their reason: FORBIDDEN (not an admin), INVALID_ID,
    NOT_FOUND (unknown, or voided by an earlier request), UNKNOWN_PRODUCT."""
    reqs = distinct_requests(requests, ops=("void",))
    ids = sales.select(F.col("id").alias("sale_id"), F.lit(True).alias("found"))
    forbidden = F.coalesce(F.col("actor_role") != "admin", F.lit(True))
    bad_id = F.col("sale_id").isNull() | (F.col("sale_id") <= 0)
    reqs = (reqs.join(ids, "sale_id", "left")
            .withColumn("found", F.coalesce("found", F.lit(False)))
            .withColumn("eligible", ~forbidden & ~bad_id & F.col("found")))
    eligible = first_per_key(reqs.where("eligible"), ["sale_id"], "seq", "first")
    reqs = eligible.unionByName(reqs.where(~F.col("eligible")).withColumn("first", F.lit(False)))
    catalog_ids = products.select(F.col("id").alias("product_id"), F.lit(True).alias("pk"))
    touched = items.join(reqs.where("eligible").select("sale_id").distinct(), "sale_id",
                         "left_semi")
    per_sale = (touched.join(catalog_ids, "product_id", "left")
                .groupBy("sale_id")
                .agg(F.bool_or(F.col("pk").isNull()).alias("has_unknown"),
                     F.sum("qty").cast("bigint").alias("units")))
    reqs = reqs.join(per_sale, "sale_id", "left")
    unknown = F.coalesce(F.col("has_unknown"), F.lit(False))
    return reqs.withColumn("reason", first_reason(
        (forbidden, "FORBIDDEN"), (bad_id, "INVALID_ID"), (~F.col("found"), "NOT_FOUND"),
        (~F.col("first") & ~unknown, "NOT_FOUND"), (unknown, "UNKNOWN_PRODUCT")))


def void_sales(requests: DataFrame, sales: DataFrame, items: DataFrame,
               products: DataFrame) -> LedgerChange:
    """Admin voids: the sale and its lines are deleted (final or not) and
    their quantities return to stock, once per sale."""
    sales, items = _stored_columns(sales, items)
    ruled = materialize(_voidable(requests, sales, items, products).select(
        "seq", "sale_id", "reason", "units", F.col("reason").isNull().alias("accepted")), "ruled")
    outcomes = ruled.select("seq", "sale_id", "accepted", "reason",
                            F.when(F.col("accepted"), F.coalesce("units", F.lit(0)))
                            .cast("bigint").alias("returned_units"))
    gone = ruled.where("accepted").select("sale_id")
    returned = (items.join(gone, "sale_id", "left_semi")
                .select("product_id", (-F.col("qty")).alias("taken")))
    return LedgerChange(outcomes, {
        "pos_sales": sales.join(gone.withColumnRenamed("sale_id", "id"), "id", "left_anti"),
        "pos_sale_items": items.join(gone, "sale_id", "left_anti"),
        "pos_products": apply_stock(products, returned),
    }, SaleChanges(sales.limit(0), items.limit(0), _replaced(gone, True), apply_stock(products, returned)))


def stock_deltas(requests: DataFrame, sales: DataFrame, items: DataFrame,
                 products: DataFrame) -> DataFrame:
    """Per product: stock, units returned by voiding the requested sales
    (each sale once, roles ignored) and the stock afterwards."""
    voided = (requests.where(F.col("op") == "void").select("sale_id")
              .where(F.col("sale_id").isNotNull()).distinct()
              .join(sales.select(F.col("id").alias("sale_id")), "sale_id", "left_semi"))
    returned = (items.join(voided, "sale_id", "left_semi")
                .groupBy("product_id").agg(F.sum("qty").alias("returned")))
    return (products.select(F.col("id").alias("product_id"), F.col("stock").alias("stock_before"))
            .join(returned, "product_id", "left")
            .select("product_id", "stock_before",
                    F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
                    (F.col("stock_before") + F.coalesce("returned", F.lit(0)))
                    .cast("bigint").alias("stock_after")))
