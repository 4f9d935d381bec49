"""Documents and display texts: receipts, export rows and summaries,
formatted amounts and times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.functions.text import (escape_html, format_local_time, format_rupiah,
                                     method_label, status_label)
from tillbook.operators.numbering import consecutive_rank
from tillbook.operators.reports import sales_with_cashier
from tillbook.operators.validation import first_reason
from tillbook.sources.tables import distinct_requests


def config_pivot(config: DataFrame, default_name: str = settings.DEFAULT_APP_NAME,
                 default_description: str = settings.DEFAULT_APP_DESCRIPTION) -> DataFrame:
    """Settings rows as one row; a missing key or an empty value takes the
    default, anything else (spaces too) is kept as stored."""
    def pick(key: str, default: str):
        v = F.max(F.when(F.col("key") == key, F.col("value")))
        return F.when(v.isNull() | (v == ""), F.lit(default)).otherwise(v)
    return config.agg(pick("app_name", default_name).alias("app_name"),
                      pick("app_description", default_description).alias("app_description"))


def sale_display_fields(sales: DataFrame, tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    return sales.select(F.col("id").alias("sale_id"),
                        format_rupiah("total").alias("total_text"),
                        format_local_time("created_at", tz).alias("local_time_text"),
                        method_label("payment_method").alias("method_label"),
                        status_label("is_finalized").alias("status_label"))


def receipt_lines_escaped(items: DataFrame) -> DataFrame:
    return items.select(F.col("id").alias("line_id"), "sale_id",
                        escape_html("name").alias("name_html"), "qty", "price", "subtotal")


def receipt_documents(sales: DataFrame, items: DataFrame, users: DataFrame, config: DataFrame,
                      tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """One HTML receipt per sale: shop header, invoice, cashier, method,
    local time, escaped lines in line-id order, total, paid and change.

    Each line is rendered where it is read; lines meet their sale only as
    ready-made HTML fragments grouped by sale id."""
    shop = config_pivot(config).select(F.struct("*")).scalar()
    line_html = items.select(
        "sale_id", "id",
        F.format_string(
            "<tr><td>%s</td><td class=\"qty\">%d</td><td class=\"num\">%s</td>"
            "<td class=\"num\">%s</td></tr>",
            escape_html("name"), F.col("qty"), format_rupiah("price"),
            format_rupiah("subtotal")).alias("html"))
    body = (line_html.groupBy("sale_id")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("id", "html"))),
                                          lambda s: s["html"]), "").alias("rows")))
    s = sales_with_cashier(sales, users).join(body, sales["id"] == body["sale_id"], "left")
    html = F.concat(
        F.lit("<!doctype html><html><head><meta charset=\"utf-8\"><title>Bukti belanja "),
        escape_html("invoice_no"),
        F.lit("</title></head><body><header><h1>"), escape_html(shop["app_name"]),
        F.lit("</h1><p>"), escape_html(shop["app_description"]), F.lit("</p></header>"),
        F.lit("<dl><dt>Nomor bukti</dt><dd>"), escape_html("invoice_no"),
        F.lit("</dd><dt>Dilayani oleh</dt><dd>"), escape_html("cashier_name"),
        F.lit("</dd><dt>Cara bayar</dt><dd>"), escape_html(method_label("payment_method")),
        F.lit("</dd><dt>Tanggal dan jam</dt><dd>"), escape_html(format_local_time("created_at", tz)),
        F.lit("</dd></dl><table><thead><tr><th>Barang</th><th>Jumlah</th><th>Harga satuan</th>"
              "<th>Nilai</th></tr></thead><tbody>"),
        F.coalesce(F.col("rows"), F.lit("")),
        F.lit("</tbody></table><table class=\"totals\"><tr><td>Nilai belanja</td><td>"),
        format_rupiah(F.coalesce("total", F.lit(0))),
        F.lit("</td></tr><tr><td>Uang diterima</td><td>"), format_rupiah(F.coalesce("payment", F.lit(0))),
        F.lit("</td></tr><tr><td>Uang kembali</td><td>"),
        format_rupiah(F.coalesce("change_amount", F.lit(0))),
        F.lit("</td></tr></table><footer>Simpan bukti ini untuk penukaran barang.</footer></body></html>"))
    return s.select(sales["id"].alias("sale_id"), "invoice_no", html.alias("html"))


def export_rows(sales: DataFrame, users: DataFrame, limit: int = settings.EXPORT_ROW_LIMIT,
                tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """The history report's nine columns for the newest ``limit`` sales by id."""
    page = sales.orderBy(F.col("id").desc()).limit(limit)
    rows = sales_with_cashier(page, users).withColumn("__neg", -F.col("id"))
    return (consecutive_rank(rows, "__neg", "no")
            .select(F.col("no").cast("int").alias("no"), F.col("invoice_no").alias("invoice"),
                    F.col("cashier_name").alias("cashier"),
                    method_label("payment_method").alias("method"), "total", "payment",
                    F.col("change_amount").alias("change"),
                    status_label("is_finalized").alias("status"),
                    format_local_time("created_at", tz).alias("time")))


SUMMARY_LABELS = ["Jumlah Transaksi", "Total Penjualan", "Total Pembayaran", "Total Kembalian",
                  "Total Tunai", "Total QRIS"]


def export_summary(summary: DataFrame, filter_label: str) -> DataFrame:
    """The export's six label/value rows from a one-row :func:`sales_summary`."""
    cols = ["transaction_count", "total_sales", "total_payment", "total_change", "cash_total",
            "qris_total"]
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(lab).alias("label"),
                               F.col(c).cast("bigint").alias("value"))
                      for i, (lab, c) in enumerate(zip(SUMMARY_LABELS, cols))])
    return (summary.select(F.inline(pairs))
            .select(F.col("position").cast("int").alias("position"),
                    F.lit(filter_label).alias("filter_label"), "label", "value"))


def sale_detail(sales: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """Each sale's header with the cashier's name and its lines nested in
    line-id order (an empty list for a sale without lines)."""
    line_type = "array<struct<id:bigint,product_id:bigint,name:string,price:bigint," \
                "qty:bigint,subtotal:bigint>>"
    nested = (items.groupBy("sale_id")
              .agg(F.array_sort(F.collect_list(F.struct("id", "product_id", "name", "price",
                                                        "qty", "subtotal"))).alias("items")))
    s = sales_with_cashier(sales, users)
    return (s.join(nested, s["id"] == nested["sale_id"], "left")
            .select(s["id"], "invoice_no", "user_id", "cashier_name", "payment_method", "total",
                    "payment", "change_amount",
                    F.coalesce("is_finalized", F.lit(False)).alias("is_finalized"), "created_at",
                    F.coalesce(F.col("items"), F.array().cast(line_type)).alias("items")))


def open_sales_for_edit(requests: DataFrame, sales: DataFrame, items: DataFrame,
                        users: DataFrame) -> DataFrame:
    """Answers each amendment request with the sale as it stands and its lines in
    id order, or with the reason that it can't be opened: INVALID_ID, NOT_FOUND,
    or FINALIZED unless an admin asks.  Only requested sales and their lines
    are joined and nested."""
    reqs = distinct_requests(requests, ops=("update",)).select("seq", "sale_id", "actor_role")
    asked = reqs.select("sale_id").where(F.col("sale_id") > 0).distinct()
    line = F.struct("id", F.struct("product_id", "name", "price", "qty", "subtotal").alias("line"))
    nested = (items.join(asked, "sale_id", "left_semi").groupBy("sale_id")
              .agg(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"]).alias("lines")))
    cashiers = users.select(F.col("id").alias("user_id"), "username").dropDuplicates(["user_id"])
    found = (sales.withColumnRenamed("id", "sale_id").join(asked, "sale_id", "left_semi")
             .dropDuplicates(["sale_id"]).join(cashiers, "user_id", "left").join(nested, "sale_id", "left")
             .select("sale_id", "invoice_no", F.coalesce("username", F.lit("-")).alias("cashier_name"),
                     "payment_method", "total", "payment", F.col("lines").alias("items"),
                     F.coalesce("is_finalized", F.lit(False)).alias("final"), F.lit(True).alias("found")))
    answered = reqs.join(found, "sale_id", "left").withColumn("reason", first_reason(
        (F.col("sale_id").isNull() | (F.col("sale_id") <= 0), "INVALID_ID"),
        (F.col("found").isNull(), "NOT_FOUND"),
        (F.col("final") & ~F.col("actor_role").eqNullSafe("admin"), "FINALIZED")))
    opened = F.col("reason").isNull()
    lines = F.coalesce("items", F.array().cast(found.schema["items"].dataType))
    return answered.select(
        "seq", "sale_id", "reason",
        *[F.when(opened, F.col(c)).alias(c) for c in ("invoice_no", "cashier_name", "payment_method", "total", "payment")],
        F.when(opened, lines).alias("items"))
