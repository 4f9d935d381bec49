"""Sales reports: periods, KPIs, zero-filled trends, best sellers,
recommendations, history, summaries and the dashboard.

Every period is a UTC range computed by :class:`~tillbook.functions.clock.Clock`,
so each report's filter is a plain range on ``created_at`` that reaches the
Parquet scan.  Line-level figures join ``pos_sale_items`` to the period's
sales only; the optimizer (with AQE) picks broadcast or sort-merge from the
measured size of the filtered side.
"""

from __future__ import annotations

import re
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillbook import settings
from tillbook.functions.clock import (Clock, UtcRange, add_months, in_dates, in_range, local_date,
                                      local_month, local_time, normalize_limit, normalize_mode)
from tillbook.operators.numbering import prefix_sums
from tillbook.operators.ordering import global_position


def one_row(spark: SparkSession, columns: dict[str, Column]) -> DataFrame:
    """A one-row frame whose columns are scalar subqueries (no joins)."""
    return spark.range(1).select(*[c.alias(n) for n, c in columns.items()])


def _sum_if(cond: Column, value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


# ---------------------------------------------------------------- periods

def period_sales(sales: DataFrame, clock: Clock, mode: str) -> DataFrame:
    """Sales of one report period (see :meth:`Clock.period`)."""
    return in_range(sales, clock.period(normalize_mode(mode)), clock.tz)


def period_sales_filter(sales: DataFrame, clock: Clock) -> DataFrame:
    """``(mode, sale_id)`` for each of the four periods a sale falls in.

    One scan: the union of the four ranges is pushed to the scan, then each
    row is tagged with the modes whose range holds it."""
    ranges = {m: clock.period(m) for m in settings.REPORT_MODES}
    span = ranges["daily"]
    for r in ranges.values():
        span = span.union_span(r)
    tags = F.array(*[F.when(r.contains("created_at"), F.lit(m)) for m, r in ranges.items()])
    return (in_range(sales, span, clock.tz)
            .select(F.explode(F.array_compact(tags)).alias("mode"), F.col("id").alias("sale_id")))


def _period_items(items: DataFrame, clock: Clock, mode: str) -> DataFrame:
    """The lines that can belong to a period's sales: lines are stored by their
    sale's local date, so other dates' folders are skipped."""
    return in_dates(items, clock.period(normalize_mode(mode)), clock.tz)


def period_sale_lines(items: DataFrame, sales: DataFrame, clock: Clock,
                      mode: str = "monthly") -> DataFrame:
    """Lines of the period's sales with the sale's ``created_at``."""
    in_period = period_sales(sales, clock, mode).select(F.col("id").alias("sale_id"), "created_at")
    return (_period_items(items, clock, mode).join(in_period, on="sale_id", how="inner")
            .select(F.col("id").alias("line_id"), "sale_id", "product_id", "name", "price", "qty",
                    "subtotal", "created_at"))


HISTORY_TYPES = ("all", "daily", "date", "month")
_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_MONTH_RE = re.compile(r"^\d{4}-\d{2}$")


def history_range(clock: Clock, filter_type: str | None, value: str | None) -> UtcRange | None:
    """Range of the history filter; ``None`` matches nothing.

    ``all``, an unknown type or a blank value keep every sale; ``daily`` is the
    clock's local day; ``date``/``month`` take a ``yyyy-MM-dd``/``yyyy-MM``
    local date or month, and a malformed one matches nothing."""
    everything = UtcRange(None, None)
    if filter_type == "daily":
        return clock.day(clock.today)
    if filter_type not in ("date", "month"):
        return everything
    text = (value or "").strip()
    if not text:
        return everything
    try:
        if filter_type == "date":
            if not _DATE_RE.match(text):
                return None
            return clock.day(date.fromisoformat(text))
        if not _MONTH_RE.match(text):
            return None
        y, m = int(text[:4]), int(text[5:])
        return clock.month(date(y, m, 1))
    except ValueError:
        return None


def history_filter(sales: DataFrame, clock: Clock, filter_type: str = "all",
                   value: str | None = None) -> DataFrame:
    rng = history_range(clock, filter_type, value)
    if rng is None:
        return sales.where(F.lit(False))
    if rng.start is None and rng.end is None:
        return sales
    return in_range(sales, rng, clock.tz)


def history_filter_label(filter_type: str | None, value: str | None) -> str:
    """Label of the filter shown above exported reports."""
    text = (value or "").strip()
    if filter_type == "month" and text:
        return f"Per Bulan ({text})"
    if filter_type == "date" and text:
        return f"Per Tanggal ({text})"
    if filter_type == "daily":
        return "Harian"
    return "Semua"


# ---------------------------------------------------------------- cashier

def sales_with_cashier(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Every sale with ``cashier_name``: the user's current name, else ``-``.

    ``pos_users.id`` is unique, so the left join neither loses nor repeats a
    sale; orphaned ``user_id`` values are tolerated."""
    names = users.select(F.col("id").alias("__uid"), F.col("username").alias("__uname"))
    return (sales.join(names, sales["user_id"] == names["__uid"], "left")
            .withColumn("cashier_name", F.coalesce(F.col("__uname"), F.lit("-")))
            .drop("__uid", "__uname"))


# ---------------------------------------------------------------- summaries

def sales_summary(sales: DataFrame) -> DataFrame:
    """Count and sums of the (already filtered) sales; one row even when empty."""
    return sales.agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        _sum_if(F.lit(True), "total").alias("total_sales"),
        _sum_if(F.lit(True), "payment").alias("total_payment"),
        _sum_if(F.lit(True), "change_amount").alias("total_change"),
        _sum_if(F.col("payment_method") == "tunai", "total").alias("cash_total"),
        _sum_if(F.col("payment_method") == "qris", "total").alias("qris_total"),
    )


def kpi_sales(sales: DataFrame, clock: Clock) -> DataFrame:
    """Daily / weekly / monthly sale counts and revenue in one scan."""
    day, week, month = clock.period("daily"), clock.period("weekly"), clock.period("monthly")
    span = week.union_span(month).union_span(day)
    return (in_range(sales, span, clock.tz)
            .agg(_count_if(day.contains("created_at")).alias("tx_day"),
                 _count_if(week.contains("created_at")).alias("tx_week"),
                 _count_if(month.contains("created_at")).alias("tx_month"),
                 _sum_if(day.contains("created_at"), "total").alias("revenue_day"),
                 _sum_if(week.contains("created_at"), "total").alias("revenue_week"),
                 _sum_if(month.contains("created_at"), "total").alias("revenue_month")))


def kpi_transactions(sales: DataFrame, clock: Clock) -> DataFrame:
    return kpi_sales(sales, clock).select(F.col("tx_day").alias("daily"),
                                          F.col("tx_week").alias("weekly"),
                                          F.col("tx_month").alias("monthly"))


def kpi_revenue(sales: DataFrame, clock: Clock) -> DataFrame:
    return kpi_sales(sales, clock).select(F.col("revenue_day").alias("daily"),
                                          F.col("revenue_week").alias("weekly"),
                                          F.col("revenue_month").alias("monthly"))


def kpi_units_sold(items: DataFrame, sales: DataFrame, clock: Clock) -> DataFrame:
    """Units on lines of the day's, week's and month's sales; one join."""
    day, week, month = clock.period("daily"), clock.period("weekly"), clock.period("monthly")
    span = week.union_span(month).union_span(day)
    in_span = in_range(sales, span, clock.tz).select(
        F.col("id").alias("sale_id"), "created_at")
    lines = in_dates(items, span, clock.tz).select("sale_id", "qty").join(in_span, "sale_id", "inner")
    return lines.agg(_sum_if(day.contains("created_at"), "qty").alias("daily"),
                     _sum_if(week.contains("created_at"), "qty").alias("weekly"),
                     _sum_if(month.contains("created_at"), "qty").alias("monthly"))


def kpi_catalog(users: DataFrame, products: DataFrame) -> DataFrame:
    spark = users.sparkSession
    user_count = users.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    prod = products.agg(F.struct(
        F.count(F.lit(1)).cast("bigint").alias("product_count"),
        _count_if(F.col("stock") > 0).alias("in_stock"),
        _count_if(~(F.col("stock") > 0)).alias("out_of_stock"))).scalar()
    return one_row(spark, {"user_count": user_count,
                           "product_count": prod["product_count"],
                           "in_stock": prod["in_stock"],
                           "out_of_stock": prod["out_of_stock"]})


# ---------------------------------------------------------------- trends

def _zero_filled(spark: SparkSession, labels: list[str], revenue_by_pos: DataFrame) -> DataFrame:
    """``(position, label, revenue)`` for every position, 0 where missing."""
    buckets = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)],
                                    "position int, label string")
    return (buckets.join(revenue_by_pos, "position", "left")
            .select("position", "label",
                    F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"))
            .orderBy("position"))


def trend_hourly(sales: DataFrame, clock: Clock) -> DataFrame:
    """Revenue of the clock's local day in 24 hours (``HH:00``)."""
    day = clock.day(clock.today)
    agg = (in_range(sales, day, clock.tz)
           .groupBy(F.hour(local_time("created_at", clock.tz)).cast("int").alias("position"))
           .agg(F.sum("total").alias("revenue")))
    return _zero_filled(sales.sparkSession, [f"{h:02d}:00" for h in range(24)], agg)


def trend_daily(sales: DataFrame, clock: Clock, days: int = 7) -> DataFrame:
    """Revenue of the ``days`` local days ending with the clock's day (``dd/MM``)."""
    first = clock.today - timedelta(days=days - 1)
    rng = clock.local_range(datetime.combine(first, time()),
                            datetime.combine(clock.today + timedelta(days=1), time()))
    d = local_date("created_at", clock.tz)
    agg = (in_range(sales, rng, clock.tz)
           .groupBy(F.datediff(d, F.lit(first)).cast("int").alias("position"))
           .agg(F.sum("total").alias("revenue")))
    labels = [(first + timedelta(days=i)).strftime("%d/%m") for i in range(days)]
    return _zero_filled(sales.sparkSession, labels, agg)


def trend_monthly(sales: DataFrame, clock: Clock, months: int = 6) -> DataFrame:
    """Revenue of the ``months`` local calendar months ending with the clock's
    month (``yyyy-MM``); months are counted back from the first of the month."""
    this_month = clock.today.replace(day=1)
    first = add_months(this_month, -(months - 1))
    rng = clock.local_range(datetime.combine(first, time()),
                            datetime.combine(add_months(this_month, 1), time()))
    lt = local_time("created_at", clock.tz)
    pos = ((F.year(lt) - first.year) * 12 + F.month(lt) - first.month).cast("int")
    agg = (in_range(sales, rng, clock.tz)
           .groupBy(pos.alias("position")).agg(F.sum("total").alias("revenue")))
    labels = [add_months(first, i).strftime("%Y-%m") for i in range(months)]
    return _zero_filled(sales.sparkSession, labels, agg)


def trend_scale(trend: DataFrame) -> DataFrame:
    """Each bucket's revenue as a share of the peak (the peak counted as at
    least 1).  Trends have a fixed, small number of rows."""
    peak = trend.agg(F.greatest(F.max("revenue"), F.lit(1))).scalar()
    return trend.select("position", "label", "revenue",
                        (F.col("revenue") / peak).cast("double").alias("share"))


# ---------------------------------------------------------------- top-k

def _ranked(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """Top ``limit`` rows by ``order`` with a 1-based ``rank``.  The limit runs
    as a per-partition top-k; the numbering then sees ``limit`` rows only."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_sellers(items: DataFrame, sales: DataFrame, clock: Clock,
                 mode: str = settings.DEFAULT_REPORT_MODE,
                 limit: int = settings.BEST_SELLER_DEFAULT_LIMIT) -> DataFrame:
    """Top products of a period by units, keyed by product and the name the
    line was sold under (a renamed product gives several rows)."""
    mode = normalize_mode(mode)
    limit = normalize_limit(limit, settings.BEST_SELLER_LIMITS, settings.BEST_SELLER_DEFAULT_LIMIT)
    in_period = period_sales(sales, clock, mode).select(F.col("id").alias("sale_id"))
    per_product = (_period_items(items, clock, mode).select("sale_id", "product_id", "name", "qty", "subtotal")
                   .join(in_period, "sale_id", "left_semi")
                   .groupBy("product_id", "name")
                   .agg(F.sum("qty").cast("bigint").alias("qty"),
                        F.sum("subtotal").cast("bigint").alias("revenue")))
    order = [F.col("qty").desc(), F.col("revenue").desc(), F.col("name").asc(),
             F.col("product_id").asc()]
    return _ranked(per_product, order, limit).select("rank", "product_id", "name", "qty", "revenue")


def product_period_sales(products: DataFrame, items: DataFrame, sales: DataFrame, clock: Clock,
                         mode: str = "monthly") -> DataFrame:
    """Every product with its period units and revenue (zeros when unsold).

    Lines are aggregated per product before meeting the catalog, so the join
    sees one row per sold product."""
    in_period = period_sales(sales, clock, mode).select(F.col("id").alias("sale_id"))
    sold = (_period_items(items, clock, mode).select("sale_id", "product_id", "qty", "subtotal")
            .join(in_period, "sale_id", "left_semi")
            .groupBy("product_id")
            .agg(F.sum("qty").alias("total_qty"), F.sum("subtotal").alias("total_revenue")))
    return (products.join(sold, products["id"] == sold["product_id"], "left")
            .select(products["id"].alias("product_id"),
                    F.coalesce(sold["total_qty"], F.lit(0)).cast("bigint").alias("total_qty"),
                    F.coalesce(sold["total_revenue"], F.lit(0)).cast("bigint")
                    .alias("total_revenue"),
                    *[products[c] for c in ("sku", "name", "price", "stock")]))


def recommendations(products: DataFrame, items: DataFrame, sales: DataFrame, clock: Clock,
                    mode: str = settings.DEFAULT_REPORT_MODE,
                    limit: int = settings.RECOMMENDATION_DEFAULT_LIMIT) -> DataFrame:
    """In-stock products by period units, revenue, stock, name and id;
    products that did not sell still qualify."""
    mode = normalize_mode(mode)
    limit = normalize_limit(limit, settings.RECOMMENDATION_LIMITS,
                            settings.RECOMMENDATION_DEFAULT_LIMIT)
    ranked = (product_period_sales(products.where(F.col("stock") > 0), items, sales, clock, mode)
              .withColumnRenamed("product_id", "id"))
    order = [F.col("total_qty").desc(), F.col("total_revenue").desc(), F.col("stock").desc(),
             F.col("name").asc(), F.col("id").asc()]
    return _ranked(ranked, order, limit).select("rank", "id", "sku", "name", "price", "stock",
                                                "total_qty", "total_revenue")


def sales_history(sales: DataFrame, users: DataFrame, limit: int = settings.HISTORY_PAGE_LIMIT
                  ) -> DataFrame:
    """Newest (already filtered) sales by id with cashier names; the cashier
    lookup runs on the page only."""
    page = sales.orderBy(F.col("id").desc()).limit(limit)
    return (sales_with_cashier(page, users)
            .withColumn("position", F.row_number().over(Window.orderBy(F.col("id").desc()))
                        .cast("int"))
            .select("position", "id", "invoice_no", "cashier_name", "payment_method", "total",
                    "payment", "change_amount",
                    F.coalesce(F.col("is_finalized"), F.lit(False)).alias("is_finalized"),
                    "created_at"))


def product_list(products: DataFrame) -> DataFrame:
    """The catalog ordered by name (bytewise) then id, with its position.

    The position is a global ordering; it is computed with a range-partitioned
    sort plus per-partition counts rather than one single-task window."""
    from tillbook.operators.ordering import global_position
    return global_position(products.select("id", "sku", "name", "price", "stock"),
                           ["name", "id"], "position").select(
        "position", "id", "sku", "name", "price", "stock")


# ---------------------------------------------------------------- dashboard

def dashboard(sales: DataFrame, items: DataFrame, users: DataFrame, products: DataFrame,
              clock: Clock, best_mode: str = "monthly", best_limit: int = 10,
              trend_mode: str = "weekly") -> DataFrame:
    """The admin dashboard as one row: KPIs, catalog counts, the revenue trend
    (by hour for ``daily``, by month for ``monthly``, else by day) and the top
    best sellers, each a scalar subquery over its own plan."""
    spark = sales.sparkSession
    kpis = kpi_sales(sales, clock).select(F.struct("*")).scalar()
    units = kpi_units_sold(items, sales, clock).select(F.struct("*")).scalar()
    catalog = kpi_catalog(users, products).select(F.struct("*")).scalar()
    trend_of = {"daily": trend_hourly, "monthly": trend_monthly}.get(trend_mode, trend_daily)
    trend = trend_of(sales, clock).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "label", "revenue"))),
        lambda s: F.struct(s["label"].alias("label"), s["revenue"].alias("revenue")))).scalar()
    best = best_sellers(items, sales, clock, best_mode, best_limit).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "product_id", "name", "qty", "revenue"))),
        lambda s: F.struct(s["product_id"].alias("product_id"), s["name"].alias("name"),
                           s["qty"].alias("qty"), s["revenue"].alias("revenue")))).scalar()
    cols = {k: kpis[k] for k in ("tx_day", "tx_week", "tx_month",
                                 "revenue_day", "revenue_week", "revenue_month")}
    cols.update({"units_day": units["daily"], "units_week": units["weekly"],
                 "units_month": units["monthly"]})
    cols.update({k: catalog[k] for k in ("user_count", "product_count", "in_stock",
                                         "out_of_stock")})
    cols["trend"] = F.coalesce(trend, F.array().cast(
        "array<struct<label:string,revenue:bigint>>"))
    cols["best_sellers"] = F.coalesce(best, F.array().cast(
        "array<struct<product_id:bigint,name:string,qty:bigint,revenue:bigint>>"))
    return one_row(spark, cols)


# ---------------------------------------------------------------- period rollups

def daily_close_report(sales: DataFrame, items: DataFrame, tz: str = settings.SHOP_TIME_ZONE
                       ) -> DataFrame:
    """End-of-day figures per local date.  Units are summed per sale first
    and then joined one-to-one, so the line table is reduced before it meets
    the sales."""
    units = items.groupBy("sale_id").agg(F.sum("qty").alias("units"))
    s = sales.join(units, sales["id"] == units["sale_id"], "left")
    method = F.col("payment_method")
    return (s.groupBy(local_date("created_at", tz).alias("local_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("sale_count"),
                 _sum_if(F.lit(True), "total").alias("revenue"),
                 _sum_if(method == "tunai", "total").alias("cash_revenue"),
                 _sum_if(method == "qris", "total").alias("qris_revenue"),
                 _sum_if(method.isNull(), "total").alias("unknown_method_revenue"),
                 _sum_if(F.lit(True), "payment").alias("payment"),
                 _sum_if(F.lit(True), "change_amount").alias("change"),
                 _sum_if(F.lit(True), "units").alias("units"),
                 _count_if(~F.coalesce(F.col("is_finalized"), F.lit(False))).alias("draft_count")))


def cashier_performance(sales: DataFrame, items: DataFrame, users: DataFrame,
                        tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Sales, revenue and units per cashier and local month."""
    units = items.groupBy("sale_id").agg(F.sum("qty").alias("units"))
    s = sales.join(units, sales["id"] == units["sale_id"], "left")
    agg = (s.groupBy("user_id", local_month("created_at", tz).alias("month"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("sale_count"),
                _sum_if(F.lit(True), "total").alias("revenue"),
                _sum_if(F.lit(True), "units").alias("units")))
    return (sales_with_cashier(agg, users)
            .select("user_id", "month", "cashier_name", "sale_count", "revenue", "units",
                    (F.col("revenue") / F.col("sale_count")).cast("double").alias("avg_ticket")))


def hourly_weekday_heatmap(sales: DataFrame, tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Sales and revenue by local weekday (1 = Monday) and hour."""
    lt = local_time("created_at", tz)
    weekday = ((F.dayofweek(lt) + 5) % 7 + 1).cast("int")
    return (sales.groupBy(weekday.alias("weekday"), F.hour(lt).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("sale_count"),
                 _sum_if(F.lit(True), "total").alias("revenue")))


def product_monthly_sales(sales: DataFrame, items: DataFrame,
                          tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Units, revenue and distinct sales per product and local month.

    Lines are first combined per (sale, product), which makes the distinct
    sale count a plain count and shrinks the rows before the month rollup."""
    months = sales.select(F.col("id").alias("sale_id"),
                          local_month("created_at", tz).alias("month"))
    per_sale = (items.groupBy("sale_id", "product_id")
                .agg(F.sum("qty").alias("qty"), F.sum("subtotal").alias("revenue")))
    return (per_sale.join(months, "sale_id", "inner")
            .groupBy("product_id", "month")
            .agg(F.sum("qty").cast("bigint").alias("qty"),
                 F.sum("revenue").cast("bigint").alias("revenue"),
                 F.count(F.lit(1)).cast("bigint").alias("sale_count")))


def draft_sales_backlog(sales: DataFrame, users: DataFrame, clock: Clock) -> DataFrame:
    """Unfinalized sales per cashier created at or before the clock."""
    drafts = in_range(sales, clock.until_now(), clock.tz).where(
        F.col("is_finalized") == F.lit(False))
    agg = drafts.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("draft_count"),
                                        _sum_if(F.lit(True), "total").alias("draft_total"),
                                        F.min("created_at").alias("oldest_at"))
    return sales_with_cashier(agg, users).select("user_id", "cashier_name", "draft_count",
                                                 "draft_total", "oldest_at")


def payment_mix_monthly(sales: DataFrame, tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Per local month: cash, QR and unrecorded-method sale counts and revenue,
    and the cash and QR shares of revenue (null for a month without revenue)."""
    method = F.col("payment_method")
    agg = (sales.groupBy(local_month("created_at", tz).alias("month"))
           .agg(_count_if(method == "tunai").alias("cash_count"),
                _count_if(method == "qris").alias("qris_count"),
                _count_if(method.isNull()).alias("unknown_count"),
                _sum_if(method == "tunai", "total").alias("cash_revenue"),
                _sum_if(method == "qris", "total").alias("qris_revenue"),
                _sum_if(method.isNull(), "total").alias("unknown_revenue"),
                _sum_if(F.lit(True), "total").alias("revenue")))
    def share(c: str) -> Column:
        return F.when(F.col("revenue") > 0, F.col(c) / F.col("revenue")).cast("double")
    return agg.select("month", "cash_count", "qris_count", "unknown_count", "cash_revenue",
                      "qris_revenue", "unknown_revenue", "revenue",
                      share("cash_revenue").alias("cash_share"),
                      share("qris_revenue").alias("qris_share"))


def stock_cover_report(products: DataFrame, items: DataFrame, sales: DataFrame, clock: Clock,
                       days: int = 30, cover_days: int = 7) -> DataFrame:
    """Products that sold in the ``days`` local days ending with the clock's
    day and whose stock covers fewer than ``cover_days`` days at that pace.
    ``days_of_cover`` = stock / (units sold / days)."""
    first = clock.today - timedelta(days=days - 1)
    rng = clock.local_range(datetime.combine(first, time()),
                            datetime.combine(clock.today + timedelta(days=1), time()))
    recent = in_range(sales, rng, clock.tz).select(F.col("id").alias("sale_id"))
    sold = (in_dates(items, rng, clock.tz).select("sale_id", "product_id", "qty").join(recent, "sale_id", "left_semi")
            .groupBy("product_id").agg(F.sum("qty").alias("units")))
    cover = (products.join(sold, products["id"] == sold["product_id"], "inner")
             .select(products["id"].alias("product_id"), "sku", "name", "stock",
                     F.col("units").cast("bigint").alias("units_sold"),
                     (F.col("units") / F.lit(days)).cast("double").alias("daily_units"))
             .withColumn("days_of_cover",
                         (F.col("stock") / F.col("daily_units")).cast("double")))
    return cover.where(F.col("days_of_cover") < cover_days)


def cashier_shift_summary(sales: DataFrame, users: DataFrame,
                          tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Per cashier and local day: first and last sale time (UTC, as stored),
    sales, revenue and drafts left unfinalized.  Sales without a cashier form
    their own group."""
    draft = F.col("is_finalized") == F.lit(False)
    agg = (sales.groupBy("user_id", local_date("created_at", tz).alias("local_date"))
           .agg(F.min("created_at").alias("first_sale_at"), F.max("created_at").alias("last_sale_at"),
                F.count(F.lit(1)).cast("bigint").alias("sale_count"),
                _sum_if(F.lit(True), "total").alias("revenue"),
                _count_if(draft).alias("open_drafts")))
    return sales_with_cashier(agg, users).select(
        "user_id", "local_date", "cashier_name", "first_sale_at", "last_sale_at", "sale_count",
        "revenue", "open_drafts")


def demand_forecast(products: DataFrame, items: DataFrame, sales: DataFrame, clock: Clock,
                    weeks: int = 12) -> DataFrame:
    """Units of each product to expect in the seven days after the clock's day:
    its weekly mean over the last ``weeks`` weeks, that day included.  One
    week's sales of a product are mostly chance, which the mean evens out."""
    first = datetime.combine(clock.today - timedelta(days=7 * weeks - 1), time())
    span = clock.local_range(first, datetime.combine(clock.today + timedelta(days=1), time()))
    recent = in_range(sales, span, clock.tz).select(F.col("id").alias("sale_id"))
    sold = (in_dates(items, span, clock.tz).join(recent, "sale_id", "left_semi")
            .groupBy("product_id").agg(F.sum("qty").alias("units")))
    return (products.select(F.col("id").alias("product_id")).join(sold, "product_id", "left")
            .select("product_id", F.greatest(F.lit(0.0), F.coalesce("units", F.lit(0)) / F.lit(float(weeks)))
                    .alias("forecast_units")))


def product_price_history(sales: DataFrame, items: DataFrame, tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Each product's selling price over time: one row per run of selling days with
    the same price, and all that the product sold on them.

    A day's price is the one at which most units went, the higher on a tie.  Lines
    are summed per product, day and price first; runs are then found among one row
    per day of trade."""
    days = sales.select(F.col("id").alias("sale_id"), local_date("created_at", tz).alias("day"))
    at_price = (items.select("sale_id", "product_id", "price", "qty", "subtotal").join(days, "sale_id")
                .groupBy("product_id", "day", "price")
                .agg(F.sum("qty").alias("units"), F.sum("subtotal").alias("revenue")))
    daily = (at_price.groupBy("product_id", "day")
             .agg(F.max(F.struct("units", "price")).getField("price").alias("price"),
                  F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    in_order = Window.partitionBy("product_id").orderBy("day")
    runs = (daily.withColumn("before", F.lag("price").over(in_order))
            .withColumn("run", F.count_if(~F.col("price").eqNullSafe(F.col("before"))).over(in_order)))
    return (runs.groupBy("product_id", "run")
            .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.first("price").alias("price"),
                 F.min(F.struct("day", "before")).getField("before").alias("previous_price"),
                 F.count(F.lit(1)).alias("selling_days"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast("bigint").alias("revenue")).drop("run"))


def product_abc_classes(products: DataFrame, items: DataFrame, sales: DataFrame, clock: Clock) -> DataFrame:
    """The catalog in classes by revenue in the clock's year: ``A`` for the
    products that come before 80% of it is reached, best first, ``B`` before 95%,
    else ``C``, as for products without revenue.

    The running share is summed over ranges of the order, not in one task."""
    sold = product_period_sales(products, items, sales, clock, "yearly").select(
        "product_id", F.col("total_revenue").alias("revenue"), (-F.col("total_revenue")).alias("descending"))
    placed = global_position(sold, ["descending", "product_id"])
    summed = prefix_sums(placed, [], "position", {"before": F.col("revenue")})
    every = placed.agg(F.sum("revenue").cast("decimal(38,0)")).scalar()
    below = lambda percent: F.col("before").cast("decimal(30,0)") * 100 < F.col("every") * percent
    return summed.withColumn("every", every).select(
        "product_id", "revenue",
        F.when(F.col("every") != 0, (F.col("before") + F.col("revenue")).cast("double") / F.col("every").cast("double"))
        .alias("cumulative_share"),
        F.when(F.col("revenue") == 0, "C").when(below(80), "A").when(below(95), "B").otherwise("C").alias("abc_class"))
