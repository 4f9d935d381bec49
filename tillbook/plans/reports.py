"""Report jobs: each reads a data folder and returns one report.

The shop's reporting clock and time zone default to the values in
:mod:`tillbook.settings`; every job takes them as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.functions.clock import Clock
from tillbook.operators import reports as R
from tillbook.sources.tables import Ledger


def _clock(as_of: str, tz: str) -> Clock:
    return Clock.of(as_of, tz)


def best_sellers(spark: SparkSession, data_dir: str, mode: str = "monthly", limit: int = 10,
                 as_of: str = settings.REPORT_AS_OF, tz: str = settings.SHOP_TIME_ZONE
                 ) -> DataFrame:
    """Top products of the period by units sold (rank, product, sold-as name)."""
    led = Ledger(spark, data_dir)
    return R.best_sellers(led.items, led.sales, _clock(as_of, tz), mode, limit)


def recommendations(spark: SparkSession, data_dir: str, mode: str = "monthly", limit: int = 4,
                    as_of: str = settings.REPORT_AS_OF, tz: str = settings.SHOP_TIME_ZONE
                    ) -> DataFrame:
    """In-stock products ranked by how well they sold in the period."""
    led = Ledger(spark, data_dir)
    return R.recommendations(led.products, led.items, led.sales, _clock(as_of, tz), mode, limit)


def product_period_sales(spark: SparkSession, data_dir: str, mode: str = "monthly",
                         as_of: str = settings.REPORT_AS_OF, tz: str = settings.SHOP_TIME_ZONE
                         ) -> DataFrame:
    """Every product with its units and revenue in the period, zeros included."""
    led = Ledger(spark, data_dir)
    return R.product_period_sales(led.products, led.items, led.sales, _clock(as_of, tz),
                                  mode).select("product_id", "total_qty", "total_revenue")


def period_sale_lines(spark: SparkSession, data_dir: str, mode: str = "monthly",
                      as_of: str = settings.REPORT_AS_OF, tz: str = settings.SHOP_TIME_ZONE
                      ) -> DataFrame:
    """Lines of the period's sales, with the sale's time."""
    led = Ledger(spark, data_dir)
    return R.period_sale_lines(led.items, led.sales, _clock(as_of, tz), mode)


def period_sales_filter(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                        tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """(mode, sale_id) for the daily, weekly, monthly and yearly periods."""
    return R.period_sales_filter(Ledger(spark, data_dir).sales, _clock(as_of, tz))


def sales_history_filter(spark: SparkSession, data_dir: str, filter_type: str = "month",
                         value: str | None = "2025-10", as_of: str = settings.REPORT_AS_OF,
                         tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Sale ids picked by the history screen's filter."""
    sales = Ledger(spark, data_dir).sales
    return R.history_filter(sales, _clock(as_of, tz), filter_type, value).select(
        F.col("id").alias("sale_id"))


def sales_history(spark: SparkSession, data_dir: str, filter_type: str = "all",
                  value: str | None = None, limit: int = settings.HISTORY_PAGE_LIMIT,
                  as_of: str = settings.REPORT_AS_OF, tz: str = settings.SHOP_TIME_ZONE
                  ) -> DataFrame:
    """The history page: newest filtered sales by id with cashier names."""
    led = Ledger(spark, data_dir)
    filtered = R.history_filter(led.sales, _clock(as_of, tz), filter_type, value)
    return R.sales_history(filtered, led.users, limit)


def sales_with_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its cashier's current username, or '-'."""
    led = Ledger(spark, data_dir)
    return R.sales_with_cashier(led.sales, led.users).select(
        F.col("id").alias("sale_id"), "user_id", "cashier_name")


def sales_summary(spark: SparkSession, data_dir: str, filter_type: str = "all",
                  value: str | None = None, as_of: str = settings.REPORT_AS_OF,
                  tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Count and money totals of the filtered sales, as one row."""
    sales = Ledger(spark, data_dir).sales
    return R.sales_summary(R.history_filter(sales, _clock(as_of, tz), filter_type, value))


def kpi_transactions(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                     tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Sale counts of the day, rolling week and month."""
    return R.kpi_transactions(Ledger(spark, data_dir).sales, _clock(as_of, tz))


def kpi_revenue(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Revenue of the day, rolling week and month."""
    return R.kpi_revenue(Ledger(spark, data_dir).sales, _clock(as_of, tz))


def kpi_units_sold(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                   tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Units sold on the day, rolling week and month."""
    led = Ledger(spark, data_dir)
    return R.kpi_units_sold(led.items, led.sales, _clock(as_of, tz))


def kpi_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and product counts, split by stock."""
    led = Ledger(spark, data_dir)
    return R.kpi_catalog(led.users, led.products)


def trend_hourly(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                 tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Today's revenue in 24 zero-filled local hours."""
    return R.trend_hourly(Ledger(spark, data_dir).sales, _clock(as_of, tz))


def trend_daily(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Revenue of the seven local days ending today."""
    return R.trend_daily(Ledger(spark, data_dir).sales, _clock(as_of, tz))


def trend_monthly(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                  tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Revenue of the six local months ending with this one."""
    return R.trend_monthly(Ledger(spark, data_dir).sales, _clock(as_of, tz))


def trend_scale(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """The daily trend with each bucket's share of the peak."""
    return R.trend_scale(R.trend_daily(Ledger(spark, data_dir).sales, _clock(as_of, tz)))


def dashboard(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
              tz: str = settings.SHOP_TIME_ZONE, trend_mode: str = "weekly",
              best_mode: str = "monthly", best_limit: int = 10) -> DataFrame:
    """The admin dashboard as one row, with a choice of trend and of the best
    sellers' period and number."""
    led = Ledger(spark, data_dir)
    return R.dashboard(led.sales, led.items, led.users, led.products, _clock(as_of, tz),
                       best_mode, best_limit, trend_mode)


def product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog in name order with positions."""
    return R.product_list(Ledger(spark, data_dir).products)


def daily_close_report(spark: SparkSession, data_dir: str, tz: str = settings.SHOP_TIME_ZONE
                       ) -> DataFrame:
    """End-of-day figures per local date."""
    led = Ledger(spark, data_dir)
    return R.daily_close_report(led.sales, led.items, tz)


def cashier_performance(spark: SparkSession, data_dir: str, tz: str = settings.SHOP_TIME_ZONE
                        ) -> DataFrame:
    """Sales, revenue and units per cashier per local month."""
    led = Ledger(spark, data_dir)
    return R.cashier_performance(led.sales, led.items, led.users, tz)


def hourly_weekday_heatmap(spark: SparkSession, data_dir: str,
                           tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Sales and revenue by local weekday and hour."""
    return R.hourly_weekday_heatmap(Ledger(spark, data_dir).sales, tz)


def product_monthly_sales(spark: SparkSession, data_dir: str,
                          tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Units, revenue and distinct sales per product per local month."""
    led = Ledger(spark, data_dir)
    return R.product_monthly_sales(led.sales, led.items, tz)


def draft_sales_backlog(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                        tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Unfinalized sales per cashier as of the clock."""
    led = Ledger(spark, data_dir)
    return R.draft_sales_backlog(led.sales, led.users, _clock(as_of, tz))


def payment_mix_monthly(spark: SparkSession, data_dir: str, tz: str = settings.SHOP_TIME_ZONE
                        ) -> DataFrame:
    """Cash, QR and unrecorded-method sales and revenue shares per local month."""
    return R.payment_mix_monthly(Ledger(spark, data_dir).sales, tz)


def stock_cover_report(spark: SparkSession, data_dir: str, days: int = 30, cover_days: int = 7,
                       as_of: str = settings.REPORT_AS_OF, tz: str = settings.SHOP_TIME_ZONE
                       ) -> DataFrame:
    """Products selling faster than their stock covers, for reordering."""
    led = Ledger(spark, data_dir)
    return R.stock_cover_report(led.products, led.items, led.sales, _clock(as_of, tz), days,
                                cover_days)


def cashier_shift_summary(spark: SparkSession, data_dir: str,
                          tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """First and last sale, sales, revenue and open drafts per cashier and day."""
    led = Ledger(spark, data_dir)
    return R.cashier_shift_summary(led.sales, led.users, tz)


def demand_forecast(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                    tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Units of each product to expect in the coming week, for ordering stock."""
    led = Ledger(spark, data_dir)
    return R.demand_forecast(led.products, led.items, led.sales, _clock(as_of, tz))


def product_price_history(spark: SparkSession, data_dir: str, tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Each product's selling prices over time and how much it sold at each."""
    led = Ledger(spark, data_dir)
    return R.product_price_history(led.sales, led.items, tz)


def product_abc_classes(spark: SparkSession, data_dir: str, as_of: str = settings.REPORT_AS_OF,
                        tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """The catalog in classes A, B and C by share of the year's revenue."""
    led = Ledger(spark, data_dir)
    return R.product_abc_classes(led.products, led.items, led.sales, _clock(as_of, tz))
