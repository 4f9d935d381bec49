"""Document jobs: receipts, display texts and report exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.functions.clock import Clock
from tillbook.operators import documents as D
from tillbook.operators import reports as R
from tillbook.session import new_run_dir
from tillbook.sources.storage import write_report_csv
from tillbook.sources.tables import Ledger, read_table


def _sales_and_lines(led: Ledger, ids: Sequence[int] | None) -> tuple[DataFrame, DataFrame]:
    """All sales and their lines, or those of the given sale ids; the filter
    reaches both scans."""
    if ids is None:
        return led.sales, led.items
    return led.sales.where(F.col("id").isin(*ids)), led.items.where(F.col("sale_id").isin(*ids))


def receipt_documents(spark: SparkSession, data_dir: str, tz: str = settings.SHOP_TIME_ZONE,
                      ids: Sequence[int] | None = None) -> DataFrame:
    """One HTML receipt per sale, or for the sales in ``ids`` only."""
    led = Ledger(spark, data_dir)
    return D.receipt_documents(*_sales_and_lines(led, ids), led.users, led.config, tz)


def receipt_lines_escaped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines with their names HTML-escaped once."""
    return D.receipt_lines_escaped(Ledger(spark, data_dir).items)


def sale_display_fields(spark: SparkSession, data_dir: str, tz: str = settings.SHOP_TIME_ZONE
                        ) -> DataFrame:
    """Rupiah, local-time, method and status texts per sale."""
    return D.sale_display_fields(Ledger(spark, data_dir).sales, tz)


def config_pivot(spark: SparkSession, data_dir: str,
                 default_name: str = settings.DEFAULT_APP_NAME,
                 default_description: str = settings.DEFAULT_APP_DESCRIPTION) -> DataFrame:
    """The shop configuration as one row, with defaults."""
    return D.config_pivot(Ledger(spark, data_dir).config, default_name, default_description)


def _write_sales_report(spark: SparkSession, data_dir: str, out_path: str | None, filter_type: str,
                        value: str | None, as_of: str, tz: str) -> tuple[DataFrame, DataFrame]:
    """Write the history report and its summary block, both over the same
    filtered sales, to ``report`` and ``summary`` in one folder."""
    led = Ledger(spark, data_dir)
    filtered = R.history_filter(led.sales, Clock.of(as_of, tz), filter_type, value)
    report = D.export_rows(filtered, led.users, settings.EXPORT_ROW_LIMIT, tz)
    summary = D.export_summary(R.sales_summary(filtered), R.history_filter_label(filter_type, value))
    out_path = out_path or new_run_dir(spark, "sales_report_export")
    write_report_csv(report, f"{out_path}/report")
    write_report_csv(summary, f"{out_path}/summary")
    return report, summary


def sales_report_export(spark: SparkSession, data_dir: str, out_path: str | None = None,
                        filter_type: str = "all", value: str | None = None,
                        as_of: str = settings.REPORT_AS_OF, tz: str = settings.SHOP_TIME_ZONE
                        ) -> DataFrame:
    """The nine-column history report of the newest filtered sales, written
    as a CSV file beside its summary; returns the report's rows."""
    return _write_sales_report(spark, data_dir, out_path, filter_type, value, as_of, tz)[0]


def sales_report_export_summary(spark: SparkSession, data_dir: str, out_path: str | None = None,
                                filter_type: str = "month", value: str | None = "2025-10",
                                as_of: str = settings.REPORT_AS_OF,
                                tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """The export's summary block over all filtered sales, written with the
    report; returns the summary's rows."""
    return _write_sales_report(spark, data_dir, out_path, filter_type, value, as_of, tz)[1]


def sale_detail(spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None) -> DataFrame:
    """Each sale, or each in ``ids``, with its cashier name and nested lines."""
    led = Ledger(spark, data_dir)
    return D.sale_detail(*_sales_and_lines(led, ids), led.users)


def open_sales_for_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale behind each amendment request, or why it stays closed."""
    led = Ledger(spark, data_dir)
    return D.open_sales_for_edit(read_table(spark, data_dir, "sale_requests"), led.sales, led.items, led.users)
