"""Every job by name, for the command-line runner:

    python -m tillbook JOB DATA_DIR [--show N]

Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import (accounts, auditlog, catalog, documents, ledger, lifecycle, masterdata,
                            quality, reports)
from tillbook.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "best_sellers": reports.best_sellers,
    "recommendations": reports.recommendations,
    "product_period_sales": reports.product_period_sales,
    "period_sale_lines": reports.period_sale_lines,
    "period_sales_filter": reports.period_sales_filter,
    "sales_history_filter": reports.sales_history_filter,
    "sales_history": reports.sales_history,
    "sales_with_cashier": reports.sales_with_cashier,
    "sales_summary": reports.sales_summary,
    "kpi_transactions": reports.kpi_transactions,
    "kpi_revenue": reports.kpi_revenue,
    "kpi_units_sold": reports.kpi_units_sold,
    "kpi_catalog": reports.kpi_catalog,
    "trend_hourly": reports.trend_hourly,
    "trend_daily": reports.trend_daily,
    "trend_monthly": reports.trend_monthly,
    "trend_scale": reports.trend_scale,
    "dashboard": reports.dashboard,
    "product_list": reports.product_list,
    "daily_close_report": reports.daily_close_report,
    "cashier_performance": reports.cashier_performance,
    "hourly_weekday_heatmap": reports.hourly_weekday_heatmap,
    "product_monthly_sales": reports.product_monthly_sales,
    "draft_sales_backlog": reports.draft_sales_backlog,
    "payment_mix_monthly": reports.payment_mix_monthly,
    "stock_cover_report": reports.stock_cover_report,
    "cashier_shift_summary": reports.cashier_shift_summary,
    "voided_sales_still_present": accounts.voided_sales_still_present,
    "product_search": catalog.product_search,
    "product_picker": catalog.product_picker,
    "resolve_product_search": catalog.resolve_product_search,
    "product_usage": catalog.product_usage,
    "sale_time_price_drift": catalog.sale_time_price_drift,
    "stock_allowance": catalog.stock_allowance,
    "cart_replay": catalog.cart_replay,
    "reopen_cart": catalog.reopen_cart,
    "normalize_audit_events": accounts.normalize_audit_events,
    "audit_tail": accounts.audit_tail,
    "audit_activity_summary": accounts.audit_activity_summary,
    "failed_login_report": accounts.failed_login_report,
    "match_usernames": accounts.match_usernames,
    "user_directory": accounts.user_directory,
    "legacy_credential_scan": accounts.legacy_credential_scan,
    "constraint_violations": quality.constraint_violations,
    "ledger_invariant_check": quality.ledger_invariant_check,
    "sales_schema_backfill": quality.sales_schema_backfill,
    "sale_permissions": quality.sale_permissions,
    "validate_product_requests": quality.validate_product_requests,
    "validate_user_requests": quality.validate_user_requests,
    "validate_checkout_requests": ledger.validate_checkout_requests,
    "post_checkouts": ledger.post_checkouts,
    "amend_sales": ledger.amend_sales,
    "finalize_sales": ledger.finalize_sales,
    "void_sales": ledger.void_sales,
    "apply_sale_requests": ledger.apply_sale_requests,
    "restated_days": ledger.restated_days,
    "stock_admission": ledger.stock_admission,
    "invoice_numbers": ledger.invoice_numbers,
    "price_checkout_lines": ledger.price_checkout_lines,
    "basket_totals": ledger.basket_totals,
    "stock_deltas": ledger.stock_deltas,
    "sale_detail": documents.sale_detail,
    "append_audit_events": auditlog.append_audit_events,
    "receipt_documents": documents.receipt_documents,
    "receipt_lines_escaped": documents.receipt_lines_escaped,
    "sale_display_fields": documents.sale_display_fields,
    "config_pivot": documents.config_pivot,
    "sales_report_export": documents.sales_report_export,
    "sales_report_export_summary": documents.sales_report_export_summary,
    "create_products": masterdata.create_products,
    "update_products": masterdata.update_products,
    "delete_products": masterdata.delete_products,
    "create_users": masterdata.create_users,
    "update_users": masterdata.update_users,
    "delete_users": masterdata.delete_users,
    "upsert_config": masterdata.upsert_config,
    "config_defaults_fill": masterdata.config_defaults_fill,
    "ingest_ledger_tables": lifecycle.ingest_ledger_tables,
    "dataset_backup": lifecycle.dataset_backup,
    "dataset_restore": lifecycle.dataset_restore,
    "seed_catalog_if_empty": lifecycle.seed_catalog_if_empty,
    "table_row_counts": lifecycle.table_row_counts,
    "assign_row_ids": lifecycle.assign_row_ids,
    "missing_sales_without_void": accounts.missing_sales_without_void,
    "user_sessions": accounts.user_sessions,
    "bought_together": catalog.bought_together,
    "open_sales_for_edit": documents.open_sales_for_edit,
    "demand_forecast": reports.demand_forecast,
    "backup_restore_drill": lifecycle.backup_restore_drill,
    "product_price_history": reports.product_price_history,
    "product_abc_classes": reports.product_abc_classes,
    "changes_after_final": accounts.changes_after_final,
    "merge_duplicate_products": masterdata.merge_duplicate_products,
    "stream_audit_append": streams.stream_audit_append,
    "stream_post_sales": streams.stream_post_sales,
    "stream_hourly_revenue": streams.stream_hourly_revenue,
}
