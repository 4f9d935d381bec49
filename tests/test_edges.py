"""Cases at the edge of a rule: exact times, incomplete parts, real backups,
long exports and published outcomes."""

import csv
import glob
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tillbook.functions.clock import Clock, in_range
from tillbook.plans import documents, lifecycle, reports
from tillbook.sources import schemas
from tillbook.sources.storage import IncompleteOutput, is_missing_path
from tillbook.sources.tables import SchemaMismatch, read_table
from tillbook.streaming import jobs as streams

from support import data_dir


def test_until_now_includes_the_exact_clock_time(spark):
    clock = Clock.of("2025-11-20 12:00:00", "Asia/Jakarta")
    at = datetime(2025, 11, 20, 5)
    df = spark.createDataFrame([(at,), (at + timedelta(milliseconds=1),)], "created_at timestamp_ntz")
    assert [r[0] for r in in_range(df, clock.until_now()).collect()] == [at]


def test_a_sale_exactly_as_late_as_allowed_counts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "sales")
    new = datetime(2025, 1, 5, 12)
    for i, at in enumerate([new - timedelta(hours=5), new, new - timedelta(hours=2), new]):
        row = spark.range(1).select(*[
            F.lit(i + 1 if c.name == "id" else 100 if c.name == "total" else at if c.name == "created_at" else None)
            .cast(c.dataType).alias(c.name) for c in schemas.SALES.fields])
        row.coalesce(1).write.mode("append").parquet(source)
    found = streams.stream_hourly_revenue(spark, scratch_dir, os.path.join(scratch_dir, "out"), source=source,
                                          max_files_per_trigger=1).collect()
    assert sum(r["sale_count"] for r in found) == 4


def test_other_read_errors_are_not_taken_for_nothing_stored(spark, scratch_dir):
    assert streams._exists(spark, os.path.join(scratch_dir, "none"), "id long") is None
    with pytest.raises(Exception) as error:
        streams._exists(spark, "nosuchstore://x/y", "id long")
    assert not getattr(error.value, "getCondition", None) or not is_missing_path(error.value)


def test_ingest_fails_if_one_part_lacks_a_column(spark, scratch_dir):
    path = data_dir("sf0.001")
    source = os.path.join(scratch_dir, "parts")
    for name in schemas.LEDGER_TABLES:
        table = read_table(spark, path, name)
        if name == "pos_products":
            table.where("id % 2 = 0").write.parquet(f"{source}/{name}.parquet")
            table = table.where("id % 2 = 1").drop("stock")
        table.write.mode("append").parquet(f"{source}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="missing column stock"):
        lifecycle.ingest_ledger_tables(spark, source, os.path.join(scratch_dir, "out"))


def test_a_backup_can_be_restored(spark, scratch_dir):
    path = data_dir("sf0.001")
    backup, restored = (os.path.join(scratch_dir, x) for x in ("backup", "restored"))
    counts = dict(map(tuple, lifecycle.dataset_backup(spark, path, backup).collect()))
    again = dict(map(tuple, lifecycle.dataset_restore(spark, backup, restored, backup=True).collect()))
    assert again == counts
    assert read_table(spark, restored, "pos_sale_items").exceptAll(read_table(spark, path, "pos_sale_items")).isEmpty()
    with pytest.raises(IncompleteOutput):
        lifecycle.dataset_restore(spark, path, os.path.join(scratch_dir, "other"), backup=True)


def test_a_long_export_is_in_order_and_has_its_summary(spark, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    documents.sales_report_export(spark, data_dir("sf0.1"), out)
    report, = glob.glob(f"{out}/report/*.csv")
    with open(report, encoding="utf-8", newline="") as file:
        places = [int(row["no"]) for row in csv.DictReader(file)]
    assert len(places) > 65_536 and places == list(range(1, len(places) + 1))
    summary, = glob.glob(f"{out}/summary/*.csv")
    with open(summary, encoding="utf-8", newline="") as file:
        assert [int(row["position"]) for row in csv.DictReader(file)] == [1, 2, 3, 4, 5, 6]


def test_single_sales_and_dashboard_options(spark):
    path = data_dir("sf0.001")
    ids = [r["id"] for r in read_table(spark, path, "pos_sales").orderBy("id").limit(3).collect()]
    receipts = documents.receipt_documents(spark, path, ids=ids)
    assert sorted(r["sale_id"] for r in receipts.collect()) == ids
    detail = documents.sale_detail(spark, path, ids=ids[:1])
    assert detail.count() == 1
    plan = detail._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(id," in plan and "EqualTo(sale_id," in plan
    sizes = {m: len(reports.dashboard(spark, path, trend_mode=m, best_limit=5).first()["trend"])
             for m in ("daily", "weekly", "monthly")}
    assert sizes == {"daily": 24, "weekly": 7, "monthly": 6}
