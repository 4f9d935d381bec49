"""Ingest, backup, restore, seeding and report files."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillbook.plans import documents, lifecycle
from tillbook.sources import schemas
from tillbook.sources.lifecycle import seed_if_empty
from tillbook.sources.storage import IncompleteOutput, read_manifest, read_published
from tillbook.sources.tables import SchemaMismatch, read_table

from support import data_dir


def _same(a, b):
    assert a.schema == b.schema
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_backup_reads_back_equal(spark, scratch_dir):
    path = data_dir("odd")
    out = os.path.join(scratch_dir, "backup")
    counts = {r["table_name"]: r["row_count"] for r in
              lifecycle.dataset_backup(spark, path, out).collect()}
    for name in schemas.LEDGER_TABLES:
        source = read_table(spark, path, name)
        assert counts[name] == source.count()
        _same(spark.read.schema(schemas.LEDGER_TABLES[name]).parquet(f"{out}/{name}.parquet"), source)
    assert read_manifest(spark, out).count() == len(schemas.LEDGER_TABLES)


def test_restore_backfills_sales_and_adds_default_settings(spark, scratch_dir):
    path = data_dir("odd")
    out = os.path.join(scratch_dir, "restore")
    lifecycle.dataset_restore(spark, path, out)
    sales = read_published(spark, out, "pos_sales", ".parquet")
    assert sales.where("is_finalized IS NULL OR payment_method IS NULL").count() == 0
    assert sales.count() == read_table(spark, path, "pos_sales").count()
    keys = {r["key"] for r in read_published(spark, out, "pos_config", ".parquet").collect()}
    assert {"app_name", "app_description"} <= keys


def test_ingest_fails_on_a_mistyped_column(spark, scratch_dir):
    path = data_dir("sf0.001")
    broken = os.path.join(scratch_dir, "broken")
    os.makedirs(broken)
    for name in schemas.LEDGER_TABLES:
        table = pq.read_table(f"{path}/{name}.parquet")
        if name == "pos_products":
            table = table.set_column(table.schema.get_field_index("price"), "price",
                                     table.column("price").cast(pa.string()))
        pq.write_table(table, f"{broken}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        lifecycle.ingest_ledger_tables(spark, broken, os.path.join(scratch_dir, "out"))


def test_ingest_stores_sales_by_local_date(spark, scratch_dir):
    path = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "ingest")
    counts = {r["table_name"]: r["row_count"] for r in
              lifecycle.ingest_ledger_tables(spark, path, out).collect()}
    assert counts["pos_sales"] == read_table(spark, path, "pos_sales").count()
    assert any(p.startswith("local_date=") for p in os.listdir(f"{out}/pos_sales.parquet"))


def test_unfinished_output_is_not_read(spark, scratch_dir):
    with pytest.raises(IncompleteOutput):
        read_published(spark, os.path.join(scratch_dir, "nothing"), "outcomes")


def test_seed_only_fills_an_empty_catalog(spark):
    stamp = datetime(2024, 1, 1)
    seed = spark.createDataFrame([(1, "S-1", "Nasi", 10000, 5, stamp)], schemas.PRODUCTS)
    empty = spark.createDataFrame([], schemas.PRODUCTS)
    first = seed_if_empty(empty, seed)
    assert [r["sku"] for r in first.collect()] == ["S-1"]
    assert [r["sku"] for r in seed_if_empty(first, seed).collect()] == ["S-1"]
    catalog = read_table(spark, data_dir("sf0.001"), "pos_products")
    assert seed_if_empty(catalog, seed).count() == catalog.count()


def test_export_writes_the_report_file(spark, scratch_dir):
    path = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "export")
    rows = documents.sales_report_export(spark, path, out)
    written = spark.read.option("header", True).csv(f"{out}/report")
    assert written.count() == rows.count() == read_table(spark, path, "pos_sales").count()
    assert written.columns == ["no", "invoice", "cashier", "method", "total", "payment", "change",
                               "status", "time"]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_formats_round_trip(spark, scratch_dir, fmt):
    from tillbook.operators.reports import sales_summary
    from tillbook.sources.tables import Ledger, write_table
    path = data_dir("odd")
    folder = os.path.join(scratch_dir, fmt)
    for name in schemas.LEDGER_TABLES:
        write_table(read_table(spark, path, name), folder, name, fmt)
    for name in schemas.LEDGER_TABLES:
        _same(read_table(spark, folder, name, fmt=fmt), read_table(spark, path, name))
    assert sales_summary(Ledger(spark, folder, fmt).sales).first() == \
        sales_summary(read_table(spark, path, "pos_sales")).first()
