"""Merging products that were entered more than once, and the ledger it leaves."""

import pytest
from pyspark.sql import functions as F

from tillbook.plans import lifecycle, masterdata, reports
from tillbook.sources.tables import Ledger

from support import data_dir


def totals(led):
    lines = led.items.agg(F.count("id"), F.sum("qty"), F.sum("subtotal"), F.count_distinct("id")).first()
    return tuple(lines), led.products.agg(F.sum("stock")).first()[0]


@pytest.mark.parametrize("by_date", [False, True])
def test_merged_products_keep_all_stock_and_sales(spark, scratch_dir, by_date):
    path = data_dir("sf0.01")
    if by_date:
        lifecycle.ingest_ledger_tables(spark, path, f"{scratch_dir}/v0")
        path = f"{scratch_dir}/v0"
    before = Ledger(spark, path)
    gone = {r["product_id"]: r["kept_id"] for r in masterdata.merge_duplicate_products(spark, path, f"{scratch_dir}/v1").collect()}
    after = Ledger(spark, f"{scratch_dir}/v1")
    assert gone and totals(before) == totals(after)
    assert {r["id"] for r in before.products.collect()} - gone.keys() == {r["id"] for r in after.products.collect()}
    old = {r["id"]: r["product_id"] for r in before.items.collect()}
    assert {r["id"]: r["product_id"] for r in after.items.collect()} == {i: gone.get(p, p) for i, p in old.items()}
    assert reports.best_sellers(spark, f"{scratch_dir}/v1").count() == 10
    assert masterdata.merge_duplicate_products(spark, f"{scratch_dir}/v1", f"{scratch_dir}/v2").isEmpty()
    assert totals(Ledger(spark, f"{scratch_dir}/v2")) == totals(after)
