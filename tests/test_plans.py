"""Plan checks: report filters reach the scan, column pruning holds and no
Python runs in the report plans."""

import pytest

from tillbook.plans import reports

from support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["best_sellers", "kpi_units_sold", "trend_daily",
                                 "period_sale_lines", "recommendations"])
def test_period_filter_is_pushed_to_the_sales_scan(spark, job):
    plan = _plan(getattr(reports, job)(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(created_at" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_best_sellers_reads_only_needed_columns(spark):
    plan = _plan(reports.best_sellers(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<sale_id:bigint,product_id:bigint,name:string,qty:bigint," \
           "subtotal:bigint>" in plan
    assert "ReadSchema: struct<id:bigint,created_at:timestamp_ntz>" in plan
