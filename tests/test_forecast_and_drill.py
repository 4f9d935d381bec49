"""The demand forecast against simply repeating the last week, and the drill
that restores a backup."""

import math
from datetime import date, timedelta

import duckdb

from tillbook.plans import lifecycle, reports

from support import data_dir


def test_forecast_beats_repeating_the_last_week(spark):
    path = data_dir("sf0.1")
    sold = dict(duckdb.execute(f"""
        SELECT i.product_id, [SUM(i.qty) FILTER (d <= DATE '2025-11-20'), SUM(i.qty) FILTER (d > DATE '2025-11-20')]
        FROM '{path}/pos_sale_items.parquet' i
        JOIN (SELECT id, CAST(created_at + INTERVAL 7 HOUR AS DATE) AS d FROM '{path}/pos_sales.parquet') s ON s.id = i.sale_id
        WHERE d BETWEEN DATE '{date(2025, 11, 20) - timedelta(days=6)}' AND DATE '2025-11-27' GROUP BY 1""").fetchall())
    forecast = {r["product_id"]: r["forecast_units"] for r in reports.demand_forecast(spark, path).collect()}
    error = lambda guess: math.sqrt(sum(
        (guess(p) - float(sold.get(p, (0, 0))[1] or 0)) ** 2 for p in forecast) / len(forecast))
    assert all(math.isfinite(v) and v >= 0 for v in forecast.values())
    ratio = error(forecast.get) / error(lambda p: float(sold.get(p, (0, 0))[0] or 0))
    print("error ratio", ratio)
    assert ratio <= 0.9


def test_drill_shows_only_the_defaults_of_a_restore(spark, scratch_dir):
    path = data_dir("odd")
    rows = {r["table_name"]: r for r in lifecycle.backup_restore_drill(spark, path, scratch_dir + "/drill").collect()}
    filled = duckdb.execute(f"SELECT COUNT(*) FROM '{path}/pos_sales.parquet' "
                            "WHERE payment_method IS NULL OR is_finalized IS NULL").fetchone()[0]
    missing = 2 - duckdb.execute(f"SELECT COUNT(DISTINCT key) FROM '{path}/pos_config.parquet' "
                                 "WHERE key IN ('app_name', 'app_description')").fetchone()[0]
    assert len(rows) == 6
    for name, r in rows.items():
        lost, added = {"pos_sales": (filled, filled), "pos_config": (0, missing)}.get(name, (0, 0))
        assert (r["lost_rows"], r["added_rows"]) == (lost, added), name
        assert r["restored_count"] == r["row_count"] - lost + added
