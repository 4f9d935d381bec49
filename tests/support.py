"""Helpers shared by the tests: the test-data folders and a comparison of a
job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

LEDGER_AND_INPUT_TABLES = [
    "pos_config", "pos_users", "pos_products", "pos_sales", "pos_sale_items", "pos_audit_logs",
    "sale_requests", "catalog_requests", "account_requests", "config_requests", "cart_events",
    "product_searches", "pos_sale_counters", "pos_audit_backlog",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in LEDGER_AND_INPUT_TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, folder: str, sql: str):
    """The job's rows equal the SQL's rows as a multiset, columns by name."""
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=repr)
    want = sorted((_norm(tuple(r)) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
