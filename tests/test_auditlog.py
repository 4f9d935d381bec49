"""The change-event audit job against the change jobs' own outcomes."""

import pytest
from pyspark.sql import functions as F

from tillbook.operators import ledger as L
from tillbook.operators import masterdata as M
from tillbook.plans.auditlog import change_audit_events
from tillbook.sources.tables import Ledger, read_table

from support import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_event_per_accepted_change(spark, folder):
    path = data_dir(folder)
    led = Ledger(spark, path)
    catalog = read_table(spark, path, "catalog_requests")
    accounts = read_table(spark, path, "account_requests")
    sales = read_table(spark, path, "sale_requests")
    config = read_table(spark, path, "config_requests")
    accepted = {
        "CREATE_PRODUCT": M.create_products(catalog, led.products).outcomes,
        "UPDATE_PRODUCT": M.update_products(catalog, led.products).outcomes,
        "DELETE_PRODUCT": M.delete_products(catalog, led.products, led.items).outcomes,
        "CREATE_USER": M.create_users(accounts, led.users).outcomes,
        "UPDATE_USER": M.update_users(accounts, led.users).outcomes,
        "DELETE_USER": M.delete_users(accounts, led.users, led.sales, led.audit).outcomes,
        "CREATE_SALE": L.post_checkouts(sales, led.products, led.sales, led.users,
                                        led.items).outcomes,
        "UPDATE_SALE": L.amend_sales(sales, led.products, led.sales, led.items).outcomes,
        "FINALIZE_SALE": L.finalize_sales(sales, led.sales).outcomes,
        "DELETE_SALE": L.void_sales(sales, led.sales, led.items, led.products).outcomes,
        "UPDATE_APP_CONFIG": M.upsert_config(config, led.config).outcomes,
    }
    want = {a: o.where("accepted").count() for a, o in accepted.items()}
    events = change_audit_events(spark, path).collect()
    got = {a: 0 for a in want}
    for e in events:
        got[e["action"]] += 1
    assert got == want

    high = led.audit.agg(F.max("id")).first()[0] or 0
    ids = sorted(e["id"] for e in events)
    assert ids == list(range(high + 1, high + 1 + len(events)))
    order = sorted(events, key=lambda e: e["id"])
    assert [e["created_at"] for e in order] == sorted(e["created_at"] for e in events)
    for e in events:
        if e["action"] in ("CREATE_PRODUCT", "UPDATE_PRODUCT"):
            assert e["details"].startswith("SKU: ")
        elif e["action"] in ("CREATE_USER", "UPDATE_USER"):
            assert e["details"].startswith("Username: ")
        elif e["action"] in ("CREATE_SALE", "UPDATE_SALE"):
            assert e["details"].startswith("Invoice: INV/")
        elif e["action"] == "UPDATE_APP_CONFIG":
            assert e["entity"] == "app_config"
        else:
            assert e["details"] is None
        assert e["username"] and e["role"] and e["entity"]
        assert e["user_id"] is None or e["user_id"] > 0
