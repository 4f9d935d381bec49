"""A hand-worked ledger scenario on tiny tables built here, covering every
checkout rejection, a void and an amendment of a finalized sale."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tillbook.operators import ledger as L
from tillbook.sources import schemas

T0 = datetime(2024, 1, 31, 16, 59, 59)
LATER = datetime(2024, 1, 31, 17, 0, 0)


def req(seq, items, method, payment, op="create", sale_id=None, role="user", at=LATER):
    lines = None if items is None else [{"product_id": p, "qty": float(q)} for p, q in items]
    return (seq, 7, role, at, op, sale_id, lines, None if payment is None else float(payment), method)


@pytest.fixture
def shop(spark):
    products = spark.createDataFrame([
        (1, "A-1", "Rice", 30000, 5, T0), (2, "B-2", "Tea", 8000, 2, T0),
        (3, "C-3", "Soup", 25000, 0, T0), (4, "D-4", "Iced Tea", 10000, 9, T0)], schemas.PRODUCTS)
    # The stored credential is made up for the test.
    users = spark.createDataFrame([(7, "kasir", "$2b$10$x", "user", T0)], schemas.USERS)
    sales = spark.createDataFrame([], schemas.SALES)
    items = spark.createDataFrame([], schemas.SALE_ITEMS)
    requests = spark.createDataFrame([
        req(1, [(1, 2), (2, 1)], None, 100000, at=T0),
        req(2, [(1, 3), (2, 2)], "tunai", 200000),
        req(3, [(1, 3)], "QRIS", 90000),
        req(4, [(2, 1), (2, 1)], "tunai", 16000),
        req(5, [(4, 1)], "tunai", 9999),
        req(6, None, "tunai", 0),
        req(7, [(4, 1.5)], "tunai", 20000),
        req(8, [(99, 1)], "tunai", 20000),
        req(9, [(4, 1)], "card", 10000),
        req(10, [(4, 1), (4, 2)], "tunai", 50000),
        req(10, [(4, 1), (4, 2)], "tunai", 50000),  # a client retry of seq 10
    ], schemas.SALE_REQUESTS)
    return products, users, sales, items, requests


def test_void_then_amend_finalized_sale(spark, shop):
    products, users, sales, items, requests = shop
    posted = L.post_checkouts(requests, products, sales, users, items)
    products, sales, items = (posted.tables["pos_products"], posted.tables["pos_sales"],
                              posted.tables["pos_sale_items"])
    void = spark.createDataFrame([req(20, None, None, None, op="void", sale_id=3, role="admin"),
                                  req(21, None, None, None, op="void", sale_id=3, role="admin"),
                                  req(22, None, None, None, op="void", sale_id=2, role="user")],
                                 schemas.SALE_REQUESTS)
    voided = L.void_sales(void, sales, items, products)
    outcome = {r["seq"]: (r["reason"], r["returned_units"]) for r in voided.outcomes.collect()}
    assert outcome == {20: (None, 3), 21: ("NOT_FOUND", None), 22: ("FORBIDDEN", None)}
    products, sales, items = (voided.tables["pos_products"], voided.tables["pos_sales"],
                              voided.tables["pos_sale_items"])
    assert {r["id"]: r["stock"] for r in products.collect()}[4] == 9
    again = spark.createDataFrame([req(30, [(4, 1)], "tunai", 10000)], schemas.SALE_REQUESTS)
    reposted = L.post_checkouts(again, products, sales, users, items)
    assert reposted.outcomes.first()["invoice_no"] == "INV/24/02/01/00002"

    products = products.withColumn("price", F.when(F.col("id") == 1, 40000)
                                   .otherwise(F.col("price")))
    finalized = L.finalize_sales(spark.createDataFrame(
        [req(40, None, None, None, op="finalize", sale_id=2)], schemas.SALE_REQUESTS), sales)
    sales = finalized.tables["pos_sales"]
    amend = spark.createDataFrame([
        req(50, [(1, 2)], "tunai", 90000, op="update", sale_id=2, role="user")],
        schemas.SALE_REQUESTS)
    refused = L.amend_sales(amend, products, sales, items)
    assert refused.outcomes.first()["reason"] == "FINALIZED"
    amend_admin = spark.createDataFrame([
        req(51, [(1, 2)], "tunai", 90000, op="update", sale_id=2, role="admin")],
        schemas.SALE_REQUESTS)
    done = L.amend_sales(amend_admin, products, sales, items)
    r = done.outcomes.first()
    assert (r["accepted"], r["total"], r["change_amount"]) == (True, 80000, 10000)
    assert {p["id"]: p["stock"] for p in done.tables["pos_products"].collect()}[1] == 1
    s2 = done.tables["pos_sales"].where("id = 2").first()
    assert (s2["invoice_no"], s2["total"], s2["is_finalized"]) == ("INV/24/02/01/00001", 80000, True)
    lines = done.tables["pos_sale_items"].where("sale_id = 2").collect()
    assert [(x["product_id"], x["qty"], x["price"]) for x in lines] == [(1, 2, 40000)]
