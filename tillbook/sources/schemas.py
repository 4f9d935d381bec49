"""Declared schemas of the ledger tables and the request tables.

Tables are read with these schemas, never inferred.  Every ``created_at`` is a
zone-less timestamp holding UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONFIG = _schema(("key", _S), ("value", _S))

USERS = _schema(("id", _L), ("username", _S), ("password", _S), ("role", _S), ("created_at", _TS))

PRODUCTS = _schema(("id", _L), ("sku", _S), ("name", _S), ("price", _L), ("stock", _L),
                   ("created_at", _TS))

SALES = _schema(("id", _L), ("invoice_no", _S), ("user_id", _L), ("payment_method", _S),
                ("total", _L), ("payment", _L), ("change_amount", _L), ("is_finalized", _B),
                ("created_at", _TS))

SALE_ITEMS = _schema(("id", _L), ("sale_id", _L), ("product_id", _L), ("name", _S),
                     ("price", _L), ("qty", _L), ("subtotal", _L))

AUDIT_LOGS = _schema(("id", _L), ("user_id", _L), ("username", _S), ("role", _S), ("action", _S),
                     ("entity", _S), ("entity_id", _S), ("details", _S), ("created_at", _TS))

SALE_COUNTERS = _schema(("reading_id", _L), ("last_sale_id", _L), ("created_at", _TS))

_REQUEST_HEAD = (("seq", _L), ("actor_id", _L), ("actor_role", _S), ("created_at", _TS))

BASKET_LINE = T.StructType([T.StructField("product_id", _L, True), T.StructField("qty", _D, True)])

SALE_REQUESTS = _schema(*_REQUEST_HEAD, ("op", _S), ("sale_id", _L),
                        ("items", T.ArrayType(BASKET_LINE, True)), ("payment", _D),
                        ("payment_method", _S))

CATALOG_REQUESTS = _schema(*_REQUEST_HEAD, ("op", _S), ("id", _L), ("sku", _S), ("name", _S),
                           ("price", _D), ("stock", _D))

ACCOUNT_REQUESTS = _schema(*_REQUEST_HEAD, ("op", _S), ("id", _L), ("username", _S),
                           ("role", _S), ("password", _S))

CONFIG_REQUESTS = _schema(*_REQUEST_HEAD, ("app_name", _S), ("app_description", _S))

CART_EVENTS = _schema(("event_id", _L), ("cart_id", _L), ("op", _S), ("product_id", _L),
                      ("qty", _D), ("editing_sale_id", _L), ("created_at", _TS))

PRODUCT_SEARCHES = _schema(("query_id", _L), ("text", _S), ("created_at", _TS))

# The six tables of the ledger itself, by the name they are stored under.
LEDGER_TABLES: dict[str, T.StructType] = {
    "pos_config": CONFIG,
    "pos_users": USERS,
    "pos_products": PRODUCTS,
    "pos_sales": SALES,
    "pos_sale_items": SALE_ITEMS,
    "pos_audit_logs": AUDIT_LOGS,
}

# Raw inputs the change jobs and search jobs apply.
INPUT_TABLES: dict[str, T.StructType] = {
    "sale_requests": SALE_REQUESTS,
    "catalog_requests": CATALOG_REQUESTS,
    "account_requests": ACCOUNT_REQUESTS,
    "config_requests": CONFIG_REQUESTS,
    "cart_events": CART_EVENTS,
    "product_searches": PRODUCT_SEARCHES,
}

# What the till noted beside its ledger: the sale id counter at each day's
# close, and audit events that were delivered late.
TILL_RECORDS: dict[str, T.StructType] = {
    "pos_sale_counters": SALE_COUNTERS,
    "pos_audit_backlog": AUDIT_LOGS,
}

ALL_TABLES: dict[str, T.StructType] = {**LEDGER_TABLES, **INPUT_TABLES, **TILL_RECORDS}
