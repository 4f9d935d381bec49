"""Plain-Python serial versions of the ledger changes, applied one request at
a time: the brute-force reference the Spark jobs are tested against."""

from __future__ import annotations

import math
from datetime import timedelta

import pyarrow.parquet as pq

LOCAL_OFFSET = timedelta(hours=7)


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_ops(rows: list[dict], ops: tuple[str, ...]) -> list[dict]:
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["op"] in ops and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def whole(x):
    if x is None or isinstance(x, bool):
        return None
    if isinstance(x, float) and (math.isnan(x) or math.isinf(x)):
        return None
    if x != int(x):
        return None
    return int(x)


def line_ok(line) -> bool:
    if line is None or line["product_id"] is None or line["product_id"] <= 0:
        return False
    q = whole(line["qty"])
    return q is not None and q > 0


def method_of(m):
    if m is None or m == "":
        return "tunai"
    return m.lower()


def invoice_state(sales: list[dict]) -> dict[str, tuple[int, int]]:
    best: dict[str, tuple[int, int]] = {}
    for s in sales:
        inv = s["invoice_no"]
        prefix, _, tail = inv.rpartition("/")
        prefix += "/"
        try:
            serial = int(tail)
        except ValueError:
            serial = None
        if prefix not in best or s["id"] > best[prefix][0]:
            best[prefix] = (s["id"], serial)
    return {p: (v[1] or 0) for p, v in best.items()}


def prefix_of(ts) -> str:
    return (ts + LOCAL_OFFSET).strftime("INV/%y/%m/%d/")


def serial_post(folder: str) -> dict[int, tuple]:
    products = {p["id"]: p for p in load(folder, "pos_products")}
    stock = {i: p["stock"] for i, p in products.items()}
    users = {u["id"] for u in load(folder, "pos_users")}
    sales = load(folder, "pos_sales")
    serials = invoice_state(sales)
    high = max([0, *(s["id"] for s in sales), *(c["last_sale_id"] for c in load(folder, "pos_sale_counters"))])
    out = {}
    for r in distinct_ops(load(folder, "sale_requests"), ("create",)):
        items = r["items"]
        method = method_of(r["payment_method"])
        reason = None
        total = None
        if not items:
            reason = "EMPTY_CART"
        elif not all(line_ok(x) for x in items):
            reason = "INVALID_ITEM"
        elif r["actor_id"] is None or r["actor_id"] <= 0:
            reason = "INVALID_USER"
        elif method not in ("tunai", "qris"):
            reason = "INVALID_METHOD"
        else:
            for x in items:
                if x["product_id"] not in products:
                    reason = "UNKNOWN_PRODUCT"
                    break
                if whole(x["qty"]) > stock[x["product_id"]]:
                    reason = "INSUFFICIENT_STOCK"
                    break
            if reason is None:
                total = sum(products[x["product_id"]]["price"] * whole(x["qty"]) for x in items)
                pay = r["payment"] if r["payment"] is not None else 0.0
                if whole(pay) is None or pay < total:
                    reason = "UNDERPAID"
            if reason is None and r["actor_id"] not in users:
                reason = "UNKNOWN_USER"
            if reason is None:
                need: dict[int, int] = {}
                for x in items:
                    need[x["product_id"]] = need.get(x["product_id"], 0) + whole(x["qty"])
                if any(q > stock[p] for p, q in need.items()):
                    reason = "INSUFFICIENT_STOCK"
        if reason is None:
            for x in items:
                stock[x["product_id"]] -= whole(x["qty"])
            high += 1
            prefix = prefix_of(r["created_at"])
            serials[prefix] = serials.get(prefix, 0) + 1
            pay = whole(r["payment"] if r["payment"] is not None else 0.0)
            out[r["seq"]] = (True, None, high, f"{prefix}{serials[prefix]:05d}", total, pay - total)
        else:
            out[r["seq"]] = (False, reason, None, None, None, None)
    return out, stock


def serial_admission(folder: str) -> dict[int, bool]:
    products = {p["id"]: p for p in load(folder, "pos_products")}
    stock = {i: p["stock"] for i, p in products.items()}
    out = {}
    for r in distinct_ops(load(folder, "sale_requests"), ("create",)):
        items = r["items"]
        if not items or not all(line_ok(x) for x in items):
            continue
        if any(x["product_id"] not in products for x in items):
            continue
        need: dict[int, int] = {}
        for x in items:
            need[x["product_id"]] = need.get(x["product_id"], 0) + whole(x["qty"])
        ok = all(q <= stock[p] for p, q in need.items())
        if ok:
            for p, q in need.items():
                stock[p] -= q
        out[r["seq"]] = ok
    return out


def serial_amend(folder: str) -> dict[int, tuple]:
    products = {p["id"]: p for p in load(folder, "pos_products")}
    stock = {i: p["stock"] for i, p in products.items()}
    sales = {s["id"]: s for s in load(folder, "pos_sales")}
    lines: dict[int, list[dict]] = {}
    for line in load(folder, "pos_sale_items"):
        lines.setdefault(line["sale_id"], []).append(line)
    amended: set[int] = set()
    out = {}
    for r in distinct_ops(load(folder, "sale_requests"), ("update",)):
        sid, items = r["sale_id"], r["items"]
        method = method_of(r["payment_method"])
        reason, total = None, None
        if sid is None or sid <= 0:
            reason = "INVALID_ID"
        elif not items:
            reason = "EMPTY_CART"
        elif not all(line_ok(x) for x in items):
            reason = "INVALID_ITEM"
        elif method not in ("tunai", "qris"):
            reason = "INVALID_METHOD"
        elif sid not in sales:
            reason = "NOT_FOUND"
        elif sid in amended:
            reason = "DUPLICATE_IN_BATCH"
        elif sales[sid]["is_finalized"] and r["actor_role"] != "admin":
            reason = "FINALIZED"
        elif (any(x["product_id"] not in products for x in lines.get(sid, []))
              or any(x["product_id"] not in products for x in items)):
            reason = "UNKNOWN_PRODUCT"
        else:
            old: dict[int, int] = {}
            for x in lines.get(sid, []):
                old[x["product_id"]] = old.get(x["product_id"], 0) + x["qty"]
            new: dict[int, int] = {}
            for x in items:
                new[x["product_id"]] = new.get(x["product_id"], 0) + whole(x["qty"])
            if any(q > stock[p] + old.get(p, 0) for p, q in new.items()):
                reason = "INSUFFICIENT_STOCK"
            else:
                total = sum(products[x["product_id"]]["price"] * whole(x["qty"]) for x in items)
                pay = r["payment"] if r["payment"] is not None else 0.0
                if whole(pay) is None or pay < total:
                    reason = "UNDERPAID"
            if reason is None:
                for p, q in old.items():
                    stock[p] += q
                for p, q in new.items():
                    stock[p] -= q
                lines[sid] = [{"product_id": x["product_id"], "qty": whole(x["qty"])}
                              for x in items]
        if reason is None:
            pay = whole(r["payment"] if r["payment"] is not None else 0.0)
            amended.add(sid)
            out[r["seq"]] = (sid, True, None, total, pay - total)
        else:
            out[r["seq"]] = (sid, False, reason, None, None)
    return out, stock


def serial_cart_replay(folder: str) -> dict[tuple[int, int], int]:
    products = {p["id"]: p for p in load(folder, "pos_products")}
    lines = load(folder, "pos_sale_items")
    seen, events = set(), []
    for e in sorted(load(folder, "cart_events"), key=lambda e: e["event_id"]):
        if e["event_id"] not in seen:
            seen.add(e["event_id"])
            events.append(e)
    editing: dict[int, int] = {}
    for e in events:
        if e["editing_sale_id"] is not None:
            c = e["cart_id"]
            editing[c] = min(editing.get(c, e["editing_sale_id"]), e["editing_sale_id"])
    held: dict[tuple[int, int], int] = {}
    for x in lines:
        held[(x["sale_id"], x["product_id"])] = held.get((x["sale_id"], x["product_id"]), 0) + x["qty"]
    carts: dict[int, dict[int, int]] = {}
    for c, sid in editing.items():
        for (s, p), q in held.items():
            if s == sid:
                carts.setdefault(c, {})[p] = q
    for e in events:
        c, p, op = e["cart_id"], e["product_id"], e["op"]
        cart = carts.setdefault(c, {})
        allowance = (products[p]["stock"] if p in products else 0) + held.get((editing.get(c), p), 0)
        q = whole(e["qty"])
        if op == "add":
            if p in products and q is not None and q > 0 and cart.get(p, 0) + q <= allowance:
                cart[p] = cart.get(p, 0) + q
        elif op == "set":
            if p in cart and q is not None and q > 0 and q <= allowance:
                cart[p] = q
        elif op == "remove":
            cart.pop(p, None)
    return {(c, p): q for c, cart in carts.items() for p, q in cart.items()}


def serial_requests(folder: str, follow: dict[int, bool] | None = None) -> tuple[dict[int, tuple], dict]:
    """All four kinds of request in one order, against the ledger that earlier
    accepted ones left.  Returns the outcomes by ``seq`` and the ledger
    afterwards: ``stock``, ``sales`` and ``lines``.  ``follow``: decisions to go
    on from instead of the ones just made."""
    products = {p["id"]: p for p in load(folder, "pos_products")}
    stock = {i: p["stock"] for i, p in products.items()}
    users = {u["id"] for u in load(folder, "pos_users")}
    sales = {s["id"]: s for s in load(folder, "pos_sales")}
    high = max([0, *sales, *(c["last_sale_id"] for c in load(folder, "pos_sale_counters"))])
    lines: dict[int, list[dict]] = {}
    for x in load(folder, "pos_sale_items"):
        lines.setdefault(x["sale_id"], []).append(x)
    numbered: dict[str, dict[int, int]] = {}
    for s in sales.values():
        prefix, _, serial = s["invoice_no"].rpartition("/")
        numbered.setdefault(prefix + "/", {})[s["id"]] = int(serial)

    def basket_reason(items, method, payment, held, actor=None):
        """The reason of a create (with ``actor``) or update, and the total."""
        for x in items:
            if x["product_id"] not in products:
                return "UNKNOWN_PRODUCT", None
            if whole(x["qty"]) > stock[x["product_id"]] + held.get(x["product_id"], 0):
                return "INSUFFICIENT_STOCK", None
        total = sum(products[x["product_id"]]["price"] * whole(x["qty"]) for x in items)
        need: dict[int, int] = {}
        for x in items:
            need[x["product_id"]] = need.get(x["product_id"], 0) + whole(x["qty"])
        short = any(q > stock[p] + held.get(p, 0) for p, q in need.items())
        underpaid = whole(payment) is None or payment < total
        if actor is None:
            return ("INSUFFICIENT_STOCK" if short else "UNDERPAID" if underpaid else None), total
        return ("UNDERPAID" if underpaid else "UNKNOWN_USER" if actor not in users
                else "INSUFFICIENT_STOCK" if short else None), total

    out = {}
    for r in distinct_ops(load(folder, "sale_requests"), ("create", "update", "finalize", "void")):
        op, sid, items = r["op"], r["sale_id"], r["items"]
        method, payment = method_of(r["payment_method"]), r["payment"] if r["payment"] is not None else 0.0
        basket = ("EMPTY_CART" if not items else "INVALID_ITEM" if not all(map(line_ok, items)) else None)
        bad_id = "INVALID_ID" if sid is None or sid <= 0 else None
        bad_method = None if method in ("tunai", "qris") else "INVALID_METHOD"
        old = lines.get(sid, [])
        unknown = "UNKNOWN_PRODUCT" if any(x["product_id"] not in products for x in old) else None
        missing = "NOT_FOUND" if sid not in sales else None
        total = None
        if op == "create":
            reason = basket or ("INVALID_USER" if r["actor_id"] is None or r["actor_id"] <= 0 else None) or bad_method
            if reason is None:
                reason, total = basket_reason(items, method, payment, {}, r["actor_id"])
        elif op == "update":
            reason = bad_id or basket or bad_method or missing
            if reason is None and sales[sid]["is_finalized"] and r["actor_role"] != "admin":
                reason = "FINALIZED"
            if reason is None and any(x["product_id"] not in products for x in items):
                reason = "UNKNOWN_PRODUCT"
            reason = reason or unknown
            if reason is None:
                held: dict[int, int] = {}
                for x in old:
                    held[x["product_id"]] = held.get(x["product_id"], 0) + x["qty"]
                reason, total = basket_reason(items, method, payment, held)
        elif op == "finalize":
            reason = bad_id or missing
        else:
            reason = ("FORBIDDEN" if r["actor_role"] != "admin" else None) or bad_id or missing or unknown
        accepted = reason is None
        if follow is not None and r["seq"] in follow:
            accepted = follow[r["seq"]] and (op == "create" or sid in sales) and (
                op not in ("create", "update") or basket is None and all(x["product_id"] in products for x in items))
        out[r["seq"]] = (op, reason is None, reason, None if op == "create" else sid, None, None, None)
        if not accepted:
            continue
        if op in ("update", "void"):
            for x in old:
                stock[x["product_id"]] += x["qty"]
        if op == "void":
            prefix, _, _ = sales.pop(sid)["invoice_no"].rpartition("/")
            numbered[prefix + "/"].pop(sid)
            lines.pop(sid, None)
        elif op == "finalize":
            sales[sid] = {**sales[sid], "is_finalized": True}
        else:
            total = sum(products[x["product_id"]]["price"] * whole(x["qty"]) for x in items)
            pay = whole(payment) or 0
            if op == "create":
                high += 1
                sid, day = high, numbered.setdefault(prefix_of(r["created_at"]), {})
                day[sid] = (day[max(day)] if day else 0) + 1
                sales[sid] = {"id": sid, "invoice_no": f"{prefix_of(r['created_at'])}{day[sid]:05d}", "user_id": r["actor_id"],
                              "is_finalized": False, "created_at": r["created_at"]}
            sales[sid] = {**sales[sid], "payment_method": method, "total": total, "payment": pay, "change_amount": pay - total}
            lines[sid] = [{"product_id": x["product_id"], "name": products[x["product_id"]]["name"],
                           "price": products[x["product_id"]]["price"], "qty": whole(x["qty"])} for x in items]
            for x in items:
                stock[x["product_id"]] -= whole(x["qty"])
            out[r["seq"]] = (op, reason is None, reason, sid, sales[sid]["invoice_no"], total, pay - total)
    return out, {"stock": stock, "sales": sales, "lines": lines}
