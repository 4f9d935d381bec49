"""Receipts: one per sale, with the sale's escaped texts, lines in line-id
order and formatted amounts."""

import html

from tillbook.plans import documents
from tillbook.sources.tables import read_table

from support import data_dir


def escape(text):
    text = text or ""
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        text = text.replace(ch, ent)
    return text


def rupiah(n):
    return "Rp\u00a0" + f"{n:,}".replace(",", ".")


def test_receipts_hold_each_sale_and_its_lines(spark):
    path = data_dir("odd")
    receipts = {r["sale_id"]: r for r in documents.receipt_documents(spark, path).collect()}
    sales = read_table(spark, path, "pos_sales").collect()
    assert set(receipts) == {s["id"] for s in sales}
    lines = {}
    for line in read_table(spark, path, "pos_sale_items").collect():
        lines.setdefault(line["sale_id"], []).append(line)
    for s in sales:
        doc = receipts[s["id"]]["html"]
        assert doc.startswith("<!doctype html>") and doc.endswith("</html>")
        assert escape(s["invoice_no"]) in doc
        assert rupiah(s["total"]) in doc and rupiah(s["change_amount"]) in doc
        at = 0
        for line in sorted(lines.get(s["id"], []), key=lambda x: x["id"]):
            cell = f"<td>{escape(line['name'])}</td><td class=\"qty\">{line['qty']}</td>"
            found = doc.find(cell, at)
            assert found >= 0, (s["id"], line["id"])
            at = found + len(cell)
            assert html.unescape(escape(line["name"])) == line["name"]
        body = doc.split("<tbody>", 1)[1].split("</tbody>", 1)[0]
        assert "<script" not in body.lower()
