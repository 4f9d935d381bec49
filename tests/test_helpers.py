"""Helpers checked against brute force and plain Python."""

import html
import math
import random

import pytest
from pyspark.sql import functions as F

from tillbook.functions import text as X
from tillbook.functions.clock import Clock
from tillbook.operators.audit import audit_limit
from tillbook.operators.numbering import consecutive_rank, first_per_key, prefix_sums
from tillbook.operators.reports import history_range


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    # One hot key holds a third of the rows, as a skewed table would.
    return [(i * 3 + rnd.randint(0, 2), "hot" if i % 3 == 0 else f"k{rnd.randint(0, 20)}",
             rnd.randint(-5, 9)) for i in range(n)]


def test_consecutive_rank_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "o bigint, k string, v bigint")
    got = {(r["k"], r["o"]): r["rank"] for r in
           consecutive_rank(df, "o", "rank", ["k"], width=4).collect()}
    want = {}
    for k in {r[1] for r in rows}:
        for pos, o in enumerate(sorted(r[0] for r in rows if r[1] == k), start=1):
            want[(k, o)] = pos
    assert got == want
    overall = {r["o"]: r["rank"] for r in consecutive_rank(df, "o", "rank", width=8).collect()}
    assert overall == {o: i for i, o in enumerate(sorted(r[0] for r in rows), start=1)}


@pytest.mark.parametrize("inclusive", [False, True])
def test_prefix_sums_match_brute_force(spark, inclusive):
    rows = _rows()
    df = spark.createDataFrame(rows, "o bigint, k string, v bigint")
    got = {(r["k"], r["o"]): r["s"] for r in
           prefix_sums(df, ["k"], "o", {"s": F.col("v")}, inclusive=inclusive, width=4).collect()}
    for (k, o), s in got.items():
        want = sum(v for oo, kk, v in rows if kk == k and (oo < o or (inclusive and oo == o)))
        assert s == want


def test_first_per_key_flags_smallest(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "o bigint, k string, v bigint")
    firsts = {r["o"] for r in first_per_key(df, ["k"], "o", "first").where("first").collect()}
    want = {min(o for o, kk, _ in rows if kk == k) for k in {r[1] for r in rows}}
    assert firsts == want


def test_text_helpers(spark):
    # Made-up text for the test: padding with full-width, tab and byte-order-mark spaces.
    samples = ["\u3000Gula\t", "\ufeffkopi ", "   ", "a&b<c>\"d'e", "&amp;", None,
               "CR\u00c8ME 50%", "\u0130stanbul", "\u00a0x\u2003"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    out = df.select("s", X.unicode_trim("s").alias("t"), X.escape_html("s").alias("h"),
                    X.fold_ascii("s").alias("f")).collect()
    for r in out:
        s = r["s"]
        if s is None:
            assert r["t"] is None and r["h"] == "" and r["f"] is None
            continue
        assert r["t"] == s.strip(" \t\n\x0b\f\r\u00a0\u2003\u3000\ufeff")
        assert html.unescape(r["h"]) == s
        assert r["f"] == "".join(c.lower() if "A" <= c <= "Z" else c for c in s)


def test_whole_number_and_money(spark):
    values = [1.0, 1.5, -2.0, 0.0, -0.0, float("nan"), float("inf"), 1e20, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["w"] for r in df.select(X.whole_number("v").alias("w")).collect()]
    assert got == [1, None, -2, 0, 0, None, None, None, None]
    money = spark.createDataFrame([(0,), (1250000,), (999,), (-5000,)], "m bigint") \
        .select(X.format_rupiah("m").alias("t")).collect()
    nbsp = "\u00a0"
    assert [r["t"] for r in money] == ["Rp" + nbsp + t
                                       for t in ("0", "1.250.000", "999", "-5.000")]


def test_audit_limit_and_history_filter_rules():
    assert [audit_limit(x) for x in (None, 0, -3, 2.5, "abc", 5000, 300, "40", True)] == \
        [200, 200, 200, 200, 200, 1000, 300, 40, 200]
    clock = Clock.of("2025-11-20 12:00:00")
    assert history_range(clock, "date", "2025-13-01") is None
    assert history_range(clock, "month", "2025-1") is None
    assert history_range(clock, "month", "   ").start is None
    assert history_range(clock, "unknown", "x").start is None
    day = history_range(clock, "daily", None)
    assert (day.start.isoformat(), day.end.isoformat()) == ("2025-11-19T17:00:00",
                                                            "2025-11-20T17:00:00")
    assert not math.isnan(0.0)


def test_newest_distinct_ids_with_heavy_copies(spark):
    from tillbook.operators.audit import newest_distinct_ids
    # The highest id is delivered 500 times, as a hot group of copies would be.
    rows = [(1000,)] * 500 + [(i,) for i in range(1, 1000, 3)] + [(998,), (998,)]
    df = spark.createDataFrame(rows, "id bigint")
    got = [r["id"] for r in newest_distinct_ids(df, 5).collect()]
    assert got == sorted({r[0] for r in rows}, reverse=True)[:5]
    assert len(newest_distinct_ids(df, 10_000).collect()) == len({r[0] for r in rows})
