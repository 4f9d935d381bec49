"""In-order stock admission equals a serial loop, also with returned (negative) quantities."""

import logging
import random

import pytest

from tillbook.operators.admission import admit_in_order
from tillbook.operators.ledger import basket_lines, known_whole_baskets, stock_table, summed_demand
from tillbook.sources.tables import Ledger, distinct_requests, read_table

from serial_ledger import serial_admission
from support import data_dir


def serial(demand, stock):
    left = dict(stock)
    out = {}
    for seq in sorted({d[0] for d in demand}):
        rows = [d for d in demand if d[0] == seq]
        ok = all(not c or delta <= left[p] for _, p, delta, c in rows)
        if ok:
            for _, p, delta, _ in rows:
                left[p] -= delta
        out[seq] = ok
    return out


def test_rounds_match_the_serial_loop_on_requests(spark):
    path = data_dir("sf0.01")
    reqs = distinct_requests(read_table(spark, path, "sale_requests"), ops=("create",))
    products = Ledger(spark, path).products
    demand = summed_demand(basket_lines(known_whole_baskets(reqs, products)))
    got = {r["seq"]: r["accepted"] for r in
           admit_in_order(demand, stock_table(products)).collect()}
    assert got == serial_admission(path)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_baskets_with_returns(spark, seed):
    rnd = random.Random(seed)
    products = list(range(1, 7))
    stock = {p: rnd.randint(0, 12) for p in products}
    demand = []
    for seq in rnd.sample(range(1, 400), 120):
        for p in rnd.sample(products, rnd.randint(1, 3)):
            # Product 1 is hot: most baskets want it.
            pid = 1 if rnd.random() < 0.6 else p
            if any(d[0] == seq and d[1] == pid for d in demand):
                continue
            delta = rnd.randint(-3, 5)
            demand.append((seq, pid, delta, delta > 0 or rnd.random() < 0.5))
    df = spark.createDataFrame(demand, "seq bigint, product_id bigint, delta bigint, "
                                       "constrained boolean")
    st = spark.createDataFrame(list(stock.items()), "product_id bigint, stock bigint")
    got = {r["seq"]: r["accepted"] for r in
           admit_in_order(df, st).collect()}
    assert got == serial(demand, stock)


def test_a_chain_of_baskets_takes_a_round_for_each_slice_not_for_each_basket(spark, caplog):
    # Each basket competes with the one before and the one after it.
    demand = [(seq, p, 1, True) for seq in range(1, 61) for p in (seq, seq + 1)]
    stock = {p: 1 for p in range(1, 62)}
    df = spark.createDataFrame(demand, "seq bigint, product_id bigint, delta bigint, constrained boolean")
    st = spark.createDataFrame(list(stock.items()), "product_id bigint, stock bigint")
    for sizes, rounds in (({}, 1), ({"slice_size": 20}, 4)):
        caplog.clear()
        with caplog.at_level(logging.INFO, "tillbook.operators.admission"):
            got = {r["seq"]: r["accepted"] for r in admit_in_order(df, st, **sizes).collect()}
        assert got == serial(demand, stock)
        assert 1 <= len(caplog.records) <= rounds
