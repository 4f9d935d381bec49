"""Operators that compare or draw rows of whole tables, against brute force.
All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("tillbook.llm.jobs")

from tillbook.llm.components import connected_components
from tillbook.llm.decontamination import find_leaks, without_leaks
from tillbook.llm.hotkeys import look_up
from tillbook.llm.mixing import SplittingTree, fill_targets, first_words, mixed_documents, plan_mix
from tillbook.llm.near_duplicates import (keep_one_of_each, link_fingerprints, near_duplicates,
                                          simhash)
from tillbook.llm.topk import top_k


def _roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_hot_and_rare_keys_find_their_values(spark):
    keys = [1] * 3000 + [2] * 40 + [k for k in range(3, 2500)] + [None, 9999]
    rows = spark.createDataFrame(list(enumerate(keys)), "i long, k long")
    table = spark.createDataFrame([(k, None if k == 2 else 10 * k, n) for k, n in Counter(keys).items()
                                   if k and k < 9999], "k long, v long, n long")
    got = {r["i"]: r["v"] for r in look_up(rows, table, len(keys)).collect()}
    assert got == {i: 10 * k if k and k != 2 and k < 9999 else None for i, k in enumerate(keys)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(1, 1), (-5, 9), (9, -5)]
    got = {r["node"]: r["root"] for r in connected_components(
        spark.createDataFrame(links, "x long, y long")).collect()}
    want = _roots({n for link in links for n in link}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {n: got.get(n, n) for n in want} == want and set(got) <= linked
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_fingerprint_links_equal_brute_force(spark):
    rng = random.Random(4)
    found = {0, -1}
    for _ in range(60):
        seed = rng.getrandbits(64)
        for _ in range(rng.choice((1, 2, 30))):
            f = seed
            for _ in range(rng.randint(0, 5)):
                f ^= 1 << rng.randrange(64)
            found.add(f - (1 << 64) if f >> 63 else f)
            seed = f if rng.random() < 0.2 else seed
    found = sorted(found)
    links = [(a, b) for i, a in enumerate(found) for b in found[i + 1:]
             if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    got = {r["node"]: r["root"] for r in link_fingerprints(
        spark.createDataFrame([(f,) for f in found], "f long"), 4).collect()}
    assert {f: got.get(f, f) for f in found} == _roots(found, links)


def test_near_duplicates_group_copies_and_keep_one(spark):
    words = [f"w{i}" for i in range(3000)]
    rng = random.Random(6)
    texts = [" ".join(rng.choice(words) for _ in range(400)) for _ in range(6)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(10, texts[2].upper()), (11, texts[2] + " w1"), (12, None), (13, ""), (14, " \n"), (3, texts[3]), (15, "w1")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    found = near_duplicates(docs, 4, 4)
    got = {r["doc_id"]: r["component_id"] for r in found.collect()}
    assert found.count() == len(rows)
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 10: 2, 11: 2, 12: 12, 13: 12, 14: 12, 15: 15}
    kept = keep_one_of_each(docs, found)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 12, 15]
    assert near_duplicates(docs.limit(0), 4, 4).count() == 0
    assert simhash(None, 4) == simhash(" ", 4) == 0


def test_stages_tell_documents_without_own_ids_apart(spark):
    rng = random.Random(11)
    prose = lambda: " ".join(f"w{rng.randrange(3000)}" for _ in range(300))
    texts = [prose() for _ in range(6)]
    rows = [(None, t, "a") for t in texts[:3]] + [(7, t, "a") for t in texts[3:]]
    docs = spark.createDataFrame(rows + [rows[0], rows[3]], "doc_id long, text string, source string")
    kept = keep_one_of_each(docs, near_duplicates(docs, 4, 4))
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)

    bench = spark.createDataFrame([(1, texts[0][:200]), (2, texts[3][:200])], "item_id long, text string")
    clean = without_leaks(docs, find_leaks(docs, bench))
    assert sorted(r["text"] for r in clean.collect()) == sorted(texts[1:3] + texts[4:])

    mixed = mixed_documents(docs, plan_mix(docs, lambda sources: [1.0], 2, 2)).collect()
    assert Counter(r["text"] for r in mixed) == Counter(2 * [r[1] for r in rows + [rows[0], rows[3]]])


def test_targets_share_out_what_capped_sources_leave():
    assert fill_targets([100, 100, 100], [3, 1, 2], 450, 2) == [200, 250 / 3, 500 / 3]
    assert fill_targets([10, 1000], [3, 1], 600, 2) == [20, 580]
    assert fill_targets([0, 0], [1, 1], 0, 2) == [0, 0]
    assert fill_targets([], [], 0, 2) == []


def test_splitting_tree_deals_every_block_once():
    tree = SplittingTree((500, 0, 37, 1), 7, seed=1)
    shard = tree.follow()
    dealt = Counter(shard(s, b) for s, n in enumerate(tree.blocks) for b in range(n))
    assert sum(dealt.values()) == 538 and max(dealt.values()) - min(dealt.values()) <= 7
    again = SplittingTree((500, 0, 37, 1), 7, seed=1).follow()
    assert all(again(0, b) == shard(0, b) for b in reversed(range(500)))


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["b", "a", "é", None]), " ".join("x" * rng.randint(1, 400)), "z") for i in range(300)]
    rows += [(900, "a", None, "z"), (901, "a", "", "z"), (902, "empty", " ", "z"), (5, rows[5][1], rows[5][2], "z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    weights = lambda sources: [(3, 1, 2)[i % 3] for i in range(len(sources))]
    plan = plan_mix(docs, weights, 1.5, 2, block_words=50, shard_words=10_000)
    got = plan.collect()
    assert len(got) == len(rows)
    size = lambda t: len((t or "").split())
    total = sum(size(r[2]) for r in rows)
    names = ["a", "b", "empty", "é", None]
    sizes = {n: sum(size(r[2]) for r in rows if r[1] == n) for n in names}
    targets = dict(zip(names, fill_targets([sizes[n] for n in names], weights(names), 1.5 * total, 2)))
    taken = Counter()
    for r in got:
        own = sum(d["words"] for d in r["draws"])
        assert own <= 2 * r["size"] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        taken[r["source"]] += own
    assert all(taken[n] == round(targets[n]) for n in names)
    assert sorted(map(str, plan.collect())) == sorted(map(str, got))
    mix = mixed_documents(docs, plan)
    mixed = mix.collect()
    assert sum(size(r["text"]) for r in mixed) == pytest.approx(1.5 * total, rel=0.02)
    assert set(docs.columns) < set(mix.columns) and len({r["mix_shard"] for r in mixed}) > 5
    assert plan_mix(docs.limit(0), weights, 1.5, 2).count() == 0


def test_first_words_keep_the_spacing(spark):
    df = spark.createDataFrame([(" a  b\nc d", 3), ("a", 1), ("", 0)], "t string, n int")
    from pyspark.sql import functions as F
    assert [r[0] for r in df.select(first_words(F.col("t"), F.col("n"))).collect()] == [" a  b\nc", "a", ""]


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_top_k_equals_brute_force(spark, spread):
    rng = np.random.default_rng(9)
    vectors = np.floor(256 * rng.normal(size=(600, 16)) / 4 * np.exp(spread * rng.normal(size=(600, 1))))
    vectors[10:20] = vectors[9]
    vectors[20] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(700, None, "x"), (750, [None] * 16, "x")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>, score string")
    got = [tuple(r) for r in top_k(df.filter("vec_id % 50 = 0 or vec_id = 20"), df, 5).collect()]
    want = []
    for q in [*range(0, 600, 50), 20]:
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(got) == sorted(want)
    assert top_k(df.limit(0), df, 5).count() == 0
    assert top_k(df.filter("vec_id = 3"), df.filter("vec_id < 5"), 5).count() == 4
