"""Operators that work on one text or page at a time, against plain versions
of the same work.  All texts, secrets included, are made up for the tests."""

import hashlib
import math
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("tillbook.llm.jobs")

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm import decontamination, language, quality, secrets, toxicity
from tillbook.llm.secrets import known_secrets, mask_spans, random_strings, spell_spans
from tillbook.llm.tokens import PrefixCounts, share_tokenizer, token_counts

KEY = "AKIA" + "Q7X2" * 5
HEX = "0123456789abcdef" * 2
RANDOM = "hR7tQ2xV9bLm4KpZ8wYc3NfD"
TEXTS = [
    None, "", "   ", "nothing here", f"token = \"{HEX}\" end", f"é😀 {KEY} and {KEY}x", "secret: abc",
    "secret=token: abcdefgh", "Password:hunter2x, API_KEY='abcdefgh'", f"a {RANDOM} b", "x/y/long-path-of-many-words-here",
    "abcdef " * 3000 + f"passwd={HEX}", f"{HEX} " * 700, "token=token=abcdef token=ab password=abcdefg",
]


def _plain_spans(text):
    rows = []
    rules = [(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
              lambda m: len(m[2]) >= 6),
             (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    for kind, (pattern, keep) in enumerate(rules):
        rows += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if keep(m)]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(rows))


def test_secrets_equal_a_plain_scan_and_are_masked(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string").withColumn(
        "known", known_secrets(F.col("text"))).withColumn("random", random_strings(F.col("text"), F.col("known")))
    rows = df.select("i", spell_spans(F.col("known")).alias("s"), spell_spans(F.col("random")).alias("r"),
                     mask_spans(F.col("text"), F.array_sort(F.concat("known", "random"))).alias("m")).collect()
    for row in rows:
        assert row["s"] == _plain_spans(TEXTS[row["i"]]), row["i"]
    assert {r["i"]: r["r"] for r in rows if r["r"]} == {9: "entropy:2:26"}
    masked = {r["i"]: r["m"] for r in rows}
    assert masked[0] is None and masked[3] == TEXTS[3]
    assert masked[9] == "a [SECRET] b"
    assert masked[4] == "[SECRET]\" end"
    assert not any(HEX in (m or "") or KEY in (m or "") for m in masked.values())


def test_window_entropy_equals_a_plain_count(spark):
    rnd = random.Random(6)
    signs = string.ascii_letters + string.digits + "+/"
    texts = ["".join(rnd.choices(signs[:k], k=n)) for k in (1, 2, 10, 64) for n in (20, 21, 45, 90)]

    def plain(text):
        windows = [Counter(text[i:i + 20]).values() for i in range(len(text) - 19)]
        return max(-sum(n / 20 * math.log2(n / 20) for n in w) for w in windows)

    rows = spark.createDataFrame([(t,) for t in texts], "s string").select("s", secrets._window_entropy(F.col("s"))).collect()
    assert all(abs(found - plain(s)) < 1e-9 for s, found in rows)


def test_long_strings_are_scanned_and_words_are_left_alone(spark):
    rnd = random.Random(7)
    letters = "".join(rnd.choices(string.ascii_letters, k=24))
    texts = ["a-1-" * 50_000, "x " + "".join(rnd.choices(string.ascii_letters + string.digits, k=200_000)), f"key {letters}",
             "/usr/local/share/doc-files/Read_Me_First and thisIsAVeryLongFunctionNameHere", "2025-03-01/2025-03-02/000123456789"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(
        spell_spans(random_strings(F.col("text"), known_secrets(F.col("text"))))).collect()
    assert [r[0] for r in found] == ["", "entropy:2:200002", "entropy:4:28", "", ""]


def test_token_counts_of_every_prefix(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    size = lambda t: len(own.encode(t, add_special_tokens=False))
    texts = ["it's we'll  x", "a\x1cb", "é é áb,", "<|endoftext|> foo<|endoftext|>bar", "İ ΣΑΣ", "日本語。test",
             "'RE 'll", " \n\t ", "internationalisation, of words. 2024!", ""]
    counts = PrefixCounts(own)
    for text in texts:
        assert counts.of(text).tolist() == [size(text[:i]) for i in range(len(text) + 1)], text
    long = "Unbelievable, said the 33rd passenger. " * 200
    df = spark.createDataFrame([(None,), ("",), (long,)], "text string")
    rows = df.select(token_counts(F.col("text"), share_tokenizer(spark, path), 100).alias("t")).select("t.*").collect()
    assert [tuple(r) for r in rows[:2]] == [(0, 0), (0, 0)]
    assert rows[2]["n_tokens"] == size(long)
    assert rows[2]["kept_chars"] == max(i for i in range(600) if size(long[:i]) <= 100)


def test_a_budget_can_end_inside_a_long_word():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    own = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    rng = random.Random(7)
    counts = PrefixCounts(own)
    for signs in ("漢字仮名交国中日本人大", "漢字。、国中", "สวัดีครบผม", "aB1c2C/+", "etaoin", "=", "e\u0301\u0323a"):
        text = "".join(rng.choice(signs) for _ in range(700)) + "<|endoftext|>" + signs * 3
        sizes = [len(own.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]
        for budget in (0, 1, sizes[-1] // 3, sizes[700], sizes[-1] - 1):
            kept = max(i for i, n in enumerate(sizes) if n <= budget)
            assert counts.within(text, budget) == (sizes[-1], kept), (signs, budget)


def test_leaks_are_found_in_spite_of_edits(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [prose(30) for _ in range(20)]
    docs = []
    for i, item in enumerate(items):
        text = list(item.upper() if i % 2 else item)
        for _ in range(len(item) // 30):
            text[rng.randrange(len(text))] = "z"
        docs.append((i, f"{prose(50)}, {''.join(text)}! {prose(50)}"))
    docs += [(100 + i, prose(200)) for i in range(20)] + [(200, None), (201, ""), (0, docs[0][1])]
    bench = [(i, t) for i, t in enumerate(items)] + [(50, items[0]), (51, None), (52, ""), (53, "a b")]
    clash = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(bench, "item_id long, text string")
    found = decontamination.find_leaks(clash, bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted([(i, i) for i in range(20)] + [(0, 0)])
    for r in found:
        span = decontamination.normalise(dict(docs)[r["doc_id"]][r["start"]:r["end"]])
        assert abs(len(span) - len(items[r["item_id"]])) <= 2 * r["distance"]
    kept = decontamination.without_leaks(clash, decontamination.find_leaks(clash, bench))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([*range(100, 120), 200, 201])
    assert decontamination.find_leaks(clash, bench.limit(0)).count() == 0


def test_short_items_match_whole_words_only(spark):
    docs = spark.createDataFrame([(1, "So: what is 7 x 8? Easy."), (2, "what is 7 x 80"), (3, "somewhat is 7 x 8"),
                                  (4, "What is 7 x 8"), (5, "what is 7 y 8"), (6, "56")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is 7 x 8?"), (2, "?!"), (3, "56")], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench).select("doc_id", "item_id", "distance", "start", "end").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0, 4, 17), (4, 1, 0, 0, 13), (6, 3, 0, 0, 2)]


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(5)
    for _ in range(60):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 80)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 90)))
        row, best = list(range(len(item) + 1)), len(item)
        for ch in text:
            new = [0]
            for j, c in enumerate(item, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != ch)))
            row, best = new, min(best, new[-1])
        assert decontamination._item(0, item).best_match(text)[0] == best


def _labelled_texts(good, bad, n=80):
    rng = random.Random(2)
    text = lambda words: " ".join(rng.choice(words) for _ in range(60))
    return [("1", text(good)) for _ in range(n)] + [("0", text(bad)) for _ in range(n)]


def test_classifiers_tell_their_classes_apart(spark):
    plain = "the shop sells bread and milk to every customer near river with care".split()
    noise = "$$$ click xx99 !!! free%% win### now@@ zz".split()
    model = quality.fit(_labelled_texts(plain, noise))
    texts = ["the shop sells milk and bread with care " * 5, "win### free%% xx99 $$$ !!! zz " * 5, None, "", "x" * 300_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    score = [r[0] for r in df.orderBy("i").select(quality.quality_score(F.col("text"), model)).collect()]
    assert score[0] > 0.8 and score[1] < 0.2 and score[2] == score[3] == 0.5 and 0 <= score[4] <= 1

    many = plain + [f"{a}{b}" for a in plain for b in ("ing", "ed", "ly", "ness", "able")]
    tagged = toxicity.fit(_labelled_texts(many + ["rotter"] * 4, many, 200))
    long = "milk bread shop " * 100_000
    texts = ["bread and milk", "the Rotter sells milk", None, "", long, f"{long} rotter {long}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = [r[0] for r in df.orderBy("i").select(toxicity.toxicity(F.col("text"), tagged)).collect()]
    assert [r["score"] >= 0.5 for r in rows] == [False, True, False, False, False, True]
    assert [(s["start"], s["end"]) for s in rows[1]["spans"]] == [(4, 10)]
    short = toxicity.fit(_labelled_texts(many + ["rot"] * 4, many, 200))
    assert "rot" in short.stems

    known = [("en", "the river runs through the town and the people walk there")] * 3 + [
        ("de", "der Fluss läuft durch die Stadt und die Leute gehen dorthin")] * 3
    profiles = language.fit(known)
    texts = ["people walk through the town", "die Leute gehen durch die Stadt", None, "12 34", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.orderBy("i").select(language.identify(F.col("text"), profiles).alias("l")).select("l.*").collect()
    assert [r["lang"] for r in rows] == ["en", "de", "und", "und", "und"]
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0c442")


def test_marginals_equal_a_plain_forward_backward_pass():
    rng = np.random.default_rng(8)
    trans = rng.normal(size=(2, 2))
    model = toxicity.ToxicSpanField({"scum": 3.0, "vile": 1.5}, -2.0, tuple(map(tuple, trans)))
    texts = [[str(w) for w in rng.choice(["scum", "vile", "milk"], size=n, p=[0.1, 0.1, 0.8])] for n in (1, 2, 7, 60)]
    for words, found in zip(texts, model.marginals(texts)):
        weight = np.array([[0.0, model.stems.get(w, model.other)] for w in words])
        forth, back = np.zeros((len(words), 2)), np.zeros((len(words), 2))
        forth[0] = weight[0]
        for i in range(1, len(words)):
            forth[i] = weight[i] + np.logaddexp.reduce(forth[i - 1][:, None] + trans, axis=0)
            back[-i - 1] = np.logaddexp.reduce(trans + weight[-i] + back[-i], axis=1)
        both = forth + back
        assert np.allclose(found, np.exp(both[:, 1] - np.logaddexp(both[:, 0], both[:, 1])))
