"""Conversation repair, host rules and token alignment against plain versions of
the same work.  All turns and texts are made up for the tests."""

import heapq
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("tillbook.llm.jobs")

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm import alignment
from tillbook.llm.conversations import repair_conversations, repair_turns
from tillbook.llm.hosts import host_rates, judge_hosts, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Price and letters of the cheapest repair: a search over all edits."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        price, edits, at, last = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return price, edits
        steps = [(2, "I", 0, r) for r in "ua" if r in FOLLOWS[last]]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((3, "D", 1, last))
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                steps += [(2 + more, "R", 1, r) for r in "ua" if r in FOLLOWS[last]]
                steps += [(more, "K", 1, initial)] * (initial in ("s", "u", "a") and initial in FOLLOWS[last])
        for cost, edit, moved, role in steps:
            heapq.heappush(queue, (price + cost, edits + edit, at + moved, role))


def test_repairs_are_the_cheapest_and_first_in_order():
    rnd = random.Random(3)
    for _ in range(3000):
        turns = [(rnd.choice("suauax "), rnd.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(rnd.randint(0, 9))]
        price, edits = repair_turns(turns)
        assert (price, "".join(e for e, _, _ in edits)) == cheapest(turns), turns


def test_a_very_long_conversation_is_repaired_in_one_pass():
    price, edits = repair_turns([("u", ""), ("a", "")] * 100_000 + [("u", "")])
    assert price == 2 and len(edits) == 200_002 and edits[-1] == ("I", "assistant", None)


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Well"),
            (2, None, None, None), (2, None, "user", " \n"), (3, 5, "assistant", "Yes!"), (None, 1, "user", "Who?")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r["conv_id"]: r for r in repair_conversations(df).collect()}
    first = got[1]
    assert (first["gaps"], first["blank"], first["duplicate"], first["truncated"], first["illegal"]) == (2, 0, 1, 1, 1)
    assert (first["cost"], first["audit"]) == (4, "KKDK")
    assert [tuple(t) for t in first["repaired"]] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Well")]
    assert (got[2]["blank"], got[2]["audit"], got[2]["repaired"], got[2]["gaps"]) == (2, "DD", [], 0)
    assert [tuple(t) for t in got[3]["repaired"]] == [("user", ""), ("assistant", "Yes!")]
    assert [tuple(t) for t in got[None]["repaired"]] == [("user", "Who?"), ("assistant", "")]
    assert repair_conversations(df.limit(0)).collect() == []


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    uses = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if uses[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_measures_equal_a_plain_count(spark):
    rnd = random.Random(4)
    texts = [None, "", " \x0b\x0c ", "a b c d e", "a b c d e a b c d e", "a " * 30, "x\n\n x\nx\n \n\r", "é😀 # <b>|", "a\x85b c"]
    texts += ["".join(rnd.choices("ab \n", k=rnd.randint(0, 200))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "n_words int, text string").toDF("i", "text")
    for r in measure(df).collect():
        assert tuple(r)[1:] == plain_measures(texts[r["i"]]), texts[r["i"]]


def test_a_bad_host_takes_its_good_documents_with_it(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [("bad", "short")] * 90 + [("bad", good)] * 10 + [(f"h{i}", good) for i in range(200)] + [(None, good), (None, "x")]
    rows += [("mixed", good)] * 95 + [("mixed", "x")] * 5 + [("new", "x")]
    df = spark.createDataFrame([(h, t, 1) for h, t in rows], "site string, text string, host string")
    kept = Counter((r["site"], r["base_failed"], r["kept"]) for r in judge_hosts(df, "site").collect())
    assert kept[("bad", False, False)] == 10 and kept[("bad", True, False)] == 90
    assert kept[("mixed", False, True)] == 95 and kept[(None, False, True)] == 1 and kept[(None, True, False)] == 1
    assert sum(n for (site, _, ok), n in kept.items() if ok and site and site[0] == "h") == 200
    assert judge_hosts(df.limit(0), "site").collect() == []


def test_rates_of_small_hosts_are_drawn_to_the_common_rate(spark):
    rows = [(h, i < failed) for h, n, failed in [(1, 1000, 900), (2, 1000, 50), (3, 1, 1), (4, 1000, 60)] for i in range(n)]
    rates = {r["host"]: r["rate"] for r in host_rates(spark.createDataFrame(rows, "host long, base_failed boolean")).collect()}
    assert abs(rates[1] - 0.9) < 0.01 and abs(rates[2] - 0.05) < 0.01
    assert sum(failed for _, failed in rows) / len(rows) < rates[3] < 1


def plain_alignment(texts, a_file, b_file):
    a_tok, b_tok = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_tok.encode_special_tokens = True
    known = alignment.TokenizerPair(a_file, b_file)
    found, uses = [], Counter()
    for text in texts:
        a = a_tok.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tok.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if any(b"".join(table[t] for t in ids) != whole for table, ids in ((known.a_bytes, a), (known.b_bytes, b))):
            found.append(None)
            continue
        ends = [np.cumsum([len(table[t]) for t in ids]) for table, ids in ((known.a_bytes, a), (known.b_bytes, b))]
        cuts = np.union1d(*ends)
        links = [(a[i], b[j]) for i, j in zip(*(np.searchsorted(e, cuts) for e in ends))]
        uses.update(links)
        spelled, x, y = [], 0, 0
        for cut in np.intersect1d(*ends):
            i, j = (int(np.searchsorted(e, cut)) + 1 for e in ends)
            spelled.append(",".join(map(str, a[x:i])) + "|" + ",".join(map(str, b[y:j])))
            x, y = i, j
        found.append((len(a), len(b), len(spelled), links, ";".join(spelled)))
    most = Counter()
    for (_, b), n in uses.items():
        most[b] = max(most[b], n)
    return [(0,) * 6 + ("",) if f is None else
            (*f[:3], len(f[3]), sum(uses[p] == most[p[1]] for p in f[3]), sum(uses[p] for p in f[3]), f[4]) for f in found]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 30])
def test_alignment_equals_one_of_whole_texts(spark, monkeypatch, frequent):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    files = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    rnd = random.Random(5)
    texts = [None, "", " ", "  two  spaces ", "<|endoftext|> <s> </s> <0x41>", "x▁y z", "é é ﬁ ́ ́b", "日本語 のテキスト", "🙂 🙂🙂 a",
             "tab\tq\r\n w", "don't 12 345's", " \x1c a \x1c b", "a b　c", "A" * 300 + " B", " " * 50 + "k", "﻿a", "same", "same"]
    texts += ["".join(rnd.choices("ab é\n\t  .,'s1 ▁日🙂́<>|", k=rnd.randint(1, 30))) for _ in range(200)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row long").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokens(df, *files).collect()}
    assert [got[i] for i in range(len(texts))] == plain_alignment(texts, *files)
