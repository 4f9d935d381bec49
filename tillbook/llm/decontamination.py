"""Benchmark passages in a corpus, found in spite of small edits.

Texts are compared by their letters and digits, in small letters, with one
space between words.  A benchmark item may differ from its copy in a number of
characters, its error budget.  The item is split into one piece more than the
budget; a copy within the budget then holds at least one piece unchanged.  One
pass over each document finds all pieces of all items (Aho-Corasick), and
Myers' bit-parallel edit distance checks the whole item around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.rowkeys import row_key

WORD = re.compile(r"[^\W_]+")
_OTHER_SIGNS = re.compile(r"[^\w\x00-\x7f]+")
_ASCII_SIGNS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: One error is allowed for so many characters of an item.
CHARACTERS_PER_ERROR = 14
#: Items of fewer characters only match whole words, without any error.
LEAST_CHARACTERS = 25
#: Items are searched for in groups of so many characters, which bounds the
#: size of what is sent to each task.
GROUP_CHARACTERS = 4_000_000


def normalise(text: str | None) -> str:
    """Small letters and digits, one space between words."""
    low = (text or "").lower()
    if not low.isascii():
        low = _OTHER_SIGNS.sub(" ", low)
    return b" ".join(low.encode("utf-8", "replace").translate(_ASCII_SIGNS).split()).decode()


def _offsets(text: str, start: int, end: int) -> tuple[int, int]:
    """Where a span of the normalised text lies in the text itself."""
    at, first, last = 0, None, 0
    for m in WORD.finditer(text.lower()):
        size = m.end() - m.start()
        if first is None and start < at + size:
            first = m.start() + max(0, start - at)
        if at < end:
            last = m.start() + min(size, end - at)
        at += size + 1
        if at >= end:
            break
    return first or 0, last


@dataclass(frozen=True)
class _Item:
    """A benchmark item and the character masks of Myers' algorithm."""

    item_id: int
    text: str
    budget: int
    masks: dict[str, int]

    def best_match(self, window: str) -> tuple[int, int]:
        """The least edit distance between the item and any part of the
        window, and where that part ends."""
        size = len(self.text)
        top, all_ = 1 << (size - 1), (1 << size) - 1
        plus, minus, distance = all_, 0, size
        best, end = size, 0
        for i, ch in enumerate(window, 1):
            eq = self.masks.get(ch, 0)
            vertical = eq | minus
            diagonal = (((eq & plus) + plus) ^ plus) | eq
            up = minus | ~(diagonal | plus) & all_
            down = plus & diagonal
            distance += bool(up & top) - bool(down & top)
            up, down = up << 1 & all_, down << 1 & all_
            plus = down | ~(vertical | up) & all_
            minus = up & vertical
            if distance < best:
                best, end = distance, i
        return best, end


def _item(item_id: int, text: str) -> _Item:
    masks: dict[str, int] = {}
    for i, ch in enumerate(text):
        masks[ch] = masks.get(ch, 0) | 1 << i
    budget = len(text) // CHARACTERS_PER_ERROR if len(text) >= LEAST_CHARACTERS else 0
    return _Item(item_id, text, budget, masks)


class PassageFinder:
    """Finds a group of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [_item(k, text) for k, text in items]
        self.reversed = [_item(k, text[::-1]) for k, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, item in enumerate(self.items):
            cuts = [len(item.text) * i // (item.budget + 1) for i in range(item.budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(item.text[a:b], []).append((n, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Item, distance, start and end (code points of the text) of every
        copy within the item's budget; copies of one item don't overlap."""
        own = normalise(text)
        hits = sorted({(n, last + 1 - end) for last, places in self.pieces.iter(own)
                       for n, end in places}) if self.items else []
        out = []
        searched = (-1, 0)  # an item, and up to where its copies can't start any more
        for n, start in hits:
            item = self.items[n]
            if (n, start) < searched:
                continue
            after = start + len(item.text)
            if len(item.text) < LEAST_CHARACTERS and (own[max(0, start - 1):start] + own[after:after + 1]).strip():
                continue
            low, high = max(0, start - item.budget), start + len(item.text) + item.budget
            distance, end = item.best_match(own[low:high])
            if distance <= item.budget:
                end += low
                back = own[max(0, end - len(item.text) - item.budget):end][::-1]
                begin = end - self.reversed[n].best_match(back)[1]
                out.append((item.item_id, distance, *_offsets(text, begin, end)))
                searched = (n, end)
        return out


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per copy of a benchmark item in a document: ``doc_id``,
    ``item_id``, ``distance``, the copy's ``start`` and ``end`` in the text, and
    the document's ``row_key``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Null and empty items and texts match nothing; short items match
    whole words only.  Items with equal text are reported under their smallest
    id; repeated documents are reported each.  Other columns only count for the
    key.

    Items are grouped by size, and the documents are searched once for each
    group, so that a benchmark of any size fits into the tasks."""
    letters = F.udf(lambda text: normalise(text), "string")
    items = (benchmark.select("item_id", letters("text").alias("t"))
             .filter("t <> ''")
             .groupBy("t").agg(F.min("item_id").alias("item_id")))
    size = items.agg(F.sum(F.length("t"))).first()[0] or 0
    groups = -(-size // GROUP_CHARACTERS)
    schema = "doc_id long, item_id long, distance int, start int, end int, row_key string"
    texts = docs.select(F.col("doc_id").cast("long"), "text", row_key(docs).alias("row_key"))

    def search(group: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("t"), F.lit(groups)) == group)
        rows = sorted((r["item_id"], r["t"]) for r in own.collect())

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = PassageFinder(rows)
            for batch in batches:
                found = [(i, *hit, key) for i, text, key in zip(batch["doc_id"], batch["text"], batch["row_key"])
                         for hit in finder.find(text)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "distance", "start", "end", "row_key"])

        return texts.mapInPandas(find, schema)

    return reduce(DataFrame.union, map(search, range(groups)),
                  docs.sparkSession.createDataFrame([], schema))


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all columns."""
    found = leaks.select(F.col("row_key").alias("__leaked")).distinct()
    return docs.join(found, row_key(docs) == F.col("__leaked"), "left_anti")
