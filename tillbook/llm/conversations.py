"""Repairs the role structure of conversations.

A sound conversation follows a grammar: perhaps a system turn, then pairs of a
user's and an assistant's turn.  The repair reads a conversation's turns like a
generalised LR parser, with a stack for every way to read them so far.  Stacks
share their lower parts, and those with equal tops merge into the cheapest, so
there is never more than one for each state of the grammar.

Besides keeping a turn, the parser can change its role, delete it or insert an
empty turn, at a price.  Among repairs of equal price the one whose edits, spelled
as letters, come first in ASCII order wins.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The states after each role's initial.  ``start`` and ``a`` can end a conversation.
NEXT = {"start": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = ("start", "a")
#: Roles that a repair can give to a turn.
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICES = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn that stays adds to the price.
TRUNCATED_PRICE = 1

_SPACES = " \t\n\x0b\x0c\r"


class Top(NamedTuple):
    """The top of a stack: its price so far, and the place of its edits among
    those of all stacks in ASCII order."""

    price: int
    rank: int
    state: str


class Link(NamedTuple):
    """How a top came about: the place of the top below it, the roles of turns
    inserted in between, the edit, and the role given to the turn if any."""

    below: int
    inserted: str
    edit: str
    role: str


def _inserting(tops: tuple[Top, ...]) -> list[tuple[int, int, str, str, int, str]]:
    """Every (price, rank, edits, state, place of the top, roles) that insertions lead to."""
    best: dict[str, tuple] = {}
    todo = [(t.price, t.rank, "", t.state, i, "") for i, t in enumerate(tops)]
    while todo:
        reach = todo.pop()
        price, rank, edits, state, i, roles = reach
        if state in best and best[state] <= reach:
            continue
        best[state] = reach
        todo += [(price + PRICES[INSERT], rank, edits + INSERT, after, i, roles + role)
                 for role, after in NEXT[state].items() if role in ROLES]
    return list(best.values())


@lru_cache(maxsize=100_000)
def _read(tops: tuple[Top, ...], initial: str, fault: str) -> tuple[int, tuple[Top, ...], tuple[Link, ...]]:
    """The tops after one more turn, with prices from the lowest one, which is
    returned first.  Every stack's edits now end in one for this turn, so none
    is the beginning of another's, and their order can't change later."""
    best: dict[str, tuple] = {}

    def offer(reach: tuple, edit: str, state: str, role: str = "") -> None:
        price, rank, edits, _, i, roles = reach
        price += PRICES[edit] + (TRUNCATED_PRICE if fault == "truncated" and edit != DELETE else 0)
        new = (price, rank, edits + edit, Link(i, roles, edit, role))
        if state not in best or new < best[state]:
            best[state] = new

    for reach in _inserting(tops):
        state = reach[3]
        offer(reach, DELETE, state)
        if fault in ("", "truncated"):
            if initial in NEXT[state]:
                offer(reach, KEEP, NEXT[state][initial])
            for role, after in NEXT[state].items():
                if role in ROLES:
                    offer(reach, REROLE, after, role)
    order = sorted({v[1:3] for v in best.values()})
    least = min(v[0] for v in best.values())
    return (least, tuple(Top(v[0] - least, order.index(v[1:3]), s) for s, v in best.items()),
            tuple(v[3] for v in best.values()))


def repair_turns(turns: list[tuple[str, str]]) -> tuple[int, list[tuple[str, str | None, int | None]]]:
    """The cheapest repair of (role's initial, fault) pairs, the fault being
    ``blank``, ``duplicate``, ``truncated`` or empty: its price, and the edits in
    order as (edit, new role, place of the turn)."""
    tops: tuple[Top, ...] = (Top(0, 0, "start"),)
    links, total = [], 0
    for initial, fault in turns:
        least, tops, link = _read(tops, initial, fault)
        total += least
        links.append(link)
    price, _, _, _, at, roles = min(r for r in _inserting(tops) if r[3] in ENDS)
    edits = [(INSERT, ROLES[r], None) for r in reversed(roles)]
    for place in range(len(turns) - 1, -1, -1):
        link = links[place][at]
        edits.append((link.edit, ROLES.get(link.role), place))
        edits += [(INSERT, ROLES[r], None) for r in reversed(link.inserted)]
        at = link.below
    return total + price, edits[::-1]


def cheapest_repair(initials: Column, faults: Column) -> Column:
    """``repair_turns`` for each row's arrays: a struct of ``price`` and ``edits``."""

    @F.pandas_udf("price long, edits array<struct<edit:string,role:string,place:int>>")
    def repair(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        found = [repair_turns(list(zip(i, f))) for i, f in zip(initials, faults)]
        return pd.DataFrame({"price": [p for p, _ in found],
                             "edits": [[dict(zip(("edit", "role", "place"), e)) for e in edits] for _, edits in found]})

    return repair(initials, faults)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``rows`` (``conv_id``, ``turn``, ``role``,
    ``text``), with what was wrong and the repaired turns.

    * ``gaps``: turn numbers missing between the lowest and the highest;
    * ``blank``, ``duplicate`` (role and text of an earlier turn) and
      ``truncated`` (no full stop, question or exclamation mark at the end):
      turns by their first fault;
    * ``illegal``: neighbours whose roles can't follow each other;
    * ``cost`` and ``audit``, the price and the edits' letters (Keep, Rerole,
      Delete, Insert) of the cheapest repair.  Blank and duplicate turns must go;
    * ``repaired``: the turns afterwards, (role, text).

    Turns are read by their number, nulls first, ties by role and text.  A null
    role or text counts as one space, a null ``conv_id`` as one conversation.
    Repeated rows are duplicates; other columns are ignored.  A conversation is
    one record and must fit into a row."""
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"),
                       *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    end = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise(""))
    # The rows meet by conversation once; the window above then only sorts.
    turns = (rows.repartition("conv_id").withColumn("copy", earlier)
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
                 F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", "copy", fault.alias("fault"))))
                 .alias("turns")))
    each = lambda name: F.col("turns")[name]
    numbers = F.array_compact(F.array_distinct(each("turn")))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    read = turns.select("conv_id", "turns", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                        F.transform(each("role"), lambda r: F.left(r, F.lit(1))).alias("initials"))
    read = read.withColumn("r", cheapest_repair(F.col("initials"), each("fault")))
    number = lambda items, keep: F.size(F.filter(items, keep)).cast("long")
    faulty = lambda kind: number(each("fault"), lambda f: f == kind).alias(kind)
    pairs = F.zip_with(F.slice("initials", F.lit(1), F.size("initials") - 1), F.slice("initials", F.lit(2), F.size("initials")),
                       lambda a, b: F.concat(a, b))
    return read.select(
        "conv_id", "gaps", *map(faulty, ("blank", "duplicate", "truncated")),
        number(pairs, lambda p: ~p.isin("su", "ua", "au")).alias("illegal"),
        F.col("r.price").alias("cost"), F.array_join(F.col("r.edits.edit"), "").alias("audit"),
        _after("turns", F.col("r.edits")).alias("repaired"))


def _after(turns: str, edits: Column) -> Column:
    """The turns that the edits leave."""
    old = lambda e, name: F.get(F.col(turns), e["place"])[name]
    return F.transform(F.filter(edits, lambda e: e["edit"] != DELETE), lambda e: F.struct(
        F.when(e["edit"] == KEEP, old(e, "role")).otherwise(e["role"]).alias("role"),
        F.when(e["edit"] == INSERT, "").otherwise(old(e, "text")).alias("text")))
