"""How the tokens of two tokenizers correspond.

Both tokenizers cut the same bytes, A a byte-level one and B one of pieces.
Places where tokens of both end divide a text into groups; two tokens are linked
if their bytes overlap.  How often two ids are linked in the whole corpus tells
which id of A stands best for an id of B.

Most groups are one token of A and the token of B with the same bytes.  A table
computed in advance maps each id of A to that id of B, so such groups are counted
in one vector with an entry for each id of A.  Only the links of other groups are
counted pair by pair and shuffled.

Texts are encoded once.  Their token ids are stored, and both the corpus counts
and each document's figures are made from them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm.tokens import share_tokenizer
from tillbook.session import materialize

#: How byte-level tokenizers split a text before they join bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length is more than the fast encoder's stack can take.
LONG_SPACE = re.compile(r"\s{1000}")
#: Tokens, or characters of text, that are worked on at once; longer texts are
#: worked on alone.
SLICE = 250_000
#: Pairs of ids whose counts a task holds before it hands them on.
HELD_PAIRS = 1_000_000
#: Pairs with more than one in so many links are handed to every task.  There
#: are fewer than this number of them.
FREQUENT_PAIRS = 1_000_000

_COUNTS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    visible characters of Latin-1 for themselves, the other bytes in order for
    the characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens and the map between equal ones."""

    def __init__(self, a_file: str, b_file: str) -> None:
        self.a, self.b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True
        alphabet, vocab = byte_level_alphabet(), self.a.get_vocab()
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        spell = lambda token: token.encode() if token in special else bytes(alphabet[c] for c in token)
        self.a_bytes = [spell(t) for t in sorted(vocab, key=vocab.__getitem__)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.size_b = len(self.b_bytes)
        self.a_length, self.b_length = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))
        self.stored = np.dtype("<u2" if max(len(self.a_bytes), self.size_b) <= 1 << 16 else "<u4")
        ids = {p: i for i, p in reversed(list(enumerate(self.b_bytes)))}
        self.same = np.array([ids.get(p, -1) for p in self.a_bytes])
        # If ids follow the order of the merges, they are the ranks that the fast
        # encoder joins bytes by.
        with open(a_file, encoding="utf-8") as f:
            merges = json.load(f)["model"]["merges"]
        joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self.fast = tiktoken.Encoding("a", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            p: i for i, p in enumerate(self.a_bytes[:256 + len(merges)])}) if [
                vocab[t] for t in joined] == list(range(256, 256 + len(merges))) else None

    def _encode_a(self, text: str) -> list[int]:
        if self.fast is None or LONG_SPACE.search(text):
            return self.a.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """The ids of a space and the text by A and by B; none if the text is
        null or empty or a tokenizer changes it."""
        if not text:
            return b"", b""
        a, b, whole = self._encode_a(" " + text), self.b.encode(text), b" " + text.encode()
        if any(b"".join(map(table.__getitem__, ids)) != whole for table, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return b"", b""
        return np.array(a, dtype=self.stored).tobytes(), np.array(b, dtype=self.stored).tobytes()

    def ids(self, stored: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(stored), dtype=self.stored).astype(np.int64)

    @property
    def spelled(self) -> tuple[np.ndarray, ...]:
        """Every id of A with a comma or a bar after it, and of B with a comma or a semicolon."""
        ends = ((len(self.a_bytes), ",|"), (self.size_b, ",;"))
        return tuple(np.array([f"{i}{end}" for i in range(n)], dtype=object) for n, both in ends for end in both)


class Links:
    """The links and groups of texts laid end to end, in the order of the bytes.

    ``a``, ``b``: the linked ids; ``exact``: whether the identity map covers the
    link's group; ``ends``: whether a group ends with the link."""

    def __init__(self, pair: TokenizerPair, a: np.ndarray, b: np.ndarray) -> None:
        self.a_ends, self.b_ends = np.cumsum(pair.a_length[a]), np.cumsum(pair.b_length[b])
        size = int(self.a_ends[-1]) + 1 if len(a) else 1
        in_a, in_b = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
        in_a[self.a_ends] = in_b[self.b_ends] = True
        # A link lasts from one end of any token to the next.
        self.at = np.flatnonzero(in_a | in_b)
        end_a, end_b = in_a[self.at], in_b[self.at]
        self.a, self.b = a[np.cumsum(end_a) - end_a], b[np.cumsum(end_b) - end_b]
        self.ends = end_a & end_b
        alone = self.ends & np.concatenate(([True], self.ends[:-1]))[:len(self.ends)]
        self.exact = alone & (pair.same[self.a] == self.b)
        self.last_a, self.last_b = in_b[self.a_ends], in_a[self.b_ends]

    def spell(self, a: np.ndarray, b: np.ndarray, spelled: tuple[np.ndarray, ...]) -> np.ndarray:
        """The ids as text, each group's of A before its of B."""
        group_a, group_b = np.cumsum(self.last_a) - self.last_a, np.cumsum(self.last_b) - self.last_b
        groups = int(self.ends.sum())
        before_a, before_b = (np.concatenate(([0], np.cumsum(np.bincount(g, minlength=groups)))) for g in (group_a, group_b))
        out = np.empty(len(a) + len(b), dtype=object)
        out[np.arange(len(a)) + before_b[group_a]] = np.where(self.last_a, spelled[1][a], spelled[0][a])
        out[np.arange(len(b)) + before_a[group_b + 1]] = np.where(self.last_b, spelled[3][b], spelled[2][b])
        return out


@lru_cache(maxsize=1)
def _pair(a_file: str, b_file: str) -> TokenizerPair:
    """One pair per worker process."""
    return TokenizerPair(a_file, b_file)


def _slices(rows: pd.DataFrame, column: str, width: int = 1) -> Iterator[pd.DataFrame]:
    """The rows in parts of bounded size, by the length of a column's values."""
    part = rows[column].str.len().fillna(0).cumsum() // (SLICE * width)
    for _, some in rows.groupby(part, sort=False):
        yield some


def _summed(pairs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with the sum of its times."""
    keys, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(place, weights=np.concatenate(times), minlength=len(keys)).astype(np.int64)


def count_links(tokens: DataFrame, a_name: str, b_name: str) -> DataFrame:
    """``(pair, n)``: how many links of the corpus hold each pair of ids, as
    ``a * size_b + b``.  ``tokens``: the ids of every text, ``a`` and ``b``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = _pair(SparkFiles.get(a_name), SparkFiles.get(b_name))
        exact = np.zeros(len(pair.same), dtype=np.int64)
        keys, times, held = [], [], 0
        for batch in batches:
            for rows in _slices(batch, "a", pair.stored.itemsize):
                links = Links(pair, pair.ids(rows["a"]), pair.ids(rows["b"]))
                exact += np.bincount(links.a[links.exact], minlength=len(exact))
                other = ~links.exact
                found, n = np.unique(links.a[other] * pair.size_b + links.b[other], return_counts=True)
                keys.append(found)
                times.append(n)
                held += len(found)
                if held > HELD_PAIRS:
                    found, n = _summed(keys, times)
                    keys, times, held = [found], [n], len(found)
                    if held > HELD_PAIRS // 2:
                        yield pd.DataFrame({"pair": found, "n": n})
                        keys, times, held = [], [], 0
        seen = np.flatnonzero(exact)
        found, n = _summed([*keys, seen * pair.size_b + pair.same[seen]], [*times, exact[seen]])
        yield pd.DataFrame({"pair": found, "n": n})

    return tokens.select("a", "b").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, a_file: str, b_file: str,
                 groups: Callable[[Column], Column] = lambda spelled: spelled) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links; ``n_best``, the links whose pair
    is the most frequent one of its id of B, ties included; ``count_sum``, the
    sum over the links of their pair's count; and ``groups``, the ids of every
    group as ``a1,a2|b1;a3|b2,b3``.

    A space stands before each text.  Null and empty texts, and those that a
    tokenizer changes, have no tokens: zeros and an empty string.  Repeated rows
    count each time and give repeated results; other columns are ignored.
    ``a_file``, ``b_file``: tokenizer files on Spark's driver, for ``tokenizers``
    and ``sentencepiece``.  ``groups``: applied to the groups before rows are
    stored, for callers that need less than the whole string."""
    spark = docs.sparkSession
    a_name, b_name = share_tokenizer(spark, a_file), share_tokenizer(spark, b_file)
    size_b = SentencePieceProcessor(model_file=b_file).get_piece_size()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = _pair(SparkFiles.get(a_name), SparkFiles.get(b_name))
        for batch in batches:
            for rows in _slices(batch, "text"):
                a, b = zip(*map(pair.encode, rows["text"]))
                yield rows.drop(columns="text").assign(a=a, b=b)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = materialize(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
                         .mapInPandas(encode, f"doc_id {id_type}, row long, a binary, b binary"), "tokens")
    counts = materialize(count_links(tokens, a_name, b_name), "links")
    # One row for each id of B.
    highest = counts.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("n").alias("highest"))
    pairs = (counts.join(F.broadcast(highest), F.col("pair") % size_b == F.col("b"))
             .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = pairs.filter(F.col("n") * FREQUENT_PAIRS > total).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = _pair(SparkFiles.get(a_name), SparkFiles.get(b_name))
        spelled, (keys, times, best) = pair.spelled, shared.value
        keys = np.append(keys, np.iinfo(np.int64).max)  # no pair; keeps searches inside the array
        times, best = np.append(times, 0).astype(np.int64), np.append(best, False).astype(np.int64)
        find = lambda linked: (place := np.searchsorted(keys, linked), keys[place] == linked)
        # Where the pairs of the identity map stand, by id of A.
        own, own_known = find(np.arange(len(pair.same)) * pair.size_b + pair.same)
        for batch in batches:
            for rows in _slices(batch, "a", pair.stored.itemsize):
                a, b = pair.ids(rows["a"]), pair.ids(rows["b"])
                links = Links(pair, a, b)
                place, known = own[links.a], own_known[links.a]
                other = ~links.exact
                linked = links.a * pair.size_b + links.b
                place[other], known[other] = find(linked[other])
                # Texts end with these numbers of tokens, links and pieces of text.
                ends_a, ends_b = (np.cumsum(rows[c].str.len().to_numpy() // pair.stored.itemsize).astype(np.int64) for c in ("a", "b"))
                ends = np.searchsorted(links.at, np.concatenate(([0], links.a_ends))[ends_a], side="right")
                of_text = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends))])
                text = links.spell(a, b, spelled)
                cuts = np.concatenate(([0], ends_a + ends_b))
                rare = np.flatnonzero(~known)
                by_text = np.searchsorted(ends, rare, side="right")
                rare_ends = np.searchsorted(by_text, np.arange(len(rows) + 1))
                yield rows.drop(columns=["a", "b"]).assign(
                    n_a=np.diff(ends_a, prepend=0), n_b=np.diff(ends_b, prepend=0), n_groups=of_text(links.ends),
                    n_links=np.diff(ends, prepend=0), n_best=of_text(best[place] * known), count_sum=of_text(times[place] * known),
                    groups=["".join(text[i:j].tolist())[:-1] for i, j in zip(cuts, cuts[1:])],
                    rare=[linked[rare[i:j]] for i, j in zip(rare_ends, rare_ends[1:])])

    aligned = materialize(
        tokens.mapInPandas(align, f"doc_id {id_type}, row long, {_COUNTS}, groups string, rare array<long>")
        .withColumn("groups", groups(F.col("groups"))), "aligned")
    # A pair that is not frequent has few links, so none of these keys is hot.
    rest = (aligned.select("row", F.explode("rare").alias("pair")).join(pairs, "pair")
            .groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_sum")))
    return aligned.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups")
