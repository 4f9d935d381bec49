"""Toxic spans from a linear-chain conditional random field.

Every token is either clean (0) or toxic (1).  The field has a weight for each
known toxic stem, a weight for all other words, and a weight for each pair of
neighbouring states.  Forward-backward sums give every token's probability of
being toxic; a document's score is the probability that at least one of its
tokens is, and runs of likely toxic tokens are its offending spans.

Training needs labelled tokens.  Where only whole documents are labelled,
``label_tokens`` marks, in the toxic ones, the words whose stem hardly ever
occurs in clean documents.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
TOKEN = re.compile(r"\S+")
#: Stems are at least this long.
LEAST_STEM = 4
#: Tokens with at least this probability belong to a reported span.
SPAN_PROBABILITY = 0.5
#: Words whose weight a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000


def tokens(text: str | None) -> list[str]:
    """The white-space separated words of a text, in small letters."""
    return (text or "").lower().split()


def _stems(word: str) -> list[str]:
    """The beginnings of a word's letter runs that can be a toxic stem.  A short
    run is only a stem as a whole."""
    return [run[:n] for run in LETTERS.findall(word) for n in range(min(LEAST_STEM, len(run)), len(run) + 1)]


def label_tokens(rows: list[tuple[str, str]],
                 least_share: float = 0.9) -> tuple[set[str], list[tuple[list[str], np.ndarray]]]:
    """Toxic stems and token labels, from document labels ("1" toxic, "0"
    clean).  A stem is toxic if nearly all its uses are in toxic documents,
    and there are too many of them for chance.  Uses after the same word
    count once, so that copied documents are no evidence."""
    parsed = [(label == "1", tokens(text)) for label, text in rows]
    uses: tuple[dict, dict] = (defaultdict(set), defaultdict(set))
    size = [1, 1]
    for toxic, words in parsed:
        size[toxic] += len(words)
        for before, word in set(zip(["", *words], words)):
            for stem in _stems(word):
                uses[toxic][stem].add(before)
    chance = size[True] / (size[True] + size[False])
    enough = math.log(10 * (len(uses[True]) + 1)) / -math.log(chance)
    count = {s: len(v) for s, v in uses[True].items() if len(v) >= enough
             and len(v) >= least_share * (len(v) + len(uses[False].get(s, ())))}
    # Of stems that extend each other, keep the longest that covers the same uses.
    longer = defaultdict(int)
    for stem, n in count.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    stems = {s for s, n in count.items() if longer[s] < 0.9 * n
             and not any(s[:k] in count and longer[s[:k]] < 0.9 * count[s[:k]]
                         for k in range(LEAST_STEM, len(s)))}
    return stems, [(words, np.array([toxic and bool(stems.intersection(_stems(w))) for w in words],
                                    dtype=np.int8)) for toxic, words in parsed]


def _chain(unary: np.ndarray, starts: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over texts laid end to end.

    ``unary``: each token's log weight of being toxic; ``starts``: True where
    a text begins; ``trans``: log weights [from, to].  Returns every token's
    toxic probability and the expected number of each pair of neighbouring
    states.

    Messages are kept as odds, toxic to clean.  One step maps odds r to
    e * (m01 + m11 r) / (m00 + m10 r), so a run of steps is a 2x2 matrix.  The
    tokens are laid out in columns: the columns' matrices carry the odds from
    column to column, and then all columns advance together."""
    n = len(unary)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    (m00, m01), (m10, m11) = np.exp(trans)
    width = max(1, int(np.sqrt(n)))
    height = -(-n // width)
    pad = width * height - n
    e = np.exp(np.concatenate((unary, np.zeros(pad)))).reshape(width, height).T.copy()
    first = np.concatenate((starts, np.ones(pad, dtype=bool))).reshape(width, height).T.copy()
    last = np.concatenate((starts[1:], np.ones(pad + 1, dtype=bool))).reshape(width, height).T.copy()

    def carry(rows: range, cut: np.ndarray, forward: bool) -> np.ndarray:
        """The odds that enter each column; a cut resets them."""
        a, b, c, d = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)  # (a r + b) / (c r + d)
        for t in rows:
            if forward:  # r -> e (m01 + m11 r) / (m00 + m10 r)
                a, b, c, d = e[t] * (m01 * c + m11 * a), e[t] * (m01 * d + m11 * b), m00 * c + m10 * a, m00 * d + m10 * b
                a, b, c, d = (np.where(cut[t], x, y) for x, y in ((0.0, a), (e[t], b), (0.0, c), (1.0, d)))
            else:  # r -> (m10 + m11 e r) / (m00 + m01 e r)
                a, b, c, d = (np.where(cut[t], x, y) for x, y in ((0.0, a), (1.0, b), (0.0, c), (1.0, d)))
                a, b, c, d = m10 * c + m11 * e[t] * a, m10 * d + m11 * e[t] * b, m00 * c + m01 * e[t] * a, m00 * d + m01 * e[t] * b
            scale = a + b + c + d
            a, b, c, d = a / scale, b / scale, c / scale, d / scale
        enter = np.ones(width)
        order = range(width) if forward else range(width - 1, -1, -1)
        r = 1.0
        for k in order:
            enter[k] = r
            r = (a[k] * r + b[k]) / (c[k] * r + d[k])
        return enter

    before, forth, back = np.empty_like(e), np.empty_like(e), np.empty_like(e)
    r = carry(range(height), first, True)
    for t in range(height):
        before[t] = r
        r = np.where(first[t], e[t], e[t] * (m01 + m11 * r) / (m00 + m10 * r))
        forth[t] = r
    r = carry(range(height - 1, -1, -1), last, False)
    for t in range(height - 1, -1, -1):
        r = np.where(last[t], 1.0, r)
        back[t] = r
        r = (m10 + m11 * e[t] * r) / (m00 + m01 * e[t] * r)
    odds = forth * back
    toxic = (odds / (1.0 + odds)).T.ravel()[:n]
    follow = ~first
    f, x, g = before[follow], e[follow], back[follow]
    cells = np.stack((np.full_like(f, m00), m01 * x * g, m10 * f, m11 * f * x * g))
    return toxic, (cells / cells.sum(axis=0)).sum(axis=1).reshape(2, 2)


class _Weights(dict):
    """The weight of every word seen so far."""

    def __init__(self, stems: dict[str, float], other: float) -> None:
        super().__init__()
        self.stems, self.other = stems, other

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        weight = max((self.stems[s] for s in _stems(word) if s in self.stems), default=self.other)
        self[word] = weight
        return weight


@dataclass(frozen=True)
class ToxicSpanField:
    """Weights of the toxic state by stem, the weight of all other words, and
    the weights of neighbouring states."""

    stems: dict[str, float]
    other: float
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def weights(self) -> _Weights:
        return _Weights(self.stems, self.other)

    def marginals(self, texts: list[list[str]], weights: _Weights | None = None) -> list[np.ndarray]:
        """Each token's probability of being toxic, text by text."""
        weights = self.weights() if weights is None else weights
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(lengths)
        unary = np.fromiter(map(weights.__getitem__, chain.from_iterable(texts)), dtype=float,
                            count=int(lengths.sum()))
        starts = np.zeros(len(unary), dtype=bool)
        starts[(ends - lengths)[lengths > 0]] = True
        toxic = _chain(unary, starts, np.array(self.transitions))[0]
        return np.split(toxic, ends[:-1]) if texts else []


def fit(rows: list[tuple[str, str]], chain_rows: int = 300, steps: int = 80,
        rate: float = 0.3, ridge: float = 1e-3) -> ToxicSpanField:
    """Fit on (label, text) pairs.  All rows decide which stems are toxic; the
    field's weights come from at most ``chain_rows`` rows of each label, by
    maximum likelihood, in gradient steps whose size adapts to each weight."""
    stems, labelled = label_tokens(rows)
    if not stems:
        return ToxicSpanField({}, -12.0, ((0.0, 0.0), (0.0, 0.0)))
    sides = [[x for (label, _), x in zip(rows, labelled) if (label == "1") == side and len(x[0])]
             for side in (True, False)]
    used = sides[0][:chain_rows] + sides[1][:chain_rows]
    known = sorted(stems)
    index = _Weights({s: i + 1 for i, s in enumerate(known)}, 0)
    ids = np.fromiter((index[w] for words, _ in used for w in words), dtype=np.int64)
    s = np.concatenate([labels for _, labels in used]).astype(int)
    starts = np.zeros(len(ids), dtype=bool)
    starts[np.cumsum([0] + [len(words) for words, _ in used[:-1]])] = True
    observed = np.bincount(ids, weights=s, minlength=len(known) + 1)
    inner = ~starts[1:]
    seen_pairs = np.bincount((2 * s[:-1] + s[1:])[inner], minlength=4).reshape(2, 2)
    w, trans = np.zeros(len(known) + 1), np.zeros((2, 2))
    w[0] = -5.0
    square_w, square_t = np.zeros_like(w), np.zeros_like(trans)
    for _ in range(steps):
        toxic, pairs = _chain(w[ids], starts, trans)
        grad_w = observed - np.bincount(ids, weights=toxic, minlength=len(w)) - ridge * w
        grad_t = seen_pairs - pairs - ridge * trans
        square_w = 0.9 * square_w + 0.1 * grad_w ** 2
        square_t = 0.9 * square_t + 0.1 * grad_t ** 2
        w = np.clip(w + rate * grad_w / (np.sqrt(square_w) + 1e-6), -15, 15)
        trans = np.clip(trans + 0.3 * rate * grad_t / (np.sqrt(square_t) + 1e-6), -5, 5)
    # A stem too rare for the rows above keeps the usual weight of its kind.
    seen = observed[1:] > 0
    usual = float(np.median(w[1:][seen])) if seen.any() else 8.0
    return ToxicSpanField({k: float(x) if ok else usual for k, x, ok in zip(known, w[1:], seen)},
                          float(w[0]), tuple(tuple(map(float, r)) for r in trans))


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, float]]:
    """Runs of toxic tokens as code-point offsets in the text."""
    places = [m.span() for m in TOKEN.finditer(text)]
    out: list[dict[str, float]] = []
    last = -2
    for i in np.flatnonzero(toxic >= SPAN_PROBABILITY):
        start, end = places[i]
        if i == last + 1:
            out[-1]["end"] = end
            out[-1]["probability"] = max(out[-1]["probability"], float(toxic[i]))
        else:
            out.append({"start": start, "end": end, "probability": float(toxic[i])})
        last = i
    return out


def _score(toxic: np.ndarray, floor: float) -> float:
    """The probability that at least one token is toxic.  Each counts from the
    floor, which neutral words don't exceed, so that length adds nothing."""
    above = np.clip((toxic - floor) / (1 - floor), 0, 1 - 1e-12)
    return float(-np.expm1(np.log1p(-above).sum()))


def _floor(model: ToxicSpanField) -> float:
    """The highest probability of a word in a text without any toxic stem.  Words
    far from both ends don't notice them, so one long text shows it."""
    n = 400
    return float(_chain(np.full(n, model.other), np.arange(n) == 0, np.array(model.transitions))[0].max())


def toxicity(text: Column, model: ToxicSpanField) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans`` (start, end, probability).
    Texts without any toxic stem, null and empty ones included, score 0 and have
    no span.  Repeated rows give repeated results."""

    @F.pandas_udf("score double, spans array<struct<start:int,end:int,probability:double>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, floor = model.weights(), _floor(model)
        for batch in batches:
            scores, spans = [], []
            for text in batch:
                words = tokens(text)
                if max(map(weights.__getitem__, words), default=model.other) == model.other:
                    scores.append(0.0)
                    spans.append([])
                    continue
                toxic = model.marginals([words], weights)[0]
                scores.append(_score(toxic, floor))
                spans.append(_spans(text, toxic) if toxic.max() >= SPAN_PROBABILITY else [])
            yield pd.DataFrame({"score": scores, "spans": spans})

    return tag(text)
