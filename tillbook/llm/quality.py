"""Quality scores from compression.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text is compressed once with each; it resembles
the side whose dictionary makes it smaller.  The difference of the two sizes,
divided by their sum, and the text's own compressibility are turned into a
probability by a logistic curve fitted on labelled texts that the dictionaries
have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

LEVEL = 3
DICTIONARY_BYTES = 110_000
#: Texts are compressed in pieces of this size, so the dictionary counts
#: throughout a long text and not only at its start.
PIECE_BYTES = 4096
#: Added to sizes before they are divided, so that texts of a few words, whose
#: sizes say little, lie near the middle.
SHORT_BYTES = 100


class _Sizes:
    """Compressed sizes of texts with one dictionary."""

    def __init__(self, content: bytes) -> None:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        params = dict(write_content_size=False, write_dict_id=False, write_checksum=False)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, **params)

    def __call__(self, text: bytes) -> int:
        compress = self.compressor.compress
        return sum(len(compress(text[i:i + PIECE_BYTES]))
                   for i in range(0, len(text), PIECE_BYTES))


def _features(texts: list[str | None], good: _Sizes, bad: _Sizes) -> np.ndarray:
    """One row per text: 1, size difference, compressibility and their squares."""
    out = np.zeros((len(texts), 6))
    out[:, 0] = 1.0
    for i, text in enumerate(texts):
        if not text:
            continue
        raw = text.encode("utf-8", "replace")
        g, b = good(raw), bad(raw)
        diff = 10.0 * (b - g) / (b + g + 2 * SHORT_BYTES)
        ratio = (g + 0.5 * SHORT_BYTES) / (len(raw) + SHORT_BYTES)
        out[i, 1:] = diff, ratio, diff * diff, ratio * ratio, diff * ratio
    return out


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 60, ridge: float = 1e-2) -> np.ndarray:
    """Newton's method for logistic regression; the ridge keeps separable
    data finite."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries, the weights of the curve, and the share of good texts
    (the score of a text without content)."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float

    def score(self, texts: list[str | None], sizes: tuple[_Sizes, _Sizes] | None = None) -> np.ndarray:
        if not self.weights:
            return np.full(len(texts), self.prior)
        x = _features(texts, *(sizes or self.open()))
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ np.array(self.weights), -30, 30)))
        return np.where([not t for t in texts], self.prior, p)

    def open(self) -> tuple[_Sizes, _Sizes]:
        return _Sizes(self.good), _Sizes(self.bad)


def _dictionary(texts: list[str]) -> bytes:
    """Equal shares of every text's start, middle or end, up to the size of a
    dictionary."""
    share = max(200, DICTIONARY_BYTES // max(1, len(texts)))
    parts = []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace")
        start = max(0, len(raw) - share) * (i % 3) // 2
        parts.append(raw[start:start + share])
    return b"\n".join(parts)[:DICTIONARY_BYTES]


def fit(rows: list[tuple[str, str]]) -> CompressionClassifier:
    """Fit on (label, text) pairs, label "1" for good and "0" for bad: even
    rows of each label build the dictionaries, odd rows the curve.  With one
    label only, every text gets that label's share."""
    sides = {k: [t for label, t in rows if label == k] for k in ("1", "0")}
    good, bad = sides["1"], sides["0"]
    if len(good) < 2 or len(bad) < 2:
        return CompressionClassifier(b"", b"", (), len(good) / len(rows) if rows else 0.5)
    model = CompressionClassifier(_dictionary(good[::2]), _dictionary(bad[::2]), (), 0.5)
    held = good[1::2] + bad[1::2]
    y = np.array([1.0] * len(good[1::2]) + [0.0] * len(bad[1::2]))
    weights = _fit_logistic(_features(held, *model.open()), y)
    return CompressionClassifier(model.good, model.bad, tuple(weights), float(y.mean()))


def quality_score(text: Column, model: CompressionClassifier) -> Column:
    """The probability, 0 to 1, that a text is good.  Null and empty texts get
    the share of good texts among the labels."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = model.open() if model.weights else None
        for texts in batches:
            yield pd.Series(model.score(texts.tolist(), sizes))

    return score(text)
