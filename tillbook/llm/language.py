"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A run of three letters
is bound into one vector by multiplying the three letters' vectors, each
rotated by its place in the run.  A text's profile is the sum (bundle) of the
vectors of its runs; a language's prototype is the sum of its sample texts'
unit-length profiles.  A text gets the language whose prototype has the
highest cosine with its profile.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 256
#: Letter classes: 0 stands for everything between words, 1 to 26 for a to z,
#: and the other letters of all scripts share the rest.
CLASSES = 64
_SEED = 7


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """The class of every code point; letters keep their accents, and capitals
    count as small letters."""
    out = np.zeros(0x110000, dtype=np.int32)
    for code in range(0x110000):
        ch = chr(code)
        if ch.isascii():
            if ch.isalpha():
                out[code] = ord(ch.lower()) - ord("a") + 1
        elif unicodedata.category(ch)[0] == "L":
            small = ord(ch.lower()[0])
            out[code] = 27 + small * 2654435761 % 2**32 % (CLASSES - 27)
    return out


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a run's first letter, and of its bound second and third
    letters; each letter's vector is rotated by its place in the run."""
    letters = np.random.default_rng(_SEED).choice(
        np.array([-1, 1], dtype=np.float32), size=(CLASSES, DIMENSIONS))
    second = np.roll(letters, 1, axis=1)
    rest = (second[:, None, :] * np.roll(letters, 2, axis=1)[None, :, :])
    return letters, rest.reshape(-1, DIMENSIONS)


def profile(text: str | None) -> np.ndarray | None:
    """The unit-length profile of a whole text; None without a letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = np.concatenate(([0], _letter_classes()[codes], [0]))
    keep = letters > 0
    keep[1:] |= keep[:-1]  # one gap between words
    keep[0] = True
    letters = letters[keep]
    if len(letters) < 3:
        return None
    # Runs are grouped by their last two letters, so that each such pair is
    # bound once, to the sum of the first letters seen before it.
    runs, counts = np.unique((letters[1:-1] * CLASSES + letters[2:]) * CLASSES + letters[:-2],
                             return_counts=True)
    pair = runs // CLASSES
    new = np.concatenate(([True], pair[1:] != pair[:-1]))
    before = np.zeros((int(new.sum()), CLASSES), dtype=np.float32)
    before[np.cumsum(new) - 1, runs % CLASSES] = np.sqrt(counts)
    first, rest = _letter_vectors()
    bundle = np.einsum("pd,pd->d", before @ first, rest[pair[new]])
    norm = float(np.linalg.norm(bundle))
    return bundle / norm if norm else bundle


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages and, row by row, their unit-length prototypes."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its share of the certainty, 0 to 1."""
        own = profile(text)
        if own is None or not self.languages:
            return UNDETERMINED, 0.0
        cosines = self.prototypes @ own
        best = int(np.argmax(cosines))
        shares = np.exp(20.0 * (cosines - cosines[best]))
        return self.languages[best], float(1.0 / shares.sum())


def fit(rows: list[tuple[str, str]]) -> LanguageProfiles:
    """Learn the prototypes from (language, text) pairs."""
    sums: dict[str, np.ndarray] = {}
    for language, text in rows:
        own = profile(text)
        if own is not None:
            sums[language] = sums.get(language, 0) + own
    languages = tuple(sorted(sums))
    if not languages:
        return LanguageProfiles((), np.zeros((0, DIMENSIONS), dtype=np.float32))
    centred = np.array([sums[k] / max(np.linalg.norm(sums[k]), 1e-9) for k in languages])
    return LanguageProfiles(languages, centred.astype(np.float32))


def identify(text: Column, model: LanguageProfiles) -> Column:
    """A struct of ``lang`` and ``score``.  Null texts and texts without a
    letter give ``und`` and 0."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
