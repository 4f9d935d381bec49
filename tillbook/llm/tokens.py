"""Exact token counts of every prefix of a text.

The counts follow from word to word: a prefix has the tokens of all words before
its last one and those of the last word's part inside the prefix.  Each distinct
word is counted once by the tokenizer and remembered; the running sum over a
text's words is its table of counts.  Questions about truncation and token
budgets are then answered from the table, without encoding the text again.

This holds for tokenizers that never join characters across white space and
drop the white space itself.

A word can be a whole document, as in scripts without spaces.  Where a budget
ends inside a long word, only the piece of it that the tokenizer's model is given
there is looked at.  If that piece is long too, its prefixes are counted in one
pass (see ``MergeCounts``).
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from unicodedata import combining

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_500_000
#: In so many characters the prefixes are counted one by one.
SHORT_CUT = 256
_SPACES = re.compile("[\t-\r\x85\xa0\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7),
                             *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,]?)")


class MergeCounts:
    """Counts the tokens of every prefix of one piece, for byte-pair models.

    A row of tokens is what the model makes of a text if it is for each two
    neighbours.  The last token of a prefix is thus the one that fits the last
    token of the prefix before it, and counts follow from shorter prefixes."""

    def __init__(self, model: BPE, spec: dict) -> None:
        self.whole, self.suffix = model, spec["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["merges"]]
        self.open = BPE(spec["vocab"], merges)  # for text that goes on after its last token
        self.vocab = frozenset(spec["vocab"])
        self.longest = max(map(len, self.vocab))
        self.fits = lru_cache(REMEMBERED_WORDS)(self._fits)

    def _fits(self, before: str, token: str, ends: bool) -> bool:
        """Whether the model leaves the two tokens as they are."""
        made = (self.whole if ends else self.open).tokenize(before + token)
        return [t.value for t in made] == [*filter(None, [before]), token + self.suffix * ends]

    def _last(self, signs: str, last: list[str], ends: bool) -> str:
        """The last token of ``signs``; ``last`` has those of its prefixes."""
        n = len(signs)
        return next(signs[k:] for k in range(n - 1, max(-1, n - self.longest - 1), -1)
                    if signs[k:] + self.suffix * ends in self.vocab and self.fits(last[k], signs[k:], ends))

    def within(self, text: str, budget: int, spell: Callable[[str], str]) -> int:
        """The length of the longest prefix with at most ``budget`` tokens.
        ``spell`` gives the model's signs for a part of the text."""
        # Of every prefix of the signs: its last token and number of tokens.
        signs, last, counts = "", [""], [0]
        start = settled = best = 0
        for i in range(1, len(text) + 1):
            # A character can change the ones before it, as accents do.
            if i - start > 1 and spell(text[start:i]) == spell(text[start:i - 1]) + spell(text[i - 1]) \
                    and not combining(text[i - 1]):
                start, settled = i - 1, len(signs)
                if min(counts[-self.longest:]) >= budget:
                    break
            signs = signs[:settled]
            del last[settled + 1:], counts[settled + 1:]
            for sign in spell(text[start:i]):
                signs += sign
                tail = signs[-self.longest:]
                last.append(self._last(tail, last[len(signs) - len(tail):], False))
                counts.append(counts[len(signs) - len(last[-1])] + 1)
            tail = signs[-self.longest:]
            end = self._last(tail, last[len(signs) - len(tail):], True)
            if counts[len(signs) - len(end)] < budget:
                best = i
        return best


class PrefixCounts:
    """Counts the tokens of texts and of their prefixes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.counts: dict[str, int] = {"": 0}
        self.letters = self._plain_letters()

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model is given for a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _plain_letters(self) -> dict[int, str] | None:
        """How the model spells each common letter, if it takes runs of letters
        whole and letter by letter, and signs by themselves; else None."""
        if self.tokenizer.pre_tokenizer is None:
            return None
        spelled = {ord(ch): "".join(self._pieces(ch)) for ch in _LETTERS}
        as_whole = self._pieces(f"{_LETTERS}. {_LETTERS[::-1]},")
        expected = [_LETTERS.translate(spelled), ".", _LETTERS[::-1].translate(spelled), ","]
        return spelled if as_whole == expected else None

    def learn(self, words: set[str]) -> None:
        """Count the words that are not known yet."""
        if len(self.counts) > REMEMBERED_WORDS:
            self.counts = {"": 0}
        model, other = self.tokenizer.model, []
        for word in words.difference(self.counts):
            plain = _PLAIN_WORD.fullmatch(word) if self.letters else None
            if plain:
                self.counts[word] = (len(model.tokenize(plain[1].translate(self.letters)))
                                     + (len(model.tokenize(plain[2])) if plain[2] else 0))
            else:
                other.append(word)
        if other:
            found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
            self.counts.update(zip(other, map(len, found)))

    def _table(self, text: str | None) -> tuple[list[str], np.ndarray]:
        """The text's words, and the number of tokens up to each one's end."""
        words = _SPACES.sub(" ", text or "").split(" ")
        try:
            each = list(map(self.counts.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            each = list(map(self.counts.__getitem__, words))
        return words, np.cumsum(each)

    def total(self, text: str | None) -> int:
        return int(self._table(text)[1][-1])

    def of(self, text: str | None) -> np.ndarray:
        """The number of tokens of ``text[:i]``, for each i from 0 to its length."""
        words, ends = self._table(text)
        self.learn({w[:i] for w in words for i in range(len(w))})
        out = [before + self.counts[w[:i]] for w, before in zip(words, [0, *ends.tolist()])
               for i in range(len(w) + 1)]
        return np.array(out)

    def within(self, text: str | None, budget: int) -> tuple[int, int]:
        """The text's number of tokens, and the length of its longest prefix
        that has at most ``budget``."""
        words, ends = self._table(text)
        total = int(ends[-1])
        if total <= budget:
            return total, len(text or "")
        k = int(np.searchsorted(ends, budget, side="right"))
        before, cut = int(ends[k - 1]) if k else 0, words[k]
        kept = sum(map(len, words[:k])) + k
        return total, kept + self._cut(cut, budget - before)

    @cached_property
    def _merges(self) -> MergeCounts | None:
        """Counts inside long pieces, if the model does nothing but merge."""
        spec = json.loads(self.tokenizer.to_str())["model"]
        plain = spec["type"] == "BPE" and not any(map(spec.get, (
            "dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")))
        return MergeCounts(self.tokenizer.model, spec) if plain else None

    def _cut(self, word: str, budget: int) -> int:
        """The length of the longest prefix with at most ``budget`` tokens, of a
        word that has more."""
        start = 0
        size = lambda part: len(self.tokenizer.encode(part, add_special_tokens=False))
        if len(word) > SHORT_CUT:
            found = self.tokenizer.encode(word, add_special_tokens=False)
            pieces, places = found.word_ids, found.offsets
            first = pieces.index(pieces[budget])
            start, end = places[first][0], max(b for p, (_, b) in zip(pieces, places) if p == pieces[budget])
            if found.ids[budget] in self.tokenizer.get_added_tokens_decoder():
                # Without its last character it is text like any other.
                part = word[:end - 1]
                return len(part) if size(part) <= budget else self._cut(part, budget)
            marks = next((i for i in range(end, len(word)) if not combining(word[i])), len(word)) - end
            # Accents after the piece may take fewer tokens if some are cut off.
            for i in range(end + marks, end - 1, -1) if marks else ():
                if size(word[:i]) <= budget:
                    return i
            if end - start > SHORT_CUT:
                part, budget = word[start:end], budget - first
                if self._merges:
                    return start + self._merges.within(part, budget, lambda t: "".join(self._pieces(t)))
                return start + next(i for i in range(len(part) - 1, -1, -1) if size(part[:i]) <= budget)
            first = next(k for k in range(first + 1) if places[k][0] >= end - SHORT_CUT
                         and (k == first or not combining(word[places[k][0]]))
                         and (not k or pieces[k - 1] != pieces[k]))
            start, budget = places[first][0], budget - first
            word = word[start:end]
        self.learn({word[:i] for i in range(len(word))})
        return start + max(i for i in range(len(word)) if self.counts[word[:i]] <= budget)


def share_tokenizer(spark: SparkSession, path: str) -> str:
    """Hand a tokenizer file of the driver to every executor; returns the name
    under which tasks find it."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounts:
    """One counter per worker process, so that tasks share what it remembers."""
    return PrefixCounts(Tokenizer.from_file(path))


def prefix_counts(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of every prefix of the text, from none to all of
    its code points, as an array.  Null counts as empty."""

    @F.pandas_udf("array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_counter(SparkFiles.get(tokenizer_file)).of(t) for t in texts])

    return count(text)


def token_counts(text: Column, tokenizer_file: str, budget: int) -> Column:
    """A struct of ``n_tokens``, the exact number of tokens of the whole text,
    and ``kept_chars``, the length of its longest prefix within the budget.
    Null and empty texts have no token.  ``tokenizer_file`` is a name that
    ``share_tokenizer`` gave."""

    @F.pandas_udf("n_tokens long, kept_chars long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(SparkFiles.get(tokenizer_file))
        for texts in batches:
            yield pd.DataFrame([counter.within(t, budget) for t in texts],
                               columns=["n_tokens", "kept_chars"])

    return count(text)
