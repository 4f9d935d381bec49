"""Secrets in texts: known forms and strings of high entropy.

All of this is built from Spark's own functions and runs inside the JVM.

Three known forms are found by their patterns: assignments to a name like
``password``, access keys, and long runs of hexadecimal digits.  Further
candidates are long strings of letters and digits.  A window slides over each
of them, and the Shannon entropy of the characters inside is kept up to date
from the counts of the one that enters and the one that leaves.  A candidate is a secret
if a window's entropy reaches the limit of its character class.  An allow-list
suppresses harmless strings, such as words, numbers and paths.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
LEAST_ASSIGNED = 6
#: Runs of letters and digits that are long enough; shorter runs hold no longer ones.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Places of the kinds in sorted lists.
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Least entropy, in bits a character, of a window of each character class.
HEX_ENTROPY = 2.9
MIXED_ENTROPY = 3.6
#: What stands between the words and numbers of paths and compound words.
SEPARATORS = r"[+/_=-]+"
#: Words have one capital, and one more in so many letters at most, or only
#: capitals.  They are no longer than the longest one.
LETTERS_A_CAPITAL = 5
LONGEST_WORD = 40

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _places(text: Column, pattern: str, kind: str, keep: Column | None = None) -> Column:
    """Spans of a pattern's matches, as code-point offsets.  The text between
    the matches and the matches themselves add up to the offsets.  ``keep``:
    which matches count, an array of booleans."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    inside = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    # Offsets are summed up in two levels, so that texts with very many matches
    # don't add up all earlier ones for each.
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(inside)), inside,
                       lambda b, i: F.struct(b.alias("gap"), i.alias("length")))
    empty = F.from_json(F.lit("[]"), _SPANS)
    state = F.struct(F.lit(0).alias("at"), empty.alias("chunk"), F.array().cast(f"array<{_SPANS}>").alias("done"))

    def step(s: Column, m: Column) -> Column:
        start = s["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (start + m["length"]).alias("end"))
        full = F.size(s["chunk"]) >= 256
        return F.struct((start + m["length"]).alias("at"),
                        F.when(full, F.array(span)).otherwise(F.concat(s["chunk"], F.array(span))).alias("chunk"),
                        F.when(full, F.concat(s["done"], F.array(s["chunk"]))).otherwise(s["done"]).alias("done"))

    spans = F.aggregate(steps, state, step, lambda s: F.flatten(F.concat(s["done"], F.array(s["chunk"]))))
    if keep is not None:
        pairs = F.arrays_zip(spans.alias("span"), keep.alias("keep"))
        spans = F.transform(F.filter(pairs, lambda p: p["keep"]), lambda p: p["span"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _window_entropy(s: Column) -> Column:
    """The highest entropy of the windows over one string.

    The state holds the window's characters and the sum of n log n over their
    counts n.  A step only looks at the window, so that time grows with the
    string's length alone."""
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))
    count = lambda part, ch: F.length(part) - F.length(F.replace(part, ch, F.lit("")))

    def step(state: Column, enters: Column) -> Column:
        inside = state["window"]
        full = F.length(inside) >= WINDOW
        n = count(inside, enters)
        grown = state["sum"] + weight(n + 1) - weight(n)
        leaves, both = F.left(inside, F.lit(1)), F.concat(inside, enters)
        m = count(both, leaves)
        total = F.when(full, grown - weight(m) + weight(m - 1)).otherwise(grown)
        entropy = F.when(F.length(both) >= WINDOW, math.log2(WINDOW) - total / WINDOW).otherwise(F.lit(0.0))
        return F.struct(F.right(both, F.lit(WINDOW)).alias("window"), total.alias("sum"),
                        F.greatest(state["most"], entropy).alias("most"))

    return F.aggregate(F.split(s, ""), F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("most")),
                       step, lambda state: state["most"])


def _is_allowed(s: Column) -> Column:
    """Whether a candidate is a harmless string: between separators it has only
    numbers and words, which may be joined by capitals."""
    def plain(part: Column) -> Column:
        capitals = F.length(F.regexp_replace(part, "[^A-Z]", ""))
        worded = ((capitals - 1) * LETTERS_A_CAPITAL <= F.length(part)) | (capitals == F.length(part))
        return part.rlike("^[0-9]*$") | part.rlike("^[A-Za-z]+$") & worded & (F.length(part) <= LONGEST_WORD)

    return F.forall(F.split(s, SEPARATORS), plain)


def _is_random(s: Column) -> Column:
    limit = F.when(s.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), HEX_ENTROPY).otherwise(MIXED_ENTROPY)
    return F.when(_is_allowed(s), False).otherwise(_window_entropy(s) >= limit)


def known_secrets(text: Column) -> Column:
    """Spans (start, kind, end) of the known forms, by start and kind; offsets
    are in code points, the end exclusive.  Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2)),
                              lambda v: F.length(v) >= LEAST_ASSIGNED)
    return F.array_sort(F.concat(_places(text, ASSIGNMENT, "assign", long_enough),
                                 _places(text, ACCESS_KEY, "access"), _places(text, HEXADECIMAL, "hex")))


def random_strings(text: Column, known: Column) -> Column:
    """Spans of further strings of high entropy that overlap no known one."""
    text = F.coalesce(text, F.lit(""))
    random = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), _is_random)
    return F.filter(_places(text, CANDIDATE, "entropy", random), lambda e: ~F.exists(
        known, lambda k: (k["start"] < e["end"]) & (e["start"] < k["end"])))


def spell_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of each span; overlapping spans, sorted
    by start, get one mark."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(s: Column, span: Column) -> Column:
        gap = F.substr(text, s["at"] + 1, F.greatest(F.lit(0), span["start"] - s["at"]))
        new = F.when(span["start"] < s["at"], F.lit("")).otherwise(F.concat(gap, F.lit(mark)))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.concat(s["text"], new).alias("text"))

    masked = F.aggregate(spans, state, step, lambda s: F.concat(
        s["text"], F.substr(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
