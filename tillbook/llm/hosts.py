"""Quality rules that judge whole hosts by their documents.

All of this is built from Spark's own functions and runs inside the JVM.

Each document is measured, and fails the rules if it is very short or repeats
itself.  A host with few documents can look bad or good by chance.  Its failure
rate is therefore drawn towards that of all hosts, the more the fewer documents it
has: the hosts' own rates give a beta distribution as prior, and a host is judged
by its posterior mean.  Documents of a bad host go, even if they pass themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.hotkeys import look_up
from tillbook.session import materialize

#: Documents need so many words at least.
LEAST_WORDS = 10
#: Words inside repeated windows, in percent of all words, that are too many.
MOST_REPEATED = 20
WINDOW = 5
#: Hosts go from this posterior failure rate on.
BAD_RATE = 0.5
#: The prior counts for so many documents at least, as the uniform one does.
LEAST_PRIOR = 2.0

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), lambda w: w != "")


def _repeated_places(ordered: str) -> Column:
    """The places of windows that occur more than once; ``ordered`` is a column
    with (hash, place) of each window in order.  Equal windows are neighbours."""
    hashes, n = F.col(ordered)["hash"], F.size(ordered)
    none = F.array(F.lit(None).cast("long"))
    beside = F.arrays_zip(F.col(ordered).alias("own"), F.concat(none, F.slice(hashes, 1, F.greatest(n - 1, F.lit(0)))).alias("before"),
                          F.concat(F.slice(hashes, 2, n), none).alias("after"))
    again = F.filter(beside, lambda w: (w["own"]["hash"] == w["before"]) | (w["own"]["hash"] == w["after"]))
    return F.sort_array(F.transform(again, lambda w: w["own"]["place"]))


def _covered(places: str) -> Column:
    """The number of words inside the windows at the given places."""
    n = F.size(places)
    steps = F.zip_with(F.slice(places, 2, n), F.slice(places, 1, F.greatest(n - 1, F.lit(0))), lambda b, a: b - a)
    return F.when(n > 0, F.aggregate(steps, F.lit(WINDOW), lambda sum, step: sum + F.least(step, F.lit(WINDOW)))).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each ``text`` in place of it: ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words inside
    windows of five words that occur more than once; windows are compared by
    64-bit hashes) and ``base_failed``.  Null counts as empty."""
    rest = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    hashed = F.transform(_words(text), lambda w: F.xxhash64(w))
    first = docs.select(*rest, hashed.alias("__words"), lines.alias("__lines"),
                        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
                        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    n = F.size("__words")
    # The windows' words side by side: each array starts one word later.
    shifted = F.arrays_zip(*[F.slice("__words", k + 1, F.greatest(n - WINDOW + 1, F.lit(0))).alias(f"w{k}") for k in range(WINDOW)])
    second = first.select("*", F.transform(shifted, lambda w: F.xxhash64(w)).alias("__windows"))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    ordered = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    third = (second.withColumn("__ordered", F.when(repeats, ordered).otherwise(F.array().cast("array<struct<hash:bigint,place:int>>")))
             .withColumn("__places", _repeated_places("__ordered")))
    out = third.select(*rest, n.cast("long").alias("n_words"), "word_chars", "n_symbols",
                       (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
                       _covered("__places").cast("long").alias("n_repeat_words"))
    return out.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                          | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def host_rates(measured: DataFrame, host: str = "host") -> DataFrame:
    """``(host, documents, failed, rate)``: each host's failure rate, drawn
    towards that of all hosts.  The prior's mean is the share of all documents
    that fail, and its weight in documents follows from how much more the hosts'
    rates differ than chance explains (method of moments).  If they don't differ
    more than that, every host has the common rate."""
    hosts = materialize(measured.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
                        .agg(F.count("*").alias("documents"), F.count_if("base_failed").alias("failed")), "hosts")
    n, k = F.col("documents"), F.col("failed")
    sums = hosts.agg(F.sum(n.cast("double")).alias("n"), F.sum(k.cast("double")).alias("k"), F.count("*").alias("hosts"),
                     F.sum(n.cast("double") * n).alias("nn"), F.sum(k.cast("double") * k / n).alias("kk")).first()
    mean = sums["k"] / sums["n"] if sums["hosts"] else 0.0
    # What differences between hosts add to the sum of squares, beyond chance.
    beyond = (sums["kk"] or 0.0) - mean * (sums["k"] or 0.0) - (sums["hosts"] - 1) * mean * (1 - mean)
    if beyond <= 0:
        return hosts.withColumn("rate", F.lit(mean))
    spread = beyond / (sums["n"] - sums["nn"] / sums["n"] - (sums["hosts"] - 1))
    weight = max(mean * (1 - mean) / spread - 1, LEAST_PRIOR)
    return hosts.withColumn("rate", (k + weight * mean) / (n + weight))


def judge_hosts(docs: DataFrame, host: str, bad_rate: float = BAD_RATE) -> DataFrame:
    """``docs`` (``text`` and a column that names the host) with the measures of
    ``measure`` in place of the text, ``host_rate`` and ``kept``: False if the
    document fails the rules itself or its host's rate is ``bad_rate`` or more.

    Documents without a host have no host rate and are judged by themselves.
    Repeated rows count each time; an empty table gives an empty result."""
    key = F.when(F.col(host).isNotNull(), F.xxhash64(host))
    measured = materialize(measure(docs).withColumn("__key", key), "measures")
    rates = host_rates(measured, "__key")
    total = rates.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    judged = look_up(measured, rates.select(F.col("host").alias("__key"), F.col("rate").alias("host_rate"), "documents"), total)
    return judged.drop("__key").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) < bad_rate))
