"""Quality rules per document, and verdicts on whole hosts from their documents' failures."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crease.llm.tables import packed, stored, unpacked
from crease.llm.words import WordHashes, covered, ngram_hashes, utf8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\v\f\r"
#: The second and later bytes of a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))


def measure(text: bytes, hashes: WordHashes) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    triples = ngram_hashes(hashes.of(words), 3)
    _, which, counts = np.unique(triples, return_inverse=True, return_counts=True)
    return (
        len(words),
        len(text.translate(None, WHITESPACE + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(covered(counts[which] > 1, 3, len(words)).sum()),
        len(lines),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()
    for texts in batches:
        rows = np.array([measure(text, hashes) for text in utf8(texts)], np.int64).reshape(-1, len(MEASURES))
        yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(MEASURES))


def measured(
    docs: DataFrame, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50, max_symbol_percent: int = 10, max_dup_line_percent: int = 35
) -> DataFrame:
    """``docs`` with its text measures, ``base_failed`` and ``failed``.

    * ``n_words``: words; ``word_chars``: characters in words
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in three-word windows that the text has twice or more
    * ``n_lines``: lines with a word
    * ``base_failed``: fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` percent of them repeated
    * ``failed``: ``base_failed``, or more than ``max_symbol_percent`` symbols
      per hundred words, or more than ``max_dup_line_percent`` percent of the
      lines repeated; one repeated line of three is still accepted
    * ``strain``: how near the text comes to the limits on repeated words,
      symbols and repeated lines, 1 being the nearest of them

    A null text measures as an empty one. Columns of ``docs`` with these names
    are replaced.
    """
    found = packed(docs, measures=text_measures(F.col(f"`{text}`"))).select("row", "measures.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    symbols = 100 * F.col("n_symbols") > max_symbol_percent * F.col("n_words")
    lines = 100 * F.col("n_dup_lines") > max_dup_line_percent * F.col("n_lines")
    limits = (("n_repeat_words", "n_words", max_repeat_percent), ("n_symbols", "n_words", max_symbol_percent), ("n_dup_lines", "n_lines", max_dup_line_percent))
    strain = F.greatest(*(100 * F.col(part) / F.greatest(limit * F.col(whole), F.lit(1)) for part, whole, limit in limits))
    judged = found.withColumns({"base_failed": failed, "failed": failed | symbols | lines, "strain": strain})
    return unpacked(judged, (*MEASURES, "base_failed", "failed", "strain"))


def host_rates(documents: DataFrame, host: str, failed: str) -> DataFrame:
    """Failure rate of each host, shrunk towards the rate of all hosts.

    A beta distribution is fitted to the hosts' failures, each host counted
    once (see ``beta_prior``). It serves as the prior of every host, so a host with few
    documents stays near the common rate. Hosts that differ no more than
    chance allows get the common rate almost unchanged.

    Returns ``host``, ``n_docs``, ``n_failed``, ``failure_rate`` and
    ``common_rate``; documents with a null host form one host.
    """
    counts = stored(
        documents.groupBy(F.col(f"`{host}`").cast("string").alias("host")).agg(
            F.count("*").alias("n_docs"), F.sum(F.col(f"`{failed}`").cast("long")).alias("n_failed")
        ),
        "host-failures",
    )
    alpha, beta = beta_prior(counts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return counts.withColumns({"failure_rate": rate, "common_rate": F.lit(alpha / (alpha + beta))})


def beta_prior(counts: DataFrame) -> tuple[float, float]:
    """The beta prior under which the hosts' failures are most likely.

    Each host is one draw from the prior, however many documents it has. The
    likelihood depends only on how many hosts have each number of documents,
    failed and passed ones, which are few different numbers. The prior is
    worth at least one document and at most a million.
    """
    n, failed = F.col("n_docs"), F.col("n_failed")
    numbers = counts.select(F.posexplode(F.array(failed, n - failed, n)).alias("of", "number")).filter("number > 0")
    tallies: list[list[tuple[int, int]]] = [[], [], []]
    for of, number, hosts in numbers.groupBy("of", "number").count().collect():
        tallies[of].append((number, hosts))
    failures, passes, docs = tallies
    if not failures or not passes:
        return (0.5, 0.5) if not docs else (float(bool(failures)), float(bool(passes)))

    def rising(start: float, tally: list[tuple[int, int]]) -> float:
        return sum(hosts * (lgamma(start + number) - lgamma(start)) for number, hosts in tally)

    def likelihood(mean: float, strength: float) -> float:
        return rising(mean * strength, failures) + rising((1 - mean) * strength, passes) - rising(strength, docs)

    def best_mean(strength: float) -> float:
        return highest(lambda mean: likelihood(mean, strength), 1e-6, 1 - 1e-6)

    strength = exp(highest(lambda power: likelihood(best_mean(exp(power)), exp(power)), 0.0, log(1e6)))
    mean = best_mean(strength)
    return mean * strength, (1 - mean) * strength


def highest(value: Callable[[float], float], low: float, high: float) -> float:
    """Where a function with one peak is highest; the lower end if it is flat."""
    for _ in range(25):
        left, right = low + 0.382 * (high - low), high - 0.382 * (high - low)
        if value(left) + 1e-6 >= value(right):
            high = right
        else:
            low = left
    return (low + high) / 2


def with_host_verdicts(documents: DataFrame, host: str = "source", failed: str = "failed", max_rate: float = 0.8, strain: str | None = None) -> DataFrame:
    """Add ``host_failure_rate`` and ``kept`` to measured documents.

    A document is kept unless it fails itself or its host's shrunk failure
    rate is above ``max_rate``: the rest of a host that yields almost only
    junk is not trusted either. With ``strain``, the column that says how near
    a document comes to the limits, these are stricter in hosts that fail more
    than is common: all of a limit may be used at the common rate, nothing at
    ``max_rate``, and in between in proportion. ``documents`` is read twice,
    once to count and once to decide; only the counts per host are joined back.
    """
    room = F.when((F.col("failure_rate") > F.col("common_rate")) & (F.col("common_rate") < max_rate), (max_rate - F.col("failure_rate")) / (max_rate - F.col("common_rate"))).otherwise(1.0)
    rates = host_rates(documents, host, failed).select("host", F.col("failure_rate").alias("host_failure_rate"), room.alias("room"))
    nearness = F.lit(0.0) if strain is None else F.col(f"`{strain}`")
    rows = packed(documents, of_host=F.col(f"`{host}`").cast("string"), has_failed=F.col(f"`{failed}`"), nearness=nearness)
    joined = rows.join(rates, F.col("of_host").eqNullSafe(F.col("host")), "left")
    kept: Column = ~F.col("has_failed") & (F.col("host_failure_rate") <= max_rate) & (F.col("nearness") <= F.col("room"))
    return unpacked(joined.withColumn("kept", kept), ("host_failure_rate", "kept"))
