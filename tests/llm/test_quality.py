from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from crease.llm.quality import MEASURES, beta_prior, measured, with_host_verdicts

from .conftest import SCHEMA, corpus, prose


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(triples)
    repeated = {i + step for i, triple in enumerate(triples) if counts[triple] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(lines)


def test_measures_equal_plain_ones(spark):
    odd = ["same line\nsame line\n\n \nsame line", "Übung #1 <b> 50%\r\nß", "a b c a b c", "😀 😀 😀 😀"]
    rows = [*corpus(), *((100 + i, text, None, None, None) for i, text in enumerate(odd))]
    found = measured(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: tuple(r[m] for m in MEASURES) for r in found} == {row[0]: plain_measures(row[1]) for row in rows}
    assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in found)


def test_host_verdicts(spark):
    """A host of junk takes its last good document with it; one bad document condemns no small host."""
    rows = [("junk", i != 0) for i in range(200)] + [("good", i == 0) for i in range(200)] + [("small", True), ("small", False), (None, False)]
    rows += [(f"h{i}", i % 10 == 0) for i in range(100)]
    docs = spark.createDataFrame(rows, "source string, base_failed boolean").withColumn("kept", F.lit("clash")).withColumn("row", F.lit(1))
    found = with_host_verdicts(docs, failed="base_failed")
    assert found.count() == len(rows)
    kept = {r["source"]: r["n"] for r in found.filter("kept").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert "junk" not in kept and kept["good"] == 199 and kept["small"] == 1 and kept[None] == 1
    assert found.filter("row = 1").count() == len(rows)


def test_symbols_and_repeated_lines_fail_a_document(spark):
    """They pass the base rules, yet go, and count against their host. The texts are made up."""
    plain = " ".join(prose(1, 100).split())
    lines = [" ".join(prose(i, 30).split()) for i in range(2, 8)]
    texts = {
        1: plain, 2: plain.replace(" ", " # ", 8), 3: plain.replace(" ", " <|> ", 30), 4: "\n".join([*lines, "menu", "menu", "menu", "menu", "menu", "menu"]),
        5: "\n".join([*lines[:2], "menu", "menu"]),
    }
    docs = measured(spark.createDataFrame([(i, t, None, "a", None) for i, t in texts.items()], SCHEMA))
    assert docs.filter("base_failed").count() == 0
    assert {r["doc_id"] for r in with_host_verdicts(docs).filter("kept").collect()} == {1, 2, 5}
    junk = docs.filter("doc_id = 3").drop("source").crossJoin(spark.range(300)).selectExpr("*", "'junk' AS source")
    judged = with_host_verdicts(junk.drop("id").unionByName(docs.filter("doc_id = 1").withColumn("source", F.lit("junk"))))
    assert judged.filter("kept").count() == 0


def test_limits_are_stricter_in_worse_hosts(spark):
    """The same texts with some repeated words stay in a good host and go in a bad one; clean texts stay in both. All are made up."""
    rows = [(host, "good", i >= bad, 0.1 if i % 2 else 0.7) for host, bad in (("fair", 380), ("poor", 200)) for i in range(400)]
    rows += [(f"h{h}", "other", i % 10 == 0, 0.0) for h in range(30) for i in range(100)]
    docs = spark.createDataFrame(rows, "source string, kind string, failed boolean, strain double")
    found = with_host_verdicts(docs, strain="strain").filter("kept").groupBy("source", "strain").count().collect()
    kept = {(r["source"], r["strain"]): r["count"] for r in found}
    assert kept["fair", 0.7] == kept["fair", 0.1] == 190 and kept["poor", 0.1] == 100 and ("poor", 0.7) not in kept
    assert with_host_verdicts(docs).filter("kept and source = 'poor'").count() == 200


def test_larger_neighbours_change_no_verdict(spark):
    """A host whose 1,000 documents all fail, beside 20 hosts that fail at 9 to 13 %."""
    for size in (5_000, 100_000, 1_000_000):
        hosts = [("junk", 1000, 1000), *((f"h{i}", size, size * (90 + 2 * i) // 1000) for i in range(20))]
        alpha, beta = beta_prior(spark.createDataFrame(hosts, "host string, n_docs long, n_failed long"))
        assert (1000 + alpha) / (1000 + alpha + beta) > 0.98


def test_prior_is_that_of_the_hosts(spark):
    """Hosts of 40 documents with rates drawn from a known beta distribution; hosts that differ by chance alone share one rate."""
    rng = np.random.default_rng(5)
    for strength, rates in ((10, rng.beta(2, 8, 2000)), (None, np.full(2000, 0.2))):
        hosts = [(40, int(k)) for k in rng.binomial(40, rates)]
        alpha, beta = beta_prior(spark.createDataFrame(hosts, "n_docs long, n_failed long"))
        assert abs(alpha / (alpha + beta) - 0.2) < 0.02
        assert abs(alpha + beta - strength) < 2 if strength else alpha + beta > 300


def test_empty_table(spark):
    assert with_host_verdicts(measured(spark.createDataFrame([], SCHEMA))).count() == 0
