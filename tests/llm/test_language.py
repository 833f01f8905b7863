from __future__ import annotations

import random

from pyspark.sql import functions as F

from crease.llm.language import learn_languages, with_language

#: Syllables of two invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "keit", "er", "ver"]}


def speech(language: str, seed: int, n: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 5))) for _ in range(n))


def test_held_out_texts(spark):
    rows = [(i, speech(name, i, 40), name) for name in SYLLABLES for i in range(60)] + [(0, None, "aa"), (1, " ", "bb"), (2, "??", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = learn_languages(labelled, docs_per_language=20, sample_bytes=3000)
    assert set(samples) == set(SYLLABLES) and all(len(sample) <= 3100 for sample in samples.values())
    fresh = [(name, speech(name, i, n)) for name in SYLLABLES for i, n in enumerate([15, 40, 3000], 1000)]
    odd = [(None, None), (None, ""), (None, "12 + 5!")]
    docs = spark.createDataFrame([*fresh, *odd], "expected string, text string").withColumn("score", F.lit("clash"))
    found = with_language(docs, samples).collect()
    assert [r["language"] for r in found] == [name or "und" for name, _ in [*fresh, *odd]]
    assert all(0 <= r["score"] <= 1 and r["accepted"] == (r["language"] != "und") for r in found)


def test_text_between_languages_is_not_accepted(spark):
    samples = {name: speech(name, 1, 500).encode() for name in SYLLABLES}
    mixed = " ".join(speech(name, i, 1) for i in range(400) for name in SYLLABLES)
    row = with_language(spark.createDataFrame([(mixed,)], "text string"), samples, min_margin=0.2).first()
    assert not row["accepted"] and row["score"] < 0.2


def test_nothing_learned_and_empty_table(spark):
    docs = spark.createDataFrame([("a b", None)], "text string, lang string").withColumn("doc_id", F.lit(1))
    assert learn_languages(docs) == {}
    assert with_language(docs, {}).first()["language"] == "und"
    assert with_language(docs.limit(0), {}).count() == 0
