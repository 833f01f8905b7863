from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from crease.llm.contamination import window_parts, with_contamination

from .conftest import SCHEMA, corpus, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("options", [{}, {"max_window_bytes": 1500}])
def test_equals_direct_search(spark, options):
    """Also where the benchmark is searched for in several parts."""
    items = [(1, prose(1, 80)), (2, prose(1, 80)), (3, "again AGAIN"), (4, "w1"), (5, None), (6, "?!"), (None, prose(2, 12)), (11, prose(9, 30))]
    rows = [*corpus(), (100, f"Ünt, {prose(9, 30).upper()}-ß; w1!", None, None, None), (101, "w10 xw1 1", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("spans", F.lit("clash"))
    found = {r["doc_id"]: r for r in with_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), **options).collect()}
    for key, text, *_ in rows:
        own, hit, ids = words(text), set(), set()
        for item, item_text in items:
            passage = words(item_text)
            for start in range(max(len(passage) - 10, 0) + 1 if passage else 0):
                window = passage[start : start + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add("" if item is None else str(item))
        row = found[key]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(own), len(hit), sorted(ids))
        assert sum(len(words(text[s["start"] : s["end"]])) for s in row["spans"]) == len(hit)


def test_empty_tables_and_one_window_per_part(spark, docs):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert with_contamination(spark.createDataFrame([], SCHEMA), items).count() == 0
    assert with_contamination(docs, items.limit(0)).filter("n_hit > 0").count() == 0
    windows = window_parts([("1", "a b c d"), ("2", "b C d e"), ("3", "")], 3, 1)
    assert list(windows) == [{"a b c": ["1"]}, {"b c d": ["1", "2"]}, {"c d e": ["2"]}]
