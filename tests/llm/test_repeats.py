from __future__ import annotations

import re

import numpy as np
import pytest

from crease.llm.repeats import sliding_minimum, without_repeats

from .conftest import SCHEMA, corpus


def expected(rows: list[tuple], window: int) -> dict[int, tuple[int, int, str]]:
    """Every window of every text, compared directly."""
    words = {row[0]: re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in rows}
    first: dict[tuple, int] = {}
    for key in sorted(words):
        for i in range(len(words[key]) - window + 1):
            first.setdefault(tuple(words[key][i : i + window]), key)
    result = {}
    for key, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < key:
                gone.update(range(i, i + window))
        result[key] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return result


@pytest.mark.parametrize("window", [50, 3])
def test_equals_direct_comparison(docs, window):
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in without_repeats(docs, window=window).collect()}
    assert found == expected(corpus(), window)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 41])
def test_sliding_minimum(size):
    values = np.random.default_rng(size).integers(0, 99, 100)
    assert sliding_minimum(values, size).tolist() == [min(values[i : i + size]) for i in range(101 - size)]
