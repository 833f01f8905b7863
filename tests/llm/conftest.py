"""Documents made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    """``n`` invented words, now and then with a line break."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" + ("\n" if rng.random() < 0.05 else "") for _ in range(n))


def changed(text: str, seed: int, n: int) -> str:
    """A copy with ``n`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for at in rng.sample(range(len(words)), n):
        words[at] = f"x{seed}"
    return " ".join(words)


def corpus() -> list[tuple]:
    """Passages shared at different places, copies, near copies, and odd texts."""
    passage, base = prose(1, 80), prose(2, 300)
    texts = [prose(10, 200), f"{prose(11, 70)} {passage} {prose(12, 30)}", f"{passage} {prose(13, 90)}", f"{prose(14, 5)} {passage[:330]}", base]
    texts += [base, changed(base, 5, 1), changed(base, 6, 2), f"{base} {base}", None, "", " \n\t", "one", "a\xa0b\x0bc  d"]
    texts += [" ".join(["again"] * 130), " ".join(["again"] * 75), prose(20, 49), prose(20, 49), prose(21, 50), prose(21, 50), prose(22, 20_000)]
    return [(i, text, "en", f"s{i % 4}" if i % 7 else None, None) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()
