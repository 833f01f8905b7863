"""Words of a text and hashes of word sequences, shared by the text operators.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, so texts are handled as UTF-8
bytes: those six characters are single bytes that occur in no other character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Odd multipliers of the 64-bit finalizer in ``mix``.
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
STEP = np.uint64(0x9E3779B97F4A7C15)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as bytes; a null text is an empty one."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


@F.arrow_udf(LongType())
def word_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number of words of each text; none in a null text."""
    for texts in batches:
        yield pa.array([len(text.split()) for text in utf8(texts)], pa.int64())


class WordHashes(dict):
    """64-bit hash of every word asked for; forgets all of them beyond ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX[0]
    values = (values ^ (values >> np.uint64(27))) * MIX[1]
    return values ^ (values >> np.uint64(31))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive words, from their word hashes.

    Hashes of spans of 1, 2, 4, ... words are joined, so the cost grows with
    the logarithm of ``n``.
    """
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, start, span, length = None, 0, words, 1
    while True:
        if n & length:
            part = span[start : start + count]
            total = part if total is None else mix(total * STEP + part)
            start += length
        if 2 * length > n:
            return total
        span = mix(span[:-length] * STEP + span[length:])
        length *= 2


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``n`` words beginning where ``starts`` is true."""
    edges = np.zeros(size + 1, np.int64)
    first = np.flatnonzero(starts)
    edges[first] += 1
    np.subtract.at(edges, np.minimum(first + n, size), 1)
    return np.cumsum(edges[:-1]) > 0
