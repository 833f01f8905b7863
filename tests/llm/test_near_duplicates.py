from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.near_duplicates import GolayCode, bucket_keys, bucket_links, fingerprint, near_duplicate_groups

from .conftest import SCHEMA, corpus


def plain_fingerprint(text: str, n: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    """Smallest id reachable over links, by spreading labels between all pairs."""
    group = {key: key for key in prints}
    while True:
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= max_bits) for a in prints}
        if new == group:
            return group
        group = new


def test_equals_comparison_of_all_pairs(docs):
    found = near_duplicate_groups(docs, shingle_words=4, max_bits=4).collect()
    prints = {row[0]: plain_fingerprint(row[1], 4) for row in corpus()}
    assert {r["doc_id"]: r["fingerprint"] & (2**64 - 1) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == plain_groups(prints, 4)


def test_empty_table_and_unsupported_distance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    with pytest.raises(ValueError):
        near_duplicate_groups(empty, max_bits=5)


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(7)
    a = rng.integers(0, 2**64, 2000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(b)).astype(np.uint64)
    code = GolayCode()
    keys = [np.split(found, np.cumsum(counts)[:-1]) for found, counts in (bucket_keys(a, code), bucket_keys(b, code))]
    assert all(set(x) & set(y) for x, y in zip(*keys, strict=True))


def test_large_buckets_connect_like_all_pairs():
    rng = random.Random(3)
    prints = sorted({sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) % 2**64 for _ in range(300)})
    links = bucket_links(np.zeros(len(prints), np.int64), np.array(prints, np.uint64), 2)
    group = {p: p for p in prints}
    for _ in prints:
        for a, b in links.tolist():
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups({p: p for p in prints}, 2)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *((5, i) for i in range(6, 40)), (50, 51), (51, 52), (52, 50), (70, 70)]
    frame = spark.createDataFrame(links, "a long, b long").orderBy(F.rand(1))
    found = {r["node"]: r["component"] for r in connected_components(frame, "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 40)} | {50: 50, 51: 50, 52: 50}


def test_bits_are_set_by_majority():
    assert fingerprint(b"One two", 4) == np.uint64(xxhash.xxh64_intdigest(b"one two", 42)).view(np.int64)
    assert fingerprint(b" ", 4) == 0
