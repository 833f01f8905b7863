"""Near-duplicate documents by SimHash fingerprints and Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from crease.llm.components import connected_components
from crease.llm.tables import stored
from crease.llm.words import utf8

HASH_SEED = 42
#: Bits of the three segments of a fingerprint, from the lowest.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the binary Golay code of 23 bits, 12 of them data: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY = 0b110001110101
#: A fingerprint within this many bits of another shares a key with it.
MAX_BITS = 4
#: Buckets up to this size are compared at once; in larger ones, members found are not compared again with each other.
SMALL_BUCKET = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's shingles as a signed 64-bit number; 0 without words.

    A-Z are lowered. A bit is set if it is set in over half of the shingles'
    hashes. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    n = max(len(words) - shingle_words + 1, 1)
    spans = map(slice, [0, *ends[: n - 1]], (end - 1 for end in ends[-n:]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``key`` and ``fingerprint`` of every document."""

    @F.arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(found, shingle_words) for found in utf8(texts)], pa.int64())

    return docs.select(F.col(f"`{key}`").alias("key"), of_texts(F.col(f"`{text}`")).alias("fingerprint"))


def remainders() -> np.ndarray:
    """Remainder of each 23-bit word divided by the generator polynomial."""
    words = np.arange(1 << 23, dtype=np.int32)
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY << (bit - 11))
    return words.astype(np.int16)


class GolayCode:
    """Finds the codeword within three bits of any 23-bit word; the code is perfect, so there is exactly one."""

    def __init__(self):
        self.remainder = remainders()
        units = [0, *(1 << bit for bit in range(23))]
        errors = np.unique([a | b | c for a in units for b in units for c in units])
        self.error = np.zeros(1 << 11, np.int32)
        self.error[self.remainder[errors]] = errors

    def near(self, words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Data bits of the codewords next to each word and its neighbours at one bit, six at most, and which of the six exist.

        Two words at two bits or fewer have a word in common that is within
        one bit of both, so they share its codeword.
        """
        around = words[:, None] ^ np.array([0, *(1 << bit for bit in range(bits))], np.int32)
        found = np.sort((around ^ self.error[self.remainder[around]]) >> 11, axis=1)
        nth = np.zeros(found.shape, np.int64)
        np.cumsum(found[:, 1:] != found[:, :-1], axis=1, out=nth[:, 1:])
        codes = np.zeros((len(words), 6), np.int64)
        np.put_along_axis(codes, nth, found.astype(np.int64), axis=1)
        return codes, np.arange(6) <= nth[:, -1:]


def bucket_keys(prints: np.ndarray, code: GolayCode) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and how many each has, such that any two within ``MAX_BITS`` share one.

    Four differing bits fall on three segments. Either one segment is equal
    and another differs in two bits at most, or all three differ in two at
    most. So each fingerprint gets a key for every segment taken exactly
    with every nearby codeword of another, and for every choice of nearby
    codewords of all three.
    """
    exact, near, low = [], [], 0
    for bits in SEGMENTS:
        exact.append(((prints >> np.uint64(low)) & np.uint64((1 << bits) - 1)).astype(np.int64))
        near.append(code.near(exact[-1].astype(np.int32), bits))
        low += bits
    keys, valid = [], []
    for a in range(3):
        for b in range(3):
            if a != b:
                keys.append((a * 3 + b) << 40 | exact[a][:, None] << 12 | near[b][0])
                valid.append(near[b][1])
    (x, has_x), (y, has_y), (z, has_z) = near
    keys.append((x[:, :, None, None] << 24 | y[:, None, :, None] << 12 | z[:, None, None, :]).reshape(len(prints), -1))
    valid.append((has_x[:, :, None, None] & has_y[:, None, :, None] & has_z[:, None, None, :]).reshape(len(prints), -1))
    chosen = np.concatenate(valid, axis=1)
    return np.concatenate(keys, axis=1)[chosen], chosen.sum(axis=1)


@F.arrow_udf(ArrayType(LongType()))
def golay_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    code = GolayCode()
    for batch in batches:
        prints = batch.to_numpy(zero_copy_only=False).view(np.uint64)
        found = [bucket_keys(prints[i : i + 1024], code) for i in range(0, len(prints), 1024)] or [(np.empty(0, np.int64),) * 2]
        counts = np.concatenate([n for _, n in found])
        offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([keys for keys, _ in found])))


def linked(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between near fingerprints that connect exactly those that all such links connect."""
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            found = rest[near]
            links += [(at, other) for other in found]
            reached += list(found)
            rest = rest[~near]
    return links


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Verified links within the buckets of sorted ``keys``."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    links = [np.empty((0, 2), np.uint64)]
    for step in range(1, min(SMALL_BUCKET, sizes.max())):
        first, second = prints[:-step], prints[step:]
        near = small[step:] & (keys[:-step] == keys[step:]) & (np.bitwise_count(first ^ second) <= max_bits)
        links.append(np.stack([first[near], second[near]], axis=1))
    for i in np.flatnonzero(sizes > SMALL_BUCKET):
        found = linked(prints[starts[i] : starts[i] + sizes[i]], max_bits)
        links.append(np.array(found, np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(links), axis=0)


def links_in_buckets(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the near fingerprints of each ``bucket``; every ``fingerprint`` is in it once."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            keys = np.concatenate([keys, batch["bucket"].to_numpy()])
            held = np.concatenate([held, batch["fingerprint"].to_numpy().view(np.uint64)])
            done = np.searchsorted(keys, keys[-1])  # the last bucket may go on in the next batch
            if done:
                yield _as_batch(bucket_links(keys[:done], held[:done], max_bits))
                keys, held = keys[done:], held[done:]
        if len(keys):
            yield _as_batch(bucket_links(keys, held, max_bits))

    ordered = keyed.select("bucket", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(links, StructType([StructField("a", LongType()), StructField("b", LongType())]))


def _as_batch(links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(side).view(np.int64)) for side in links.T], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose SimHash fingerprints differ in at most ``max_bits`` (up to
    ``MAX_BITS``) are linked; ``component_id`` is the smallest key that chains
    of links reach. Fingerprints are compared only within buckets of
    Golay-code keys (see ``bucket_keys``), which miss no link. Equal
    fingerprints are compared once, whatever the number of documents that
    have them, and groups of many near ones yield a link per member, not per
    pair.

    Texts without words, nulls among them, have fingerprint 0 and are linked
    like any other. Rows that share a key are one document.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    found = stored(fingerprints(docs, key, text, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    keyed = distinct.select("fingerprint", F.explode(golay_keys("fingerprint")).alias("bucket"))
    groups = connected_components(links_in_buckets(keyed, max_bits), "a", "b")
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(ids, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
