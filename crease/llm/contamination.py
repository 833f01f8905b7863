"""Find passages of benchmark items in documents with Aho-Corasick automata."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from crease.llm.tables import packed, stored, unpacked
from crease.llm.words import utf8

#: Upper case to lower case, and every other ASCII character but digits and letters to a space.
NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
RESULTS = ("n_words", "n_hit", "item_ids", "spans")
SPAN_TYPE = StructType([StructField("start", LongType()), StructField("end", LongType())])
RESULT_TYPE = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("item_ids", ArrayType(StringType())),
    StructField("spans", ArrayType(SPAN_TYPE)),
])
RESULT_ARROW = pa.struct({
    "n_words": pa.int64(), "n_hit": pa.int64(), "item_ids": pa.list_(pa.string()),
    "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
})
HITS_ARROW = pa.struct({"passages": pa.list_(pa.list_(pa.int64())), "items": pa.list_(pa.string())})


def window_parts(items: Iterable[tuple[str, str]], n: int, max_bytes: int) -> Iterator[dict[str, list[str]]]:
    """The item ids of each window of ``n`` words, in parts with at most ``max_bytes`` of windows; an item with fewer words is one window."""
    found: dict[str, list[str]] = defaultdict(list)
    held = 0
    for item, text in items:
        words = (text or "").encode().translate(NORMAL).split()
        for start in range(max(len(words) - n, 0) + 1 if words else 0):
            window = b" ".join(words[start : start + n]).decode("latin-1")
            if window not in found:
                if found and held + len(window) > max_bytes:
                    yield dict(found)
                    found.clear()
                    held = 0
                held += len(window)
            ids = found[window]
            if not ids or ids[-1] != item:
                ids.append(item)
    yield dict(found)


def automaton(patterns: dict[str, list[str]]) -> ahocorasick.Automaton:
    """Matches whole words only: every pattern has a space at either end."""
    machine = ahocorasick.Automaton()
    for pattern, ids in patterns.items():
        machine.add_word(f" {pattern} ", (len(pattern) + 2, pattern.count(" ") + 1, ids))
    if patterns:
        machine.make_automaton()
    return machine


def search(words: list[bytes], machine: ahocorasick.Automaton) -> tuple[list[list[int]], list[str]]:
    """The passages found, as numbers of their first word and the word after them, and the ids of their items."""
    normal = b" %s " % b" ".join(words)
    found = list(machine.iter(normal.decode("latin-1"))) if len(machine) and words else []
    if not found:
        return [], []
    spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 0x20)
    passages, items = [], set()
    for end, (length, n_words, ids) in found:
        first = int(np.searchsorted(spaces, end - length + 1))
        passages.append([first, first + n_words])
        items.update(ids)
    return joined(passages, len(words)), sorted(items)


def joined(passages: list[list[int]], n_words: int) -> list[list[int]]:
    """Passages in order, those that overlap or touch as one."""
    edges = np.zeros(n_words + 1, np.int64)
    for first, after in passages:
        edges[first] += 1
        edges[after] -= 1
    hit = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
    return np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2).tolist()


def described(text: bytes, n_words: int, passages: list[list[int]], items: list[str]) -> dict:
    """The results for one text: words, words hit, ids of the items found, and the passages as character offsets."""
    at = [m.span() for m in WORD.finditer(text.decode(errors="replace"))] if passages else []
    spans = [{"start": at[first][0], "end": at[after - 1][1]} for first, after in passages]
    return dict(zip(RESULTS, (n_words, sum(after - first for first, after in passages), items, spans), strict=True))


def passages_of(patterns: Broadcast) -> Callable[[Column], Column]:
    """All results for texts against one automaton."""

    @F.arrow_udf(RESULT_TYPE)
    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = automaton(patterns.value)
        for texts in batches:
            split = ((text, text.translate(NORMAL).split()) for text in utf8(texts))
            yield pa.array([described(text, len(words), *search(words, machine)) for text, words in split], RESULT_ARROW)

    return passages


def hits_of(patterns: Broadcast) -> Callable[[Column], Column]:
    """Only what is found in texts, to be merged with what other automata find."""

    @F.arrow_udf("passages array<array<long>>, items array<string>")
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = automaton(patterns.value)
        for texts in batches:
            found = [search(text.translate(NORMAL).split(), machine) for text in utf8(texts)]
            yield pa.array([{"passages": passages, "items": items} for passages, items in found], HITS_ARROW)

    return hits


@F.arrow_udf(RESULT_TYPE)
def merged(texts: pa.Array, passages: pa.Array, items: pa.Array) -> pa.Array:
    """The results for texts from all that was found in them."""
    rows = []
    for text, found, ids in zip(utf8(texts), passages.to_pylist(), items.to_pylist(), strict=True):
        n_words = len(text.translate(NORMAL).split())
        rows.append(described(text, n_words, joined(found or [], n_words), sorted(set(ids or []))))
    return pa.array(rows, RESULT_ARROW)


def with_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, max_window_bytes: int = 8 << 20
) -> DataFrame:
    """Add the passages that each document shares with benchmark items.

    Texts are compared as words of letters and digits with A-Z lowered. A
    passage is ``window`` consecutive words of an item, or a whole item of
    fewer words. Adds ``n_words``, ``n_hit`` (words inside a shared passage),
    ``item_ids`` (items with such a passage, sorted as strings) and ``spans``
    (the passages as character offsets into the original text), replacing
    columns of those names.

    Null texts have no words, and an item without an id is known as an empty
    string. Every task holds an automaton of at most ``max_window_bytes`` of
    passages, which takes some 50 times as much memory. A benchmark with more
    is searched for in parts, each in its own pass over the documents, and
    what they find is merged per text.
    """
    context = docs.sparkSession.sparkContext
    chosen = items.select(F.coalesce(F.col(f"`{item_id}`").cast("string"), F.lit("")), F.col(f"`{item_text}`"))
    parts = window_parts(map(tuple, chosen.toLocalIterator()), window, max_window_bytes)
    first, second = next(parts), next(parts, None)
    if second is None:
        found = packed(docs, found=passages_of(context.broadcast(first))(F.col(f"`{text}`")))
        return unpacked(found.select("row", "found.*"), RESULTS)

    digest = F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"), 256)
    hits = None
    for part in chain([first, second], parts):
        patterns = context.broadcast(part)
        found = docs.select(digest.alias("of"), hits_of(patterns)(F.col(f"`{text}`")).alias("hits")).filter(F.size("hits.items") > 0)
        part_hits = stored(found.groupBy("of").agg(F.first("hits").alias("hits")), "benchmark-hits")
        hits = part_hits if hits is None else hits.union(part_hits)
        patterns.unpersist()
    of_text = hits.groupBy("of").agg(F.flatten(F.collect_list("hits.passages")).alias("passages"), F.flatten(F.collect_list("hits.items")).alias("items"))
    rows = packed(docs, text=F.col(f"`{text}`"), digest=digest).join(of_text, F.col("digest") == F.col("of"), "left")
    return unpacked(rows.select("row", merged("text", "passages", "items").alias("found")).select("row", "found.*"), RESULTS)
