"""Remove passages that repeat across documents, found as paths of a de Bruijn graph of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crease.llm.tables import stored
from crease.llm.words import STEP, WordHashes, covered, mix, ngram_hashes, utf8

#: A window is filed under the smallest hash of so many consecutive words in it.
ANCHOR_WORDS = 10


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    smallest, length = values, 1
    while 2 * length <= size:
        smallest = np.minimum(smallest[:-length], smallest[length:])
        length *= 2
    if length < size:
        smallest = np.minimum(smallest[: length - size], smallest[size - length :])
    return smallest


def paths(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor and content hash of each path through a text.

    The windows of a text are edges of the graph. Consecutive windows with one
    anchor are compacted to one path; where paths begin and end depends only
    on the words in their windows, so equal passages have equal paths inside.
    """
    windows = ngram_hashes(words, window)
    if not len(windows):
        return (np.empty(0, np.uint64),) * 4
    anchors = sliding_minimum(ngram_hashes(words, min(ANCHOR_WORDS, window)), window - min(ANCHOR_WORDS, window) + 1)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    lengths = np.diff(np.append(starts, len(windows)))
    nth = (np.arange(len(windows)) - np.repeat(starts, lengths)).astype(np.uint64)
    return starts, lengths, anchors[starts], np.add.reduceat(mix(windows + nth * STEP), starts)


def path_table(docs: DataFrame, window: int) -> DataFrame:
    """The paths of every text, as ``key``, ``start``, ``length``, ``anchor`` and ``path``."""
    names = ("start", "length", "anchor", "path")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [paths(hashes.of(text.split()), window) for text in utf8(batch["text"])]
            rows = np.repeat(np.arange(len(found)), [len(starts) for starts, *_ in found])
            columns = [np.concatenate(column).astype(np.uint64).view(np.int64) for column in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(rows)), *map(pa.array, columns)], ["key", *names])

    schema = StructType([docs.schema["key"], *(StructField(name, LongType()) for name in names)])
    return docs.select("key", "text").mapInArrow(of_batches, schema)


def branch_windows(docs: DataFrame, branches: DataFrame, window: int) -> DataFrame:
    """``key``, ``start``, ``anchor`` and content hash of every single window on the given paths."""
    wanted = branches.groupBy(F.col("key").alias("of")).agg(F.collect_list(F.struct("start", "length", "anchor")).alias("paths"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for i, text in enumerate(utf8(batch["text"])):
                windows = ngram_hashes(hashes.of(text.split()), window)
                found = batch["paths"][i].values.flatten()
                starts, lengths, anchors = (column.to_numpy() for column in found)
                nth = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                at = np.repeat(starts, lengths) + nth
                key = batch["key"].take(pa.array(np.full(len(at), i)))
                columns = (at, np.repeat(anchors, lengths), windows[at].view(np.int64))
                yield pa.RecordBatch.from_arrays([key, *map(pa.array, columns)], ["key", "start", "anchor", "words"])

    schema = StructType([docs.schema["key"], *(StructField(name, LongType()) for name in ("start", "anchor", "words"))])
    return docs.join(wanted, F.col("key") == F.col("of")).select("key", "text", "paths").mapInArrow(of_batches, schema)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows (``key``, ``start``, ``length``) whose words also start in a document with a smaller key.

    Equal windows have equal anchors, so a path whose anchor no other path has
    is compared with nothing. Of equal paths, all but those in the document
    with the smallest key are repeats as a whole. That leaves one document for
    each distinct path. Where its anchor has other paths too, the graph
    branches, and its windows are compared one by one.
    """
    found = stored(path_table(docs, window), "paths")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
    met = anchors.filter("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches"))
    shared = stored(found.join(met, "anchor"), "shared-paths")
    first = shared.groupBy("anchor", "path").agg(F.min("key").alias("first"))
    judged = stored(shared.join(first, ["anchor", "path"]).filter("key > first OR branches"), "judged-paths")

    single = stored(branch_windows(docs, judged.filter("key = first"), window), "branch-windows")
    firsts = single.groupBy("anchor", "words").agg(F.min("key").alias("first"))
    later = single.join(firsts, ["anchor", "words"]).filter("key > first")
    return judged.filter("key > first").select("key", "start", "length").union(later.select("key", "start", F.lit(1).cast("long")))


def keep(text: bytes, starts: np.ndarray, lengths: np.ndarray, window: int) -> tuple[int, int, str]:
    """Words, words removed and the remaining text."""
    words = text.split()
    if not len(starts):
        return len(words), 0, b" ".join(words).decode(errors="replace")
    at = np.zeros(len(words) + 1, np.int64)
    np.add.at(at, starts, 1)
    np.subtract.at(at, starts + lengths, 1)
    gone = covered(np.cumsum(at[:-1]) > 0, window, len(words))
    kept = b" ".join(word for word, drop in zip(words, gone.tolist(), strict=True) if not drop)
    return len(words), int(gone.sum()), kept.decode(errors="replace")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Every document without the passages that a document with a smaller key has already.

    A word is removed if any window of ``window`` consecutive words around it
    also occurs in a document with a smaller key; all windows are judged on
    the input. Returns ``key``, ``n_words``, ``n_removed`` and ``kept_text``,
    the remaining words joined by single spaces.

    Null texts have no words. Shorter texts than a window stay whole. ``key``
    must identify documents; exact copies of a row are treated alike.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    spans = repeated_windows(rows, window).groupBy(F.col("key").alias("of")).agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    @F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]))
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for i, body in enumerate(utf8(texts)):
            starts, lengths = (c.to_numpy() for c in spans[i].values.flatten()) if spans[i].is_valid else ((), ())
            found.append(keep(body, starts, lengths, window))
        columns = zip(*found, strict=True) if found else ((), (), ())
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n_words", "n_removed", "kept_text"])

    joined = rows.join(spans, F.col("key") == F.col("of"), "left")
    return joined.select(F.col("key").alias(key), cut("text", "spans").alias("cut")).select(f"`{key}`", "cut.*")
