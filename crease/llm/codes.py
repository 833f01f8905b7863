"""Corpus-wide counts of coded parts of texts, and sums of their values per row.

Parts of a text – byte sequences, words, pairs of tokens – are coded as
non-negative 64-bit numbers. ``code_counts`` counts them over all rows;
``with_sums`` adds up numbers that belong to codes. It sends the most frequent
codes to the workers as a table of bounded size and joins the rest, so the
table of codes may be of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from crease.llm.tables import stored

#: Rows are counted and summed in pieces of about so many bytes; a byte may take forty times the memory.
COUNTED_BYTES, SUMMED_BYTES = 1 << 22, 1 << 20
#: The codes sent to every worker; with two numbers each, about 50 MB.
SENT_CODES = 1 << 20


class Codes(NamedTuple):
    """Codes of several rows, one after another: how many each row has, and how often each code counts (once, if None)."""

    codes: np.ndarray
    lengths: np.ndarray
    times: np.ndarray | None = None


class Feature(NamedTuple):
    """Parts of a row, and a table with their ``code``, how often it was ``seen``, and numbers to add up."""

    codes: Callable[[pa.RecordBatch], Codes]
    values: DataFrame

    def numbers(self) -> list[StructField]:
        return [field for field in self.values.schema if field.name not in ("code", "seen")]


def pieces(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in pieces of at most ``limit`` bytes, or of one row."""
    if len(batch) <= 1 or batch.nbytes <= limit:
        yield batch
    else:
        yield from pieces(batch.slice(0, len(batch) // 2), limit)
        yield from pieces(batch.slice(len(batch) // 2), limit)


def code_counts(rows: DataFrame, codes: Callable[[pa.RecordBatch], Codes], chosen: str) -> DataFrame:
    """``code``, its number in all rows (``seen``) and in those where the column ``chosen`` is true (``counted``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, COUNTED_BYTES)):
            found = codes(piece)
            inside = np.repeat(piece[chosen].to_numpy(zero_copy_only=False).astype(bool), found.lengths)
            for flag in (True, False):
                distinct, n = np.unique(found.codes[inside == flag], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n), pa.array(np.full(len(n), flag))], ["code", "n", "chosen"])

    schema = StructType([StructField("code", LongType()), StructField("n", LongType()), StructField("chosen", BooleanType())])
    parts = rows.mapInArrow(counted, schema)
    return parts.groupBy("code").agg(F.sum("n").alias("seen"), F.sum(F.when(F.col("chosen"), F.col("n")).otherwise(0)).alias("counted"))


class CodeTable:
    """Numbers by code in flat arrays, found by open addressing."""

    def __init__(self, codes: np.ndarray, numbers: list[np.ndarray]):
        self.bits = max((2 * len(codes) - 1).bit_length(), 4)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        slots, left = self._first_slot(codes), np.arange(len(codes))
        at = slots.copy()
        while len(left):
            free = self.keys[at[left]] == -1
            self.keys[at[left[free]]] = codes[left[free]]
            left = left[self.keys[at[left]] != codes[left]]
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
        self.numbers = [np.zeros(len(self.keys), n.dtype) for n in numbers]
        for column, values in zip(self.numbers, numbers, strict=True):
            column[at] = values

    def _first_slot(self, codes: np.ndarray) -> np.ndarray:
        return ((codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def slots(self, codes: np.ndarray) -> np.ndarray:
        """Where each code is, or an empty slot, whose numbers are 0."""
        at = self._first_slot(codes)
        found = self.keys[at]
        left = np.flatnonzero((found != codes) & (found != -1))
        while len(left):
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
            found = self.keys[at[left]]
            left = left[(found != codes[left]) & (found != -1)]
        return at


def frequent_codes(values: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    """The codes seen most often, at most ``limit`` of them, and whether these are all.

    Codes are taken by powers of two of ``seen``, of which there are 64 at most.
    """
    level = F.floor(F.log2(F.greatest("seen", F.lit(1))))
    room, lowest = limit, 64
    levels = sorted(values.groupBy(level.alias("level")).count().collect(), reverse=True)
    for at, count in levels:
        room -= count
        if room < 0:
            return values.filter(level >= lowest), False
        lowest = at
    return values, True


def row_sums(numbers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of the numbers of each row."""
    sums, some = np.zeros(len(lengths), numbers.dtype), lengths > 0
    if some.any():
        sums[some] = np.add.reduceat(numbers, (np.cumsum(lengths) - lengths)[some])
    return sums


def with_sums(rows: DataFrame, features: dict[str, Feature], kept: list[str], limit: int = SENT_CODES) -> DataFrame:
    """The ``kept`` columns of every row, and for each feature the sums of its numbers over the row's codes.

    The number of a feature's codes comes as ``<feature>_count``. Codes that a
    feature's table lacks add nothing. Each feature's ``limit`` most frequent
    codes are looked up where the row is read; only the others are joined, so
    no frequent code gathers its rows in one task.
    """
    context = rows.sparkSession.sparkContext
    codes_of, tables, complete = {}, {}, {}
    fields = [rows.schema[name] for name in kept]
    for name, feature in features.items():
        frequent, complete[name] = frequent_codes(feature.values, limit)
        found = frequent.select("code", *(f.name for f in feature.numbers())).toArrow()
        columns = [column.to_numpy() for column in found.columns]
        tables[name] = context.broadcast(CodeTable(columns[0], columns[1:]))
        codes_of[name] = feature.codes
        rest = (StructField(f"{name}_{part}", ArrayType(LongType())) for part in ("rest", "times"))
        fields += [StructField(f"{name}_count", LongType()), *feature.numbers(), *rest]
    names = [field.name for field in fields]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, SUMMED_BYTES)):
            columns = [piece[name] for name in kept]
            for name, of in codes_of.items():
                table, found = tables[name].value, of(piece)
                slots = table.slots(found.codes)
                times = np.ones(len(slots), np.int64) if found.times is None else found.times
                columns.append(pa.array(row_sums(times, found.lengths)))
                columns += [pa.array(row_sums(numbers[slots] * times.astype(numbers.dtype), found.lengths)) for numbers in table.numbers]
                rare = table.keys[slots] != found.codes
                ends = pa.array(np.concatenate(([0], np.cumsum(row_sums(rare.astype(np.int64), found.lengths)))), pa.int32())
                columns += [pa.ListArray.from_arrays(ends, pa.array(part[rare])) for part in (found.codes, times)]
            yield pa.RecordBatch.from_arrays(columns, names)

    found = rows.mapInArrow(summed, StructType(fields))
    if not all(complete.values()):
        found = stored(found.withColumn("row_number", F.monotonically_increasing_id()), "sums")
        for name, feature in features.items():
            if not complete[name]:
                found = _with_rest(found, name, feature)
        found = found.drop("row_number")
    return found.drop(*(f"{name}_{part}" for name in features for part in ("rest", "times")))


def _with_rest(found: DataFrame, name: str, feature: Feature) -> DataFrame:
    """Add the numbers of the codes that were not looked up."""
    numbers = [f.name for f in feature.numbers()]
    rare = found.select(F.col("row_number").alias("of"), F.inline(F.arrays_zip(F.col(f"{name}_rest").alias("code"), F.col(f"{name}_times").alias("times"))))
    each = rare.toDF("of", "code", "times").groupBy("of", "code").agg(F.sum("times").alias("times"))
    rest = each.join(feature.values, "code").groupBy("of").agg(*(F.sum(F.col(n) * F.col("times")).alias(f"more_{n}") for n in numbers))
    both = found.join(rest, F.col("row_number") == F.col("of"), "left")
    return both.withColumns({n: F.col(n) + F.coalesce(f"more_{n}", F.lit(0)) for n in numbers}).drop("of", *(f"more_{n}" for n in numbers))
