"""Keyed merges (upserts) of new rows into a table.

A merge combines the current table with a batch of rows and keeps one row
per key. For versioned tables (matches, players) the row with the larger
surrogate key wins; for deliveries, whose versions carry no order, the
choice is the deterministic maximum row (any input row of the key is
acceptable). Both rules are associative, commutative and idempotent, so
batches can arrive in any order or be replayed after a failure without
changing the result.

A stored table is cut into parts, by a hash of a key column or by a value such
as the day. A merge reads and rewrites only the parts that the batch touches:
each is written anew into a folder of the batch, over as many files as it
needs, and one small record then makes all of them current at once. Files are
never changed or removed, so a reader sees the table before or after a merge,
and a failed merge leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crease.operators.deliveries import repeated_apart
from crease.operators.versions import latest_versions, one_row_per_key

PART = "part"
#: A record for each part that a batch wrote: the part, the batch's number and the batch's folder.
RECORD = "part int, number long, batch string"


def merge_latest(target: DataFrame | None, updates: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key`` over target and updates: the row with the largest ``version``.

    A row replaces the target's row only if its version is larger; equal
    versions are the same row, so replaying a batch changes nothing.
    """
    combined = updates if target is None else target.unionByName(updates)
    return latest_versions(combined, key, version)


def merge_by_key(target: DataFrame | None, updates: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` over target and updates, chosen deterministically.

    Rows whose key occurs once are kept as they are, without a shuffle.
    """
    combined = updates if target is None else target.unionByName(updates)
    apart = repeated_apart(combined, key)
    if apart is None:
        return one_row_per_key(combined, key)
    single, others = apart
    return single.union(one_row_per_key(others, key))


def _records(spark: SparkSession, path: str) -> tuple[dict[int, str], int, set[str]]:
    """The folder with the current files of each part, the number of the last batch, and the folders of all batches."""
    try:
        found = spark.read.schema(RECORD).json(f"{path}/records").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}, 0, set()
    newest = {row[PART]: row["batch"] for row in sorted(found, key=lambda row: row["number"])}
    return newest, max((row["number"] for row in found), default=0), {row["batch"] for row in found}


def _read_parts(spark: SparkSession, path: str, schema: StructType, current: dict[int, str]) -> DataFrame:
    """The rows of the given parts; no other folder is listed or opened."""
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{batch}/{PART}={part}" for part, batch in current.items()))


def read_merged(spark: SparkSession, path: str, schema: StructType, parts: list[int] | None = None) -> DataFrame:
    """The current rows of a table kept by :func:`merge_into`, on request of some parts only."""
    current = _records(spark, path)[0]
    return _read_parts(spark, path, schema, {p: b for p, b in current.items() if parts is None or p in parts})


def replaced_batches(spark: SparkSession, path: str) -> list[str]:
    """Folders of batches of which no part is current, for the table's owner to remove."""
    current, _, batches = _records(spark, path)
    return sorted(f"{path}/{batch}" for batch in batches - set(current.values()))


def merge_into(
    path: str, updates: DataFrame, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame], parts: int = 64, part: Column | None = None
) -> DataFrame:
    """Merge a batch into the table at ``path``, which may not exist yet, and return the table.

    A row's part is the integer ``part``, or else one of ``parts`` by a hash of
    the column ``key``; rows that ``merge`` compares must agree in it. Keep the
    rule for a table's life, and choose it so that a usual batch touches few
    parts. Large parts are written as several files by several tasks. One
    writer at a time.
    """
    spark, schema = updates.sparkSession, updates.schema
    chosen = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int") if part is None else part
    touched = [row[0] for row in updates.select(chosen).distinct().collect()]
    if touched:
        current, last, _ = _records(spark, path)
        merged = merge(_read_parts(spark, path, schema, {p: current[p] for p in touched if p in current}), updates)
        batch = f"batch-{uuid.uuid4().hex[:12]}"
        merged.withColumn(PART, chosen).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{path}/{batch}")
        spark.createDataFrame([(p, last + 1, batch) for p in touched], RECORD).coalesce(1).write.mode("append").json(f"{path}/records")
    return read_merged(spark, path, schema)
