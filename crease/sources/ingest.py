"""Ingest raw table files into typed tables, with a quarantine.

An ingest reads the raw files with the table's fixed schema, tests each row,
and writes every row exactly once to one output folder partitioned by
``ingest_status``: ``ingest_status=valid`` is the typed table and
``ingest_status=quarantine`` holds the rejected rows unchanged. A CSV row with
a value that cannot be read, or with another number of fields, is rejected
too, and its original text is kept in ``source_text``. One scan and
one write, no shuffle: the output plus the quarantine equal the input as a
multiset by construction, and nothing is merged, reordered or dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crease.schemas import SCHEMAS
from crease.sources.csv import ISO_DATE, read_csv_lenient, read_csv_typed
from crease.sources.tables import read_parquet

STATUS = "ingest_status"
VALID = "valid"
QUARANTINE = "quarantine"
SOURCE_TEXT = "source_text"


def _non_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _null_or_non_negative(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c).isNull() | (F.col(c) >= 0))
    return cond


def validity(table: str) -> Column:
    """The row test of a table; a row is valid only when it is true (not NULL)."""
    if table == "ball_by_ball":
        return _non_null("match_id", "innings_no", "over_id", "ball_id", "striker", "bowler") & _null_or_non_negative(
            "runs_scored", "extra_runs", "wides", "noballs"
        )
    if table == "match_info":
        return _non_null("match_sk", "match_id")
    if table == "player":
        return _non_null("player_sk", "player_id")
    if table == "player_match":
        return _non_null("match_id", "player_id")
    if table == "team":
        return F.lit(True)
    raise KeyError(table)


def read_raw(
    spark: SparkSession,
    table: str,
    path: str,
    fmt: str = "parquet",
    lenient: bool = True,
    date_formats: Sequence[str] = (ISO_DATE,),
    multi_line: bool = False,
) -> DataFrame:
    """Typed read of raw files with the table's fixed schema.

    CSV columns, and those of the team table in any format, bind by position,
    so a header spelled otherwise still maps to the schema's names; other
    Parquet columns bind by name, and a missing one is an error. ``lenient``
    CSV reads also accept 0/1 booleans and the listed date formats, and keep
    the line of a row they could not read in ``source_text``.
    """
    schema = SCHEMAS[table]
    if fmt == "parquet" and table == "team":
        found = spark.read.parquet(path)
        if len(found.columns) != len(schema):
            raise ValueError(f"{path} has {len(found.columns)} columns, not {len(schema)}")
        return found.toDF(*schema.fieldNames()).select(*(F.col(f.name).cast(f.dataType) for f in schema))
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    if fmt == "csv":
        if lenient:
            return read_csv_lenient(spark, path, table, date_formats, unread=SOURCE_TEXT, multi_line=multi_line)
        return read_csv_typed(spark, path, table)
    raise ValueError(f"unsupported format {fmt!r}")


def with_status(raw: DataFrame, table: str, only_readable: bool = False) -> DataFrame:
    valid = F.lit(True) if only_readable else F.coalesce(validity(table), F.lit(False))
    if SOURCE_TEXT in raw.columns:
        valid = valid & F.col(SOURCE_TEXT).isNull()
    return raw.withColumn(STATUS, F.when(valid, F.lit(VALID)).otherwise(F.lit(QUARANTINE)))


def ingest(
    spark: SparkSession,
    table: str,
    source: str,
    out: str,
    fmt: str = "parquet",
    lenient: bool = True,
    date_formats: Sequence[str] = (ISO_DATE,),
    multi_line: bool = False,
    only_readable: bool = False,
) -> DataFrame:
    """Ingest ``source`` into ``out`` and return the typed table (valid rows).

    ``out`` must not exist yet; an ingest never overwrites. ``multi_line``
    keeps line breaks in quoted CSV fields (see ``read_csv_lenient``).
    ``only_readable`` accepts every row that could be read, whatever its values.
    """
    raw = read_raw(spark, table, source, fmt, lenient, date_formats, multi_line)
    with_status(raw, table, only_readable).write.mode("errorifexists").partitionBy(STATUS).parquet(out)
    return read_ingested(spark, table, out)


def _read_status(spark: SparkSession, table: str, out: str, status: str) -> DataFrame:
    added = [StructField(SOURCE_TEXT, StringType(), True), StructField(STATUS, StringType(), True)]
    df = spark.read.schema(StructType([*SCHEMAS[table].fields, *added])).parquet(out)
    return df.where(F.col(STATUS) == status).drop(STATUS)


def read_ingested(spark: SparkSession, table: str, out: str) -> DataFrame:
    """The typed table written by :func:`ingest` (only its valid partition is read)."""
    return _read_status(spark, table, out, VALID).drop(SOURCE_TEXT)


def read_quarantine(spark: SparkSession, table: str, out: str, with_text: bool = False) -> DataFrame:
    """The rejected rows written by :func:`ingest`, unchanged, on request with
    the original line of those that could not be read in ``source_text``."""
    rejected = _read_status(spark, table, out, QUARANTINE)
    return rejected if with_text else rejected.drop(SOURCE_TEXT)
