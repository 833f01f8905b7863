"""CSV readers for the source's file exports.

* :func:`read_csv_inferred` – header plus type inference, for a first look.
  Inference costs an extra pass over the file.
* :func:`read_csv_typed` – the stock typed read: the fixed schema bound by
  position. Spark turns what it cannot parse (a ``1`` in a boolean column, a
  ``3/4/2020`` date) into NULL.
* :func:`read_csv_lenient` – reads every column as text and converts it in
  one projection: booleans also accept ``1``/``0``, and dates try each of the
  caller's formats in turn. Anything still unparseable becomes NULL, and the
  row's original text can be kept beside it.

Quotes inside a quoted field are doubled, as spreadsheets and databases write
them. The ``scan_*`` readers are lenient unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from crease.schemas import SCHEMAS

ISO_DATE = "yyyy-MM-dd"
TRUE_TEXT = ("true", "1")
FALSE_TEXT = ("false", "0")
#: A quoted field, with the comma before it.
QUOTED = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header row and inferred column types."""
    return spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)


def read_csv_typed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed read of one of the five tables' CSV files, columns bound by position."""
    return spark.read.schema(SCHEMAS[table]).option("header", True).option("enforceSchema", True).option("escape", '"').csv(path)


def _to_boolean(text: Column) -> Column:
    t = F.lower(F.trim(text))
    return F.when(t.isin(*TRUE_TEXT), F.lit(True)).when(t.isin(*FALSE_TEXT), F.lit(False))


def _to_date(text: Column, formats: Sequence[str]) -> Column:
    t = F.trim(text)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def _with_text(spark: SparkSession, path: str, names: list[str], multi_line: bool) -> DataFrame:
    """All fields of a CSV as text, and each row's original text in ``original``.

    Spark keeps the text of rows that don't fit the schema. Two columns more
    than the files have make that every row.
    """
    wide = StructType([StructField(name, StringType()) for name in (*names, "surplus", "further_surplus", "original")])
    reader = spark.read.schema(wide).option("header", True).option("enforceSchema", True).option("escape", '"')
    return reader.option("columnNameOfCorruptRecord", "original").option("columnPruning", False).option("multiLine", multi_line).csv(path)


def read_csv_lenient(
    spark: SparkSession, path: str, table: str, date_formats: Sequence[str] = (ISO_DATE,), unread: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Typed read that also accepts 0/1 booleans and the listed date formats.

    Day-first and month-first dates cannot be told apart, so only the
    formats the caller lists are tried, in order. A column named ``unread`` is
    added on request: the original text of rows that have a value that could
    not be read, or more or fewer fields than the table, else NULL.

    ``multi_line`` keeps line breaks inside quoted fields. One task then reads
    each whole file, so large exports should come as many files. Without it,
    each line of such a row counts as a row with too few fields.
    """
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    raw = _with_text(spark, path, names, multi_line)
    values = {}
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, BooleanType):
            values[field.name] = _to_boolean(c)
        elif isinstance(field.dataType, DateType):
            values[field.name] = _to_date(c, date_formats)
        elif isinstance(field.dataType, StringType):
            values[field.name] = c
        else:
            values[field.name] = c.try_cast(field.dataType)
    if not unread:
        return raw.select(*(value.alias(name) for name, value in values.items()))
    # Each value is converted in a step of its own and then only looked at.
    converted = raw.select("*", *(value.alias(f"_{name}") for name, value in values.items()))
    unquoted = F.when(F.contains("original", F.lit('"')), F.regexp_replace("original", QUOTED, "$1")).otherwise(F.col("original"))
    commas = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(",")))
    unreadable = F.array(*(F.col(f"_{name}").isNull() & (F.trim(name) != "") for name in names))
    failed = F.col("original").isNull() | (commas != len(names) - 1) | F.exists(unreadable, lambda found: found)
    text = F.coalesce("original", F.to_csv(F.struct(*raw.columns[:-1]), {"escape": '"'}))
    return converted.select(*(F.col(f"_{name}").alias(name) for name in names), F.when(failed, text).alias(unread))


def _scan(spark: SparkSession, path: str, table: str, lenient: bool, date_formats: Sequence[str]) -> DataFrame:
    if lenient:
        return read_csv_lenient(spark, path, table, date_formats)
    return read_csv_typed(spark, path, table)


def scan_deliveries(
    spark: SparkSession, path: str, lenient: bool = True, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Delivery CSV files with the fixed 48-column schema."""
    return _scan(spark, path, "ball_by_ball", lenient, date_formats)


def scan_matches(
    spark: SparkSession, path: str, lenient: bool = True, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Match CSV files with the fixed 17-column schema."""
    return _scan(spark, path, "match_info", lenient, date_formats)


def scan_players(
    spark: SparkSession, path: str, lenient: bool = True, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Player CSV files with the fixed 7-column schema."""
    return _scan(spark, path, "player", lenient, date_formats)


def scan_player_matches(
    spark: SparkSession, path: str, lenient: bool = True, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Roster CSV files with the fixed 22-column schema; the key stays decimal(10,0)."""
    return _scan(spark, path, "player_match", lenient, date_formats)


def scan_teams(
    spark: SparkSession, path: str, lenient: bool = True, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Team CSV files with the fixed 3-column schema."""
    return _scan(spark, path, "team", lenient, date_formats)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Any CSV with a header row, types inferred (an extra pass over the data)."""
    return read_csv_inferred(spark, path)
