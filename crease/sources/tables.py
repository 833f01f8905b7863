"""Typed reads of the five cricket tables.

A table folder holds one dataset per table, named ``<table>.parquet`` (a
file or a folder of part files). Reads bind the fixed schema from
:mod:`crease.schemas` by name. Spark would fill a column that the files lack
with NULLs, so a missing or renamed column is an error here. Parquet column
pruning and filter pushdown apply to every query built on top.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crease.schemas import SCHEMAS


def table_path(base: str, name: str, suffix: str = ".parquet") -> str:
    return f"{base.rstrip('/')}/{name}{suffix}"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files with a fixed schema; a column that they lack is an error."""
    found = {name.lower() for name in spark.read.parquet(path).columns}
    missing = [name for name in schema.fieldNames() if name.lower() not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table from a table folder with its fixed schema."""
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return read_parquet(spark, table_path(base, name), schema)
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(table_path(base, name, ".csv"))
    raise ValueError(f"unsupported format {fmt!r}")


def deliveries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ball_by_ball")


def matches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "match_info")


def players(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "player")


def rosters(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "player_match")


def teams(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "team")


class Tables:
    """The five source tables as DataFrames.

    Built from DataFrames directly, or by :func:`load_tables` from a table
    folder, in which case each table is resolved on first use: a report that
    reads one table does not pay for listing the other four.
    """

    _NAMES = {
        "deliveries": "ball_by_ball",
        "matches": "match_info",
        "players": "player",
        "rosters": "player_match",
        "teams": "team",
    }

    def __init__(
        self,
        deliveries: DataFrame | None = None,
        matches: DataFrame | None = None,
        players: DataFrame | None = None,
        rosters: DataFrame | None = None,
        teams: DataFrame | None = None,
        loader: Callable[[str], DataFrame] | None = None,
    ) -> None:
        self._frames = {
            "deliveries": deliveries,
            "matches": matches,
            "players": players,
            "rosters": rosters,
            "teams": teams,
        }
        self._loader = loader

    def _get(self, attr: str) -> DataFrame:
        frame = self._frames[attr]
        if frame is None:
            if self._loader is None:
                raise ValueError(f"no {attr} table")
            frame = self._loader(self._NAMES[attr])
            self._frames[attr] = frame
        return frame

    @property
    def deliveries(self) -> DataFrame:
        return self._get("deliveries")

    @property
    def matches(self) -> DataFrame:
        return self._get("matches")

    @property
    def players(self) -> DataFrame:
        return self._get("players")

    @property
    def rosters(self) -> DataFrame:
        return self._get("rosters")

    @property
    def teams(self) -> DataFrame:
        return self._get("teams")


def load_tables(spark: SparkSession, base: str, fmt: str = "parquet") -> Tables:
    """All five tables of a table folder, each read with its fixed schema when first used."""
    return Tables(loader=lambda name: read_table(spark, base, name, fmt))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table to a new folder and return the table as
    read back from it. An existing folder is an error, never overwritten."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
