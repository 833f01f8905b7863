"""Current-version selection for tables that keep several versions of a row.

A match or player can appear more than once; the row with the largest
surrogate key is the current one. Selection is an aggregate (``max_by``)
rather than a ``row_number`` window, so Spark combines map-side and a key
with many versions never has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the largest ``version``, all columns unchanged.

    Rows with a NULL version lose to any row with one.
    """
    cols = df.columns
    keys = [key] if isinstance(key, str) else list(key)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_match_versions(matches: DataFrame) -> DataFrame:
    """The current version of each match: the row with the largest match_sk per match_id."""
    return latest_versions(matches, "match_id", "match_sk")


def latest_player_versions(players: DataFrame) -> DataFrame:
    """The current version of each player: the row with the largest player_sk per player_id."""
    return latest_versions(players, "player_id", "player_sk")


def one_row_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key, chosen deterministically: the greatest row by its other columns.

    For tables whose versions carry no order of their own (deliveries sharing
    a delivery key), any input row of the key is acceptable; taking the
    maximum struct makes the choice repeatable across runs and partitionings.
    """
    others = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max(F.struct(*others)).alias("_row"))
    return picked.select(*[F.col(c) for c in key], *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )
