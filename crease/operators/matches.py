"""Operators on the match table.

``match_info`` holds one row per match *version*: a provisional row and a
final one can share a match_id. The analysis reports count version rows;
the newer reports first select the current version with
:func:`crease.operators.versions.latest_versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import count_if, margin_category, toss_match_winner, toss_outcome

DECISIONS = ("bat", "field")


def matches_with_toss(matches: DataFrame) -> DataFrame:
    """Match rows with a non-NULL toss decision."""
    return matches.where(F.col("toss_name").isNotNull())


def valid_toss_decisions(matches: DataFrame) -> DataFrame:
    """Match rows whose lower-cased decision is 'bat' or 'field'; no trimming,
    so ' bat' and 'n/a' are left out."""
    return matches.where(F.lower("toss_name").isin(*DECISIONS))


def with_date_parts(matches: DataFrame) -> DataFrame:
    """Append ``year``, ``month`` and ``day`` of ``match_date`` (NULL when the date is)."""
    return (
        matches.withColumn("year", F.year("match_date"))
        .withColumn("month", F.month("match_date"))
        .withColumn("day", F.dayofmonth("match_date"))
    )


def team_season_wins(matches: DataFrame) -> DataFrame:
    """Number of match rows per (season_year, match_winner); NULLs form their own groups.

    Winner text is exact, so 'X' and 'X ' are separate groups. The counts
    sum to the number of match rows.
    """
    return matches.groupBy("season_year", "match_winner").agg(F.count(F.lit(1)).alias("team_season_win_count"))


def country_performance(matches: DataFrame) -> DataFrame:
    """Per host country (NULL its own group): rows with a match_id, wins by
    the team listed first and by the team listed second (exact text, 0 when none).

    "country1" and "country2" are the two team slots, not countries.
    """
    return matches.groupBy("country_name").agg(
        F.count("match_id").alias("total_matches"),
        count_if(F.col("match_winner") == F.col("team1")).alias("country1_wins"),
        count_if(F.col("match_winner") == F.col("team2")).alias("country2_wins"),
    )


def with_team_season_wins(matches: DataFrame) -> DataFrame:
    """Append the winner's season win count. A NULL season or winner forms a
    group in the count but joins back to nothing, leaving NULL."""
    counts = team_season_wins(matches)
    return matches.join(counts, ["season_year", "match_winner"], "left")


def with_country_performance(matches: DataFrame) -> DataFrame:
    """Append the host country's totals; a NULL country gets NULLs.

    The totals are aggregated then joined back on the country, rather than
    taken with a window over the country, which would send a whole country
    to one task.
    """
    return matches.join(country_performance(matches), "country_name", "left")


def with_margin_category(matches: DataFrame, medium: int = 50, high: int = 100) -> DataFrame:
    return matches.withColumn("margin_win_category", margin_category(medium=medium, high=high))


def with_toss_match_winner(matches: DataFrame) -> DataFrame:
    return matches.withColumn("toss_match_winner", toss_match_winner())


def enrich_matches(matches: DataFrame, medium: int = 50, high: int = 100) -> DataFrame:
    """The analysis view of matches: every row (versions included), all 17
    source columns in their order, plus date parts, season win counts,
    host-country totals, margin category and the toss-equals-winner flag."""
    source_cols = matches.columns
    enriched = with_country_performance(with_team_season_wins(with_date_parts(matches)))
    enriched = with_toss_match_winner(with_margin_category(enriched, medium, high))
    extra = [
        "year",
        "month",
        "day",
        "team_season_win_count",
        "total_matches",
        "country1_wins",
        "country2_wins",
        "margin_win_category",
        "toss_match_winner",
    ]
    return enriched.select(*source_cols, *extra)


def toss_match_outcomes(matches: DataFrame) -> DataFrame:
    """One row per match row with a toss decision (any spelling), saying
    whether the toss winner won: 'Won' on an exact text match, else 'Lost'."""
    return matches_with_toss(matches).select(
        "match_id", "toss_winner", "toss_name", "match_winner", toss_outcome().alias("match_outcome")
    )
