"""A small hand-made dataset whose expected report values were worked out by hand.

The rows are invented for the tests. They hit the traps the reports keep on
purpose: wides and no-balls dropped, an over-level running total, a plain six
that is not high impact, margins of exactly 100, NULL winners, countries and
flags, a mixed-case toss decision, two players who clean to the same name,
and a striker missing from the roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.schemas import BALL_BY_BALL, MATCH_INFO, PLAYER, PLAYER_MATCH, TEAM
from crease.sources.tables import Tables


def _rows(schema, columns: list[str], values: list[tuple]) -> list[tuple]:
    names = schema.fieldNames()
    out = []
    for v in values:
        given = dict(zip(columns, v))
        out.append(tuple(given.get(n) for n in names))
    return out


def frame(spark: SparkSession, schema, columns: list[str], values: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_rows(schema, columns, values), schema)


MATCH_COLUMNS = ["match_sk", "match_id", "team1", "team2", "season_year", "country_name", "toss_winner",
                 "match_winner", "toss_name", "win_margin"]
MATCH_ROWS = [
    (1, 1, "A", "B", 2016, "India", "A", "A", "bat", 100),
    (2, 2, "A", "B", 2016, "India", "B", "A", "Field", 51),
    (3, 3, "B", "A", 2017, "UAE", "B", None, "field", None),
    (4, 4, "B", "A", 2017, None, "A", "A", None, 101),
]

PLAYER_COLUMNS = ["player_sk", "player_id", "player_name"]
PLAYER_ROWS = [(1, 1, "A. Rao"), (2, 2, "A Rao"), (3, 3, "B-Sen")]

ROSTER_COLUMNS = ["player_match_sk", "match_id", "player_id", "player_team"]
ROSTER_ROWS = [(1, 1, 1, "A"), (2, 1, 2, "A"), (3, 1, 3, "B"), (4, 3, 1, "A"), (5, 3, 3, "B")]

DELIVERY_COLUMNS = ["match_id", "innings_no", "over_id", "ball_id", "striker", "bowler", "runs_scored",
                    "extra_runs", "wides", "noballs", "bowler_wicket"]
DELIVERY_ROWS = [
    (1, 1, 1, 1, 1, 3, 4, 0, 0, 0, False),
    (1, 1, 1, 2, 1, 3, 0, 1, 1, 0, False),
    (1, 1, 1, 3, 2, 3, 6, 0, 0, 0, False),
    (1, 1, 7, 1, 2, 3, 0, 0, 0, 0, True),
    (1, 2, 1, 1, 3, 1, 6, 1, 0, 1, False),
    (1, 2, 6, 2, 3, 1, 1, 0, 0, 0, None),
    (3, 1, 1, 1, 1, 3, 2, 5, 0, 0, False),
    (3, 1, 2, 1, 9, 3, 3, 0, 0, 0, False),
]


def golden_tables(spark: SparkSession) -> Tables:
    return Tables(
        deliveries=frame(spark, BALL_BY_BALL, DELIVERY_COLUMNS, DELIVERY_ROWS),
        matches=frame(spark, MATCH_INFO, MATCH_COLUMNS, MATCH_ROWS),
        players=frame(spark, PLAYER, PLAYER_COLUMNS, PLAYER_ROWS),
        rosters=frame(spark, PLAYER_MATCH, ROSTER_COLUMNS, ROSTER_ROWS),
        teams=frame(spark, TEAM, ["team_sk", "team_id", "team_name"], [(0, 1, "A"), (1, 2, "B")]),
    )
