"""Fixed schemas of the five source tables.

The source files carry no type information of their own (they are CSV
exports), so every reader in this package binds columns to these schemas.
Column order is the source's order: CSV columns bind by position, so the
order matters as much as the names. Every field is nullable because the
source declares nothing non-null.

Three input spellings are kept as the source writes them:
``obstructingfeild``, ``manofmach`` and ``opposit_*``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_long, _int, _str, _bool, _date = LongType(), IntegerType(), StringType(), BooleanType(), DateType()

# One row per delivery as received: 48 columns.
BALL_BY_BALL = _schema(
    ("match_id", _long),
    ("over_id", _int),
    ("ball_id", _int),
    ("innings_no", _int),
    ("team_batting", _str),
    ("team_bowling", _str),
    ("striker_batting_position", _int),
    ("extra_type", _str),
    ("runs_scored", _int),
    ("extra_runs", _int),
    ("wides", _int),
    ("legbyes", _int),
    ("byes", _int),
    ("noballs", _int),
    ("penalty", _int),
    ("bowler_extras", _int),
    ("out_type", _str),
    ("caught", _bool),
    ("bowled", _bool),
    ("run_out", _bool),
    ("lbw", _bool),
    ("retired_hurt", _bool),
    ("stumped", _bool),
    ("caught_and_bowled", _bool),
    ("hit_wicket", _bool),
    ("obstructingfeild", _bool),
    ("bowler_wicket", _bool),
    ("match_date", _date),
    ("season", _int),
    ("striker", _long),
    ("non_striker", _long),
    ("bowler", _long),
    ("player_out", _long),
    ("fielders", _long),
    ("striker_match_sk", _long),
    ("strikersk", _long),
    ("nonstriker_match_sk", _long),
    ("nonstriker_sk", _long),
    ("fielder_match_sk", _long),
    ("fielder_sk", _long),
    ("bowler_match_sk", _long),
    ("bowler_sk", _long),
    ("playerout_match_sk", _long),
    ("battingteam_sk", _long),
    ("bowlingteam_sk", _long),
    ("keeper_catch", _bool),
    ("player_out_sk", _long),
    ("matchdatesk", _date),
)

# One row per match version: 17 columns.
MATCH_INFO = _schema(
    ("match_sk", _long),
    ("match_id", _long),
    ("team1", _str),
    ("team2", _str),
    ("match_date", _date),
    ("season_year", _int),
    ("venue_name", _str),
    ("city_name", _str),
    ("country_name", _str),
    ("toss_winner", _str),
    ("match_winner", _str),
    ("toss_name", _str),
    ("win_type", _str),
    ("outcome_type", _str),
    ("manofmach", _str),
    ("win_margin", _int),
    ("country_id", _long),
)

# One row per player version: 7 columns.
PLAYER = _schema(
    ("player_sk", _long),
    ("player_id", _long),
    ("player_name", _str),
    ("dob", _date),
    ("batting_hand", _str),
    ("bowling_skill", _str),
    ("country_name", _str),
)

# One row per player in a match (the roster): 22 columns, with a decimal key.
PLAYER_MATCH = _schema(
    ("player_match_sk", _long),
    ("playermatch_key", DecimalType(10, 0)),
    ("match_id", _long),
    ("player_id", _long),
    ("player_name", _str),
    ("dob", _date),
    ("batting_hand", _str),
    ("bowling_skill", _str),
    ("country_name", _str),
    ("role_desc", _str),
    ("player_team", _str),
    ("opposit_team", _str),
    ("season_year", _int),
    ("is_manofthematch", _bool),
    ("age_as_on_match", _int),
    ("isplayers_team_won", _bool),
    ("batting_status", _str),
    ("bowling_status", _str),
    ("player_captain", _str),
    ("opposit_captain", _str),
    ("player_keeper", _str),
    ("opposit_keeper", _str),
)

# One row per team: 3 columns.
TEAM = _schema(
    ("team_sk", _long),
    ("team_id", _long),
    ("team_name", _str),
)

SCHEMAS: dict[str, StructType] = {
    "ball_by_ball": BALL_BY_BALL,
    "match_info": MATCH_INFO,
    "player": PLAYER,
    "player_match": PLAYER_MATCH,
    "team": TEAM,
}

DELIVERY_KEY = ("match_id", "innings_no", "over_id", "ball_id")
