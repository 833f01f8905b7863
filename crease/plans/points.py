"""The league table of each season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import count_if, is_legal, norm_text
from crease.operators.deliveries import distinct_deliveries
from crease.operators.versions import latest_match_versions
from crease.plans.innings import BALLS_PER_INNINGS
from crease.plans.performance import fall_of_wickets
from crease.plans.teams import team_season_standings

ALL_OUT = 10


def innings_lengths(deliveries: DataFrame, teams: DataFrame) -> DataFrame:
    """Runs, extras included, and balls of innings 1 and 2 by the keys of the two teams.

    A side that was all out counts as having faced all its balls. Deliveries
    that name another team on either side are left out. ``deliveries`` must be
    distinct.
    """
    played = deliveries.where(F.col("innings_no").isin(1, 2))
    innings = played.groupBy("match_id", "innings_no", norm_text("team_batting").alias("batting"), norm_text("team_bowling").alias("bowling")).agg(
        F.sum(F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))).alias("runs"), count_if(is_legal()).alias("balls")
    )
    wickets = fall_of_wickets(played, already_distinct=True).groupBy("match_id", "innings_no").agg((F.count("*") >= ALL_OUT).alias("all_out"))
    names = F.broadcast(teams.select(norm_text("team_name").alias("name")).distinct())
    for side in ("batting", "bowling"):
        innings = innings.join(names, F.col(side) == F.col("name"), "left_semi")
    balls = F.when(F.col("all_out"), BALLS_PER_INNINGS).otherwise(F.col("balls"))
    return innings.join(wickets, ["match_id", "innings_no"], "left").select("match_id", "batting", "bowling", "runs", balls.alias("balls"))


def season_points_table(matches: DataFrame, teams: DataFrame, deliveries: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Points, net run rate and position of every team in every season.

    A win gives two points, a match without a result one. The net run rate is
    the runs per over that a team scored minus those it conceded, over its
    decided matches; NULL if it never batted or never bowled a ball in them.
    Teams level on points and rate share a position.
    """
    decided = latest_match_versions(matches).where(F.col("match_winner").isNotNull()).select("match_id", "season_year")
    innings = innings_lengths(distinct_deliveries(deliveries, already_distinct), teams).join(decided, "match_id")
    sides = innings.select("season_year", "runs", "balls", F.inline(F.array(*(F.struct(F.col(s).alias("team"), F.lit(s).alias("side")) for s in ("batting", "bowling")))))

    def rate(side: str) -> F.Column:
        mine = F.col("side") == side
        balls = F.sum(F.when(mine, F.col("balls")))
        return 6.0 * F.sum(F.when(mine, F.col("runs"))) / F.when(balls > 0, balls)

    rates = sides.groupBy("season_year", "team").agg((rate("batting") - rate("bowling")).alias("net_run_rate"))
    standings = team_season_standings(matches, teams).withColumn("team", norm_text("team_name"))
    table = standings.join(rates, ["season_year", "team"], "left").withColumn("points", 2 * F.col("won") + F.col("no_result"))
    order = Window.partitionBy("season_year").orderBy(F.col("points").desc(), F.col("net_run_rate").desc_nulls_last())
    return table.select("season_year", "team_name", "played", "points", "net_run_rate", F.rank().over(order).alias("position"))
