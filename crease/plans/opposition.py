"""Ratings of batters and bowlers that allow for the strength of their opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import is_legal
from crease.operators.deliveries import distinct_deliveries
from crease.operators.effects import two_way_effects
from crease.session import work_dir
from crease.sources.tables import write_table

#: So many balls of an average player are added to each player's record, which keeps ratings from few balls near the mean.
AVERAGE_BALLS = 60


def opposition_adjusted_ratings(deliveries: DataFrame, already_distinct: bool = False, average_balls: float = AVERAGE_BALLS) -> DataFrame:
    """Runs off the bat per legal ball of every batter and bowler, as met and against average opponents.

    The runs of a ball are taken as the mean of all balls plus an effect of
    the striker and one of the bowler (see ``two_way_effects``). A batter who
    faced mostly good bowlers rates higher than the plain mean says. Balls are
    summed per striker and bowler first. One row per role ('batter' or
    'bowler') and player id.
    """
    balls = distinct_deliveries(deliveries, already_distinct).where(is_legal() & F.col("runs_scored").isNotNull())
    met = balls.groupBy(F.col("striker").alias("left"), F.col("bowler").alias("right")).agg(F.count("*").alias("n"), F.sum("runs_scored").alias("runs"))
    met = write_table(met, work_dir(deliveries.sparkSession, "batter-bowler-balls"))
    mean = met.agg(F.sum("runs") / F.sum("n")).first()[0] or 0.0
    effects = two_way_effects(met.select("left", "right", "n", (F.col("runs") - mean * F.col("n")).alias("total")), average_balls)
    rated = []
    for role, side, effect in zip(("batter", "bowler"), ("left", "right"), effects, strict=True):
        record = met.groupBy(side).agg(F.sum("n").alias("balls"), (F.sum("runs") / F.sum("n")).alias("runs_per_ball"))
        rated.append(record.join(effect, side).select(
            F.lit(role).alias("role"), F.col(side).alias("player_id"), "balls", "runs_per_ball", (F.col("effect") + mean).alias("adjusted_runs_per_ball")
        ))
    return rated[0].union(rated[1])
