"""What an innings in play is worth: runs still to come, and the chance that a chase succeeds."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import is_legal, is_wicket
from crease.operators.deliveries import distinct_deliveries
from crease.operators.versions import latest_match_versions
from crease.plans.innings import BALLS_PER_INNINGS, chase_progress, innings_progression
from crease.plans.performance import fall_of_wickets
from crease.session import work_dir
from crease.sources.tables import write_table

#: Matches are dealt to so many groups; each is predicted by a model of the others.
GROUPS = 5
#: The side batting has lost all its wickets.
ALL_OUT = 10
#: No prediction is surer than this, as recorded scores may be wrong.
SUREST = 0.999


def decided_matches(matches: DataFrame) -> DataFrame:
    """Ids of matches whose current version has a winner."""
    return latest_match_versions(matches).where(F.col("match_winner").isNotNull()).select("match_id")


def run_expectancy(matches: DataFrame, deliveries: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Mean runs that a first innings still added, by overs bowled and wickets lost.

    Each innings of a decided match counts once for every over it had, at the
    score and wickets after that over, and once for its start (over 0).
    """
    dd = distinct_deliveries(deliveries, already_distinct).where(F.col("innings_no") == 1).join(decided_matches(matches), "match_id", "left_semi")
    fallen = fall_of_wickets(dd, already_distinct=True).groupBy("match_id", "over_id").agg(F.count("*").alias("fell"))
    overs = innings_progression(dd, already_distinct=True).join(fallen, ["match_id", "over_id"], "left")
    innings = Window.partitionBy("match_id")
    upto = innings.orderBy("over_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = overs.select(
        "match_id", "over_id", F.coalesce(F.sum("fell").over(upto), F.lit(0)).alias("wickets"), (F.max("cum_runs").over(innings) - F.col("cum_runs")).alias("further")
    )
    start = overs.groupBy("match_id").agg(F.sum("over_runs").alias("further")).select(F.lit(0).alias("over_id"), F.lit(0).cast("long").alias("wickets"), "further")
    states = after.select("over_id", "wickets", "further").union(start)
    return states.groupBy("over_id", "wickets").agg(F.count("*").alias("innings"), F.avg("further").alias("further_runs"))


def chase_states(matches: DataFrame, deliveries: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Every over of every chase in a decided match: what the model may know after it, and whether the chase was ``won``."""
    dd = distinct_deliveries(deliveries, already_distinct).where(F.col("innings_no").isin(1, 2)).join(decided_matches(matches), "match_id", "left_semi")
    chase = chase_progress(dd, already_distinct=True)
    wickets = innings_progression(dd, already_distinct=True).where(F.col("innings_no") == 2).select("match_id", "over_id", "cum_wickets")
    final = F.max("cum_runs").over(Window.partitionBy("match_id"))
    return chase.join(wickets, ["match_id", "over_id"]).withColumn("won", final >= F.col("target"))


def with_chances(states: DataFrame, features: dict[str, Column], settled: Column | None = None) -> DataFrame:
    """``states`` with ``chance``, the predicted chance that ``won`` is true, from models of other matches (see ``GROUPS``).

    A state that is ``settled`` has the given chance and trains no model. If
    the other matches all ended alike, or there are none, the chance is one
    half. No chance is surer than ``SUREST``.
    """
    prepared = states.select(
        "*", F.lit(None).cast("double").alias("settled") if settled is None else settled.alias("settled"), F.pmod(F.xxhash64("match_id"), F.lit(GROUPS)).alias("held"),
        F.col("won").cast("double").alias("label"), *(f.cast("double").alias(name) for name, f in features.items()),
    )
    prepared = write_table(prepared, work_dir(states.sparkSession, "chase-states"))
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(prepared)
    open_states = assembled.where(F.col("settled").isNull())
    counts = {row["held"]: (row["lost"], row["won"]) for row in open_states.groupBy("held").agg(F.count_if(~F.col("won")).alias("lost"), F.count_if("won").alias("won")).collect()}
    predicted = []
    for group in range(GROUPS):
        own, others = assembled.where(F.col("held") == group), open_states.where(F.col("held") != group)
        chance = F.lit(0.5)
        if all(sum(n[side] for held, n in counts.items() if held != group) for side in (0, 1)):
            own = LogisticRegression(regParam=1e-3, maxIter=50).fit(others).transform(own)
            chance = vector_to_array("probability")[1]
        predicted.append(own.select(*states.columns, F.greatest(F.least(F.coalesce("settled", chance), F.lit(SUREST)), F.lit(1 - SUREST)).alias("chance")))
    return reduce(DataFrame.union, predicted)


def with_chase_chances(states: DataFrame) -> DataFrame:
    """``states`` of chases with ``chance``, predicted from ``runs_needed``, ``balls_left`` and ``cum_wickets``.

    A logistic regression on these and the rates that follow from them. Where
    the target is reached, or no ball or wicket is left, the chase is settled.
    """
    needed, balls = F.col("runs_needed"), F.greatest("balls_left", F.lit(0))
    left = F.greatest(ALL_OUT - F.col("cum_wickets"), F.lit(0))
    over = F.when(needed == 0, 1.0).when((balls == 0) | (left == 0), 0.0)
    rate = F.least(6 * needed / F.greatest(balls, F.lit(1)), F.lit(36))
    features = {
        "rate": rate, "runs": needed / 100, "balls": balls / BALLS_PER_INNINGS, "left": left / ALL_OUT, "rate_left": rate * left / ALL_OUT,
        "runs_per_wicket": F.least(needed / F.greatest(left, F.lit(1)), F.lit(60)) / 10, "pressure": (needed - 1.3 * balls) / F.sqrt(balls + 1),
    }
    return with_chances(states, features, over)


def chase_win_probability(matches: DataFrame, deliveries: DataFrame, already_distinct: bool = False) -> DataFrame:
    """The chance, after each over of a chase, that the side batting second reaches its target.

    Each match is predicted by a model of other matches, from its first
    innings and the overs so far only.
    """
    states = chase_states(matches, deliveries, already_distinct).select("match_id", "over_id", "won", "runs_needed", "balls_left", "cum_wickets")
    return with_chase_chances(states).select("match_id", "over_id", F.col("won").alias("chase_won"), F.col("chance").alias("win_probability"))


def chase_deliveries(matches: DataFrame, deliveries: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Every delivery of every chase in a decided match: who took part, the state after it, its number and whether it is the last."""
    dd = distinct_deliveries(deliveries, already_distinct).join(decided_matches(matches), "match_id", "left_semi")
    runs = F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))
    first, second = (dd.where(F.col("innings_no") == n) for n in (1, 2))
    targets = first.groupBy("match_id").agg((F.sum(runs) + 1).alias("target"))
    balls = second.select("match_id", "over_id", "ball_id", "striker", "bowler", runs.alias("runs"), is_wicket().alias("wicket"), F.coalesce(is_legal(), F.lit(False)).alias("legal"))
    order = ["over_id", "ball_id", "striker", "bowler", "runs", "wicket", "legal"]
    so_far = Window.partitionBy("match_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("match_id")
    return balls.join(targets, "match_id").select(
        "match_id", "striker", "bowler", "target", F.count("*").over(so_far).alias("ball_no"), (F.count("*").over(so_far) == F.count("*").over(whole)).alias("is_last"),
        (F.sum("runs").over(whole) >= F.col("target")).alias("won"),
        F.greatest(F.col("target") - F.sum("runs").over(so_far), F.lit(0)).alias("runs_needed"),
        (BALLS_PER_INNINGS - F.count_if("legal").over(so_far)).alias("balls_left"), F.count_if("wicket").over(so_far).alias("cum_wickets"),
    )


def chase_win_contributions(matches: DataFrame, deliveries: DataFrame, already_distinct: bool = False) -> DataFrame:
    """How far each player's deliveries moved the chance of a successful chase, as batter and as bowler.

    The chance before the first delivery is predicted from the target alone,
    later ones as in :func:`chase_win_probability`; after the last delivery it
    is the outcome. The change that a delivery makes is credited to its
    striker and charged to its bowler, so a match's credits add up to the
    outcome less the chance at the start.
    """
    balls = write_table(chase_deliveries(matches, deliveries, already_distinct), work_dir(deliveries.sparkSession, "chase-deliveries"))
    starts = with_chances(balls.where("ball_no = 1").select("match_id", "won", "target"), {"runs": F.col("target") / 100})
    in_order = Window.partitionBy("match_id").orderBy("ball_no")
    after = F.when(F.col("is_last"), F.col("won").cast("double")).otherwise(F.col("chance"))
    moves = with_chase_chances(balls).withColumn("after", after).join(starts.select("match_id", F.col("chance").alias("start_chance")), "match_id")
    moves = moves.withColumn("change", F.col("after") - F.coalesce(F.lag("after").over(in_order), "start_chance"))
    nothing = F.lit(0.0)
    credits = F.array(
        F.struct(F.col("striker").alias("player_id"), F.col("change").alias("batting"), nothing.alias("bowling")),
        F.struct(F.col("bowler").alias("player_id"), nothing.alias("batting"), (-F.col("change")).alias("bowling")),
    )
    return moves.select("match_id", F.col("won").alias("chase_won"), "start_chance", F.inline(credits)).groupBy("match_id", "player_id").agg(
        F.any_value("chase_won").alias("chase_won"), F.any_value("start_chance").alias("start_chance"), F.sum("batting").alias("batting_credit"), F.sum("bowling").alias("bowling_credit")
    )
