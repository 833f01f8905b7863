"""Fill missing delivery values that other values determine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.joins import broadcast_if_small
from crease.operators.versions import latest_match_versions

#: The kinds of extras, which add up to ``extra_runs``.
EXTRAS = ("wides", "noballs", "legbyes", "byes", "penalty")
#: Dismissals that count for the bowler.
BOWLERS_DISMISSALS = ("caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket")


def repair_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every delivery row with NULLs replaced where the value is certain, and ``filled``, their number.

    Season and date come from the match's current version. A single missing
    number among the extras and their total follows from the others; it stays
    NULL if it would be negative, as the row then contradicts itself. The
    bowler's wicket follows from the kind of dismissal, and is false if there
    was none. Known values never change, and a second repair fills nothing.
    """
    current = latest_match_versions(matches).select(F.col("match_id").alias("_match"), F.col("season_year").alias("_season"), F.col("match_date").alias("_date"))
    joined = deliveries.join(broadcast_if_small(current, matches), F.col("match_id") == F.col("_match"), "left")
    unknown = sum(F.col(c).isNull().cast("int") for c in ("extra_runs", *EXTRAS))
    known = sum(F.coalesce(c, F.lit(0)) for c in EXTRAS)
    rest = F.coalesce(F.col("extra_runs") - known, known)
    certain = F.when((unknown == 1) & (rest >= 0), rest)
    wicket = F.when(F.col("out_type").isin(*BOWLERS_DISMISSALS), True).when(F.col("out_type").isNotNull() | F.col("player_out").isNull(), False)
    values = {"season": F.col("_season"), "match_date": F.col("_date"), "bowler_wicket": wicket} | dict.fromkeys(("extra_runs", *EXTRAS), certain)
    filled = sum((F.col(c).isNull() & value.isNotNull()).cast("int") for c, value in values.items())
    return joined.select(*(F.coalesce(c, values[c]).alias(c) if c in values else c for c in deliveries.columns), filled.alias("filled"))
