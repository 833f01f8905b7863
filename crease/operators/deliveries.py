"""Operators on the delivery (ball-by-ball) fact table.

Every function takes and returns DataFrames. The fact table is the one that
grows without bound, so the rules here are: aggregate before shuffling wide
rows, never buffer a whole innings in a window (a group of resent copies can
be arbitrarily large), and let adaptive execution split hot join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import count_if, high_impact, is_legal
from crease.schemas import BALL_BY_BALL, DELIVERY_KEY
from crease.session import work_dir
from crease.sources.tables import write_table

INNINGS_KEY = ["match_id", "innings_no"]
#: Most hashes of repeated rows that are sent to every task, 8 bytes each.
MAX_REPEATED = 4_000_000
#: Row hashes that one task compares, some 200 bytes of memory each.
TASK_HASHES = 1_000_000


def legal_deliveries(deliveries: DataFrame) -> DataFrame:
    """Rows with ``wides = 0`` and ``noballs = 0``; a NULL in either drops the row.

    Runs hit off a no-ball are lost with it, which every batting report on
    top of this filter inherits.
    """
    return deliveries.where(is_legal())


def powerplay_deliveries(deliveries: DataFrame, last_over: int = 6) -> DataFrame:
    """Rows bowled in overs 1 to ``last_over``, in any innings."""
    return deliveries.where(F.col("over_id") <= last_over)


def repeated_apart(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame] | None:
    """The rows whose values in ``columns`` occur once, and all others; None if too many repeat.

    The hashes that occur more than once are found first. Nearly all hashes
    differ, so they are dealt to tasks before they are counted: the memory of a
    task then depends on neither the table nor its files. The repeated ones are
    written to the shared work folder, where the loss of an executor can't reach
    them. Rows are told apart where they are read. A few rows that occur once can
    be among the others, as two values can share a hash. Beyond ``MAX_REPEATED``
    such hashes there is no result.
    """
    row_hash = F.xxhash64(*columns)
    tasks = df.count() // TASK_HASHES + 1
    hashes = df.select(row_hash.alias("_hash")).repartition(tasks, "_hash")
    repeated = hashes.groupBy("_hash").count().where("count > 1").select("_hash")
    repeated = write_table(repeated, work_dir(df.sparkSession, "repeated-rows"))
    if repeated.count() > MAX_REPEATED:
        return None
    single, others = (df.join(F.broadcast(repeated), row_hash == F.col("_hash"), how) for how in ("left_anti", "left_semi"))
    return single, others


def distinct_deliveries(deliveries: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Exact repeated rows removed: one row per distinct row over all columns, NULLs equal.

    Corrected versions that differ in any column all stay. Few rows are
    resent, so only rows whose hash occurs more than once are compared and
    shuffled with all their columns (see :func:`repeated_apart`). The others go
    straight on to the report, which reads the columns it needs. A table with
    too many repeated rows is compared as a whole.
    ``already_distinct`` skips the work for a table known to be deduplicated
    (such as one written by an earlier run).
    """
    if already_distinct:
        return deliveries
    apart = repeated_apart(deliveries, deliveries.columns)
    if apart is None:
        return deliveries.distinct()
    single, copies = apart
    return single.union(copies.distinct())


def with_high_impact(deliveries: DataFrame, run_threshold: int = 6) -> DataFrame:
    """Append ``high_impact``: runs plus extras above the threshold, or a bowler's wicket."""
    return deliveries.withColumn("high_impact", high_impact(run_threshold=run_threshold))


def over_running_totals(deliveries: DataFrame) -> DataFrame:
    """Per (match_id, innings_no, over_id): runs in the over and the running total up to it.

    The sum is taken per over first (partial aggregation collapses any number
    of copies), and only then is the running sum taken over at most a few
    dozen overs per innings. NULL runs are ignored; a total is NULL only if
    every run so far is NULL.
    """
    per_over = deliveries.groupBy(*INNINGS_KEY, "over_id").agg(F.sum("runs_scored").alias("over_runs"))
    upto = Window.partitionBy(*INNINGS_KEY).orderBy("over_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_over.withColumn("running_total_runs", F.sum("over_runs").over(upto))


def with_running_total_runs(deliveries: DataFrame) -> DataFrame:
    """Append the innings' cumulative runs off the bat up to the end of the row's over.

    Every ball of an over gets the same value, the total at the end of that
    over, as a RANGE frame ordered by ``over_id`` gives. Computed as an
    aggregate per over joined back on the over key rather than a window over
    whole innings, so an innings with a huge group of resent rows is split by
    adaptive skew-join handling instead of landing in one task.
    """
    totals = over_running_totals(deliveries).drop("over_runs")
    return deliveries.join(totals, [*INNINGS_KEY, "over_id"], "left").select(
        *deliveries.columns, "running_total_runs"
    )


def enrich_deliveries(deliveries: DataFrame, run_threshold: int = 6) -> DataFrame:
    """The analysis view of deliveries: legal rows, all source columns, plus
    ``running_total_runs`` and ``high_impact``. Repeated rows stay and count."""
    legal = legal_deliveries(deliveries)
    return with_high_impact(with_running_total_runs(legal), run_threshold)


def innings_runs(deliveries: DataFrame) -> DataFrame:
    """Total and mean runs off the bat per (match_id, innings_no) over legal deliveries.

    Extras are not counted; repeated rows count each time. ``total_runs`` is
    NULL when every run is NULL; ``average_runs`` is the mean of the non-NULL
    runs.
    """
    return (
        legal_deliveries(deliveries)
        .groupBy(*INNINGS_KEY)
        .agg(F.sum("runs_scored").alias("total_runs"), F.avg("runs_scored").alias("average_runs"))
    )


def high_impact_balls_per_innings(deliveries: DataFrame, run_threshold: int = 6) -> DataFrame:
    """Per innings: legal balls and how many of them are high impact."""
    legal = legal_deliveries(deliveries)
    return legal.groupBy(*INNINGS_KEY).agg(
        F.count(F.lit(1)).alias("balls"),
        count_if(high_impact(run_threshold=run_threshold)).alias("high_impact_balls"),
    )


def delivery_key_conflicts(deliveries: DataFrame) -> DataFrame:
    """Delivery keys that carry more than one distinct version of the row.

    ``versions`` counts distinct rows for the key, ``copies`` all rows,
    ``runs_values`` the distinct non-NULL runs, ascending. Copies are
    collapsed map-side (first aggregate per distinct row with a count), so
    the second aggregate sees at most one row per version.
    """
    per_version = deliveries.groupBy(*BALL_BY_BALL.fieldNames()).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_version.groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("copies"),
        F.array_sort(F.collect_set("runs_scored")).alias("runs_values"),
    )
    return per_key.where(F.col("versions") >= 2)


def orphan_deliveries(deliveries: DataFrame, rosters: DataFrame) -> DataFrame:
    """Deliveries whose striker or bowler is not on that match's roster.

    Kept apart as a quarantine: one row per delivery row (repeats kept) with
    ``missing`` = 'striker', 'bowler' or 'both'. Each match's roster is
    reduced to the set of its player ids, so the delivery table is joined
    once, on match_id, and a repeated roster row cannot multiply deliveries.
    A match with no roster misses both.
    """
    squads = rosters.groupBy("match_id").agg(F.collect_set("player_id").alias("_squad"))
    joined = deliveries.join(squads, "match_id", "left")
    striker_on = F.coalesce(F.array_contains("_squad", F.col("striker")), F.lit(False))
    bowler_on = F.coalesce(F.array_contains("_squad", F.col("bowler")), F.lit(False))
    missing = (
        F.when(~striker_on & ~bowler_on, "both")
        .when(~striker_on, "striker")
        .when(~bowler_on, "bowler")
    )
    return (
        joined.withColumn("missing", missing)
        .where(F.col("missing").isNotNull())
        .select(*deliveries.columns, "missing")
    )
