"""The analysis views and the end-to-end run.

:func:`register_analysis_views` publishes the enriched tables as session
views under the names the analysis SQL uses (``ball_by_ball``, ``match``,
``player``, ``player_match``, ``team``), so any Spark SQL can query them.

:func:`full_analysis_run` reads the five tables, deduplicates the delivery
table once and writes it (which also cuts the lineage every later report
would otherwise recompute), builds the views, and writes every report to
its own folder under the output folder.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import attribution, deliveries as D, matches as M, players as P
from crease.plans import approx, audits, batting, bowling, history, innings, matchups, models, performance, ratings, reports, similarity
from crease.plans import rosters as R, teams as T
from crease.sources.tables import Tables

VIEW_NAMES = ("ball_by_ball", "match", "player", "player_match", "team")


def analysis_views(tables: Tables, as_of: str | None = None) -> dict[str, DataFrame]:
    """The enriched tables keyed by view name."""
    return {
        "ball_by_ball": D.enrich_deliveries(tables.deliveries),
        "match": M.enrich_matches(tables.matches),
        "player": P.enrich_players(tables.players),
        "player_match": P.enrich_rosters(tables.rosters, as_of=as_of),
        "team": tables.teams,
    }


def register_analysis_views(spark: SparkSession, tables: Tables, as_of: str | None = None, prefix: str = "") -> DataFrame:
    """Register the five enriched tables as temporary views and return one
    row per view with its name, row count and column count."""
    summaries = []
    for name, df in analysis_views(tables, as_of).items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        summaries.append(
            spark.table(view)
            .groupBy()
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(view).alias("view_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        )
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def reports_for(spark: SparkSession, tables: Tables, deduplicated: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every report, as a thunk, given the source tables and the written
    deduplicated delivery table."""
    t, dd = tables, deduplicated
    return {
        "season_run_scorers": lambda: reports.season_run_scorers(t.deliveries, t.rosters, t.players, t.matches),
        "powerplay_economy": lambda: reports.powerplay_economy(t.deliveries, t.rosters, t.players),
        "top_economical_bowlers": lambda: reports.top_economical_bowlers(t.deliveries, t.rosters, t.players),
        "toss_match_outcomes": lambda: reports.toss_match_outcomes_report(t.matches),
        "toss_decision_impact": lambda: reports.toss_decision_impact(t.matches),
        "toss_outcome_counts": lambda: reports.toss_outcome_counts(t.matches),
        "batting_average_in_wins": lambda: reports.batting_average_in_wins(t.deliveries, t.rosters, t.players, t.matches),
        "batting_performance_in_wins": lambda: reports.batting_performance_in_wins(
            t.deliveries, t.rosters, t.players, t.matches
        ),
        "innings_runs": lambda: D.innings_runs(t.deliveries),
        "high_impact_balls_per_innings": lambda: D.high_impact_balls_per_innings(t.deliveries),
        "team_season_wins": lambda: M.team_season_wins(t.matches),
        "country_performance": lambda: M.country_performance(t.matches),
        "striker_deliveries": lambda: attribution.striker_deliveries(t.deliveries, t.rosters, t.players, t.matches),
        "bowler_deliveries": lambda: attribution.bowler_deliveries(t.deliveries, t.rosters, t.players),
        "match_preview": lambda: reports.match_preview(t.matches),
        "season_batting_stats": lambda: batting.season_batting_stats(dd, already_distinct=True),
        "player_career_batting": lambda: batting.player_career_batting(dd, t.players, already_distinct=True),
        "innings_batting_scorecard": lambda: batting.innings_batting_scorecard(dd, already_distinct=True),
        "season_top_run_scorers": lambda: batting.season_top_run_scorers(dd, already_distinct=True),
        "boundary_counts": lambda: batting.boundary_counts(dd, already_distinct=True),
        "partnership_runs": lambda: batting.partnership_runs(dd, already_distinct=True),
        "player_form_rolling": lambda: batting.player_form_rolling(dd, already_distinct=True),
        "batting_position_stats": lambda: batting.batting_position_stats(dd, already_distinct=True),
        "handedness_matchups": lambda: matchups.handedness_matchups(dd, t.players, already_distinct=True),
        "innings_bowling_scorecard": lambda: bowling.innings_bowling_scorecard(dd, already_distinct=True),
        "bowling_spells": lambda: bowling.bowling_spells(dd, already_distinct=True),
        "season_bowling_stats": lambda: bowling.season_bowling_stats(dd, already_distinct=True),
        "phase_economy": lambda: bowling.phase_economy(dd, already_distinct=True),
        "season_wicket_leaders": lambda: bowling.season_wicket_leaders(dd, already_distinct=True),
        "fielding_dismissals": lambda: bowling.fielding_dismissals(dd, already_distinct=True),
        "dismissal_types": lambda: bowling.dismissal_types(dd, already_distinct=True),
        "extras_breakdown": lambda: bowling.extras_breakdown(dd, already_distinct=True),
        "innings_progression": lambda: innings.innings_progression(dd, already_distinct=True),
        "chase_progress": lambda: innings.chase_progress(dd, already_distinct=True),
        "over_run_rates": lambda: innings.over_run_rates(dd, already_distinct=True),
        "approx_innings_total_quantiles": lambda: approx.approx_innings_total_quantiles(dd, already_distinct=True),
        "approx_distinct_batters_per_season": lambda: approx.approx_distinct_batters_per_season(t.deliveries),
        "approx_top_batters": lambda: approx.approx_top_batters(t.deliveries),
        "batter_bowler_matchups": lambda: performance.batter_bowler_matchups(dd, already_distinct=True),
        "fall_of_wickets": lambda: performance.fall_of_wickets(dd, already_distinct=True),
        "player_match_performance": lambda: performance.player_match_performance(t.rosters, dd, already_distinct=True),
        "prematch_player_features": lambda: history.prematch_player_features(t.rosters, t.matches, dd, already_distinct=True),
        "player_milestones": lambda: performance.player_milestones(dd, already_distinct=True),
        "match_result_audit": lambda: performance.match_result_audit(t.matches, dd, already_distinct=True),
        "team_season_standings": lambda: T.team_season_standings(t.matches, t.teams),
        "head_to_head": lambda: T.head_to_head(t.matches),
        "venue_toss_impact": lambda: reports.venue_toss_impact(t.matches),
        "toss_decision_trend": lambda: T.toss_decision_trend(t.matches),
        "margin_category_distribution": lambda: T.margin_category_distribution(t.matches),
        "matches_per_month": lambda: T.matches_per_month(t.matches),
        "bat_first_win_rate": lambda: T.bat_first_win_rate(t.matches, t.deliveries),
        "resolve_team_ids": lambda: T.resolve_team_ids(t.matches, t.rosters, t.teams),
        "age_group_performance": lambda: R.age_group_performance(t.deliveries, t.rosters),
        "international_vs_local_runs": lambda: R.international_vs_local_runs(t.deliveries, t.rosters),
        "mom_outcome_counts": lambda: R.mom_outcome_counts(t.rosters),
        "man_of_match_counts": lambda: R.man_of_match_counts(t.rosters),
        "team_age_profile": lambda: R.team_age_profile(t.rosters),
        "man_of_match_audit": lambda: audits.man_of_match_audit(t.matches, t.rosters),
        "join_audit": lambda: audits.join_audit(t.deliveries, t.rosters, t.matches, t.players),
        "roster_result_mismatches": lambda: R.roster_result_mismatches(t.rosters, t.matches),
        "delivery_key_conflicts": lambda: D.delivery_key_conflicts(t.deliveries),
        "orphan_deliveries": lambda: D.orphan_deliveries(t.deliveries, t.rosters),
        "duplicate_player_names": lambda: P.duplicate_player_names(t.players),
        "venue_scoring": lambda: T.venue_scoring(t.matches, dd, already_distinct=True),
        "season_batter_similarity": lambda: similarity.season_batter_similarity(dd, already_distinct=True),
        "team_elo_ratings": lambda: ratings.team_elo_ratings(spark, t.matches, t.teams),
        "match_outcome_model": lambda: models.match_outcome_model(t.matches),
        "player_of_match_model": lambda: models.player_of_match_model(t.rosters, dd, already_distinct=True),
        "wicket_probability_model": lambda: models.wicket_probability_model(dd, already_distinct=True),
    }


def written_rows(spark: SparkSession, out: str, names: list[str]) -> DataFrame:
    """One row per report written under ``out`` with its row count, all counted in one scan that reads no column."""
    files = spark.read.schema("no_column int").parquet(*(f"{out}/{name}" for name in names))
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    counted = files.groupBy(folder.alias("report")).agg(F.count(F.lit(1)).alias("counted"))
    reports = spark.createDataFrame([(name,) for name in names], "report string")
    return reports.join(counted, "report", "left").select("report", F.coalesce("counted", F.lit(0)).alias("rows"))


def full_analysis_run(
    spark: SparkSession, tables: Tables, out: str, as_of: str | None = None, parallel_reports: int = 4
) -> DataFrame:
    """Deduplicate deliveries once, register the views and write every report
    under ``out`` (one Parquet folder each). Up to ``parallel_reports``
    reports are submitted at once, so small report jobs fill idle cores.
    Returns one row per written report with its row count, read back from
    what was written."""
    deduplicated_path = f"{out}/deduplicated_deliveries"
    D.distinct_deliveries(tables.deliveries).write.mode("errorifexists").parquet(deduplicated_path)
    deduplicated = spark.read.schema(tables.deliveries.schema).parquet(deduplicated_path)
    register_analysis_views(spark, tables, as_of)

    def write(item: tuple[str, Callable[[], DataFrame]]) -> str:
        name, build = item
        build().write.mode("errorifexists").parquet(f"{out}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        written = list(pool.map(write, reports_for(spark, tables, deduplicated).items()))
    return written_rows(spark, out, written)
