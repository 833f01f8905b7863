"""Runnable jobs: each reads a table folder and returns one report.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one dataset per source table (``ball_by_ball.parquet``, ``match_info.parquet``,
``player.parquet``, ``player_match.parquet``, ``team.parquet``). The work is
done by the DataFrame functions in :mod:`crease.operators` and
:mod:`crease.plans`, which callers can also use directly on their own
DataFrames. Nothing here collects data to the driver.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crease.operators import attribution, deliveries as D, matches as M, players as P, repair, versions as V
from crease.operators.merge import merge_by_key, merge_into, merge_latest
from crease.plans import approx, audits, batting, bowling, catalog, expectancy, history, innings, matchups, models, opposition, performance, points, ratings, reports, similarity
from crease.plans import rosters as R, teams as T
from crease.schemas import BALL_BY_BALL, DELIVERY_KEY, SCHEMAS
from crease.session import work_dir
from crease.sources.ingest import ingest
from crease.sources.tables import load_tables, read_table, table_path, write_table
from crease.streaming import deliveries as S

# The date years are counted from in the roster view, fixed so that a job's
# output does not change with the clock.
DEFAULT_AS_OF = "2025-12-31"


# The analysis reports and their building blocks.


def season_run_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return reports.season_run_scorers(t.deliveries, t.rosters, t.players, t.matches)


def powerplay_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return reports.powerplay_economy(t.deliveries, t.rosters, t.players)


def top_economical_bowlers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return reports.top_economical_bowlers(t.deliveries, t.rosters, t.players)


def toss_match_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.toss_match_outcomes_report(load_tables(spark, tables_dir).matches)


def toss_decision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.toss_decision_impact(load_tables(spark, tables_dir).matches)


def toss_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.toss_outcome_counts(load_tables(spark, tables_dir).matches)


def batting_average_in_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return reports.batting_average_in_wins(t.deliveries, t.rosters, t.players, t.matches)


def batting_performance_in_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return reports.batting_performance_in_wins(t.deliveries, t.rosters, t.players, t.matches)


def match_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.match_preview(load_tables(spark, tables_dir).matches)


def striker_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return attribution.striker_deliveries(t.deliveries, t.rosters, t.players, t.matches)


def bowler_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return attribution.bowler_deliveries(t.deliveries, t.rosters, t.players)


def innings_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.innings_runs(load_tables(spark, tables_dir).deliveries)


def high_impact_balls_per_innings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.high_impact_balls_per_innings(load_tables(spark, tables_dir).deliveries)


def team_season_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.team_season_wins(load_tables(spark, tables_dir).matches)


def country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.country_performance(load_tables(spark, tables_dir).matches)


# Enriched views.


def enrich_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.enrich_deliveries(load_tables(spark, tables_dir).deliveries)


def enrich_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.enrich_matches(load_tables(spark, tables_dir).matches)


def enrich_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.enrich_players(load_tables(spark, tables_dir).players)


def enrich_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.enrich_rosters(load_tables(spark, tables_dir).rosters, as_of=DEFAULT_AS_OF)


# Data quality and versions.


def dedupe_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    distinct = D.distinct_deliveries(load_tables(spark, tables_dir).deliveries)
    return write_table(distinct, work_dir(spark, "deduplicated-deliveries"))


def delivery_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.delivery_key_conflicts(load_tables(spark, tables_dir).deliveries)


def orphan_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return write_table(D.orphan_deliveries(t.deliveries, t.rosters), work_dir(spark, "orphan-deliveries-quarantine"))


def duplicate_player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.duplicate_player_names(load_tables(spark, tables_dir).players)


def latest_match_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.latest_match_versions(load_tables(spark, tables_dir).matches)


def latest_player_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.latest_player_versions(load_tables(spark, tables_dir).players)


def resolve_team_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return T.resolve_team_ids(t.matches, t.rosters, t.teams)


def roster_result_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return R.roster_result_mismatches(t.rosters, t.matches)


# Batting.


def season_batting_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batting.season_batting_stats(load_tables(spark, tables_dir).deliveries)


def player_career_batting(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return batting.player_career_batting(t.deliveries, t.players)


def innings_batting_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batting.innings_batting_scorecard(load_tables(spark, tables_dir).deliveries)


def season_top_run_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batting.season_top_run_scorers(load_tables(spark, tables_dir).deliveries)


def boundary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batting.boundary_counts(load_tables(spark, tables_dir).deliveries)


def partnership_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batting.partnership_runs(load_tables(spark, tables_dir).deliveries)


def player_form_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batting.player_form_rolling(load_tables(spark, tables_dir).deliveries)


def batting_position_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batting.batting_position_stats(load_tables(spark, tables_dir).deliveries)


def handedness_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return matchups.handedness_matchups(t.deliveries, t.players)


# Bowling and fielding.


def innings_bowling_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bowling.innings_bowling_scorecard(load_tables(spark, tables_dir).deliveries)


def season_bowling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bowling.season_bowling_stats(load_tables(spark, tables_dir).deliveries)


def phase_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bowling.phase_economy(load_tables(spark, tables_dir).deliveries)


def season_wicket_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bowling.season_wicket_leaders(load_tables(spark, tables_dir).deliveries)


def fielding_dismissals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bowling.fielding_dismissals(load_tables(spark, tables_dir).deliveries)


def dismissal_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bowling.dismissal_types(load_tables(spark, tables_dir).deliveries)


def extras_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bowling.extras_breakdown(load_tables(spark, tables_dir).deliveries)


# Innings.


def innings_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return innings.innings_progression(load_tables(spark, tables_dir).deliveries)


def chase_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return innings.chase_progress(load_tables(spark, tables_dir).deliveries)


def over_run_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return innings.over_run_rates(load_tables(spark, tables_dir).deliveries)


def run_expectancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return expectancy.run_expectancy(t.matches, t.deliveries)


def chase_win_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return expectancy.chase_win_probability(t.matches, t.deliveries)


def opposition_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opposition.opposition_adjusted_ratings(load_tables(spark, tables_dir).deliveries)


# Teams and matches.


def team_season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return T.team_season_standings(t.matches, t.teams)


def season_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return points.season_points_table(t.matches, t.teams, t.deliveries)


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.head_to_head(load_tables(spark, tables_dir).matches)


def venue_toss_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.venue_toss_impact(load_tables(spark, tables_dir).matches)


def toss_decision_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.toss_decision_trend(load_tables(spark, tables_dir).matches)


def margin_category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.margin_category_distribution(load_tables(spark, tables_dir).matches)


def matches_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.matches_per_month(load_tables(spark, tables_dir).matches)


def bat_first_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return T.bat_first_win_rate(t.matches, t.deliveries)


# Rosters.


def age_group_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return R.age_group_performance(t.deliveries, t.rosters)


def international_vs_local_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return R.international_vs_local_runs(t.deliveries, t.rosters)


def mom_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.mom_outcome_counts(load_tables(spark, tables_dir).rosters)


def man_of_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.man_of_match_counts(load_tables(spark, tables_dir).rosters)


def team_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.team_age_profile(load_tables(spark, tables_dir).rosters)


# Approximate summaries.


def approx_distinct_batters_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_batters_per_season(load_tables(spark, tables_dir).deliveries)


def approx_innings_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_innings_total_quantiles(load_tables(spark, tables_dir).deliveries)


def approx_top_batters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_batters(load_tables(spark, tables_dir).deliveries)


# Ingest: typed table plus quarantine, written under the session's shared folder.


def _ingest(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    out = work_dir(spark, f"ingest-{table}")
    return ingest(spark, table, table_path(tables_dir, table), out)


def ingest_ball_by_ball(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "ball_by_ball")


def ingest_match_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "match_info")


def ingest_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "player")


def ingest_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "player_match")


def ingest_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "team")


# Keyed merges of a table folder's rows into a stored table. Without ``out``, a
# new table is made; give the same ``out`` again to merge the next batch into it.


def upsert_match_info(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    updates = load_tables(spark, tables_dir).matches
    merge = partial(merge_latest, key="match_id", version="match_sk")
    return merge_into(out or work_dir(spark, "matches"), updates, "match_id", merge)


def upsert_players(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    updates = load_tables(spark, tables_dir).players
    merge = partial(merge_latest, key="player_id", version="player_sk")
    return merge_into(out or work_dir(spark, "players"), updates, "player_id", merge)


def upsert_deliveries(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    updates = load_tables(spark, tables_dir).deliveries
    return merge_into(out or work_dir(spark, "deliveries"), updates, "match_id", partial(merge_by_key, key=list(DELIVERY_KEY)))


# Streams over the delivery files. Each job reads all input there is and ends.
# ``out`` is the folder of its result and its progress: called again with the
# same folder, it goes on where it stopped and reads new files only. Without
# ``out``, it starts anew.


def _delivery_source(tables_dir: str) -> str:
    """A pattern for the delivery table alone; streams take a single file only as a pattern."""
    return f"{tables_dir.rstrip('/')}/[b]all_by_ball.parquet"


def resumable_delivery_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "delivery-ingest")
    stream = S.delivery_stream(spark, _delivery_source(tables_dir))
    S.run_to_end(S.start_distinct_sink(stream, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema(BALL_BY_BALL).parquet(f"{out}/table")


def stream_dedup_deliveries(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return resumable_delivery_ingest(spark, tables_dir, out)


def _run_changelog(spark: SparkSession, tables_dir: str, out: str | None, build, key: list[str]) -> DataFrame:
    out = out or work_dir(spark, "live-totals")
    stream = S.delivery_stream(spark, _delivery_source(tables_dir))
    S.run_to_end(S.start_changelog(build(stream), f"{out}/changelog", f"{out}/checkpoint"))
    return S.read_changelog(spark, f"{out}/changelog", key)


def live_innings_scoreboard(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _run_changelog(spark, tables_dir, out, S.innings_scoreboard, ["match_id", "innings_no"])


def live_batter_totals(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _run_changelog(spark, tables_dir, out, S.batter_totals, ["player_id", "season"])


def live_match_status(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _run_changelog(spark, tables_dir, out, S.match_status, ["match_id"])


# Views and the end-to-end run.


def register_analysis_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.register_analysis_views(spark, load_tables(spark, tables_dir), as_of=DEFAULT_AS_OF)


def full_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "full-analysis-run")
    return catalog.full_analysis_run(spark, load_tables(spark, tables_dir), out, as_of=DEFAULT_AS_OF)


# Prediction reports.


def match_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.match_outcome_model(load_tables(spark, tables_dir).matches)


def player_of_match_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return models.player_of_match_model(t.rosters, t.deliveries)


def wicket_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.wicket_probability_model(load_tables(spark, tables_dir).deliveries)


# Match-ups, wickets, performances, landmarks and the check of results.


def batter_bowler_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return performance.batter_bowler_matchups(t.deliveries)


def fall_of_wickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return performance.fall_of_wickets(t.deliveries)


def player_match_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return performance.player_match_performance(t.rosters, t.deliveries)


def player_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return performance.player_milestones(t.deliveries)


def match_result_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return performance.match_result_audit(t.matches, t.deliveries)


def bowling_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bowling.bowling_spells(load_tables(spark, tables_dir).deliveries)


def prematch_player_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return history.prematch_player_features(t.rosters, t.matches, t.deliveries)


def chase_win_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return expectancy.chase_win_contributions(t.matches, t.deliveries)


# Checks and repairs of arriving data.


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.table_profile({name: read_table(spark, tables_dir, name) for name in SCHEMAS})


def join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return audits.join_audit(t.deliveries, t.rosters, t.matches, t.players)


def man_of_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return audits.man_of_match_audit(t.matches, t.rosters)


def repair_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return write_table(repair.repair_deliveries(t.deliveries, t.matches), work_dir(spark, "repaired-deliveries"))


# Ratings, similarity and venue scores.


def team_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return ratings.team_elo_ratings(spark, t.matches, t.teams)


def season_batter_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.season_batter_similarity(load_tables(spark, tables_dir).deliveries)


def venue_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return T.venue_scoring(t.matches, t.deliveries)


# Single operators, each applied to its whole source table.


def legal_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.legal_deliveries(load_tables(spark, tables_dir).deliveries)


def powerplay_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.powerplay_deliveries(load_tables(spark, tables_dir).deliveries)


def high_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.with_high_impact(load_tables(spark, tables_dir).deliveries)


def running_total_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.with_running_total_runs(D.legal_deliveries(load_tables(spark, tables_dir).deliveries))


def matches_with_toss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.matches_with_toss(load_tables(spark, tables_dir).matches)


def valid_toss_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.valid_toss_decisions(load_tables(spark, tables_dir).matches)


def match_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.with_date_parts(load_tables(spark, tables_dir).matches)


def win_margin_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.with_margin_category(load_tables(spark, tables_dir).matches)


def toss_match_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.with_toss_match_winner(load_tables(spark, tables_dir).matches)


def with_team_season_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.with_team_season_wins(load_tables(spark, tables_dir).matches)


def with_country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.with_country_performance(load_tables(spark, tables_dir).matches)


def normalize_player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_player_names(load_tables(spark, tables_dir).players)


def fill_player_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.fill_player_defaults(load_tables(spark, tables_dir).players)


def batting_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_batting_style(P.fill_player_defaults(load_tables(spark, tables_dir).players))


def years_since_debut(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_years_since_debut(load_tables(spark, tables_dir).rosters, as_of=DEFAULT_AS_OF)


def is_international(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_is_international(load_tables(spark, tables_dir).rosters)


def age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_age_group(load_tables(spark, tables_dir).rosters)


def win_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_win_flag(load_tables(spark, tables_dir).rosters)


def mom_win_combo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_mom_win_combo(load_tables(spark, tables_dir).rosters)


def handedness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_handedness(load_tables(spark, tables_dir).rosters)


def winning_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return attribution.winning_side(attribution.striker_deliveries(t.deliveries, t.rosters, t.players, t.matches))
