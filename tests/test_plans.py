"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from crease import jobs

REPORTS = [
    "season_run_scorers", "powerplay_economy", "batting_average_in_wins", "batting_performance_in_wins",
    "toss_decision_impact", "innings_runs", "enrich_deliveries", "enrich_matches", "enrich_rosters",
    "striker_deliveries", "bowler_deliveries", "season_batting_stats", "player_career_batting",
    "innings_batting_scorecard", "season_top_run_scorers", "player_form_rolling", "innings_bowling_scorecard",
    "season_wicket_leaders", "innings_progression", "chase_progress", "team_season_standings", "head_to_head",
    "bat_first_win_rate", "resolve_team_ids", "roster_result_mismatches", "age_group_performance",
    "team_age_profile", "delivery_key_conflicts", "orphan_deliveries", "latest_match_versions",
    "handedness_matchups", "approx_innings_total_quantiles",
]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_product_python_or_single_partition(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                      "SinglePartition"):
        assert forbidden not in plan, f"{name}: {forbidden}"


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_text(jobs.season_run_scorers(spark, sf0001))
    assert "PushedFilters: [IsNotNull(wides), IsNotNull(noballs), EqualTo(wides,0), EqualTo(noballs,0)" in plan
    assert "ReadSchema: struct<match_id:bigint,runs_scored:int,wides:int,noballs:int,striker:bigint>" in plan


def test_deliveries_are_aggregated_before_the_roster_join(spark, sf0001):
    plan = plan_text(jobs.season_run_scorers(spark, sf0001))
    join_at = plan.index("HashJoin")
    assert "partial_sum(runs_scored" in plan[join_at:]


def test_top_economical_bowlers_is_a_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_economical_bowlers(spark, sf0001))


def test_latest_versions_are_an_aggregate_not_a_window(spark, sf0001):
    plan = plan_text(jobs.latest_match_versions(spark, sf0001))
    assert "max_by" in plan and "Window" not in plan


def test_sizes_are_known_before_anything_is_joined(spark, sf0001, monkeypatch):
    counted = []
    count = DataFrame.count
    monkeypatch.setattr(DataFrame, "count", lambda df: counted.append(plan_text(df)) or count(df))
    jobs.striker_deliveries(spark, sf0001)
    jobs.bowler_deliveries(spark, sf0001)
    assert counted and not any("Join" in plan for plan in counted)
