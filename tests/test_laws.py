"""Invariants of the reports on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease import jobs
from crease.sources.tables import read_table


def test_team_season_wins_sum_to_match_rows(spark, sf001):
    total = jobs.team_season_wins(spark, sf001).agg(F.sum("team_season_win_count")).first()[0]
    assert total == read_table(spark, sf001, "match_info").count()


def test_batting_average_is_a_projection_of_batting_performance(spark, sf001):
    avg = jobs.batting_average_in_wins(spark, sf001)
    perf = jobs.batting_performance_in_wins(spark, sf001).select("player_name", "avg_runs_in_wins", "innings_played")
    assert avg.exceptAll(perf).count() == 0 and perf.exceptAll(avg).count() == 0


def test_dedupe_has_no_repeats_and_covers_every_row(spark, sf001):
    deduped = jobs.dedupe_deliveries(spark, sf001)
    assert deduped.count() == deduped.distinct().count()
    raw = read_table(spark, sf001, "ball_by_ball")
    assert raw.exceptAll(deduped).distinct().exceptAll(deduped).count() == 0
    assert deduped.exceptAll(raw).count() == 0


def test_latest_versions_have_each_key_once(spark, sf001):
    matches = jobs.latest_match_versions(spark, sf001)
    assert matches.count() == matches.select("match_id").distinct().count()
    assert matches.count() == read_table(spark, sf001, "match_info").select("match_id").distinct().count()
    players = jobs.latest_player_versions(spark, sf001)
    assert players.count() == players.select("player_id").distinct().count()


def test_enrichments_keep_every_row_and_column(spark, sf001):
    for job, table, added in [
        (jobs.enrich_matches, "match_info", 9),
        (jobs.enrich_players, "player", 1),
        (jobs.enrich_rosters, "player_match", 6),
    ]:
        source = read_table(spark, sf001, table)
        enriched = job(spark, sf001)
        assert enriched.count() == source.count()
        assert enriched.columns[: len(source.columns)] == source.columns
        assert len(enriched.columns) == len(source.columns) + added
    deliveries = jobs.enrich_deliveries(spark, sf001)
    assert len(deliveries.columns) == 50
    assert deliveries.count() == read_table(spark, sf001, "ball_by_ball").where("wides = 0 AND noballs = 0").count()


def test_live_batter_totals_equal_season_batting_stats(spark, sf001):
    live = jobs.live_batter_totals(spark, sf001)
    batch = jobs.season_batting_stats(spark, sf001).select("player_id", "season", "runs", "balls")
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


def test_upsert_deliveries_keeps_one_input_row_per_key(spark, sf001):
    merged = jobs.upsert_deliveries(spark, sf001)
    key = ["match_id", "innings_no", "over_id", "ball_id"]
    raw = read_table(spark, sf001, "ball_by_ball")
    assert merged.count() == merged.select(*key).distinct().count() == raw.select(*key).distinct().count()
    assert merged.exceptAll(raw).count() == 0


def test_chase_targets_follow_first_innings(spark, sf001):
    progression = jobs.innings_progression(spark, sf001)
    final = progression.where("innings_no = 1").groupBy("match_id").agg(F.max("cum_runs").alias("first"))
    chase = jobs.chase_progress(spark, sf001).select("match_id", "target").distinct()
    mismatched = chase.join(final, "match_id").where(F.col("target") != F.col("first") + 1)
    assert mismatched.count() == 0
