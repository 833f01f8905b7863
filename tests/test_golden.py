"""Reports on a small dataset made up for the tests give the hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.operators import deliveries as D, matches as M
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_legal_deliveries_drop_wides_and_no_balls(t):
    kept = rows(D.legal_deliveries(t.deliveries).orderBy("match_id", "innings_no", "over_id", "ball_id"), "runs_scored")
    assert kept == [(4,), (6,), (0,), (1,), (2,), (3,)]


def test_running_total_is_per_over(t):
    df = D.enrich_deliveries(t.deliveries).orderBy("match_id", "innings_no", "over_id", "ball_id")
    assert [r[0] for r in rows(df, "running_total_runs")] == [10, 10, 10, 1, 2, 5]


def test_high_impact_needs_more_than_six(t):
    df = D.enrich_deliveries(t.deliveries).orderBy("match_id", "innings_no", "over_id", "ball_id")
    assert [r[0] for r in rows(df, "high_impact")] == [False, False, True, False, True, False]


def test_margin_category_and_toss_flag(t):
    df = M.enrich_matches(t.matches).orderBy("match_id")
    assert [r[0] for r in rows(df, "margin_win_category")] == ["low", "medium", "low", "high"]
    assert [r[0] for r in rows(df, "toss_match_winner")] == ["Yes", "No", "No", "Yes"]


def test_innings_runs_leave_out_extras(t):
    got = sorted(rows(D.innings_runs(t.deliveries), "match_id", "innings_no", "total_runs", "average_runs"))
    assert got == [(1, 1, 10, pytest.approx(10 / 3)), (1, 2, 1, 1.0), (3, 1, 5, 2.5)]


def test_season_wins_group_null_but_do_not_join_it_back(t):
    counts = sorted(rows(M.team_season_wins(t.matches), "season_year", "match_winner", "team_season_win_count"),
                    key=lambda r: (r[0], r[1] or ""))
    assert counts == [(2016, "A", 2), (2017, None, 1), (2017, "A", 1)]
    joined = M.enrich_matches(t.matches).orderBy("match_id")
    assert [r[0] for r in rows(joined, "team_season_win_count")] == [2, 2, None, 1]


def test_country_performance_counts_zero_not_null(t):
    got = sorted(rows(M.country_performance(t.matches), "country_name", "total_matches", "country1_wins",
                      "country2_wins"), key=lambda r: r[0] or "")
    assert got == [(None, 1, 0, 1), ("India", 2, 2, 0), ("UAE", 1, 0, 0)]
    joined = M.enrich_matches(t.matches).orderBy("match_id")
    assert [r[0] for r in rows(joined, "total_matches")] == [2, 2, 1, None]


def test_largest_running_total_equals_innings_total(t):
    enriched = D.enrich_deliveries(t.deliveries).groupBy("match_id", "innings_no").agg(
        F.max("running_total_runs").alias("m")
    )
    totals = D.innings_runs(t.deliveries)
    joined = enriched.join(totals, ["match_id", "innings_no"])
    assert joined.where(F.col("m") != F.col("total_runs")).count() == 0
