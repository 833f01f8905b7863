"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

import os

import duckdb
import pytest

from crease import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_batters_within_five_percent(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(
        duckdb.connect()
        .execute(
            f"SELECT season, COUNT(DISTINCT striker) FROM read_parquet('{folder}/ball_by_ball.parquet') "
            "WHERE season IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    got = {r["season"]: r["batters"] for r in jobs.approx_distinct_batters_per_season(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n


def test_innings_quantiles_within_one_percent_of_rank(spark, sf001):
    con = duckdb.connect()
    totals = con.execute(
        f"""
        SELECT season, SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS total
        FROM (SELECT DISTINCT * FROM read_parquet('{sf001}/ball_by_ball.parquet'))
        WHERE innings_no IN (1, 2) AND season IS NOT NULL
        GROUP BY match_id, innings_no, season
        """
    ).fetchall()
    by_season: dict[int, list[int]] = {}
    for season, total in totals:
        by_season.setdefault(season, []).append(int(total))
    got = {r["season"]: r for r in jobs.approx_innings_total_quantiles(spark, sf001).collect()}
    assert got.keys() == by_season.keys()
    for season, values in by_season.items():
        values.sort()
        n = len(values)
        assert got[season]["innings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = q * n
            value = got[season][col]
            lo = sum(v < value for v in values)
            hi = sum(v <= value for v in values)
            # Some rank held by the returned value is within 1 % of n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
