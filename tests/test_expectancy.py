"""States of innings, chances of chases and the league table, on hand-worked and made-up matches."""

from __future__ import annotations

import random
from math import log

import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.plans.expectancy import chase_win_contributions, chase_win_probability, run_expectancy
from crease.plans.points import season_points_table
from crease.schemas import BALL_BY_BALL, MATCH_INFO, TEAM
from tests.golden import frame

MATCH = ["match_sk", "match_id", "team1", "team2", "season_year", "match_winner"]
BALL = ["match_id", "innings_no", "over_id", "ball_id", "team_batting", "team_bowling", "runs_scored", "extra_runs", "wides", "noballs", "player_out", "out_type"]


def ball(match: int, innings: int, over: int, number: int, runs: int, out: int | None = None, wide: int = 0) -> tuple:
    sides = ("Kings", "royals ") if innings == 1 else ("Royals", "KINGS")
    return (match, innings, over, number, *sides, runs, wide, wide, 0, out, "bowled" if out else None)


def test_run_expectancy_by_hand(spark):
    # Match 1 scores 4, then 1 and a wicket, then 6; match 2 scores 2 and 3 in two overs; match 3 had no result.
    balls = [ball(1, 1, 1, 1, 4), ball(1, 1, 2, 1, 1, out=7), ball(1, 1, 3, 1, 6), ball(2, 1, 1, 1, 2), ball(2, 1, 2, 1, 3), ball(3, 1, 1, 1, 6)]
    matches = [(1, 1, "Kings", "Royals", 2020, "Kings"), (2, 2, "Kings", "Royals", 2020, "Royals"), (3, 3, "Kings", "Royals", 2020, "Kings"), (4, 3, "Kings", "Royals", 2020, None)]
    found = run_expectancy(frame(spark, MATCH_INFO, MATCH, matches), frame(spark, BALL_BY_BALL, BALL, balls + balls[:2]))
    assert {tuple(r) for r in found.collect()} == {(0, 0, 2, 8.0), (1, 0, 2, 5.0), (2, 1, 1, 6.0), (2, 0, 1, 0.0), (3, 1, 1, 0.0)}


def test_points_table_by_hand(spark):
    # Match 1: Kings make 24 in 12 balls, Royals are all out for 10. Match 2 is a tie without a winner, match 3 is lost to rain.
    first = [ball(1, 1, o, b, 2) for o in (1, 2) for b in range(1, 7)] + [ball(1, 1, 2, 7, 0, wide=1)]
    second = [ball(1, 2, o, b, 1, out=10 * o + b) for o in (1, 2) for b in range(1, 6)]
    matches = [(1, 1, "Kings", "Royals", 2020, "KINGS "), (2, 2, "Royals", "Kings", 2020, None), (3, 3, "Royals", "Kings", 2020, None), (4, 4, "Titans", "Kings", 2021, "Titans")]
    teams = frame(spark, TEAM, ["team_sk", "team_id", "team_name"], [(0, 1, "Kings"), (1, 2, "Royals"), (2, 3, "Titans")])
    found = season_points_table(frame(spark, MATCH_INFO, MATCH, matches), teams, frame(spark, BALL_BY_BALL, BALL, first + second + first[:3] + [ball(2, 1, 1, 1, 6)]))
    rate = 6 * 25 / 12 - 6 * 10 / 120
    assert {tuple(r) for r in found.collect()} == {
        (2020, "Kings", 3, 4, rate, 1), (2020, "Royals", 3, 2, -rate, 2), (2021, "Titans", 1, 2, None, 1), (2021, "Kings", 1, 0, None, 2)
    }


def test_chances_beat_the_constant_share(spark, sf001):
    rows = jobs.chase_win_probability(spark, sf001).collect()
    share = sum(r["chase_won"] for r in rows) / len(rows)

    def loss(chance) -> float:
        return -sum(log(chance(r) if r["chase_won"] else 1 - chance(r)) for r in rows) / len(rows)

    assert loss(lambda r: r["win_probability"]) < 0.8 * loss(lambda r: share)
    assert len({(r["match_id"], r["over_id"]) for r in rows}) == len(rows)


def made_up_chases(matches: int) -> list[tuple]:
    """Sides that make 2 or 8 runs an over in reply to 100."""
    rng = random.Random(2)
    rows = []
    for m in range(matches):
        pace = rng.choice([2, 8])
        rows += [ball(m, 1, o, 1, 5) for o in range(1, 21)] + [ball(m, 2, o, 1, pace + rng.choice([-1, 0, 1])) for o in range(1, 21)]
    return rows


def test_later_overs_change_no_earlier_chance(spark):
    matches = frame(spark, MATCH_INFO, MATCH, [(m, m, "Kings", "Royals", 2020, "Kings") for m in range(30)])
    balls = frame(spark, BALL_BY_BALL, BALL, made_up_chases(30))
    later = (F.col("match_id") == 7) & (F.col("innings_no") == 2) & (F.col("over_id") > 10)
    changed = balls.withColumn("runs_scored", F.when(later, 30 - F.col("runs_scored")).otherwise(F.col("runs_scored")))

    def early(df) -> dict:
        return {r["over_id"]: r["win_probability"] for r in chase_win_probability(matches, df).where("match_id = 7 and over_id <= 10").collect()}

    before = early(balls)
    assert len(before) == 10 and early(changed) == pytest.approx(before, abs=1e-9)


def test_few_matches(spark):
    one = frame(spark, MATCH_INFO, MATCH, [(1, 0, "Kings", "Royals", 2020, "Kings")])
    found = chase_win_probability(one, frame(spark, BALL_BY_BALL, BALL, made_up_chases(1))).collect()
    assert len(found) == 20 and {0.5} < {r["win_probability"] for r in found}
    assert chase_win_probability(one.limit(0), spark.createDataFrame([], BALL_BY_BALL)).count() == 0


def test_credits_add_up_and_beat_the_constant_share(spark, sf001):
    rows = jobs.chase_win_contributions(spark, sf001).collect()
    matches = {r["match_id"]: (r["chase_won"], r["start_chance"]) for r in rows}
    for side, sign in (("batting_credit", 1), ("bowling_credit", -1)):
        total = dict.fromkeys(matches, 0.0)
        for r in rows:
            total[r["match_id"]] += r[side]
        assert total == pytest.approx({m: sign * (won - start) for m, (won, start) in matches.items()}, abs=1e-9)
    share = sum(won for won, _ in matches.values()) / len(matches)
    loss = sum(-log(start if won else 1 - start) for won, start in matches.values()) / len(matches)
    assert loss < -share * log(share) - (1 - share) * log(1 - share)
    assert len({(r["match_id"], r["player_id"]) for r in rows}) == len(rows)


def test_credits_by_hand(spark):
    # The only match: the chance is one half until the second ball reaches the target of 5, and the third ends the match.
    columns = [*BALL, "striker", "bowler"]
    balls = [(*ball(1, 1, 1, 1, 4), 8, 2), (*ball(1, 2, 1, 1, 1), 1, 9), (*ball(1, 2, 1, 2, 4), 2, 9), (*ball(1, 2, 1, 3, 0), 1, 1)]
    found = chase_win_contributions(frame(spark, MATCH_INFO, MATCH, [(1, 1, "Kings", "Royals", 2020, "Royals")]), frame(spark, BALL_BY_BALL, columns, balls + balls[1:3]))
    credits = {r["player_id"]: (r["chase_won"], r["start_chance"], r["batting_credit"], r["bowling_credit"]) for r in found.collect()}
    assert credits == {
        1: (True, 0.5, pytest.approx(0.001), pytest.approx(-0.001)), 2: (True, 0.5, pytest.approx(0.499), 0.0), 9: (True, 0.5, 0.0, pytest.approx(-0.499))
    }
