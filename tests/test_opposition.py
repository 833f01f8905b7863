"""Adjusted ratings against a direct solution of the same least-squares problem."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators.effects import two_way_effects
from crease.plans.opposition import opposition_adjusted_ratings
from crease.schemas import BALL_BY_BALL
from tests.golden import frame

COLUMNS = ["match_id", "innings_no", "over_id", "ball_id", "striker", "bowler", "runs_scored", "wides", "noballs"]


def made_up_balls() -> list[tuple]:
    """Batter 1 faces a third of all balls; batter 9 and bowler 90 only each other; some rows don't count."""
    rng = random.Random(5)
    rows = [(i // 120, 1, i // 6 % 20 + 1, i % 6 + 1, rng.choice([1, rng.randint(1, 8)]), rng.randint(80, 89), rng.choice([0, 0, 1, 2, 4, 6]), 0, 0) for i in range(3000)]
    rows += [(90, 1, 1, 1, 9, 90, 6, 0, 0), (90, 1, 1, 2, 9, 90, None, 0, 0), (90, 1, 1, 3, 1, 80, 4, 1, 0), (90, 1, 1, 4, 1, 80, 4, 0, None)]
    return rows + rows[:40]


def direct(rows: list[tuple], penalty: float) -> dict[tuple[str, int], tuple[int, float, float]]:
    rows = [r for r in set(rows) if r[7] == 0 and r[8] == 0 and r[6] is not None]
    names = sorted({("batter", r[4]) for r in rows} | {("bowler", r[5]) for r in rows})
    at, runs = {name: i for i, name in enumerate(names)}, np.array([r[6] for r in rows], float)
    design = np.zeros((len(rows), len(names)))
    for i, row in enumerate(rows):
        design[i, [at["batter", row[4]], at["bowler", row[5]]]] = 1
    solved = np.linalg.solve(design.T @ design + penalty * np.eye(len(names)), design.T @ (runs - runs.mean()))
    return {name: (int(design[:, i].sum()), runs[design[:, i] == 1].mean(), runs.mean() + solved[i]) for name, i in at.items()}


@pytest.mark.parametrize("penalty", [60, 0.5])
def test_ratings_equal_the_direct_solution(spark, penalty):
    rows = made_up_balls()
    expected = direct(rows, penalty)
    random.Random(1).shuffle(rows)
    found = opposition_adjusted_ratings(frame(spark, BALL_BY_BALL, COLUMNS, rows).repartition(5), average_balls=penalty).collect()
    assert len(found) == len(expected)
    for row in found:
        balls, plain, adjusted = expected[row["role"], row["player_id"]]
        assert row["balls"] == balls
        assert row["runs_per_ball"] == pytest.approx(plain, rel=1e-12)
        assert row["adjusted_runs_per_ball"] == pytest.approx(adjusted, rel=1e-9)


def test_a_batter_who_faced_good_bowlers_rates_higher(spark):
    # Made up: bowler 80 concedes little to everyone; batters 1 and 2 score alike, but 1 faces bowler 80 only.
    rows = [(m, 1, o, b, s, w, runs, 0, 0) for m in range(8) for o in range(1, 21) for b, s, w, runs in ((1, 1, 80, 1), (2, 2, 81, 1), (3, 3, 80, 1), (4, 3, 81, 3))]
    rated = {r["player_id"]: r["adjusted_runs_per_ball"] for r in opposition_adjusted_ratings(frame(spark, BALL_BY_BALL, COLUMNS, rows)).collect()}
    assert rated[1] > rated[2] + 0.5


def test_no_balls_and_no_differences(spark):
    assert opposition_adjusted_ratings(spark.createDataFrame([], BALL_BY_BALL)).count() == 0
    same = frame(spark, BALL_BY_BALL, COLUMNS, [(1, 1, 1, b, b % 2, 5, 2, 0, 0) for b in range(1, 7)])
    assert {r["adjusted_runs_per_ball"] for r in opposition_adjusted_ratings(same).collect()} == {2.0}
    with pytest.raises(ValueError, match="penalty"):
        two_way_effects(same.select(F.lit(1).alias("left")), 0)
