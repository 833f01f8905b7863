"""Plain Spark SQL over the registered views answers questions worked out by hand."""

from __future__ import annotations

import pytest

from crease.plans.catalog import register_analysis_views
from tests.golden import golden_tables

QUESTIONS = {
    "SELECT match_id, count(*), count_if(high_impact) FROM ball_by_ball GROUP BY match_id ORDER BY 1": [(1, 4, 1), (3, 2, 1)],
    "SELECT margin_win_category, count(*) FROM match GROUP BY 1 ORDER BY 1": [("high", 1), ("low", 2), ("medium", 1)],
    "SELECT player.player_name, count(*) FROM player_match JOIN player USING (player_id) GROUP BY 1 ORDER BY 1": [("a rao", 3), ("bsen", 2)],
}


@pytest.mark.parametrize("question", list(QUESTIONS))
def test_views_answer_questions(spark, question):
    summary = register_analysis_views(spark, golden_tables(spark), as_of="2025-12-31", prefix="")
    assert {r["view_name"]: r["columns"] for r in summary.collect()} == {
        "ball_by_ball": 50, "match": 26, "player": 8, "player_match": 28, "team": 3,
    }
    assert [tuple(row) for row in spark.sql(question).collect()] == QUESTIONS[question]
