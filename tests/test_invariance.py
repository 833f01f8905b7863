"""Results do not depend on the number of shuffle partitions or on ANSI mode."""

from __future__ import annotations

import pytest

from crease import jobs
from tests.compare import normalized

QUERIES = ["season_run_scorers", "toss_decision_impact", "season_batting_stats", "enrich_deliveries",
           "player_form_rolling", "season_wicket_leaders", "team_season_standings", "batting_performance_in_wins"]


@pytest.fixture
def settings(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.ansi.enabled", "spark.sql.adaptive.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_under_other_settings(settings, sf0001, name):
    spark = settings
    baseline = normalized(tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect())
    for partitions, ansi, adaptive in [("1", "false", "false"), ("13", "true", "false"), ("5", "false", "true")]:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        assert normalized(tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect()) == baseline
