"""Comparison of exports, repairs, spells, records and audits on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
from crease.operators.repair import repair_deliveries
from crease.schemas import BALL_BY_BALL, MATCH_INFO
from tests.golden import frame


def rows(df) -> set[tuple]:
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_repairs_fill_only_what_is_certain(spark):
    columns = ["match_id", "extra_runs", "wides", "noballs", "legbyes", "byes", "penalty", "out_type", "player_out", "bowler_wicket", "season"]
    balls = [
        (1, None, 1, 0, 0, 0, 0, "bowled", 4, None, None),  # the total, the wicket and the season follow
        (1, 2, None, 0, 0, 0, 0, "run out", 4, None, 2019),  # two wides
        (1, 1, 2, None, 0, 0, 0, None, 4, None, 2019),  # extras that contradict each other, a dismissal of unknown kind
        (7, 1, None, None, 0, 0, 0, None, None, True, None),  # no such match, two unknown extras
    ]
    matches = frame(spark, MATCH_INFO, ["match_sk", "match_id", "season_year"], [(1, 1, 2018), (2, 1, 2020)])
    deliveries = frame(spark, BALL_BY_BALL, columns, balls)
    repaired = repair_deliveries(deliveries, matches)
    assert repaired.columns == [*deliveries.columns, "filled"]
    assert rows(repaired.select("extra_runs", "wides", "noballs", "bowler_wicket", "season", "filled")) == {
        (1, 1, 0, True, 2020, 3), (2, 2, 0, False, 2019, 2), (1, 2, None, None, 2019, 0), (1, None, None, True, None, 0)
    }
    assert repair_deliveries(repaired.drop("filled"), matches).where("filled > 0").count() == 0
