"""The end-to-end run writes every report."""

from __future__ import annotations

import tempfile

from crease.plans.catalog import full_analysis_run, reports_for, written_rows
from crease.sources.tables import load_tables


def test_full_run_writes_every_report(spark, sf0001):
    out = tempfile.mkdtemp(prefix="crease-full-") + "/run"
    tables = load_tables(spark, sf0001)
    summary = {r["report"]: r["rows"] for r in full_analysis_run(spark, tables, out, as_of="2025-12-31").collect()}
    assert set(summary) == set(reports_for(spark, tables, tables.deliveries))
    assert summary["season_run_scorers"] > 0 and summary["team_elo_ratings"] == 13
    deduplicated = spark.read.parquet(f"{out}/deduplicated_deliveries")
    assert deduplicated.count() == tables.deliveries.distinct().count()


def test_written_reports_are_counted_in_one_scan(spark):
    """Whatever their columns, and also a report without rows."""
    out = tempfile.mkdtemp(prefix="crease-counts-")
    spark.range(7).repartition(3).write.parquet(f"{out}/seven")
    spark.range(2).selectExpr("string(id) AS no_column").write.parquet(f"{out}/two")
    spark.range(0).selectExpr("id AS other").write.parquet(f"{out}/none")
    counted = written_rows(spark, out, ["seven", "two", "none"])
    assert {tuple(row) for row in counted.collect()} == {("seven", 7), ("two", 2), ("none", 0)}
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
