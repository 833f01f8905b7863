"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

from crease.__main__ import job_names, main


def test_cli_writes_a_job_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="crease-cli-") + "/innings_runs"
    assert main(["innings_runs", sf0001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["match_id", "innings_no", "total_runs", "average_runs"]
    assert written.count() > 0


def test_cli_lists_every_job():
    names = job_names()
    assert "season_run_scorers" in names and "full_analysis_run" in names
