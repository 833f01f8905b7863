"""Streaming jobs: copies count once across files, restarts replay nothing,
and final results equal the batch reports."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.operators.deliveries import distinct_deliveries
from crease.schemas import BALL_BY_BALL
from crease.sources.tables import read_table
from crease.streaming import deliveries as S
from tests.golden import frame


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_into_files(spark, sf: str) -> tuple[str, object]:
    """The delivery table written as several files, each repeating some rows of
    the others, to arrive as separate micro-batches."""
    deliveries = read_table(spark, sf, "ball_by_ball")
    folder = tempfile.mkdtemp(prefix="crease-stream-in-")
    deliveries.where(F.col("innings_no") == 1).write.parquet(f"{folder}/part-a")
    deliveries.where(F.col("innings_no") != 1).write.parquet(f"{folder}/part-b")
    deliveries.where(F.col("over_id") <= 3).write.parquet(f"{folder}/part-c")
    return f"{folder}/part-*", deliveries


def test_distinct_sink_survives_restarts(spark, sf0001):
    source, deliveries = split_into_files(spark, sf0001)
    root = tempfile.mkdtemp(prefix="crease-stream-")
    for _ in range(3):
        stream = S.delivery_stream(spark, source, max_files_per_trigger=1)
        S.run_to_end(S.start_distinct_sink(stream, f"{root}/out", f"{root}/ck"))
    written = spark.read.parquet(f"{root}/out")
    assert written.count() == written.distinct().count()
    assert same(written, distinct_deliveries(deliveries))


def test_status_counts_distinct_rows(spark, sf0001):
    source, deliveries = split_into_files(spark, sf0001)
    root = tempfile.mkdtemp(prefix="crease-stream-")
    stream = S.delivery_stream(spark, source, max_files_per_trigger=1)
    S.run_to_end(S.start_changelog(S.match_status(stream), f"{root}/log", f"{root}/ck"))
    status = S.read_changelog(spark, f"{root}/log", ["match_id"])
    expected = distinct_deliveries(deliveries).groupBy("match_id").count()
    got = status.select("match_id", F.col("deliveries").alias("count"))
    assert same(got, expected)
    last = distinct_deliveries(deliveries).groupBy("match_id").agg(
        F.max(F.struct("innings_no", "over_id", "ball_id")).alias("p")
    )
    assert same(status.select("match_id", "innings_no", "over_id", "ball_id"),
                last.select("match_id", "p.innings_no", "p.over_id", "p.ball_id"))


COLUMNS = ["match_id", "innings_no", "over_id", "ball_id", "striker", "runs_scored", "extra_runs", "wides", "noballs", "out_type", "player_out"]
# Made-up balls; the second file repeats one of the first and brings a late one.
FIRST = [(1, 1, 1, 1, 5, 4, 0, 0, 0, None, None), (1, 1, 1, 2, 5, 0, 1, 1, 0, None, None), (1, 1, 2, 1, 6, 0, 0, 0, 0, "bowled", 6)]
SECOND = [(1, 1, 1, 1, 5, 4, 0, 0, 0, None, None), (1, 1, 1, 3, 5, 6, 0, 0, 0, None, None), (1, 2, 1, 1, 7, None, 0, 0, 0, "retired hurt", 7)]


@pytest.mark.parametrize("job", [jobs.resumable_delivery_ingest, jobs.live_innings_scoreboard])
def test_job_called_again_reads_only_new_files(spark, tmp_path, job):
    table, out = tmp_path / "ball_by_ball.parquet", str(tmp_path / "out")
    other = tmp_path / "ball_by_ball_old.parquet"
    frame(spark, BALL_BY_BALL, COLUMNS, [(9, *row[1:]) for row in FIRST]).write.parquet(str(other))
    frame(spark, BALL_BY_BALL, COLUMNS, FIRST).coalesce(1).write.parquet(str(table))
    first = job(spark, str(tmp_path), out).collect()
    for path in table.glob("part-*"):
        path.write_bytes(b"no longer readable")
    frame(spark, BALL_BY_BALL, COLUMNS, SECOND).coalesce(1).write.mode("append").parquet(str(table))
    second = job(spark, str(tmp_path), out).collect()
    assert job(spark, str(tmp_path), out).count() == len(second)
    if job is jobs.resumable_delivery_ingest:
        assert sorted(r["ball_id"] for r in first) == [1, 1, 2] and len(second) == 5
    else:
        assert [tuple(r) for r in first] == [(1, 1, 5, 1, 2, 2)]
        assert sorted(map(tuple, second)) == [(1, 1, 11, 1, 3, 2), (1, 2, 0, 0, 1, 1)]


def test_null_and_empty_text_are_different_rows(spark, tmp_path):
    """The rows are made up; the stream stops after the first file and goes on with the second."""
    rows = [(1, None, "a"), (1, "", "a"), (1, None, "a"), (1, "a", None), (1, 'null,"x":"', "a")]
    columns = ["match_id", "team_batting", "team_bowling"]
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for _ in range(2):
        frame(spark, BALL_BY_BALL, columns, rows).coalesce(1).write.mode("append").parquet(source)
        S.start_distinct_sink(S.delivery_stream(spark, source), out, checkpoint).awaitTermination()
    found = [tuple(r) for r in spark.read.parquet(out).select(columns).collect()]
    assert sorted(found, key=str) == sorted(set(rows), key=str)
