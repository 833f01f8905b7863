"""Typed CSV reads, the lenient reader, and ingest with a quarantine.

The CSV files and delivery rows built here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from crease.schemas import BALL_BY_BALL, TEAM
from crease.sources.csv import read_csv_inferred, read_csv_lenient, read_csv_typed, scan_players
from crease.sources.ingest import ingest, read_quarantine
from crease.sources.tables import read_table
from tests.golden import frame


def write_text(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_team_csv_binds_columns_by_position(spark):
    folder = tempfile.mkdtemp(prefix="crease-csv-")
    # A header spelled in another case and order, with CRLF line ends.
    path = write_text(folder, "team.csv", "TEAM_NAME,Team_Id,Team_SK\r\n0,1,Kings\r\n1,2,Royals\r\n")
    got = [tuple(r) for r in read_csv_typed(spark, path, "team").collect()]
    assert got == [(0, 1, "Kings"), (1, 2, "Royals")]
    assert read_csv_typed(spark, path, "team").schema == TEAM


def test_inferred_read_types_populated_columns(spark):
    folder = tempfile.mkdtemp(prefix="crease-csv-")
    path = write_text(folder, "t.csv", "a,b,c\n1,x,2020-03-04\n2,y,2021-01-02\n")
    types = dict(read_csv_inferred(spark, path).dtypes)
    assert types["a"] == "int" and types["b"] == "string" and types["c"] == "date"


def test_stock_reader_nulls_what_lenient_reader_parses(spark):
    folder = tempfile.mkdtemp(prefix="crease-csv-")
    header = ",".join(BALL_BY_BALL.fieldNames())
    values = ["" for _ in BALL_BY_BALL.fieldNames()]
    names = BALL_BY_BALL.fieldNames()
    values[names.index("match_id")] = "7"
    values[names.index("bowler_wicket")] = "1"
    values[names.index("caught")] = "FALSE"
    values[names.index("match_date")] = "3/4/2020"
    values[names.index("team_batting")] = "NULL"
    path = write_text(folder, "balls.csv", header + "\n" + ",".join(values) + "\n")

    stock = read_csv_typed(spark, path, "ball_by_ball").collect()[0]
    assert stock["bowler_wicket"] is None and stock["caught"] is False
    assert stock["match_date"] is None and stock["team_batting"] == "NULL"

    lenient = read_csv_lenient(spark, path, "ball_by_ball", date_formats=("yyyy-MM-dd", "M/d/yyyy")).collect()[0]
    assert lenient["bowler_wicket"] is True and lenient["caught"] is False
    assert str(lenient["match_date"]) == "2020-03-04" and lenient["match_id"] == 7
    assert read_csv_lenient(spark, path, "ball_by_ball").schema == BALL_BY_BALL


def test_ingest_splits_valid_and_quarantined_rows(spark):
    cols = ["match_id", "innings_no", "over_id", "ball_id", "striker", "bowler", "runs_scored", "wides"]
    rows = [
        (1, 1, 1, 1, 10, 20, 4, 0),
        (1, 1, 1, 1, 10, 20, 4, 0),  # an exact repeat stays
        (1, 1, 1, 2, None, 20, 1, 0),  # no striker
        (1, 1, 1, 3, 10, 20, -1, 0),  # negative runs
        (1, 1, 1, 4, 10, 20, None, None),  # unknown runs are allowed
    ]
    source_dir = tempfile.mkdtemp(prefix="crease-ingest-")
    frame(spark, BALL_BY_BALL, cols, rows).write.parquet(f"{source_dir}/in")
    out = f"{source_dir}/out"
    typed = ingest(spark, "ball_by_ball", f"{source_dir}/in", out)
    quarantined = read_quarantine(spark, "ball_by_ball", out)
    assert typed.schema == BALL_BY_BALL and quarantined.schema == BALL_BY_BALL
    assert sorted(r["ball_id"] for r in typed.collect()) == [1, 1, 4]
    assert sorted(r["ball_id"] for r in quarantined.collect()) == [2, 3]
    source = spark.read.parquet(f"{source_dir}/in")
    assert typed.unionByName(quarantined).exceptAll(source).count() == 0
    assert source.exceptAll(typed.unionByName(quarantined)).count() == 0


def test_ingest_keeps_every_row_of_the_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="crease-ingest-") + "/matches"
    typed = ingest(spark, "match_info", f"{sf0001}/match_info.parquet", out)
    source = read_table(spark, sf0001, "match_info")
    quarantined = read_quarantine(spark, "match_info", out)
    assert typed.count() + quarantined.count() == source.count()
    assert typed.unionByName(quarantined).exceptAll(source).count() == 0
    assert typed.where(F.col("match_sk").isNull()).count() == 0


def test_lenient_ingest_of_csv_reads_numeric_flags(spark):
    folder = tempfile.mkdtemp(prefix="crease-csv-")
    names = BALL_BY_BALL.fieldNames()
    header = ",".join(names)
    # Made-up rows: one valid delivery with 0/1 flags and a day-first date, one without a bowler.
    good = {"match_id": "1", "innings_no": "1", "over_id": "1", "ball_id": "1", "striker": "5", "bowler": "6",
            "runs_scored": "4", "wides": "0", "noballs": "0", "bowler_wicket": "1", "match_date": "4/3/2020"}
    bad = dict(good, bowler="", ball_id="2")
    lines = [header] + [",".join(row.get(n, "") for n in names) for row in (good, bad)]
    path = write_text(folder, "balls.csv", "\n".join(lines) + "\n")
    out = f"{folder}/out"
    typed = ingest(spark, "ball_by_ball", path, out, fmt="csv", lenient=True, date_formats=("d/M/yyyy",))
    row = typed.collect()
    assert len(row) == 1 and row[0]["bowler_wicket"] is True and str(row[0]["match_date"]) == "2020-03-04"
    assert read_quarantine(spark, "ball_by_ball", out).count() == 1


def test_missing_column_is_an_error(spark, tmp_path):
    spark.range(2).selectExpr("id AS player_sk", "id AS player").write.parquet(f"{tmp_path}/player.parquet")
    with pytest.raises(ValueError, match="player_id"):
        read_table(spark, str(tmp_path), "player")


def test_team_columns_bind_by_position(spark, tmp_path):
    spark.createDataFrame([(0, 1, "Kings")], "sk int, id long, club string").write.parquet(f"{tmp_path}/team.parquet")
    typed = ingest(spark, "team", f"{tmp_path}/team.parquet", f"{tmp_path}/out")
    assert typed.schema == TEAM and [tuple(r) for r in typed.collect()] == [(0, 1, "Kings")]


def test_scans_read_the_callers_dates_by_default(spark, tmp_path):
    path = write_text(str(tmp_path), "p.csv", "a,b,c,d,e,f,g\n1,2,Rao,31/12/1990,,,India\n")
    assert str(scan_players(spark, path, date_formats=("d/M/yyyy",)).first()["dob"]) == "1990-12-31"


def test_unreadable_csv_rows_are_set_aside_with_their_text(spark, tmp_path):
    lines = "player_sk,player_id,player_name,dob,batting_hand,bowling_skill,country_name\n1,2,Rao,1990-12-31,,,India\n3,4,Sen,soon,,,India\n5,x,Das,,,,\n"
    path = write_text(str(tmp_path), "p.csv", lines)
    typed = ingest(spark, "player", path, f"{tmp_path}/out", fmt="csv")
    assert [r["player_id"] for r in typed.collect()] == [2]
    rejected = read_quarantine(spark, "player", f"{tmp_path}/out", with_text=True).orderBy("player_sk").collect()
    assert [r["source_text"] for r in rejected] == ["3,4,Sen,soon,,,India", "5,x,Das,,,,"]


#: Made up: what spreadsheets and databases export, and rows that are broken.
EXPORT = (
    'player_sk,player_id,player_name,dob,batting_hand,bowling_skill,country_name\r\n'
    '1,2,"Rao ""Ace"" A",31/12/1990,,,India\r\n'
    '3,4,"Sen, B",,"Left\nhand"," spin ",India\r\n'
    '5,6,Das,,,\r\n'
    '7,8,Roy,,,,India,extra\r\n'
    '9,10,Pal,,,,India,one,two\r\n'
    '11,12,"5"" bat",soon,,,India\r\n'
    '13,14,back\\slash,,,,India\r\n'
    '15,16,5" a,,6" b,,India\r\n'
)


def test_exported_csv_survives_or_is_set_aside(spark, tmp_path):
    path = write_text(str(tmp_path), "p.csv", EXPORT)
    typed = ingest(spark, "player", path, f"{tmp_path}/out", fmt="csv", date_formats=("d/M/yyyy",), multi_line=True)
    found = {r["player_id"]: r for r in typed.collect()}
    assert found.keys() == {2, 4, 14, 16}
    assert found[2]["player_name"] == 'Rao "Ace" A' and str(found[2]["dob"]) == "1990-12-31"
    assert (found[4]["player_name"], found[4]["batting_hand"], found[4]["bowling_skill"]) == ("Sen, B", "Left\nhand", " spin ")
    assert found[14]["player_name"] == "back\\slash" and found[16]["player_name"] == '5" a'
    rejected = {r["player_id"]: r["source_text"] for r in read_quarantine(spark, "player", f"{tmp_path}/out", with_text=True).collect()}
    assert rejected == {6: "5,6,Das,,,", 8: "7,8,Roy,,,,India,extra", 10: "9,10,Pal,,,,India,one,two", 12: '11,12,"5"" bat",soon,,,India'}


def test_line_breaks_without_multi_line_are_no_valid_rows(spark, tmp_path):
    path = write_text(str(tmp_path), "p.csv", EXPORT)
    typed = ingest(spark, "player", path, f"{tmp_path}/out", fmt="csv", date_formats=("d/M/yyyy",))
    assert {r["player_id"] for r in typed.collect()} == {2, 14, 16}
    assert read_quarantine(spark, "player", f"{tmp_path}/out").count() == 6
