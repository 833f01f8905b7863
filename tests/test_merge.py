"""Keyed merges are order-free and idempotent."""

from __future__ import annotations

from functools import partial
from pathlib import Path

from pyspark.sql import functions as F

from crease.operators.merge import merge_by_key, merge_into, merge_latest, read_merged, replaced_batches
from crease.operators.versions import latest_match_versions
from crease.sources.tables import read_table


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_latest_in_any_batches_and_replayed(spark, sf001):
    matches = read_table(spark, sf001, "match_info")
    early = matches.where(F.col("season_year") <= 2015)
    late = matches.where(~(F.col("season_year") <= 2015) | F.col("season_year").isNull())
    forward = merge_latest(merge_latest(None, early, "match_id", "match_sk"), late, "match_id", "match_sk")
    backward = merge_latest(merge_latest(None, late, "match_id", "match_sk"), early, "match_id", "match_sk")
    replayed = merge_latest(forward, matches, "match_id", "match_sk")
    expected = latest_match_versions(matches)
    assert same(forward, expected)
    assert same(backward, expected)
    assert same(replayed, expected)


def test_merge_by_key_keeps_one_input_row_per_key(spark, sf001):
    deliveries = read_table(spark, sf001, "ball_by_ball")
    key = ["match_id", "innings_no", "over_id", "ball_id"]
    merged = merge_by_key(None, deliveries, key)
    assert merged.count() == deliveries.select(*key).distinct().count()
    assert merged.exceptAll(deliveries).count() == 0
    assert same(merge_by_key(merged, deliveries, key), merged)


def test_merge_rewrites_only_the_part_it_touches(spark, sf0001, tmp_path):
    deliveries = read_table(spark, sf0001, "ball_by_ball")
    key = ["match_id", "innings_no", "over_id", "ball_id"]
    merge = partial(merge_by_key, key=key)
    table = str(tmp_path / "deliveries")

    def files() -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in Path(table).rglob("part-*.parquet")}

    assert same(merge_into(table, deliveries, "match_id", merge), merge(None, deliveries))
    before = files()
    one = deliveries.agg(F.max("match_id")).first()[0]
    changed = deliveries.where(F.col("match_id") == one).withColumn("runs_scored", F.lit(99))
    merged = merge_into(table, changed, "match_id", merge)
    assert same(merged, merge(merge(None, deliveries), changed))
    after = files()
    assert before.items() <= after.items()
    assert len({path.parent.name for path in after.keys() - before.keys()}) == 1
    assert replaced_batches(spark, table) == []
    replayed = merge_into(table, changed, "match_id", merge)
    assert same(replayed, merge(merge(None, deliveries), changed))
    assert same(read_merged(spark, table, deliveries.schema), replayed)
    assert len(replaced_batches(spark, table)) == 1


def test_large_part_is_written_as_several_files(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("1L AS id", "uuid() AS text")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        merge_into(str(tmp_path / "table"), rows, "id", lambda old, new: old.unionByName(new))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len({path.parent for path in tmp_path.rglob("part-*.parquet")}) == 1
    assert len(list(tmp_path.rglob("part-*.parquet"))) > 1


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    once = spark.range(0, 4000, 1, 4).select(F.col("id").alias("match_id"), F.lit(1).alias("runs_scored"))
    corrected = once.where("match_id % 1000 = 0").withColumn("runs_scored", F.lit(2))
    places = merge_by_key(None, once.union(corrected), ["match_id"]).select("*", F.spark_partition_id().alias("place")).collect()
    assert sorted((row[0], row[1]) for row in places) == [(i, 1 if i % 1000 else 2) for i in range(4000)]
    assert all(row["place"] == row["match_id"] // 1000 for row in places if row["match_id"] % 1000)
