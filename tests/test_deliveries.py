from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.operators import deliveries as D


@pytest.mark.parametrize("most", [D.MAX_REPEATED, 0])
def test_repeated_rows_go_once_and_nulls_are_equal(spark, monkeypatch, most):
    """Also if too many rows repeat for their hashes to be sent to every task."""
    monkeypatch.setattr(D, "MAX_REPEATED", most)
    rows = [(1, None, "a"), (1, None, "a"), (None, 1, "a"), (1, 1, None), (1, 1, None), (1, 1, ""), (2, 1, "b")]
    found = D.distinct_deliveries(spark.createDataFrame(rows, "match_id long, striker long, out_type string"))
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(list(set(rows)), found.schema).collect()))


def test_rows_that_occur_once_are_not_shuffled(spark):
    once = spark.range(0, 4000, 1, 4).select(F.col("id").alias("match_id"), F.repeat(F.lit("x"), 50).alias("out_type"))
    again = once.where("match_id % 1000 = 0")
    found = D.distinct_deliveries(once.union(again))
    assert sorted(found.collect()) == once.collect()
    places = found.select("match_id", F.spark_partition_id().alias("place")).collect()
    assert all(row["place"] == row["match_id"] // 1000 for row in places if row["match_id"] % 1000)


def test_large_tables_are_compared_by_more_tasks(spark, monkeypatch):
    """No task counts many more hashes than ``TASK_HASHES``, however few files hold the rows."""
    monkeypatch.setattr(D, "TASK_HASHES", 500)
    tasks = []
    repartition = type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda df, number, *by: tasks.append(number) or repartition(df, number, *by))
    once = spark.range(0, 4000, 1, 1).withColumnRenamed("id", "match_id")
    assert D.distinct_deliveries(once.union(once.where("match_id < 10"))).count() == 4000
    assert tasks == [9]


def test_repeated_hashes_outlive_executors(spark):
    """They are read from files, not from blocks of which one executor has the only copy."""
    once = spark.range(0, 100, 1, 1).withColumnRenamed("id", "match_id")
    found = D.distinct_deliveries(once.union(once.where("match_id < 10")))
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()
    assert found.count() == 100
