from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crease.llm.mixing import mix_sources, repeated
from crease.llm.sharding import assign_shards


def shards_of(docs, n: int, **options) -> dict[int, int]:
    rows = assign_shards(docs, n, **options).collect()
    slots: dict[int, list[int]] = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return {row["doc_id"]: row["shard"] for row in rows}


def test_counts_differ_by_one_and_few_rows_move(spark):
    docs = spark.range(5003).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("clash"))
    before, after = shards_of(docs, 10), shards_of(docs, 11)
    assert Counter(before.values()).keys() == set(range(10)) and set(Counter(before.values()).values()) == {500, 501}
    moved = sum(before[key] != after[key] for key in before)
    assert 5003 / 11 <= moved <= 5003 / 4
    assert max(Counter(shards_of(docs, 10, slack=0.2).values()).values()) <= 601


def test_one_key_for_all_rows_and_null_keys(spark):
    docs = spark.range(300).select(F.when(F.col("id") < 200, 7).alias("doc_id"))
    counts = assign_shards(docs, 7).groupBy("shard").count().collect()
    assert sorted(row["count"] for row in counts) == [42, 43, 43, 43, 43, 43, 43]


def test_fewer_rows_than_shards(spark):
    assert len(set(shards_of(spark.range(3).toDF("doc_id"), 40).values())) == 3
    assert assign_shards(spark.range(0).toDF("doc_id"), 40).count() == 0
    with pytest.raises(ValueError):
        assign_shards(spark.range(3).toDF("doc_id"), 0)


def plain_targets(sizes: dict, weights=(3, 1, 2), total=1.5, limit=2.0) -> dict:
    """Share out, stop what is above its limit, share its excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    fixed: dict = {}
    while True:
        free = [name for name in names if name not in fixed]
        rest = total * sum(sizes.values()) - sum(fixed.values())
        share = {name: rest * weight[name] / sum(weight[n] for n in free) for name in free}
        above = {name: limit * sizes[name] for name in free if share[name] > limit * sizes[name]}
        if not above:
            return fixed | share
        fixed |= above


def test_mix_meets_its_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.expr("CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL ELSE concat('s', id % 7) END").alias("source"),
        (F.col("id") % 97).alias("n"), F.lit("clash").alias("size"),
    )
    rows = mix_sources(docs, F.col("n")).collect()
    assert len(rows) == 6000
    sizes, taken = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    targets = plain_targets(sizes)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]] and row["target"] == pytest.approx(targets[row["source"]])
    assert all(abs(taken[name] - targets[name]) <= 97 for name in sizes)
    again = {row["doc_id"]: row["taken"] for row in mix_sources(docs.repartition(5), F.col("n")).collect()}
    assert again == {row["doc_id"]: row["taken"] for row in rows}


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(1).alias("n"), (F.col("id") % 2 * 4 + 1).alias("good"))
    mixed = mix_sources(docs, F.col("n"), quality=F.col("good"), total=0.3)
    by_quality = {row["good"]: row["n"] for row in mixed.groupBy("good").agg(F.sum("taken").alias("n")).collect()}
    assert sum(by_quality.values()) == 1200 and by_quality[5] > 2.5 * by_quality[1]


def test_copies_and_empty_sources(spark):
    docs = spark.createDataFrame([(1, "a", 10), (2, "b", 0), (3, None, None), (4, "c", 500)], "doc_id long, source string, n long")
    mixed = mix_sources(docs, F.coalesce("n", F.lit(0)))
    assert repeated(docs, mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0), F.col("n")).count() == 0
