from __future__ import annotations

from collections import Counter

import corpus_pipeline

from .conftest import SCHEMA, changed, prose


LABELS = "doc_id long, quality int"


def test_stages_keep_what_they_should(spark, tmp_path):
    benchmark = prose(70, 40)
    texts = {i: prose(100 + i, 150) for i in range(24)}
    texts |= {30: texts[3], 31: changed(texts[4], 1, 1), 32: f"{prose(80, 60)} {benchmark} {prose(81, 60)}", 33: "too short", 34: None, 35: " ".join(["junk"] * 200)}
    docs = spark.createDataFrame([(i, t, None, f"s{i % 3}" if i else None, 1) for i, t in texts.items()], SCHEMA).selectExpr("*", "'x' AS copies", "'y' AS kept")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    spark.createDataFrame([(1, 1)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")

    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality_rules"](spark, docs, str(tmp_path))
    distinct = stages["near_duplicates"](spark, good, str(tmp_path))
    clean = stages["decontamination"](spark, distinct, str(tmp_path))
    assert good.columns == distinct.columns == clean.columns == docs.columns
    ids = [{r["doc_id"] for r in stage.select("doc_id").collect()} for stage in (good, distinct, clean)]
    assert ids == [set(texts) - {33, 34, 35}, set(range(24)) | {32}, set(range(24))]

    result = corpus_pipeline.run(spark, str(tmp_path))
    rows = result.collect()
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert {r["doc_id"] for r in rows} <= set(range(24)) and all(r["text"] == texts[r["doc_id"]] for r in rows)
    assert 24 <= len(rows) <= 48 and len({(r["shard"], r["slot"]) for r in rows}) == len(rows)


def test_mix_prefers_documents_labelled_good(spark, tmp_path):
    """Of three sources with equal sizes, the second is taken in part."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "'a few words' AS text", "'en' AS lang", "concat('s', id % 3) AS source", "1L AS n_chars")
    labels = spark.range(3000).selectExpr("id AS doc_id", "CAST(id DIV 3 % 2 AS int) AS quality")
    labels.union(labels.limit(100)).write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mixed_documents(spark, docs, str(tmp_path))
    drawn = Counter(r["doc_id"] // 3 % 2 for r in mixed.filter("source = 's1'").collect())
    assert mixed.columns == docs.columns and drawn[1] > 1.2 * drawn[0]


def test_mixing_moves_texts_once(spark, tmp_path):
    """All exchanges but one carry ids and sizes only."""
    docs = spark.range(100).selectExpr("id AS doc_id", "'a few words' AS text", "'en' AS lang", "'s' AS source", "1L AS n_chars", "'x' AS label")
    docs.write.parquet(f"{tmp_path}/docs.parquet")
    spark.createDataFrame([(1, 1)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mixed_documents(spark, spark.read.parquet(f"{tmp_path}/docs.parquet"), str(tmp_path))
    plan = mixed._jdf.queryExecution().optimizedPlan().toString()
    assert mixed.count() >= 100 and plan.count("docs.parquet") <= 1 and sum("text#" in line and "Relation" in line for line in plan.splitlines()) == 1


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    empty.selectExpr("doc_id AS item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
