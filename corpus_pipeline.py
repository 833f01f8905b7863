"""Turn a table of raw documents into the shards of a training corpus.

Five stages: drop documents that break quality rules, keep one of each group
of near-duplicates, drop documents that hold benchmark passages, mix the
sources to their weights, and deal the result to shards. Each stage is written
before the next one reads it, so a run survives the loss of executors and every
stage's outcome can be looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.contamination import with_contamination
from crease.llm.mixing import mix_sources, repeated, with_label_weights
from crease.llm.near_duplicates import near_duplicate_groups
from crease.llm.quality import measured, with_host_verdicts
from crease.llm.sharding import assign_shards
from crease.llm.tables import stored
from crease.llm.words import word_count

SHARDS = 40


def _beside(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Whole documents in one column, out of reach of the columns that an operator adds."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), *columns)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that meet the quality rules, which are stricter in hosts with much junk.

    A null text fails as an empty one, and null sources are one host. Repeated
    rows are judged each.
    """
    judged = with_host_verdicts(stored(measured(_beside(docs, "source", "text")).drop("text"), "measured-documents"), strain="strain")
    return judged.filter("kept").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Texts without a word are near-duplicates of each other. Rows that share an
    id stay or go together; those without an id stay.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle_words=4, max_bits=4)
    return docs.join(groups.filter("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item; null texts have none."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return with_contamination(_beside(docs, "text"), benchmark).filter("n_hit = 0").select("document.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it; those labelled as good are drawn first more often than bad ones.

    Null sources are one source. The mix is worked out on ids and sizes alone.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    mixed = mix_sources(with_label_weights(sizes, labels), F.col("size"), quality=F.col("quality"))
    return repeated(docs, stored(mixed.select("doc_id", "copies"), "mix"))


def sharded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their shard and their place in it; null ids and repeated rows have places, too."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
