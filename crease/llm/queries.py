"""Ready-made jobs over a folder of corpus tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.alignment import token_alignment, tokenizer_file, with_pair_counts
from crease.llm.chat import format_conversations, read_back
from crease.llm.contamination import with_contamination
from crease.llm.credentials import find_credentials
from crease.llm.language import learn_languages, with_language
from crease.llm.language_model import with_text_scores
from crease.llm.mixing import mix_sources, with_label_weights
from crease.llm.near_duplicates import near_duplicate_groups
from crease.llm.quality import measured, with_host_verdicts
from crease.llm.repeats import without_repeats
from crease.llm.sharding import assign_shards
from crease.llm.tables import stored
from crease.llm.words import word_count


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter a mix of one and a half times the corpus with sources weighed 3, 1, 2.

    Where a source is not taken whole, documents labelled as good are twice as
    likely to be drawn as unlabelled ones, and those labelled as bad half as likely.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    weighed = with_label_weights(docs, _table(spark, tables_dir, "labels"))
    mixed = mix_sources(stored(weighed, "document-sizes"), F.col("size"), quality=F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by four-word shingles and four bits."""
    groups = near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document without passages of 50 words that an earlier document has."""
    cut = without_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def scan_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with those that only one owner has and that look live.

    Each document counts as a repository and its source as the owner.
    """
    found = find_credentials(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "opaque")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = with_language(docs.select("doc_id", "text"), learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_contamination(docs, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, given its own and its source's failures."""
    docs = measured(_table(spark, tables_dir, "documents").select("doc_id", "source", "text")).drop("text")
    judged = with_host_verdicts(stored(docs, "document-measures"), strain="strain")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failure_rate")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted text."""
    return read_back(format_conversations(conversations)).withColumnRenamed("conversation", "conv_id")


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by models learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = _table(spark, tables_dir, "documents")
    found = stored(with_text_scores(docs, ~held_out), "text-scores")
    learned = found.filter("learned").agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    return found.select(
        "doc_id", (~F.col("learned")).alias("held_out"), F.col("words").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(learned).cast("long").alias("train_tokens"), F.col("word_score").alias("base_score"), "score", "symbols",
    )


def align_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies stand for the text of every document, and how usual the pairs of tokens in it are."""
    files = (tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = token_alignment(_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = with_pair_counts(stored(found.withColumn("groups", digest), "alignments"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
