"""Structured Streaming jobs over arriving delivery files.

Deliveries arrive as files (Parquet or CSV) in a folder; resent copies of a
row can arrive at any distance from the original. Every job here

* reads the folder as a file stream with the fixed 48-column schema,
* drops exact repeated rows with streaming deduplication over all columns
  (state in the state store, keyed by the row itself, so copies arbitrarily
  far apart still count once – no watermark can bound that),
* records its progress in a checkpoint folder, so stopping and restarting
  with the same checkpoint resumes where it stopped and replays nothing.

Append-only outputs go to a file sink, which commits each micro-batch
exactly once. Running aggregates use update mode and append each
micro-batch's changed rows, tagged with the batch id, to a changelog;
:func:`read_changelog` compacts it to the latest row per key. A replayed
batch writes rows equal to those already there, so the compacted result is
unchanged.

The deduplication state grows with the data, so every stream here starts
with the RocksDB state store, which keeps it on executor disk and not in the
JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crease.functions.columns import count_if, is_legal, is_wicket, row_digest
from crease.operators.versions import latest_versions
from crease.schemas import BALL_BY_BALL
from crease.session import DEFAULT_CONF

BATCH_ID = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    spark = SparkSession.active()
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start(path)


def delivery_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of deliveries from files arriving under ``source``
    (a folder or a glob)."""
    reader = spark.readStream.schema(BALL_BY_BALL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", True).option("enforceSchema", True).csv(source)
    return reader.parquet(source)


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Each distinct row (all 48 columns, NULLs equal) once, however far apart copies arrive.

    The state holds a digest of every row seen, not the row.
    """
    return stream.withColumn("row_digest", row_digest(stream.columns)).dropDuplicates(["row_digest"]).drop("row_digest")


def start_distinct_sink(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new distinct row to a Parquet table at ``out``."""
    return _start(distinct_rows(stream).writeStream.format("parquet"), checkpoint, available_now, out)


def innings_scoreboard(stream: DataFrame) -> DataFrame:
    """Running scoreboard per (match_id, innings_no) over distinct rows:
    runs (bat plus extras, NULL as 0), wickets (not retired hurt), legal
    balls and the last over seen. Late rows count wherever they arrive."""
    return (
        distinct_rows(stream)
        .groupBy("match_id", "innings_no")
        .agg(
            F.sum(F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))).cast("long").alias("runs"),
            count_if(is_wicket()).alias("wickets"),
            count_if(is_legal()).alias("legal_balls"),
            F.max("over_id").alias("last_over"),
        )
    )


def batter_totals(stream: DataFrame) -> DataFrame:
    """Running runs and balls faced (no wides) per striker and non-NULL season over distinct rows."""
    return (
        distinct_rows(stream)
        .where(F.col("season").isNotNull())
        .groupBy(F.col("striker").alias("player_id"), "season")
        .agg(
            F.coalesce(F.sum("runs_scored"), F.lit(0)).cast("long").alias("runs"),
            count_if(F.col("wides") == 0).alias("balls"),
        )
    )


def match_status(stream: DataFrame) -> DataFrame:
    """Latest position per match – the largest (innings, over, ball) seen –
    and the number of distinct rows seen for it."""
    latest = F.max(F.struct("innings_no", "over_id", "ball_id")).alias("pos")
    agg = distinct_rows(stream).groupBy("match_id").agg(latest, F.count(F.lit(1)).alias("deliveries"))
    return agg.select(
        "match_id",
        F.col("pos.innings_no").alias("innings_no"),
        F.col("pos.over_id").alias("over_id"),
        F.col("pos.ball_id").alias("ball_id"),
        "deliveries",
    )


def start_changelog(aggregate: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode, appending each micro-batch's
    changed rows with their batch id to a Parquet changelog at ``out``."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    return _start(aggregate.writeStream.outputMode("update").foreachBatch(append_batch), checkpoint, available_now)


def read_changelog(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """The current result of a changelog: the latest row per key, without the batch id."""
    log = spark.read.parquet(out)
    return latest_versions(log, key, BATCH_ID).drop(BATCH_ID)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish all input, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
