"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.tables import packed, stored, unpacked
from crease.operators.joins import broadcast_if_small

#: Each source's documents are cut into so many bands by sampling key.
BANDS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total`` times all sizes in proportion to them. No source gives more than
    ``max_epochs`` times its size; what it can't give is shared among the
    others by weight. A source is at that limit exactly if its limit per
    weight is below the share per weight of the sources with higher ones, so
    one pass in that order settles all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limited = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))).withColumn(
        "limit", max_epochs * F.col("source_size")
    )
    below = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = total * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum("limit").over(below.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(below.rowsBetween(0, Window.unboundedFollowing))
    level = limited.withColumn("level", rest / weight_left).withColumn(
        "open", F.col("level") * F.col("weight") < F.col("limit")
    )
    # The first source below its limit fixes the common share per weight for itself and all after it.
    shared = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(below.rowsBetween(Window.unboundedPreceding, 0))
    target = F.when(shared.isNull(), F.col("limit")).otherwise(shared * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def with_label_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality``, the weight of each document by its label: 2 for good, 0.5 for bad, 1 without or with contradictory ones.

    Repeated labels count as one, and a document without a ``doc_id`` has
    none. An existing column ``quality`` is replaced.
    """
    label = F.col("label")
    weight = F.when(label == 1, 2.0).when(label == 0, 0.5).otherwise(1.0)
    one_each = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.avg("quality").alias("label"))
    both = packed(docs, of=F.col("doc_id")).join(one_each, F.col("of") == F.col("labelled"), "left")
    return unpacked(both.select("row", weight.alias("quality")), ("quality",))


def mix_sources(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    key: str = "doc_id",
    quality: Column | None = None,
    weights: Sequence[float] = (3, 1, 2),
    total: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add how often each document enters the mix: ``copies``, with ``size``, ``source_size``, ``target`` and ``taken``.

    Every source's target (see ``source_targets``) is met by whole passes over
    the source and then by a weighted sample without replacement: a document
    draws an exponential key, divided by its ``quality`` (1 if not given;
    documents with none or less come last), and those with the smallest keys
    are taken until their sizes reach the rest of the target. The document at
    the boundary is taken if that brings the sum nearer to the target.
    ``taken`` is ``copies`` times ``size``.

    The sum over a source runs over sums of ``BANDS`` bands of keys; only the
    band that holds the boundary is sorted, so no source is gathered into one
    task. Keys depend on ``key`` and ``seed`` alone: reruns agree. Null sources
    are one source. Existing columns of these names are replaced.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`"), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    weight = F.lit(1.0) if quality is None else F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-300))
    rows = packed(docs, of=F.col(f"`{source}`").cast("string"), size=size.cast("long"), order=-F.log(draw) / weight, tie=F.xxhash64(F.col(f"`{key}`")))
    rows = rows.withColumn("band", F.floor(BANDS * (1 - F.exp(-F.col("order")))).cast("int"))

    bands = stored(rows.groupBy(F.col("of").alias("source"), "band").agg(F.sum("size").alias("band_size")), "bands")
    targets = source_targets(bands.groupBy("source").agg(F.sum("band_size").alias("source_size")), weights, total, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    before = F.sum("band_size").over(Window.partitionBy("source").orderBy("band")) - F.col("band_size")
    plan = stored(
        bands.withColumn("before", before)
        .withColumnRenamed("source", "band_source")
        .join(targets, F.col("band_source").eqNullSafe(F.col("source")))
        .withColumn("epochs", epochs)
        .select(
            "band_source", F.col("band").alias("of_band"), "source_size", "target", "epochs",
            (F.col("target") - F.col("epochs") * F.col("source_size") - F.col("before")).alias("room"), "band_size",
        ),
        "mixing-plan",
    )
    planned = rows.join(plan, F.col("of").eqNullSafe(F.col("band_source")) & (F.col("band") == F.col("of_band")))

    whole = F.when(F.col("room") >= F.col("band_size"), 1).when(F.col("room") <= 0, 0)
    settled = planned.withColumn("extra", whole).filter(F.col("extra").isNotNull())
    running = F.sum("size").over(Window.partitionBy("of").orderBy("order", "tie").rowsBetween(Window.unboundedPreceding, 0))
    at_boundary = planned.filter(whole.isNull()).withColumn("extra", (running - F.col("size") / 2 <= F.col("room")).cast("int"))
    mixed = settled.unionByName(at_boundary)
    copies = (F.col("epochs") + F.col("extra")).cast("int")
    return unpacked(
        mixed.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")),
        ("size", "source_size", "target", "copies", "taken"),
    )


def repeated(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents, each as often as its ``copies`` in a mix say.

    ``mixed`` needs only ``key`` and ``copies``, so whole documents are moved
    once, or not at all while a count of ``mixed`` shows that it is small
    enough for every worker. Rows with the same key are each taken as often as
    the one taken most.
    """
    copies = mixed.groupBy(F.col(f"`{key}`").alias("of")).agg(F.max("copies").alias("copies")).filter("copies > 0")
    rows = packed(docs, key=F.col(f"`{key}`")).join(broadcast_if_small(copies, mixed), F.col("key").eqNullSafe(F.col("of")))
    return rows.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
