"""Effects of two kinds of members on a measured value, by regularised least squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.joins import broadcast_if_small
from crease.session import work_dir
from crease.sources.tables import write_table


def two_way_effects(cells: DataFrame, penalty: float, tolerance: float = 1e-12, max_rounds: int = 500) -> tuple[DataFrame, DataFrame]:
    """The effects of every ``left`` and every ``right`` on a value.

    ``cells`` has one row per pair of ``left`` and ``right`` that met: ``n``
    observations whose values add up to ``total``. The effects make the sum
    over all observations of (value - left's effect - right's effect) squared,
    plus ``penalty`` times all squared effects, the smallest. With a positive
    penalty there is one solution, whatever the order of rows.

    Returns two tables, ``left, effect`` and ``right, effect``. Given the
    right effects, each left one is a mean over its own cells, so only the
    right ones are solved for, by conjugate gradients: each round sends them
    through the cells to the left and back, as two aggregates. All vectors are
    tables with a row per member; a round brings four sums to the driver. The
    number of rounds depends on how members meet, hardly on their number.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    spark = cells.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, work_dir(spark, name))

    lefts = cells.groupBy("left").agg((F.sum("n") + penalty).alias("weight"), F.sum("total").alias("own"))
    lefts = written(lefts, "left-members")
    cells = written(cells.join(broadcast_if_small(lefts), "left").select("left", "right", "n", "total", (F.col("n") / F.col("weight")).alias("share")), "cells")

    def there_and_back(vector: DataFrame, value: Column) -> DataFrame:
        """For each right member, the mean value of all right ones at its left partners, times their observations."""
        at_left = cells.join(broadcast_if_small(vector.select("right", value.alias("value")), vector), "right").groupBy("left").agg(F.sum(F.col("share") * F.col("value")).alias("value"))
        return cells.join(broadcast_if_small(at_left, lefts), "left").groupBy("right").agg(F.sum(F.col("n") * F.col("value")).alias("back"))

    explained = lefts.select("left", (F.col("own") / F.col("weight")).alias("mean"))
    rest = cells.join(broadcast_if_small(explained, lefts), "left").groupBy("right").agg(
        (F.sum("n") + penalty).alias("weight"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("rest")
    )
    state = written(rest.select("right", "weight", F.lit(0.0).alias("effect"), "rest", (F.col("rest") / F.col("weight")).alias("step")), "effects")
    first = None
    for _ in range(max_rounds):
        moved = state.join(there_and_back(state, F.col("step")), "right").withColumn("change", F.col("weight") * F.col("step") - F.col("back")).drop("back")
        state = written(moved, "effects")
        rest_2, along, both, change_2 = state.agg(
            F.sum(F.col("rest") * F.col("rest") / F.col("weight")), F.sum(F.col("step") * F.col("change")),
            F.sum(F.col("rest") * F.col("change") / F.col("weight")), F.sum(F.col("change") * F.col("change") / F.col("weight")),
        ).first()
        first = first or rest_2
        if not along or rest_2 <= tolerance**2 * first:
            break
        length = rest_2 / along
        rest_after = F.col("rest") - length * F.col("change")
        again = max(rest_2 - 2 * length * both + length**2 * change_2, 0.0) / rest_2
        state = state.select(
            "right", "weight", (F.col("effect") + length * F.col("step")).alias("effect"), rest_after.alias("rest"), (rest_after / F.col("weight") + again * F.col("step")).alias("step")
        )
    else:
        raise RuntimeError(f"no solution after {max_rounds} rounds")
    rights = written(state.select("right", "effect"), "right-effects")
    taken = cells.join(broadcast_if_small(rights), "right").groupBy("left").agg(F.sum(F.col("share") * F.col("effect")).alias("taken"))
    return lefts.join(taken, "left").select("left", (F.col("own") / F.col("weight") - F.col("taken")).alias("effect")), rights
