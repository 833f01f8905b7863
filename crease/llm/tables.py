"""Written intermediate tables and columns that keep clear of the caller's."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Later steps then start from the files, also after the loss of an executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """All columns of ``df`` in one struct ``row``, beside the given working columns."""
    return df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), *(c.alias(name) for name, c in columns.items()))


def unpacked(df: DataFrame, results: Iterable[str]) -> DataFrame:
    """The columns of ``row``, then ``results``, which replace columns of the same name."""
    results = list(results)
    taken = {name.lower() for name in results}
    kept = [name for name in df.schema["row"].dataType.names if name.lower() not in taken]
    return df.select(*(F.col("row").getField(name).alias(name) for name in kept), *results)
