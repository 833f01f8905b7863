"""Join helpers.

Spark estimates a Parquet scan's size from its compressed file size, so a
filtered fact table of a few hundred thousand wide rows can look smaller
than the broadcast threshold and be broadcast to every task – the wrong
side. The dimensions joined to deliveries (roster rows with names, teams and
results) grow with the number of matches, so they cannot be broadcast
blindly either. :func:`broadcast_if_small` settles it before anything is
joined: it counts the stored table that gives the dimension its rows, which
for Parquet takes little more than reading the files' footers, and marks the
dimension for broadcast only when that fits. Beyond the bound the join is
left to Spark's shuffle joins, with adaptive execution splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast. Dimension rows here are a
# handful of ids and short strings, so this is tens of megabytes at most.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, *sources: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its ``sources`` have at most ``max_rows`` rows each, else ``df`` unchanged.

    ``sources`` are the stored tables that ``df`` is joined from (``df`` itself
    if none are given); only they are counted.
    """
    small = all(source.count() <= max_rows for source in sources or (df,))
    return F.broadcast(df) if small else df
