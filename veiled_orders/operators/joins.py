"""Join helpers: size-checked broadcast and id matching.

A side is broadcast only after its row count has been measured against a bound; beyond the
bound the join stays a shuffle join, which adaptive query execution may still turn into a
broadcast from runtime statistics, or split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a small side (such as the category translation table) is broadcast.
DEFAULT_BROADCAST_ROWS = 100_000


def read_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` as a broadcast table of its own when it has at most ``max_rows`` narrow rows, else unchanged.

    What it takes to find the rows is then done once, however often they are used.
    """
    first = df.limit(max_rows + 1).collect()
    return F.broadcast(df.sparkSession.createDataFrame(first, df.schema)) if len(first) <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a large table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
