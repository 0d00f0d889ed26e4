"""Count-weighted joins: aggregate each side to one row per key before joining.

Reports that group after a many-to-many join only need, for each join key, how many rows each
side holds and the sums they carry. Aggregating both sides per key first makes the join touch
one row per key and side, so a hot key (for instance the shared pseudonym of every NULL or empty
id) costs one row instead of a product of row counts, and partial aggregation runs before every
shuffle. Results equal those of the row-level join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def multiplicity(df: DataFrame, keys: list[Column | str], name: str = "copies") -> DataFrame:
    """Rows of ``df`` per distinct combination of ``keys`` (NULL a value of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def left_weight(copies: Column | str) -> Column:
    """Row weight after a left join to a multiplicity table: unmatched rows still count once."""
    c = F.col(copies) if isinstance(copies, str) else copies
    return F.coalesce(c, F.lit(1))


def weighted_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    weight_col: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Exact q-quantiles of ``value_col`` per group, each value counted ``weight_col`` times.

    The q-quantile is the value at rank ceil(q * n) of the group's n weighted non-NULL values.
    ``df`` must already hold one row per (group, distinct value) or be small per group: the
    window sorts the distinct values of a group, never its raw rows. NULL when n is 0.
    """
    values = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(
        F.sum(weight_col).alias("_w")
    )
    ordered = Window.partitionBy(*group_cols).orderBy(value_col)
    whole = Window.partitionBy(*group_cols)
    ranked = values.select(
        *group_cols,
        value_col,
        F.sum("_w").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_w").over(whole).alias("_n"),
    )
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(q)), F.col(value_col))).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(*group_cols).agg(*picks)
