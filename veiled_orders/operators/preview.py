"""Inspection previews: a few rows of a result, shown before it is published.

A plain limit lets Spark stop scanning once enough rows are found; which rows come back is
open. ``ordered=True`` sorts first, making the preview repeatable at the cost of a full scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, ordered: bool = False) -> DataFrame:
    """At most ``n`` rows of ``df``."""
    if ordered:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
    return df.limit(n)


def preview_customers(customers_view: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` de-identified customers with their state and city."""
    return preview(customers_view.select("customer_id_hash", "customer_state", "customer_city"), n)


def report_previews(reports: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """The first ``n`` rows of each report by its key, as (report, position, key_text, row_text)."""
    frames = []
    for name, df in reports.items():
        key = df.columns[0]
        first = df.orderBy(F.col(key).asc_nulls_first()).limit(n)
        frames.append(
            first.select(
                F.lit(name).alias("report"),
                F.col(key).cast("string").alias("key_text"),
                F.to_json(F.struct(*df.columns)).alias("row_text"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)
