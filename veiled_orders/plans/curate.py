"""The curated layer: the raw tables with one row per key, and what was left out of it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiled_orders.operators.curation import KEPT, KEYS, QUARANTINED, VERSIONS, outcome_counts, row_outcomes


def curate_raw_layer(raw: Mapping[str, DataFrame], target_root: str) -> DataFrame:
    """Write each table's kept rows to ``<target_root>/curated/<table>`` and its quarantined rows, with
    the ``reason``, to ``<target_root>/quarantine/<table>``. A rerun replaces both.

    The curated tables have the raw schemas, so every job can read them as its raw layer. A row that
    lacks a key is quarantined as often as it occurs. Returns (table_name, input_rows, kept_rows,
    repeated_rows, superseded_rows, quarantined_rows), where the last four add up to the input.
    """
    counts = []
    for table, key in KEYS.items():
        rows = raw[table]
        outcomes = row_outcomes(rows, key, VERSIONS.get(table, ())).persist(StorageLevel.DISK_ONLY)
        try:
            outcomes.where(F.col("outcome") == KEPT).select(rows.columns).write.mode("overwrite").parquet(f"{target_root}/curated/{table}")
            times = F.when(F.col("reason") == "missing key", F.col("copies")).otherwise(1).cast("int")
            quarantined = outcomes.where(F.col("outcome") == QUARANTINED).withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
            quarantined.select(*rows.columns, "reason").write.mode("overwrite").parquet(f"{target_root}/quarantine/{table}")
            counts.append((table, *outcome_counts(outcomes).first()))
        finally:
            outcomes.unpersist()
    names = ("input_rows", "kept_rows", "repeated_rows", "superseded_rows", "quarantined_rows")
    return rows.sparkSession.createDataFrame(counts, "table_name string, " + ", ".join(f"{name} bigint" for name in names))
