"""One row per key: what becomes of each raw row, and why."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What identifies a row of each table.
KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "product_category_translation": ("product_category_name",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
}
#: Tables that hold earlier versions of their rows, and what tells which is the latest.
VERSIONS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_delivered_customer_date", "order_delivered_carrier_date", "order_approved_at"),
}
KEPT, SUPERSEDED, QUARANTINED = "kept", "superseded", "quarantined"


def _has_key(key: Sequence[str]) -> Column:
    """Whether every part of the key is there; NULL and '' aren't."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(part).cast("string") != "", F.lit(False)) for part in key])


def row_outcomes(rows: DataFrame, key: Sequence[str], version: Sequence[str] = ()) -> DataFrame:
    """The distinct ``rows`` with their number of ``copies``, ``outcome`` and ``reason``.

    Rows without a full key are quarantined ("missing key"). Of different rows with one key the
    latest by ``version`` is kept and the others are superseded; NULL counts as earliest. Without
    ``version``, all of them are quarantined ("conflicting rows"), and so they are if several are the
    latest ("several latest versions"). Every other row is kept.

    Equal rows are merged before the shuffle. Only keys with different rows are joined back, and rows
    without a key never take part in the join.
    """
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    keyed = distinct.where(_has_key(key))
    age = F.struct(*version) if version else F.lit(0)
    ages = keyed.groupBy(*key, age.alias("age")).agg(F.count(F.lit(1)).alias("n"))
    disputed = ages.groupBy(*key).agg(F.sum("n").alias("rivals"), F.max(F.struct("age", "n")).alias("latest")).where("rivals > 1")
    judged = keyed.join(disputed, list(key), "left")
    settled = F.lit(bool(version)) & (F.col("latest.n") == 1)
    outcome = (
        F.when(F.col("rivals").isNull(), KEPT)
        .when(~settled, QUARANTINED)
        .when(age.eqNullSafe(F.col("latest.age")), KEPT)
        .otherwise(SUPERSEDED)
    )
    reason = F.when(F.col("rivals").isNotNull() & ~settled, "several latest versions" if version else "conflicting rows")
    keyless = distinct.where(~_has_key(key)).withColumn("outcome", F.lit(QUARANTINED)).withColumn("reason", F.lit("missing key"))
    return judged.select(*rows.columns, "copies", outcome.alias("outcome"), reason.alias("reason")).unionByName(keyless)


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """One row: the input rows of :func:`row_outcomes` and how many had each outcome.

    Copies of a row beyond the first are repeated rows, unless they lack a key.
    """

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)

    keyless = F.coalesce(F.col("reason") == "missing key", F.lit(False))
    judged = F.when(keyless, F.col("copies")).otherwise(1)
    return outcomes.agg(
        total(F.col("copies"), "input_rows"),
        total(F.when(F.col("outcome") == KEPT, judged), "kept_rows"),
        total(F.col("copies") - judged, "repeated_rows"),
        total(F.when(F.col("outcome") == SUPERSEDED, judged), "superseded_rows"),
        total(F.when(F.col("outcome") == QUARANTINED, judged), "quarantined_rows"),
    )
