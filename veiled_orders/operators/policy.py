"""Policy-driven masking: each column carries a sensitivity level and a masking action.

The rule: high sensitivity is hashed or removed, medium is generalised (a month, a band, a
truncated coordinate) or dropped when no generalisation is defined, low is kept exactly, and a
column with no label is dropped. The policy is plain data; ``apply_policy`` turns it into one
``select`` of built-in expressions, and the level travels with each output column as metadata.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiled_orders.functions import (
    INSTALLMENT_RANGE,
    PRODUCT_WEIGHT_RANGE,
    has_text,
    hash_id,
    require_salt,
    to_month,
)
from veiled_orders.operators.deidentify import truncate_toward_zero

HIGH, MEDIUM, LOW, UNLABELLED = "high", "medium", "low", "unlabelled"


@dataclass(frozen=True)
class ColumnRule:
    """How one raw column is treated: its level, the action and the output column name.

    Actions: ``hash`` (salted hash), ``flag`` (text presence), ``month``, ``band`` (with
    ``band``), ``truncate`` (coordinates to one decimal toward zero), ``keep``, ``drop``.
    """

    column: str
    level: str
    action: str
    output: str | None = None
    band: Callable[[Column], Column] | None = None


def _rule(column, level, action, output=None, band=None):
    return ColumnRule(column, level, action, output, band)


# Per table, in output order; dropped columns are listed too, so every raw column is decided.
POLICY: dict[str, tuple[ColumnRule, ...]] = {
    "customers": (
        _rule("customer_id", HIGH, "hash", "customer_id_hash"),
        _rule("customer_unique_id", HIGH, "hash", "customer_unique_id_hash"),
        _rule("customer_city", LOW, "keep"),
        _rule("customer_state", LOW, "keep"),
        _rule("customer_zip_code_prefix", MEDIUM, "drop"),
    ),
    "sellers": (
        _rule("seller_id", HIGH, "hash", "seller_id_hash"),
        _rule("seller_zip_code_prefix", UNLABELLED, "drop"),
        _rule("seller_city", UNLABELLED, "drop"),
        _rule("seller_state", UNLABELLED, "drop"),
    ),
    "products": (
        _rule("product_id", HIGH, "hash", "product_id_hash"),
        _rule("product_category_name", LOW, "keep"),
        _rule("product_photos_qty", LOW, "keep"),
        _rule("product_length_cm", LOW, "keep"),
        _rule("product_height_cm", LOW, "keep"),
        _rule("product_width_cm", LOW, "keep"),
        _rule("product_weight_g", MEDIUM, "band", "product_weight_range", PRODUCT_WEIGHT_RANGE),
        _rule("product_name_lenght", UNLABELLED, "drop"),
        _rule("product_description_lenght", UNLABELLED, "drop"),
    ),
    "product_category_translation": (
        _rule("product_category_name", LOW, "keep"),
        _rule("product_category_name_english", LOW, "keep"),
    ),
    "shop_orders": (
        _rule("order_id", HIGH, "hash", "order_id_hash"),
        _rule("customer_id", HIGH, "hash", "customer_id_hash"),
        _rule("order_status", LOW, "keep"),
        _rule("order_purchase_timestamp", MEDIUM, "month", "purchase_month"),
        _rule("order_approved_at", MEDIUM, "month", "approved_month"),
        _rule("order_delivered_customer_date", MEDIUM, "month", "delivered_month"),
        _rule("order_delivered_carrier_date", LOW, "keep"),
        _rule("order_estimated_delivery_date", LOW, "keep"),
    ),
    "order_items": (
        _rule("order_id", HIGH, "hash", "order_id_hash"),
        _rule("order_item_id", LOW, "keep"),
        _rule("product_id", HIGH, "hash", "product_id_hash"),
        _rule("seller_id", HIGH, "hash", "seller_id_hash"),
        _rule("shipping_limit_date", LOW, "keep"),
        _rule("price", HIGH, "drop"),
        _rule("freight_value", HIGH, "drop"),
    ),
    "order_payments": (
        _rule("order_id", HIGH, "hash", "order_id_hash"),
        _rule("payment_sequential", LOW, "keep"),
        _rule("payment_type", LOW, "keep"),
        _rule("payment_installments", MEDIUM, "band", "installment_range", INSTALLMENT_RANGE),
        _rule("payment_value", HIGH, "drop"),
    ),
    "order_reviews": (
        _rule("review_id", HIGH, "hash", "review_id_hash"),
        _rule("order_id", HIGH, "hash", "order_id_hash"),
        _rule("review_score", LOW, "keep"),
        _rule("review_comment_title", HIGH, "flag", "has_review_title"),
        _rule("review_comment_message", HIGH, "flag", "has_review_comment"),
        _rule("review_creation_date", MEDIUM, "month", "review_creation_month"),
        _rule("review_answer_timestamp", LOW, "keep"),
    ),
    "geolocation": (
        _rule("geolocation_zip_code_prefix", MEDIUM, "drop"),
        _rule("geolocation_lat", HIGH, "truncate"),
        _rule("geolocation_lng", HIGH, "truncate"),
        _rule("geolocation_city", LOW, "keep"),
        _rule("geolocation_state", LOW, "keep"),
    ),
}


def _masked(rule: ColumnRule, salt: str) -> Column | None:
    c = F.col(rule.column)
    if rule.action == "hash":
        expr = hash_id(c, salt)
    elif rule.action == "flag":
        expr = has_text(c)
    elif rule.action == "month":
        expr = to_month(c)
    elif rule.action == "band":
        expr = rule.band(c)
    elif rule.action == "truncate":
        expr = truncate_toward_zero(c).cast("decimal(4,1)")
    elif rule.action == "keep":
        expr = c
    elif rule.action == "drop":
        return None
    else:
        raise ValueError(f"unknown masking action: {rule.action}")
    name = rule.output or rule.column
    return expr.alias(name, metadata={"sensitivity": rule.level, "source_column": rule.column, "masking": rule.action})


def apply_policy(df: DataFrame, table: str, salt: str, policy: dict[str, tuple[ColumnRule, ...]] = POLICY) -> DataFrame:
    """Mask ``df`` (a raw ``table``) column by column; one output row per input row.

    Every input column must be decided by the policy: an undecided column is an error rather
    than a silent pass-through.
    """
    require_salt(salt)
    rules = policy[table]
    decided = {r.column for r in rules}
    undecided = [c for c in df.columns if c not in decided]
    if undecided:
        raise ValueError(f"policy for {table} does not decide columns: {', '.join(undecided)}")
    exprs = [e for e in (_masked(r, salt) for r in rules) if e is not None]
    return df.select(*exprs)


def annotate_sensitivity(df: DataFrame, table: str, policy: dict[str, tuple[ColumnRule, ...]] = POLICY) -> DataFrame:
    """Attach each raw column's sensitivity level to its metadata, leaving values unchanged."""
    levels = {r.column: r.level for r in policy[table]}
    return df.select(
        *[F.col(c).alias(c, metadata={"sensitivity": levels.get(c, UNLABELLED)}) for c in df.columns]
    )
