"""Column-level building blocks: salted hashing, date coarsening, bands, text flags, exact means.

Every function returns a ``Column`` made only of built-in Spark expressions, so it runs inside
whole-stage code generation with no Python on the data path.
"""

from veiled_orders.functions.bands import (
    DELIVERY_TIME_RANGE,
    FREIGHT_RANGE,
    INSTALLMENT_RANGE,
    PAYMENT_VALUE_RANGE,
    PRICE_RANGE,
    PRODUCT_WEIGHT_RANGE,
    REVIEW_SENTIMENT,
    Band,
)
from veiled_orders.functions.hashing import hash_id, id_key, redact_salt_in_plans, register_hash_function, require_salt
from veiled_orders.functions.numeric import freight_pct, rounded_mean, rounded_quotient
from veiled_orders.functions.temporal import calendar_days, elapsed_days, elapsed_seconds, on_time, to_month
from veiled_orders.functions.text import has_text

__all__ = [
    "Band",
    "DELIVERY_TIME_RANGE",
    "FREIGHT_RANGE",
    "INSTALLMENT_RANGE",
    "PAYMENT_VALUE_RANGE",
    "PRICE_RANGE",
    "PRODUCT_WEIGHT_RANGE",
    "REVIEW_SENTIMENT",
    "calendar_days",
    "elapsed_days",
    "elapsed_seconds",
    "freight_pct",
    "has_text",
    "hash_id",
    "id_key",
    "on_time",
    "redact_salt_in_plans",
    "register_hash_function",
    "require_salt",
    "rounded_mean",
    "rounded_quotient",
    "to_month",
]
