"""The de-identified entity views: one output row per raw row, with no filter and no deduplication.

Identifiers become salted hashes, exact dates become months, amounts become bands, free text
becomes presence flags, and zip prefixes and text lengths are dropped. Each view is a single
``select`` of built-in expressions, so it stays a narrow, pipelined stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiled_orders.functions import (
    DELIVERY_TIME_RANGE,
    FREIGHT_RANGE,
    INSTALLMENT_RANGE,
    PAYMENT_VALUE_RANGE,
    PRICE_RANGE,
    PRODUCT_WEIGHT_RANGE,
    REVIEW_SENTIMENT,
    elapsed_days,
    freight_pct,
    has_text,
    hash_id,
    on_time,
    require_salt,
    to_month,
)


def deidentify_customers(raw: DataFrame, salt: str) -> DataFrame:
    """Hash both customer ids, keep state and city exactly, drop the zip prefix."""
    return raw.select(
        hash_id("customer_id", salt).alias("customer_id_hash"),
        hash_id("customer_unique_id", salt).alias("customer_unique_id_hash"),
        "customer_state",
        "customer_city",
    )


def deidentify_sellers(raw: DataFrame, salt: str) -> DataFrame:
    """Hash the seller id, keep state and city exactly, drop the zip prefix."""
    return raw.select(
        hash_id("seller_id", salt).alias("seller_id_hash"),
        "seller_state",
        "seller_city",
    )


def deidentify_products(raw: DataFrame, salt: str) -> DataFrame:
    """Hash the id, keep category, photo count and measures, add a weight band, drop text lengths."""
    return raw.select(
        hash_id("product_id", salt).alias("product_id_hash"),
        "product_category_name",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        PRODUCT_WEIGHT_RANGE("product_weight_g").alias("product_weight_range"),
    )


def category_translation_view(raw: DataFrame) -> DataFrame:
    """The category translation table, unchanged: it holds no personal data."""
    return raw.select("product_category_name", "product_category_name_english")


def order_attributes() -> list[Column]:
    """The de-identified non-identifier columns of an order row, in output order.

    "Delivered" is the customer delivery date; the carrier date is dropped. Delivery days are
    computed once and banded from that value.
    """
    days = elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
    return [
        F.col("order_status"),
        to_month("order_purchase_timestamp").alias("purchase_month"),
        to_month("order_approved_at").alias("approved_month"),
        to_month("order_delivered_customer_date").alias("delivered_month"),
        to_month("order_estimated_delivery_date").alias("estimated_delivery_month"),
        on_time("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivered_on_time"),
        days.alias("delivery_days"),
        DELIVERY_TIME_RANGE(days).alias("delivery_time_range"),
    ]


def deidentify_orders(raw: DataFrame, salt: str) -> DataFrame:
    """Hash ids, coarsen dates to months, and derive on-time flag, delivery days and band."""
    return raw.select(
        hash_id("order_id", salt).alias("order_id_hash"),
        hash_id("customer_id", salt).alias("customer_id_hash"),
        *order_attributes(),
    )


def item_attributes() -> list[Column]:
    """Price and freight of an order item as bands and a freight share (exact amounts dropped)."""
    return [
        PRICE_RANGE("price").alias("price_range"),
        FREIGHT_RANGE("freight_value").alias("freight_range"),
        freight_pct("freight_value", "price").alias("freight_percentage_of_price"),
    ]


def deidentify_order_items(raw: DataFrame, salt: str) -> DataFrame:
    """Hash ids, coarsen the shipping limit to a month, replace price and freight by bands and a share."""
    return raw.select(
        hash_id("order_id", salt).alias("order_id_hash"),
        "order_item_id",
        hash_id("product_id", salt).alias("product_id_hash"),
        hash_id("seller_id", salt).alias("seller_id_hash"),
        to_month("shipping_limit_date").alias("shipping_limit_month"),
        *item_attributes(),
    )


def deidentify_order_payments(raw: DataFrame, salt: str) -> DataFrame:
    """Hash the order id, keep type and instalments, replace the amount by a value band."""
    return raw.select(
        hash_id("order_id", salt).alias("order_id_hash"),
        "payment_sequential",
        "payment_type",
        "payment_installments",
        *payment_bands(),
    )


def payment_bands() -> list[Column]:
    """The payment amount and instalments as bands."""
    return [
        PAYMENT_VALUE_RANGE("payment_value").alias("payment_value_range"),
        INSTALLMENT_RANGE("payment_installments").alias("installment_range"),
    ]


def review_attributes() -> list[Column]:
    """A review's score, text presence flags, sentiment band and months, in output order."""
    return [
        F.col("review_score"),
        has_text("review_comment_title").alias("has_review_title"),
        has_text("review_comment_message").alias("has_review_comment"),
        REVIEW_SENTIMENT("review_score").alias("review_sentiment_category"),
        to_month("review_creation_date").alias("review_creation_month"),
        to_month("review_answer_timestamp").alias("review_answer_month"),
    ]


def deidentify_order_reviews(raw: DataFrame, salt: str) -> DataFrame:
    """Hash ids, replace free text by presence flags, band the score, coarsen both dates to months."""
    return raw.select(
        hash_id("review_id", salt).alias("review_id_hash"),
        hash_id("order_id", salt).alias("order_id_hash"),
        *review_attributes(),
    )


def truncate_toward_zero(c, places: int = 1):
    """Cut a decimal to ``places`` decimals toward zero: -23.56 -> -23.5, -0.04 -> 0.0, 4.99 -> 4.9."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < 0, F.ceil(col, places)).otherwise(F.floor(col, places))


def deidentify_geolocation(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Truncate both coordinates toward zero to one decimal, keep city and state, drop the zip prefix.

    Out-of-range points are kept; coordinates become ``decimal(4,1)``. ``keep`` names extra
    columns (already de-identified) to carry through first.
    """
    return raw.select(
        *keep,
        truncate_toward_zero("geolocation_lat").cast("decimal(4,1)").alias("geolocation_lat"),
        truncate_toward_zero("geolocation_lng").cast("decimal(4,1)").alias("geolocation_lng"),
        "geolocation_city",
        "geolocation_state",
    )


# Dataset name in the de-identified layer -> (raw table, view builder taking (raw, salt)).
VIEW_BUILDERS = {
    "customers": ("customers", deidentify_customers),
    "sellers": ("sellers", deidentify_sellers),
    "products": ("products", deidentify_products),
    "product_category_translation": ("product_category_translation", lambda raw, salt: category_translation_view(raw)),
    "orders": ("shop_orders", deidentify_orders),
    "order_items": ("order_items", deidentify_order_items),
    "order_payments": ("order_payments", deidentify_order_payments),
    "order_reviews": ("order_reviews", deidentify_order_reviews),
}


def deidentified_views(raw: Mapping[str, DataFrame], salt: str) -> dict[str, DataFrame]:
    """All eight entity views of the de-identified layer, keyed by their dataset name."""
    require_salt(salt)
    return {name: build(raw[table], salt) for name, (table, build) in VIEW_BUILDERS.items()}
