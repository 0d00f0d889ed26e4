"""Declared schemas of the raw marketplace tables and of the published reports.

Every raw column is nullable and no key is enforced: the schemas fix names and types only.
``*_lenght`` is the source data's own spelling and is kept so that files load unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I = T.StringType(), T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)
_COORD = T.DecimalType(23, 20)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _I),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _I),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _I),
        ("product_description_lenght", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "product_category_translation": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    "shop_orders": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _I),
        ("geolocation_lat", _COORD),
        ("geolocation_lng", _COORD),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    "role_grants": _schema(
        ("role_name", _S),
        ("granted_value", _S),
    ),
}

# The nine tables of the raw marketplace layer (role grants are access data, not marketplace data).
RAW_LAYER_TABLES: tuple[str, ...] = (
    "customers",
    "sellers",
    "products",
    "product_category_translation",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "geolocation",
)
