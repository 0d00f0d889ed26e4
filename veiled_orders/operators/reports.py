"""The four published marketplace reports, computed from the raw layer.

Only aggregates leave the raw layer: exact amounts and dates are used inside the computation
and never appear in a result. Ids match when equal after NULL is read as '' (the rule the salted
hash applies), so no result depends on the salt.

geo_analytics        orders and average payment per order, by customer state
product_reviews      review count and average score, by raw product category
logistics            average delivery time in calendar days, one row with id 1
payment_type         transactions and average amount, by payment type as stored
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veiled_orders.contracts import REPORT_CONTRACTS, conform
from veiled_orders.functions import calendar_days, id_key, rounded_mean, rounded_quotient
from veiled_orders.functions.numeric import unscaled
from veiled_orders.operators.weighted import left_weight, multiplicity


def payment_per_order(payments: DataFrame) -> DataFrame:
    """Sum of non-NULL payment values per order key (NULL if none); repeated rows count."""
    return payments.groupBy(id_key("order_id").alias("order_key")).agg(
        F.sum("payment_value").alias("order_payment")
    )


def customer_states(customers: DataFrame) -> DataFrame:
    """Customer rows per (customer key, state): the weight of each state in a left join."""
    return multiplicity(customers, [id_key("customer_id").alias("customer_key"), "customer_state"])


def geo_by(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, order_groups: dict[str, Column] | None = None
) -> DataFrame:
    """Orders and average order payment per customer state (plus optional order-level groups).

    Each order row joins every customer row with its customer key; its payment is the sum over
    its payments. Orders are first aggregated per (customer key, groups) and customers per
    (customer key, state), so the join is one row per key and side.
    """
    order_groups = order_groups or {}
    per_order = orders.select(
        id_key("order_id").alias("order_key"),
        id_key("customer_id").alias("customer_key"),
        *[expr.alias(name) for name, expr in order_groups.items()],
    ).join(payment_per_order(payments), "order_key", "left")
    group_names = list(order_groups)
    per_customer = per_order.groupBy("customer_key", *group_names).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(unscaled("order_payment", 2)).alias("pay_units"),
        F.count("order_payment").alias("n_paid"),
    )
    w = left_weight("copies")
    joined = per_customer.join(customer_states(customers), "customer_key", "left")
    return joined.groupBy(*group_names, "customer_state").agg(
        F.sum(F.col("n_orders") * w).cast("bigint").alias("total_orders"),
        rounded_quotient(F.sum(F.col("pay_units") * w), F.sum(F.col("n_paid") * w), 2, 2, precision=38).alias(
            "average_payment"
        ),
    )


def geo_report(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer state (exact text, NULL its own group): order rows and average order payment,
    in unbounded types (bigint count, decimal(38,2) mean)."""
    return geo_by(orders, customers, payments).select("customer_state", "total_orders", "average_payment")


def geo_analytics(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """The geography report conformed to its published types."""
    return conform(geo_report(orders, customers, payments), REPORT_CONTRACTS["geo_analytics"])


def review_product_pairs(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Per product key: non-NULL scores and their sum over reviews paired with each distinct
    product of the review's order (reviews of orders without items drop out)."""
    per_order = reviews.groupBy(id_key("order_id").alias("order_key")).agg(
        F.count("review_score").alias("n_scores"),
        F.sum(F.col("review_score").cast("bigint")).alias("score_sum"),
    )
    order_products = items.select(
        id_key("order_id").alias("order_key"), id_key("product_id").alias("product_key")
    ).distinct()
    return (
        order_products.join(per_order, "order_key")
        .groupBy("product_key")
        .agg(F.sum("n_scores").alias("n_scores"), F.sum("score_sum").alias("score_sum"))
    )


def product_reviews_report(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per raw product category (NULL its own group): scored reviews and their average score,
    in unbounded types."""
    categories = multiplicity(products, [id_key("product_id").alias("product_key"), "product_category_name"])
    w = left_weight("copies")
    joined = review_product_pairs(reviews, items).join(categories, "product_key", "left")
    return joined.groupBy("product_category_name").agg(
        F.sum(F.col("n_scores") * w).cast("bigint").alias("total_reviews"),
        rounded_quotient(F.sum(F.col("score_sum") * w), F.sum(F.col("n_scores") * w), 2, 0, precision=38).alias(
            "average_rating"
        ),
    )


def product_reviews_analytics(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The product review report conformed to its published types."""
    return conform(product_reviews_report(reviews, items, products), REPORT_CONTRACTS["product_reviews_analytics"])


def logistics_report(orders: DataFrame) -> DataFrame:
    """One row: id 1 and the mean calendar days from purchase to customer delivery, to 1 place.

    Every order row with both timestamps counts, whatever its status. NULL when none has both.
    The surrogate id numbers result rows from 1; the global window sees the single row only.
    """
    days = calendar_days("order_purchase_timestamp", "order_delivered_customer_date")
    mean = orders.select(days.alias("days")).agg(
        rounded_mean("days", 1, 0, precision=38).alias("average_shipping_days")
    )
    return mean.select(
        F.row_number().over(Window.orderBy("average_shipping_days")).cast("int").alias("id"),
        "average_shipping_days",
    )


def logistics_delivery_analytics(orders: DataFrame) -> DataFrame:
    """The logistics report conformed to its published types."""
    return conform(logistics_report(orders), REPORT_CONTRACTS["logistics_delivery_analytics"])


def payment_type_report(payments: DataFrame) -> DataFrame:
    """Per payment type as stored (case and spaces matter, NULL its own group): rows and mean
    value, in unbounded types."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        rounded_mean("payment_value", 2, 2, precision=38).alias("average_amount"),
    )


def payment_type_analytics(payments: DataFrame) -> DataFrame:
    """The payment-type report conformed to its published types."""
    return conform(payment_type_report(payments), REPORT_CONTRACTS["payment_type_analytics"])


def report_frames(raw) -> dict[str, DataFrame]:
    """The four reports over a raw layer mapping, keyed by their published table names, in
    unbounded types: checks see every value before it is conformed for publication."""
    return {
        "geo_analytics": geo_report(raw["shop_orders"], raw["customers"], raw["order_payments"]),
        "product_reviews_analytics": product_reviews_report(raw["order_reviews"], raw["order_items"], raw["products"]),
        "logistics_delivery_analytics": logistics_report(raw["shop_orders"]),
        "payment_type_analytics": payment_type_report(raw["order_payments"]),
    }
