"""Marketplace analytics beyond the four published reports.

All of them aggregate; none returns an exact amount, date or raw id. Where a report groups
after joining tables, each side is first aggregated per join key (see ``weighted``), so a hot
key never multiplies rows and every shuffle carries partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiled_orders.functions import (
    INSTALLMENT_RANGE,
    PRICE_RANGE,
    PRODUCT_WEIGHT_RANGE,
    REVIEW_SENTIMENT,
    calendar_days,
    elapsed_days,
    elapsed_seconds,
    has_text,
    hash_id,
    id_key,
    on_time,
    rounded_mean,
    rounded_quotient,
    to_month,
)
from veiled_orders.functions.numeric import freight_pct_exact, unscaled
from veiled_orders.operators.joins import broadcast_if_small
from veiled_orders.operators.reports import customer_states, geo_by, review_product_pairs
from veiled_orders.operators.weighted import left_weight, multiplicity, weighted_quantiles

_PURCHASE = "order_purchase_timestamp"
_DELIVERED = "order_delivered_customer_date"
_ESTIMATED = "order_estimated_delivery_date"


def monthly_geo_analytics(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and average order payment per (purchase month, customer state).

    Summing ``total_orders`` over months gives the geography report.
    """
    out = geo_by(orders, customers, payments, {"purchase_month": to_month(_PURCHASE)})
    return out.select(
        "purchase_month",
        "customer_state",
        "total_orders",
        F.col("average_payment").cast("decimal(10,2)").alias("average_payment"),
    )


def _delivery_measures(orders: DataFrame, **extra) -> DataFrame:
    days = elapsed_days(_PURCHASE, _DELIVERED)
    punctual = on_time(_DELIVERED, _ESTIMATED)
    return orders.select(
        id_key("order_id").alias("order_key"),
        id_key("customer_id").alias("customer_key"),
        days.alias("delivery_days"),
        punctual.alias("punctual"),
        *[expr.alias(name) for name, expr in extra.items()],
    )


def _delivery_sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("delivery_days").alias("n_delivered"),
        F.sum(F.col("delivery_days").cast("bigint")).alias("days_sum"),
        F.count(F.when(F.col("punctual"), 1)).alias("n_on_time"),
        F.count(F.when(~F.col("punctual"), 1)).alias("n_late"),
    )


def state_delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: order rows, delivered, on-time and late rows and mean delivery days.

    Delivery days are whole 24-hour periods from purchase to customer delivery; on time means
    delivered no later than the estimate on full timestamps. Status is not used.
    """
    per_customer = _delivery_sums(_delivery_measures(orders), "customer_key")
    w = left_weight("copies")
    joined = per_customer.join(customer_states(customers), "customer_key", "left")
    return joined.groupBy("customer_state").agg(
        F.sum(F.col("n_rows") * w).cast("bigint").alias("orders"),
        F.sum(F.col("n_delivered") * w).cast("bigint").alias("delivered_orders"),
        F.sum(F.col("n_on_time") * w).cast("bigint").alias("on_time_orders"),
        F.sum(F.col("n_late") * w).cast("bigint").alias("late_orders"),
        rounded_quotient(F.sum(F.col("days_sum") * w), F.sum(F.col("n_delivered") * w), 2, 0).alias(
            "average_delivery_days"
        ),
    )


def monthly_delivery_performance(orders: DataFrame) -> DataFrame:
    """Per purchase month: order rows, delivered, on-time and late rows, mean delivery days and
    the late share of rows on time or late, to follow delivery quality over time."""
    measures = _delivery_measures(orders, purchase_month=to_month(_PURCHASE))
    sums = _delivery_sums(measures, "purchase_month")
    return sums.select(
        "purchase_month",
        F.col("n_rows").cast("bigint").alias("orders"),
        F.col("n_delivered").cast("bigint").alias("delivered_orders"),
        F.col("n_on_time").cast("bigint").alias("on_time_orders"),
        F.col("n_late").cast("bigint").alias("late_orders"),
        rounded_quotient(F.col("days_sum"), F.col("n_delivered"), 2, 0).alias("average_delivery_days"),
        F.when(
            F.col("n_on_time") + F.col("n_late") > 0,
            F.col("n_late").cast("double") / (F.col("n_on_time") + F.col("n_late")).cast("double"),
        ).alias("late_share"),
    )


def review_score_by_state(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: review rows and the mean score, to compare satisfaction by region.

    Each review joins (inner) every order row with its order id and (left) every customer row
    of that order's customer; ids match with NULL read as ''. Reviews are reduced per order
    key and orders per (order key, state) with weights before they meet.
    """
    per_order = reviews.groupBy(id_key("order_id").alias("order_key")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("review_score").alias("n_scores"),
        F.sum(F.col("review_score").cast("bigint")).alias("score_sum"),
    )
    order_states = (
        multiplicity(
            orders, [id_key("order_id").alias("order_key"), id_key("customer_id").alias("customer_key")], "n"
        )
        .join(customer_states(customers), "customer_key", "left")
        .groupBy("order_key", "customer_state")
        .agg(F.sum(F.col("n") * left_weight("copies")).alias("w"))
    )
    w = F.col("w")
    return (
        order_states.join(per_order, "order_key")
        .groupBy("customer_state")
        .agg(
            F.sum(F.col("n_reviews") * w).cast("bigint").alias("reviews"),
            F.sum(F.col("n_scores") * w).cast("bigint").alias("scored_reviews"),
            rounded_quotient(F.sum(F.col("score_sum") * w), F.sum(F.col("n_scores") * w), 2, 0).alias(
                "average_score"
            ),
        )
    )


def category_delivery_performance(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per raw product category: items sold, mean delivery days and the share of late deliveries.

    Each item joins (inner) every order row of its order and (left) every product row of its
    product. ``late_share`` is late rows over rows on time or late.
    """
    per_order = _delivery_sums(_delivery_measures(orders), "order_key")
    item_keys = multiplicity(
        items, [id_key("order_id").alias("order_key"), id_key("product_id").alias("product_key")], "n_items"
    )
    per_product = (
        item_keys.join(per_order, "order_key")
        .groupBy("product_key")
        .agg(
            *[
                F.sum(F.col("n_items") * F.col(c)).alias(c)
                for c in ("n_rows", "n_delivered", "days_sum", "n_on_time", "n_late")
            ]
        )
    )
    categories = multiplicity(products, [id_key("product_id").alias("product_key"), "product_category_name"])
    w = left_weight("copies")
    joined = per_product.join(categories, "product_key", "left")
    agg = joined.groupBy("product_category_name").agg(
        F.sum(F.col("n_rows") * w).alias("items"),
        rounded_quotient(F.sum(F.col("days_sum") * w), F.sum(F.col("n_delivered") * w), 2, 0).alias(
            "average_delivery_days"
        ),
        F.sum(F.col("n_late") * w).alias("late"),
        F.sum((F.col("n_on_time") + F.col("n_late")) * w).alias("decided"),
    )
    return agg.select(
        "product_category_name",
        F.col("items").cast("bigint").alias("items"),
        "average_delivery_days",
        F.when(F.col("decided") > 0, F.col("late").cast("double") / F.col("decided").cast("double")).alias(
            "late_share"
        ),
    )


def seller_performance(items: DataFrame, reviews: DataFrame, salt: str) -> DataFrame:
    """Per pseudonymised seller: items, distinct orders, total price and the mean review score
    of its orders (each review of each distinct order of the seller counts once).

    Items are reduced once to (seller, order) pairs with their item count and price sum; the
    pairs meet the per-order review sums and are then summed per seller. Grouping is on the raw
    seller key, equivalent to grouping on its hash, which is computed once per seller at the end.
    """
    pairs = items.groupBy(id_key("seller_id").alias("seller_key"), id_key("order_id").alias("order_key")).agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("price_sum")
    )
    review_stats = reviews.groupBy(id_key("order_id").alias("order_key")).agg(
        F.count("review_score").alias("n_scores"),
        F.sum(F.col("review_score").cast("bigint")).alias("score_sum"),
    )
    per_seller = (
        pairs.join(review_stats, "order_key", "left")
        .groupBy("seller_key")
        .agg(
            F.sum("n_items").alias("items"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_sum").alias("total_price"),
            F.sum("n_scores").alias("n_scores"),
            F.sum("score_sum").alias("score_sum"),
        )
    )
    return per_seller.select(
        hash_id("seller_key", salt).alias("seller_id_hash"),
        F.col("items").cast("bigint").alias("items"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("total_price").cast("decimal(22,2)").alias("total_price"),
        rounded_quotient(F.col("score_sum"), F.col("n_scores"), 2, 0).alias("average_review_score"),
    )


def state_flow_matrix(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item rows per (customer state, seller state): where goods travel.

    Each item joins (inner) every order row of its order, then (left) every customer row of that
    order's customer and (left) every seller row of the item's seller. The customer side and the
    seller side are each reduced to (order key, state, weight) before they meet.
    """
    w = left_weight("copies")
    order_states = (
        multiplicity(
            orders, [id_key("order_id").alias("order_key"), id_key("customer_id").alias("customer_key")], "n"
        )
        .join(customer_states(customers), "customer_key", "left")
        .groupBy("order_key", "customer_state")
        .agg(F.sum(F.col("n") * w).alias("wc"))
    )
    seller_states_ = multiplicity(sellers, [id_key("seller_id").alias("seller_key"), "seller_state"])
    item_states = (
        multiplicity(
            items, [id_key("order_id").alias("order_key"), id_key("seller_id").alias("seller_key")], "n"
        )
        .join(seller_states_, "seller_key", "left")
        .groupBy("order_key", "seller_state")
        .agg(F.sum(F.col("n") * w).alias("ws"))
    )
    return (
        item_states.join(order_states, "order_key")
        .groupBy("customer_state", "seller_state")
        .agg(F.sum(F.col("wc") * F.col("ws")).cast("bigint").alias("items"))
    )


def category_rating_english(
    reviews: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """The product review report per English category name (untranslated or unknown is NULL)."""
    w = left_weight("copies")
    english = multiplicity(translation, ["product_category_name", "product_category_name_english"], "t_copies")
    product_english = (
        multiplicity(products, [id_key("product_id").alias("product_key"), "product_category_name"])
        .join(broadcast_if_small(english), "product_category_name", "left")
        .select(
            "product_key",
            "product_category_name_english",
            (F.col("copies") * left_weight("t_copies")).alias("copies"),
        )
    )
    joined = review_product_pairs(reviews, items).join(product_english, "product_key", "left")
    return joined.groupBy("product_category_name_english").agg(
        F.sum(F.col("n_scores") * w).cast("bigint").alias("total_reviews"),
        rounded_quotient(F.sum(F.col("score_sum") * w), F.sum(F.col("n_scores") * w), 2, 0).alias(
            "average_rating"
        ),
    )


def monthly_orders_by_status(orders: DataFrame) -> DataFrame:
    """Order rows and distinct order ids per (purchase month, status as stored)."""
    return orders.groupBy(to_month(_PURCHASE).alias("purchase_month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def payment_installment_mix(payments: DataFrame) -> DataFrame:
    """Payments, total and mean value per (payment type, instalment band)."""
    return payments.groupBy("payment_type", INSTALLMENT_RANGE("payment_installments").alias("installment_range")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(22,2)").alias("total_value"),
        rounded_mean("payment_value", 2, 2).alias("average_value"),
    )


def review_text_presence_by_score(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, how many carry a title or a comment, and the sentiment band."""
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(has_text("review_comment_title"), 1)).alias("with_title"),
        F.count(F.when(has_text("review_comment_message"), 1)).alias("with_comment"),
    ).select(
        "review_score",
        "reviews",
        "with_title",
        "with_comment",
        REVIEW_SENTIMENT("review_score").alias("sentiment"),
    )


def review_response_days(reviews: DataFrame) -> DataFrame:
    """Per sentiment band: reviews, answered reviews and mean hours from creation to answer."""
    seconds = elapsed_seconds("review_creation_date", "review_answer_timestamp")
    return reviews.groupBy(REVIEW_SENTIMENT("review_score").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(seconds).alias("answered"),
        (F.avg(seconds.cast("double")) / F.lit(3600.0)).alias("average_response_hours"),
    )


def price_band_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows per (raw product category, price band)."""
    per_product = multiplicity(
        items, [id_key("product_id").alias("product_key"), PRICE_RANGE("price").alias("price_range")], "n"
    )
    categories = multiplicity(products, [id_key("product_id").alias("product_key"), "product_category_name"])
    return (
        per_product.join(categories, "product_key", "left")
        .groupBy("product_category_name", "price_range")
        .agg(F.sum(F.col("n") * left_weight("copies")).cast("bigint").alias("items"))
    )


def weight_band_freight_share(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product weight band: item rows and the mean freight as a percentage of price."""
    scale = 15
    pct = freight_pct_exact("freight_value", "price")
    per_product = items.groupBy(id_key("product_id").alias("product_key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(unscaled(pct, scale)).alias("pct_units"),
        F.count(pct).alias("n_pct"),
    )
    bands = multiplicity(
        products,
        [id_key("product_id").alias("product_key"), PRODUCT_WEIGHT_RANGE("product_weight_g").alias("product_weight_range")],
    )
    w = left_weight("copies")
    joined = per_product.join(bands, "product_key", "left")
    return joined.groupBy("product_weight_range").agg(
        F.sum(F.col("n") * w).cast("bigint").alias("items"),
        rounded_quotient(F.sum(F.col("pct_units") * w), F.sum(F.col("n_pct") * w), 2, scale, precision=38)
        .cast("double")
        .alias("average_freight_pct"),
    )


def order_fanout_profile(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Distinct orders per (item rows, payment rows, review rows), with the summary rows each yields."""

    def child_counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(id_key("order_id").alias("order_key")).agg(F.count(F.lit(1)).alias(name))

    keys = orders.select(id_key("order_id").alias("order_key")).distinct()
    profile = (
        keys.join(child_counts(items, "item_rows"), "order_key", "left")
        .join(child_counts(payments, "payment_rows"), "order_key", "left")
        .join(child_counts(reviews, "review_rows"), "order_key", "left")
        .select(*[F.coalesce(c, F.lit(0)).alias(c) for c in ("item_rows", "payment_rows", "review_rows")])
    )
    one = F.lit(1)
    return profile.groupBy("item_rows", "payment_rows", "review_rows").agg(
        F.count(F.lit(1)).alias("orders")
    ).select(
        "item_rows",
        "payment_rows",
        "review_rows",
        "orders",
        (F.greatest("item_rows", one) * F.greatest("payment_rows", one) * F.greatest("review_rows", one))
        .cast("bigint")
        .alias("summary_rows_per_order"),
    )


def customer_repeat_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many people (customer_unique_id, NULL and '' as one) placed 1, 2, ... distinct orders.

    Each order row joins (inner) every customer row with its customer key. Rather than listing
    (person, order) pairs, which for a customer key shared by many orders and many people (the
    NULL or empty id) would be their product, a person's count is the sum, over the person's
    customer keys, of each key's distinct orders, minus double counts. An order is counted
    twice only when it is linked to two or more of the person's customer keys, so pairs are
    listed only for orders linked to several customer keys and people with several of them.
    """
    order_pairs = orders.select(
        id_key("customer_id").alias("customer_key"), id_key("order_id").alias("order_key")
    ).distinct()
    person_pairs = customers.select(
        id_key("customer_id").alias("customer_key"), id_key("customer_unique_id").alias("person")
    ).distinct()
    per_key = order_pairs.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
    summed = person_pairs.join(per_key, "customer_key").groupBy("person").agg(F.sum("n").alias("summed"))
    shared = order_pairs.groupBy("order_key").agg(F.count(F.lit(1)).alias("links")).where("links >= 2")
    several = person_pairs.groupBy("person").agg(F.count(F.lit(1)).alias("keys")).where("keys >= 2")
    overcount = (
        order_pairs.join(shared.select("order_key"), "order_key", "left_semi")
        .join(person_pairs.join(several.select("person"), "person", "left_semi"), "customer_key")
        .groupBy("person", "order_key")
        .agg(F.count(F.lit(1)).alias("m"))
        .groupBy("person")
        .agg(F.sum(F.col("m") - 1).alias("extra"))
    )
    per_person = summed.join(overcount, "person", "left").select(
        (F.col("summed") - F.coalesce("extra", F.lit(0))).cast("bigint").alias("orders_per_person")
    )
    return per_person.groupBy("orders_per_person").agg(F.count(F.lit(1)).alias("people"))


def delivery_days_comparison(orders: DataFrame, salt: str) -> DataFrame:
    """Per delivered order row: elapsed 24-hour periods, calendar days, and whether they differ."""
    return (
        orders.where(F.col(_PURCHASE).isNotNull() & F.col(_DELIVERED).isNotNull())
        .select(
            hash_id("order_id", salt).alias("order_id_hash"),
            elapsed_days(_PURCHASE, _DELIVERED).alias("elapsed_days"),
            calendar_days(_PURCHASE, _DELIVERED).alias("calendar_days"),
        )
        .withColumn("differs", F.col("elapsed_days") != F.col("calendar_days"))
    )


def approx_distinct_customers_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Customer rows and a HyperLogLog++ estimate of distinct people per customer state.

    The sketch is merged across partitions, so no group is ever gathered in one task.
    With ``rsd`` 0.01 the estimate's standard error is 1%.
    """
    return customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("estimated_people"),
    )


def approx_delivery_days_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Median and 90th percentile of delivery days per customer state (NULL its own group).

    Orders are reduced to (customer key, delivery days, rows) and weighted by customer-row
    multiplicity; the quantiles are then exact (rank ceil(q * n)) over the distinct day values
    of each state, so no state's orders are ever sorted or gathered in one task.
    """
    per_value = multiplicity(_delivery_measures(orders), ["customer_key", "delivery_days"], "n")
    weighted = per_value.join(customer_states(customers), "customer_key", "left").select(
        "customer_state", "delivery_days", (F.col("n") * left_weight("copies")).alias("w")
    )
    counts = weighted.groupBy("customer_state").agg(
        F.coalesce(F.sum(F.when(F.col("delivery_days").isNotNull(), F.col("w"))), F.lit(0))
        .cast("bigint")
        .alias("delivered_orders")
    )
    quantiles = weighted_quantiles(
        weighted, ["customer_state"], "delivery_days", "w", {"p50_delivery_days": 0.5, "p90_delivery_days": 0.9}
    ).withColumnRenamed("customer_state", "q_state")
    return counts.join(quantiles, counts["customer_state"].eqNullSafe(quantiles["q_state"]), "left").select(
        "customer_state",
        "delivered_orders",
        F.col("p50_delivery_days").cast("int").alias("p50_delivery_days"),
        F.col("p90_delivery_days").cast("int").alias("p90_delivery_days"),
    )


def approx_payment_value_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Payments and approximate median, 90th and 99th percentile of payment value per type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with rank error at most
    n / accuracy, so a type holding most rows is still aggregated in parallel.
    """
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("payment_value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "payment_type",
        "payments",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50_value"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90_value"),
        F.col("_q")[2].cast("decimal(12,2)").alias("p99_value"),
    )
