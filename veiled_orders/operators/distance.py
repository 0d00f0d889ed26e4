"""How far goods travel, by the places of zip prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiled_orders.functions import DELIVERY_TIME_RANGE, elapsed_days, id_key, rounded_quotient
from veiled_orders.functions.numeric import unscaled
from veiled_orders.operators.joins import broadcast_if_small
from veiled_orders.operators.weighted import multiplicity

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Kilometres between two points in degrees on a sphere (haversine formula); NULL if any is NULL."""
    half_lat = F.radians(lat2 - lat1) / 2
    half_lng = F.radians(lng2 - lng1) / 2
    square = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lng), 2)
    # Rounding may take the square beyond 1. (``least`` would turn NULL into 1.)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(square > 1, 1.0).otherwise(square)))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """(zip, lat, lng): the mean of all points of each zip prefix that have both coordinates, repeats included."""
    located = geolocation.where(
        F.col("geolocation_zip_code_prefix").isNotNull() & F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    )
    return located.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").cast("double").alias("lat"), F.avg("geolocation_lng").cast("double").alias("lng")
    )


def delivery_distance_analysis(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Per delivery time band: items, those with a known distance, its mean and the mean freight.

    Each item row meets every order row of its order, every customer row of that order and every
    seller row of its seller; distances run between the zip prefixes of customer and seller.

    Only zips matter for the distance. Items are therefore reduced to (order, seller zip) and then, by their
    orders, to (customer id, band, seller zip) with their numbers of rows before they meet the zips of that
    customer id: an id that very many rows share makes at most as many pairs as there are pairs of zips
    in each band. Pairs are measured as they are made and only their sums are kept.
    """
    seller_zips = multiplicity(sellers, [id_key("seller_id").alias("seller_key"), F.col("seller_zip_code_prefix").alias("seller_zip")], "s")
    sold = items.groupBy(id_key("order_id").alias("order_key"), id_key("seller_id").alias("seller_key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(unscaled("freight_value", 2)).alias("freight"), F.count("freight_value").alias("with_freight")
    )
    sent = sold.join(seller_zips, "seller_key").groupBy("order_key", "seller_zip").agg(
        F.sum(F.col("n") * F.col("s")).alias("n"),
        F.sum(F.col("freight") * F.col("s")).alias("freight"),
        F.sum(F.col("with_freight") * F.col("s")).alias("with_freight"),
    )
    customer_zips = multiplicity(
        customers, [id_key("customer_id").alias("customer_key"), F.col("customer_zip_code_prefix").alias("customer_zip")], "c"
    )
    days = elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
    placed = multiplicity(
        orders, [id_key("order_id").alias("order_key"), id_key("customer_id").alias("customer_key"), DELIVERY_TIME_RANGE(days).alias("delivery_time_range")], "o"
    )
    bought = sent.join(placed, "order_key").groupBy("customer_key", "delivery_time_range", "seller_zip").agg(
        F.sum(F.col("n") * F.col("o")).alias("n"),
        F.sum(F.col("freight") * F.col("o")).alias("freight"),
        F.sum(F.col("with_freight") * F.col("o")).alias("with_freight"),
    )
    places = broadcast_if_small(zip_centroids(geolocation))
    to = places.select(F.col("zip").alias("customer_zip"), F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    origin = places.select(F.col("zip").alias("seller_zip"), F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng"))
    routes = bought.join(origin, "seller_zip", "left").join(customer_zips.join(to, "customer_zip", "left"), "customer_key")
    measured = routes.select(
        "delivery_time_range",
        (F.col("n") * F.col("c")).alias("items"),
        (F.col("freight") * F.col("c")).alias("freight"),
        (F.col("with_freight") * F.col("c")).alias("with_freight"),
        great_circle_km(*map(F.col, ("from_lat", "from_lng", "to_lat", "to_lng"))).alias("km"),
    )
    located = F.sum(F.when(F.col("km").isNotNull(), F.col("items")))
    return measured.groupBy("delivery_time_range").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.coalesce(located, F.lit(0)).cast("bigint").alias("located_items"),
        F.try_divide(F.sum(F.col("km") * F.col("items")), located).alias("average_distance_km"),
        rounded_quotient(F.sum("freight"), F.sum("with_freight"), 2, 2, precision=12).alias("average_freight"),
    )
