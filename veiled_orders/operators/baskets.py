"""Product categories that the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiled_orders.functions import id_key


def categories_bought_together(items: DataFrame, products: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per pair of categories: people who bought both, each one, and how much more often than by chance.

    A person is a customer_unique_id, NULL and '' as one; everything they ever ordered counts. ``lift``
    is 1 for categories that have nothing to do with each other.

    Orders are reduced to the distinct categories of each customer id before they meet the people of that
    id, so an id that many orders and many people share makes at most a row per person and category. People
    are reduced to their sets of categories, which many share: pairs are listed once per different set.
    """
    sold = items.select(id_key("order_id").alias("order_key"), id_key("product_id").alias("product_key")).distinct()
    named = products.where(F.col("product_category_name").isNotNull()).select(id_key("product_id").alias("product_key"), "product_category_name")
    categories = sold.join(named.distinct(), "product_key").select("order_key", F.col("product_category_name").alias("category")).distinct()
    placed = orders.select(id_key("order_id").alias("order_key"), id_key("customer_id").alias("customer_key")).distinct()
    people = customers.select(id_key("customer_id").alias("customer_key"), id_key("customer_unique_id").alias("person")).distinct()
    ordered = categories.join(placed, "order_key").select("customer_key", "category").distinct()

    bought = ordered.join(people, "customer_key").groupBy("person").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    sets = bought.groupBy("categories").agg(F.count(F.lit(1)).alias("n"))
    each = sets.select(F.explode("categories").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("people"))
    everyone = sets.agg(F.sum("n").alias("everyone"))  # one row
    first = sets.select("categories", "n", F.posexplode("categories").alias("place", "category_a"))
    later = F.slice("categories", F.col("place") + 2, F.size("categories"))
    pairs = first.select("category_a", F.explode(later).alias("category_b"), "n").groupBy("category_a", "category_b").agg(F.sum("n").alias("people_both"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("category").alias(f"category_{side}"), F.col("people").alias(f"people_{side}")), f"category_{side}")
    by_chance = F.col("people_a").cast("double") * F.col("people_b")
    return pairs.join(F.broadcast(everyone)).select(
        "category_a", "category_b", "people_both", "people_a", "people_b", (F.col("people_both") * F.col("everyone") / by_chance).alias("lift")
    )
