"""Release of de-identified customers whose locations are each shared by enough people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiled_orders.operators.deidentify import deidentify_customers
from veiled_orders.operators.joins import read_if_small

_PERSON = "customer_unique_id_hash"


def k_anonymous_customers(customers: DataFrame, salt: str, k: int = 5) -> DataFrame:
    """The rows of ``deidentify_customers`` with places hidden until at least ``k`` people share each.

    In turn, each time regrouping what the step before left: the city is hidden where fewer than
    ``k`` people share (state, city); the state is hidden where fewer than ``k`` people share a state
    without a city; rows with neither are withheld if fewer than ``k`` people have them. People are
    distinct ``customer_unique_id_hash`` values; places compare exactly, NULL equal to NULL. Every
    (state, city) pair that is left is shared by at least ``k`` people.

    People are counted on distinct (state, city, person) rows, and only the places to hide are joined
    back to the customers. They are few and go to every task, so a state or city with a large share of
    the customers isn't gathered anywhere.
    """
    rows = deidentify_customers(customers, salt)
    people = rows.select("customer_state", "customer_city", _PERSON).distinct()

    small_cities = (
        people.where(F.col("customer_city").isNotNull())
        .groupBy("customer_state", "customer_city")
        .agg(F.count(F.lit(1)).alias("people"))
        .where(F.col("people") < k)
        .select(F.col("customer_state").alias("small_state"), F.col("customer_city").alias("small_city"))
    )
    small_cities = read_if_small(small_cities)

    def in_small_city(of: DataFrame) -> list:
        return [of["customer_state"].eqNullSafe(small_cities["small_state"]), of["customer_city"] == small_cities["small_city"]]

    without_city = people.where(F.col("customer_city").isNull()).unionByName(people.join(small_cities, in_small_city(people), "left_semi"))
    without_city = without_city.select("customer_state", _PERSON).distinct()
    small_states = (
        without_city.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("people"))
        .where(F.col("people") < k)
        .select(F.col("customer_state").alias("hidden_state"))
    )
    small_states = read_if_small(small_states)
    without_place = without_city.where(F.col("customer_state").isNull()).unionByName(
        without_city.join(small_states, F.col("customer_state") == F.col("hidden_state"), "left_semi")
    )
    enough = without_place.select(_PERSON).distinct().agg((F.count(F.lit(1)) >= k).alias("enough"))

    no_city = F.col("customer_city").isNull() | F.col("small_city").isNotNull()
    no_state = F.col("customer_state").isNull() | (no_city & F.col("hidden_state").isNotNull())
    marked = rows.join(small_cities, in_small_city(rows), "left").join(small_states, F.col("customer_state") == F.col("hidden_state"), "left")
    released = marked.select(
        "customer_id_hash",
        _PERSON,
        F.when(~no_state, F.col("customer_state")).alias("customer_state"),
        F.when(~no_city, F.col("customer_city")).alias("customer_city"),
    )
    shown = F.col("customer_state").isNotNull() | F.col("customer_city").isNotNull()
    # One row says whether the rest may go out, too.
    return released.where(shown).unionByName(released.where(~shown).join(F.broadcast(enough), F.col("enough")).drop("enough"))
