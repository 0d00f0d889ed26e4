"""Salt rotation and SQL access to the identifier hash."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiled_orders.functions import hash_id, id_key, register_hash_function, require_salt

# Identifier kinds and the raw (table, column) pairs that hold them.
ID_KINDS: tuple[tuple[str, tuple[tuple[str, str], ...]], ...] = (
    ("customer_id", (("customers", "customer_id"), ("shop_orders", "customer_id"))),
    ("customer_unique_id", (("customers", "customer_unique_id"),)),
    (
        "order_id",
        (("shop_orders", "order_id"), ("order_items", "order_id"), ("order_payments", "order_id"), ("order_reviews", "order_id")),
    ),
    ("product_id", (("products", "product_id"), ("order_items", "product_id"))),
    ("seller_id", (("sellers", "seller_id"), ("order_items", "seller_id"))),
    ("review_id", (("order_reviews", "review_id"),)),
)


def salt_rotation_map(raw: Mapping[str, DataFrame], old_salt: str, new_salt: str) -> DataFrame:
    """(id_kind, old_hash, new_hash) for every distinct raw id of each kind (NULL and '' as one).

    Published data keyed by old hashes can be re-keyed by joining on ``old_hash``; no raw value
    appears in the map. Distinct ids are found per kind with one shuffle of the id values.
    """
    require_salt(old_salt)
    require_salt(new_salt)
    frames = []
    for kind, sources in ID_KINDS:
        values = reduce(
            lambda a, b: a.unionByName(b),
            [raw[t].select(id_key(c).alias("value")) for t, c in sources],
        ).distinct()
        frames.append(
            values.select(
                F.lit(kind).alias("id_kind"),
                hash_id("value", old_salt).alias("old_hash"),
                hash_id("value", new_salt).alias("new_hash"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


HASHED_CUSTOMERS_SQL = "select hash_id(customer_id) as customer_id_hash, customer_state from customers"


def sql_hash_function(spark: SparkSession, customers: DataFrame, salt: str) -> DataFrame:
    """Register ``hash_id`` for the session and pseudonymise customer ids from SQL text.

    The customers frame is exposed as the temporary view ``customers`` for the statement.
    """
    register_hash_function(spark, salt)
    customers.createOrReplaceTempView("customers")
    return spark.sql(HASHED_CUSTOMERS_SQL)
