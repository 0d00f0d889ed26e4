"""Retention of buyers by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veiled_orders.functions import id_key, rounded_quotient, to_month


def purchase_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, month) of purchases; a person is a customer_unique_id, NULL and '' as one.

    Orders and customers meet as distinct (customer, month) and (customer, person) pairs, so a
    customer id that many rows share costs its distinct months times its people, not its rows.
    """
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        id_key("customer_id").alias("customer_key"), to_month("order_purchase_timestamp").alias("month")
    )
    people = customers.select(id_key("customer_id").alias("customer_key"), id_key("customer_unique_id").alias("person"))
    return bought.distinct().join(people.distinct(), "customer_key").select("person", "month").distinct()


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since: how many of its people bought then.

    Everyone counts once per month, whatever the status of their orders. A person's months are few,
    so they are gathered into one array; no second pass looks up the first of them.
    """
    months = purchase_months(orders, customers).groupBy("person").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months")
    active = months.select(first.alias("cohort_month"), F.explode("months").alias("month")).groupBy("cohort_month", "month")
    counted = active.agg(F.count(F.lit(1)).alias("people"))
    # Everyone of a cohort bought in its first month.
    cohort = F.first("people").over(Window.partitionBy("cohort_month").orderBy("month"))
    return counted.withColumn("cohort_people", cohort).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "people",
        "cohort_people",
        rounded_quotient(F.col("people") * 100, F.col("cohort_people"), 1, precision=5).alias("retention_percentage"),
    )
