"""Payments of orders that never reached their buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiled_orders.functions import id_key, rounded_quotient

#: Order states, exactly as stored, that make an order's payments count as failed.
FAILED_STATES = ("canceled", "unavailable")


def payment_risk_analytics(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per payment type as stored: payments, and how many and how much belong to failed orders.

    A payment is failed if any order row with its order id is in a failed state; the ids of failed
    orders are made distinct first, so repeated order rows never multiply payments. Payments are
    summed per order and type before they meet them, so an id that many payments share is one row.
    """
    failed = orders.where(F.col("order_status").isin(*FAILED_STATES)).select(id_key("order_id").alias("order_key")).distinct()
    per_order = payments.groupBy(id_key("order_id").alias("order_key"), "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("value")
    )
    flagged = per_order.join(failed.withColumn("failed", F.lit(True)), "order_key", "left")
    totals = flagged.groupBy("payment_type").agg(
        F.sum("n").alias("transactions"),
        F.coalesce(F.sum(F.when(F.col("failed"), F.col("n"))), F.lit(0)).cast("bigint").alias("failed_transactions"),
        F.sum(F.when(F.col("failed"), F.col("value"))).cast("decimal(22,2)").alias("failed_value"),
    )
    percentage = rounded_quotient(F.col("failed_transactions") * 100, F.col("transactions"), 1, precision=5)
    return totals.select("payment_type", "transactions", "failed_transactions", percentage.alias("failed_percentage"), "failed_value")
