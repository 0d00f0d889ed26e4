"""Approximate jobs stay within their stated tolerances of exact answers."""

import math

from pyspark.sql import functions as F

from veiled_orders.operators.analytics import approx_distinct_customers_by_state, approx_payment_value_quantiles
from veiled_orders.sources.raw import RawLayer


def test_distinct_people_within_five_percent(spark, sf01):
    customers = RawLayer(spark, sf01)["customers"]
    exact = {
        r.customer_state: r.people
        for r in customers.groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("people")).collect()
    }
    for r in approx_distinct_customers_by_state(customers).collect():
        assert abs(r.estimated_people - exact[r.customer_state]) <= 0.05 * exact[r.customer_state]


def test_payment_quantiles_within_rank_tolerance(spark, odd):
    payments = RawLayer(spark, odd)["order_payments"]
    values: dict = {}
    for r in payments.select("payment_type", "payment_value").collect():
        if r.payment_value is not None:
            values.setdefault(r.payment_type, []).append(r.payment_value)
    for r in approx_payment_value_quantiles(payments).collect():
        xs = sorted(values.get(r.payment_type, []))
        n = len(xs)
        for q, got in ((0.5, r.p50_value), (0.9, r.p90_value), (0.99, r.p99_value)):
            if n == 0:
                assert got is None
                continue
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            allowed = {xs[i - 1] for i in range(1, n + 1) if abs(i - target) <= slack}
            assert got in allowed, (r.payment_type, q)
