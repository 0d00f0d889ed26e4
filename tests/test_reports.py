"""The four reports on small hand-worked samples, plus their contract checks and publication."""

import datetime as dt
from decimal import Decimal

import pytest
from veiled_orders.operators import reports
from veiled_orders.sources.raw import from_rows

D = Decimal


def test_geography_sample(spark):
    states = {"SP": ["150.50", "200.00", "50.25"], "RJ": ["89.90", "120.00"], "MG": ["350.00"]}
    customers, orders, payments = [], [], []
    n = 0
    for state, values in states.items():
        for v in values:
            n += 1
            customers.append((f"c{n}", f"u{n}", 1000 + n, "city", state))
            orders.append((f"o{n}", f"c{n}", "delivered", None, None, None, None, None))
            payments.append((f"o{n}", 1, "credit_card", 1, D(v)))
    out = reports.geo_analytics(
        from_rows(spark, orders, "shop_orders"), from_rows(spark, customers, "customers"),
        from_rows(spark, payments, "order_payments"),
    )
    got = {r.customer_state: (r.total_orders, r.average_payment) for r in out.collect()}
    assert got == {"SP": (3, D("133.58")), "RJ": (2, D("104.95")), "MG": (1, D("350.00"))}


def test_product_review_sample(spark):
    scores = {"utilidades_domesticas": [5, 2, 4], "perfumeria": [4, 5], "juguetes": [5]}
    products, items, reviews = [], [], []
    n = 0
    for category, values in scores.items():
        products.append((f"p_{category}", category, 10, 100, 1, 500, 10, 10, 10))
        for s in values:
            n += 1
            items.append((f"o{n}", 1, f"p_{category}", "s1", None, D("10.00"), D("1.00")))
            reviews.append((f"r{n}", f"o{n}", s, None, None, None, None))
    out = reports.product_reviews_analytics(
        from_rows(spark, reviews, "order_reviews"), from_rows(spark, items, "order_items"),
        from_rows(spark, products, "products"),
    )
    got = {r.product_category_name: (r.total_reviews, r.average_rating) for r in out.collect()}
    assert got == {"utilidades_domesticas": (3, D("3.67")), "perfumeria": (2, D("4.50")), "juguetes": (1, D("5.00"))}


def test_logistics_sample(spark):
    day = dt.datetime.fromisoformat
    pairs = [("2026-01-01", "2026-01-05"), ("2026-01-02", "2026-01-10"), ("2026-01-03", "2026-01-06"), ("2026-01-04", "2026-01-12")]
    orders = [
        (f"o{i}", f"c{i}", "delivered", day(a + " 10:00:00"), None, None, day(b + " 09:00:00"), None)
        for i, (a, b) in enumerate(pairs)
    ]
    out = reports.logistics_delivery_analytics(from_rows(spark, orders, "shop_orders")).collect()
    assert [(r.id, r.average_shipping_days) for r in out] == [(1, D("5.80"))]
    empty = reports.logistics_delivery_analytics(from_rows(spark, [], "shop_orders")).collect()
    assert [(r.id, r.average_shipping_days) for r in empty] == [(1, None)]


def test_payment_type_sample(spark):
    rows = [("o1", 1, "credit_card", 1, D("150.50")), ("o2", 1, "credit_card", 1, D("200.00")),
            ("o3", 1, "boleto", 1, D("89.90")), ("o4", 1, "voucher", 1, D("350.00")),
            ("o5", 1, "Credit_Card", 1, None)]
    out = reports.payment_type_analytics(from_rows(spark, rows, "order_payments"))
    got = {r.payment_type: (r.transactions, r.average_amount) for r in out.collect()}
    assert got == {"credit_card": (2, D("175.25")), "boleto": (1, D("89.90")), "voucher": (1, D("350.00")),
                   "Credit_Card": (1, None)}
