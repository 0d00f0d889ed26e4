"""De-identified rows and the wide summary against results worked out by hand."""

import datetime as dt
import hashlib
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from veiled_orders import jobs
from veiled_orders.functions import elapsed_days, elapsed_seconds
from veiled_orders.operators import deidentify
from veiled_orders.operators.policy import apply_policy
from veiled_orders.sources.raw import from_rows, ingest_csv

SALT = "pepper"
DAY = dt.datetime(2024, 3, 9, 10, 0)


def h(value: str) -> str:
    return hashlib.sha256((value + SALT).encode()).hexdigest()


@pytest.fixture
def raw(spark):
    """One delivered order with two items, two payments and a review, and one order without anything."""
    rows = {
        "customers": [("c1", "p1", 1000, "sao paulo", "SP")],
        "sellers": [("s1", 2000, "rio", "RJ")],
        "products": [("k1", "livros", 5, 90, 2, 4999, 10, 20, 30), ("k2", None, None, None, None, 500, 1, 2, 3)],
        "product_category_translation": [("livros", "books")],
        "shop_orders": [
            ("o1", "c1", "delivered", DAY, DAY, DAY, DAY + dt.timedelta(days=8, hours=-1), dt.datetime(2024, 3, 20)),
            ("o2", None, "created", DAY, None, None, None, dt.datetime(2024, 4, 1)),
        ],
        "order_items": [
            ("o1", 1, "k1", "s1", DAY, Decimal("50.00"), Decimal("20.00")),
            ("o1", 2, "k2", "s9", DAY, Decimal("999.99"), Decimal("100.00")),
        ],
        "order_payments": [("o1", 1, "credit_card", 3, Decimal("49.99")), ("o1", 2, "voucher", 0, Decimal("1000.00"))],
        "order_reviews": [("r1", "o1", 3, "", "fine", dt.datetime(2024, 3, 18), DAY)],
    }
    return {name: from_rows(spark, some, name) for name, some in rows.items()}


def test_products_items_and_payments(raw):
    products = {r.product_id_hash: r for r in deidentify.deidentify_products(raw["products"], SALT).collect()}
    assert tuple(products[h("k1")]) == (h("k1"), "livros", 2, 4999, 10, 20, 30, "medium")
    assert products[h("k2")].product_weight_range == "light"
    items = {r.order_item_id: r for r in deidentify.deidentify_order_items(raw["order_items"], SALT).collect()}
    assert tuple(items[1])[:7] == (h("o1"), 1, h("k1"), h("s1"), dt.date(2024, 3, 1), "50-99", "20-49")
    assert items[1].freight_percentage_of_price == 40
    assert (items[2].price_range, items[2].freight_range) == ("500-999", "100+")
    payments = deidentify.deidentify_order_payments(raw["order_payments"], SALT)
    bands = {r.payment_sequential: (r.installment_range, r.payment_value_range) for r in payments.collect()}
    assert bands == {1: ("2-3_installments", "0-49"), 2: ("13+_installments", "1000+")}
    masked = apply_policy(raw["order_payments"], "order_payments", SALT)
    assert "payment_value" not in masked.columns and {r.installment_range for r in masked.collect()} == {b for b, _ in bands.values()}


def test_periods_ignore_the_session_time_zone(spark):
    times = spark.sql("SELECT TIMESTAMP_NTZ'2023-03-12 02:30:00' a, TIMESTAMP_NTZ'2023-03-15 02:45:00' b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            row = times.select(elapsed_days("a", "b"), elapsed_days("b", "a"), elapsed_seconds("a", "b")).first()
            assert tuple(row) == (3, -3, 3 * 86_400 + 900)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_keeps_empty_strings_apart_from_missing_values(spark, scratch):
    path = os.path.join(scratch, "customers.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"",u1,,"a, ""b""",\n')
    assert [tuple(r) for r in ingest_csv(spark, path, "customers").collect()] == [("", "u1", None, 'a, "b"', None)]


def test_reports_stay_published_under_the_output_root(spark, sf001, scratch):
    spark.conf.set("spark.veiled_orders.output_root", scratch)
    try:
        assert jobs.load_report(spark, sf001).count() == 0  # nothing published yet
        computed = jobs.geo_analytics(spark, sf001)
        jobs.geo_analytics(spark, sf001)
        published = jobs.load_report(spark, sf001)
        assert published.count() == computed.count()
        assert published.where("customer_state = 'unknown'").count() == computed.where("customer_state IS NULL").count()
        status = {r.report: r.row_count for r in jobs.report_status(spark, sf001).collect()}
        assert status["geo_analytics"] == computed.count() and status["payment_type_analytics"] == 0
        first = jobs.stream_deidentify_orders(spark, sf001).count()
        assert jobs.stream_deidentify_orders(spark, sf001).count() == first  # resumes: nothing new to read
    finally:
        spark.conf.unset("spark.veiled_orders.output_root")
