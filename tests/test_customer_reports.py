"""Cohorts, distances, payment risk, hot keys and k-anonymous places on rows worked out by hand."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from veiled_orders.operators.baskets import categories_bought_together
from veiled_orders.operators.cohorts import customer_cohort_retention
from veiled_orders.operators.deidentify import deidentify_customers
from veiled_orders.operators.distance import delivery_distance_analysis
from veiled_orders.operators.k_anonymity import k_anonymous_customers
from veiled_orders.operators.payment_risk import payment_risk_analytics
from veiled_orders.sources.raw import RawLayer, from_rows
from tests.support import most_counted


def order(order_id, customer_id, bought=None, delivered=None, status="delivered"):
    return (order_id, customer_id, status, bought, None, None, delivered, None)


def test_cohorts_count_people_once_a_month(spark):
    customers = [("c1", "ann"), ("c2", "ann"), ("c2", "ann"), ("c3", "bob"), ("c4", None), ("c5", ""), (None, "eve"), ("c6", "zed")]
    orders = [
        order("o1", "c1", dt.datetime(2023, 1, 31, 23)), order("o2", "c2", dt.datetime(2023, 2, 1)), order("o2", "c2", dt.datetime(2023, 2, 1)),
        order("o3", "c3", dt.datetime(2023, 1, 5)), order("o4", "c1", dt.datetime(2024, 1, 1)), order("o5", "c3", dt.datetime(2024, 1, 31)),
        order("o6", "c4", dt.datetime(2023, 3, 1)), order("o7", "c5", dt.datetime(2023, 4, 1)), order("o8", "", dt.datetime(2023, 1, 1)),
        order("o9", "c6"), order("o10", "nobody", dt.datetime(2023, 1, 1)),
    ]
    report = customer_cohort_retention(
        from_rows(spark, orders, "shop_orders"), from_rows(spark, [(*c, 1, "a", "SP") for c in customers], "customers")
    )
    january, march = dt.date(2023, 1, 1), dt.date(2023, 3, 1)
    assert sorted(map(tuple, report.collect())) == [
        (january, 0, 3, 3, Decimal("100.0")), (january, 1, 1, 3, Decimal("33.3")), (january, 12, 2, 3, Decimal("66.7")),
        (march, 0, 1, 1, Decimal("100.0")), (march, 1, 1, 1, Decimal("100.0")),
    ]


def test_payments_count_once_however_many_orders_failed(spark):
    orders = [order("o1", "c", status="canceled"), order("o1", "c", status="unavailable"), order("o1", "c"), order("o2", "c", status="Canceled"), order(None, "c", status="canceled")]
    payments = [
        ("o1", 1, "boleto", 1, Decimal("10.10")), ("o1", 1, "boleto", 1, Decimal("10.10")), ("o2", 1, "boleto", 1, Decimal("5.00")),
        ("", 1, "boleto", 1, None), ("o1", 2, "voucher ", 1, None), ("o9", 1, None, 1, Decimal("1.00")),
    ]
    report = payment_risk_analytics(from_rows(spark, payments, "order_payments"), from_rows(spark, orders, "shop_orders"))
    assert {r.payment_type: tuple(r)[1:] for r in report.collect()} == {
        "boleto": (4, 3, Decimal("75.0"), Decimal("20.20")), "voucher ": (1, 1, Decimal("100.0"), None), None: (1, 0, Decimal("0.0"), None),
    }


def test_distances_run_between_the_middles_of_zips(spark):
    """A quarter of a meridian is 6371 km times half pi."""
    points = [(1, 0, 10), (1, 0, -10), (2, 90, 0), (3, None, 5), (4, 0, 0), (4, 0, 2)]
    geolocation = [(z, lat if lat is None else Decimal(lat), Decimal(lng), "a", "SP") for z, lat, lng in points]
    start = dt.datetime(2024, 1, 1)
    orders = [order("o1", "c1", start, start + dt.timedelta(days=3, hours=23)), order("o2", "c2", start, start + dt.timedelta(days=40)), order("o3", "c1", start)]
    items = [
        ("o1", 1, "p", "s1", None, None, Decimal("10.00")), ("o1", 2, "p", "s1", None, None, Decimal("10.01")), ("o1", 3, "p", "s2", None, None, None),
        ("o1", 4, "p", "missing", None, None, Decimal("99.00")), ("o2", 1, "p", "s1", None, None, None), ("o3", 1, "p", "s3", None, None, Decimal("1.00")),
    ]
    report = delivery_distance_analysis(
        from_rows(spark, items, "order_items"),
        from_rows(spark, orders, "shop_orders"),
        from_rows(spark, [("c1", "u", 1, "a", "SP"), ("c2", "u", 3, "a", "SP"), ("c2", "u", None, "a", "SP")], "customers"),
        from_rows(spark, [("s1", 2, "a", "SP"), ("s2", 1, "a", "SP"), ("s3", 4, "a", "SP"), ("s3", 4, "b", "SP")], "sellers"),
        from_rows(spark, geolocation, "geolocation"),
    )
    found = {r.delivery_time_range: r for r in report.collect()}
    quarter = 6371 * 3.141592653589793 / 2
    near = found["0-3_days"]
    assert (near.items, near.located_items, near.average_freight) == (3, 3, Decimal("10.01"))
    assert near.average_distance_km == pytest.approx(quarter * 2 / 3)
    late = found["30+_days"]
    assert tuple(late)[1:] == (2, 0, None, None)
    assert (found[None].items, found[None].average_freight) == (2, Decimal("1.00"))
    assert found[None].average_distance_km == pytest.approx(quarter / 90)


def people_by_place(rows):
    groups = defaultdict(set)
    for r in rows:
        groups[r.customer_state, r.customer_city].add(r.customer_unique_id_hash)
    return groups


def test_places_are_hidden_step_by_step(spark):
    def some(place, people):
        return [(f"{place}{n}", f"{place}{n}", 1, place[1], place[0]) for n in people]

    customers = from_rows(
        spark,
        some(("SP", "big"), "abc") + some(("SP", "big"), "a") + some(("SP", "small"), "ab") + some(("SP", "tiny"), "a")
        + some(("RJ", "small"), "ab") + some((None, None), "a") + some((None, "named"), "abc"),
        "customers",
    )
    released = k_anonymous_customers(customers, "s", k=3)
    assert released.columns == deidentify_customers(customers, "s").columns
    groups = people_by_place(released.collect())
    assert {place: len(people) for place, people in groups.items()} == {("SP", "big"): 3, ("SP", None): 3, (None, None): 3, (None, "named"): 3}
    assert released.count() == 13
    # With one person fewer, those without any place are withheld.
    fewer = k_anonymous_customers(customers.where("customer_state IS NOT NULL OR customer_city IS NOT NULL"), "s", k=3)
    assert (None, None) not in people_by_place(fewer.collect())


@pytest.mark.parametrize("k", [1, 2, 5, 40, 10_000])
def test_every_place_left_is_shared_by_k_people(spark, odd, k):
    rows = k_anonymous_customers(RawLayer(spark, odd)["customers"], "s", k).collect()
    assert all(len(people) >= k for people in people_by_place(rows).values())
    assert rows or k == 10_000


def test_categories_of_the_same_people(spark):
    """ann buys tea and cups in two orders, bob both at once, eve only tea, and zed only hats."""
    product = (None,) * 7
    report = categories_bought_together(
        from_rows(spark, [(o, 1, p, "s", None, None, None) for o, p in (("o1", "tea"), ("o2", "cup"), ("o3", "tea"), ("o3", "cup"), ("o3", "cup"), ("o4", "tea"), ("o5", "hat"), ("o5", "odd"))], "order_items"),
        from_rows(spark, [(p, c, *product) for p, c in (("tea", "Tea"), ("cup", "cups"), ("cup", "cups"), ("hat", "hats"), ("odd", None))], "products"),
        from_rows(spark, [order("o1", "c1"), order("o2", "c2"), order("o3", "c3"), order("o4", "c4"), order("o5", "c5")], "shop_orders"),
        from_rows(spark, [("c1", "ann", 1, "a", "SP"), ("c2", "ann", 1, "a", "SP"), ("c3", "bob", 1, "a", "SP"), ("c4", "eve", 1, "a", "SP"), ("c5", "zed", 1, "a", "SP")], "customers"),
    )
    assert [tuple(r) for r in report.collect()] == [("Tea", "cups", 2, 3, 2, pytest.approx(2 * 4 / 6))]


def test_orders_and_people_without_customer_id_are_not_paired_out(spark):
    """All of them share the one id that NULL stands for."""
    many = range(300)
    start = dt.datetime(2024, 1, 1)
    orders = from_rows(spark, [order(f"o{n}", None, start, start + dt.timedelta(days=2)) for n in many], "shop_orders")
    people = from_rows(spark, [(None, f"u{n}", n, "a", "SP") for n in many], "customers")
    items = from_rows(spark, [(f"o{n}", 1, ("tea", "cup")[n % 2], "s", None, None, Decimal("1.00")) for n in many], "order_items")
    products = from_rows(spark, [(p, p, *(None,) * 7) for p in ("tea", "cup")], "products")
    together = categories_bought_together(items, products, orders, people)
    assert [tuple(r) for r in together.collect()] == [("cup", "tea", 300, 300, 300, 1.0)]
    assert most_counted(together, "numOutputRows") < 3000

    sellers = from_rows(spark, [("s", 1, "a", "SP")], "sellers")
    places = from_rows(spark, [(n, Decimal(0), Decimal(0), "a", "SP") for n in many], "geolocation")
    distances = delivery_distance_analysis(items, orders, people, sellers, places)
    assert [tuple(r) for r in distances.collect()] == [("0-3_days", 90_000, 90_000, 0.0, Decimal("1.00"))]
    assert most_counted(distances, "numOutputRows") < 3000


def test_customers_are_not_gathered_by_state(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = k_anonymous_customers(RawLayer(spark, sf001)["customers"], "s")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
