"""Laws the jobs must obey, checked on the dirty tables and on generated rows."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from veiled_orders.operators.deidentify import deidentified_views, VIEW_BUILDERS
from veiled_orders.sources.raw import RawLayer, from_rows


def test_views_keep_row_counts(spark, odd):
    raw = RawLayer(spark, odd)
    views = deidentified_views(raw, "s1")
    for name, (table, _) in VIEW_BUILDERS.items():
        assert views[name].count() == raw[table].count(), name


ids = st.sampled_from(["a", "b", "c", "", None])
money = st.one_of(st.none(), st.decimals(min_value=0, max_value=999, places=2, allow_nan=False))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    orders=st.lists(st.tuples(ids, ids), max_size=8),
    customers=st.lists(st.tuples(ids, st.sampled_from(["p1", "p2", "", None])), max_size=6),
)
def test_repeat_orders_against_brute_force(spark, orders, customers):
    from collections import Counter

    from veiled_orders.operators.analytics import customer_repeat_orders

    def key(v):
        return v or ""

    reached: dict = {}
    for o, c in orders:
        for cc, person in customers:
            if key(cc) == key(c):
                reached.setdefault(key(person), set()).add(key(o))
    want = Counter(len(v) for v in reached.values())
    raw_orders = from_rows(spark, [(o, c, "delivered", None, None, None, None, None) for o, c in orders], "shop_orders")
    raw_customers = from_rows(spark, [(c, p, 1, "x", "SP") for c, p in customers], "customers")
    got = {r.orders_per_person: r.people for r in customer_repeat_orders(raw_orders, raw_customers).collect()}
    assert got == dict(want)
