"""Jobs that change stored layers, on small tables whose results were worked out by hand.

People, orders and texts are made up for these tests.
"""

import datetime as dt
import os

import pytest

from veiled_orders.plans.curate import curate_raw_layer
from veiled_orders.plans.named_layers import persist_named_layers
from veiled_orders.schemas import RAW_LAYER_TABLES, RAW_SCHEMAS
from veiled_orders.sources.raw import RawLayer, from_rows

OLD, NEW = dt.datetime(2023, 5, 1, 12), dt.datetime(2024, 5, 1, 12)
MIDNIGHT = dt.datetime(2024, 1, 1)
DAY = dt.date(2024, 1, 1)


def order(order_id, customer_id, bought, approved=None, carrier=None, delivered=None, status="delivered"):
    return (order_id, customer_id, status, bought, approved, carrier, delivered, None)


def tables(spark, **rows):
    return {name: from_rows(spark, rows.get(name, []), name) for name in RAW_LAYER_TABLES}


def store(frames, root):
    for name, rows in frames.items():
        rows.write.mode("overwrite").parquet(f"{root}/{name}")


def ids(frame, column):
    return sorted(str(r[0]) for r in frame.select(column).collect())


@pytest.fixture
def people(spark, scratch):
    """gone: bought only before 2024. back: bought again. quiet: never bought. shared: an id of two people."""
    frames = tables(
        spark,
        customers=[
            ("c1", "gone", 1, "a", "SP"), ("c1", "gone", 1, "a", "SP"), ("c2", "gone", 1, "a", "SP"), ("c3", "back", 1, "a", "SP"),
            ("c4", "back", 1, "a", "SP"), ("c5", "quiet", 1, "a", "SP"), ("c6", "gone", 1, "a", "SP"), ("c6", "back", 1, "a", "SP"),
            (None, "nameless", 1, "a", "SP"), ("c7", None, 1, "a", "SP"), ("c8", "", 1, "a", "SP"), ("c9", "edge", 1, "a", "SP"),
        ],
        shop_orders=[
            order("o1", "c1", OLD), order("o2", "c2", None), order("o3", "c3", OLD), order("o4", "c4", NEW), order("o5", "c5", None),
            order("o6", "c6", OLD), order("o7", "c7", OLD), order("o8", "c8", OLD), order("o9", "c9", MIDNIGHT), order("o10", None, OLD),
            order("o11", "unknown", OLD), order("o3", "c1", OLD), order(None, "c1", OLD),
        ],
        order_items=[("o1", 1, "p", "s", None, None, None), ("o1", 1, "p", "s", None, None, None), ("o3", 1, "p", "s", None, None, None), (None, 1, "p", "s", None, None, None)],
        order_payments=[("o2", 1, "boleto", 1, None), ("o6", 1, "boleto", 1, None)],
        order_reviews=[("r1", "o1", 5, None, None, None, None), ("r2", "orphan", 5, None, None, None, None)],
    )
    root = os.path.join(scratch, "raw")
    store(frames, root)
    return root


def test_curation_keeps_one_row_per_key(spark, scratch):
    frames = tables(
        spark,
        customers=[
            ("c1", "u", 1, "a", "SP"), ("c1", "u", 1, "a", "SP"), ("c1", "u", 1, "a", "SP"),  # repeats
            ("c2", "u", 1, "a", "SP"), ("c2", "u", 1, "b", "SP"), ("c2", "u", 1, "b", "SP"),  # a conflict, with a repeat
            (None, "u", 1, "a", "SP"), (None, "u", 1, "a", "SP"), ("", "u", 1, "a", "SP"),  # no key
            ("C1", "u", 1, "a", "SP"),
        ],
        shop_orders=[
            order("o1", "c", OLD, OLD), order("o1", "c", OLD, OLD, OLD), order("o1", "c", OLD, OLD, OLD, NEW),  # versions
            order("o2", "c", OLD, NEW, None, NEW), order("o2", "c", NEW, NEW, None, NEW), order("o2", "c", OLD),  # two are the latest
            order("o3", "c", OLD), order("o3", "c", OLD),
            order("o4", "c", OLD, NEW, None, OLD), order("o4", "c", OLD, None, NEW, OLD),  # the carrier date decides first
        ],
        order_reviews=[("r1", "o1", 5, None, None, None, None), ("r1", "o2", 5, None, None, None, None), ("r2", None, 5, None, None, None, None)],
    )
    counts = {r.table_name: tuple(r)[1:] for r in curate_raw_layer(frames, scratch).collect()}
    assert counts["customers"] == (10, 2, 3, 0, 5)
    assert counts["shop_orders"] == (10, 3, 1, 3, 3)
    assert counts["order_reviews"] == (3, 2, 0, 0, 1)
    assert counts["sellers"] == (0, 0, 0, 0, 0) and len(counts) == 8
    assert all(c[0] == sum(c[1:]) for c in counts.values())
    curated = RawLayer(spark, f"{scratch}/curated", suffix="")
    assert {(r.order_id, r.order_delivered_customer_date, r.order_delivered_carrier_date) for r in curated["shop_orders"].collect()} == {
        ("o1", NEW, OLD), ("o3", None, None), ("o4", OLD, NEW),
    }
    reasons = spark.read.parquet(f"{scratch}/quarantine/customers").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {"missing key": 3, "conflicting rows": 2}
    assert {r.reason for r in spark.read.parquet(f"{scratch}/quarantine/shop_orders").collect()} == {"several latest versions"}
    curate_raw_layer(frames | {"customers": frames["customers"].limit(0)}, scratch)
    assert spark.read.parquet(f"{scratch}/curated/customers").count() == spark.read.parquet(f"{scratch}/quarantine/customers").count() == 0


def test_named_layers_are_found_by_name_and_hold_no_salt(spark, sf001, scratch):
    salt = "a-salt-made-up-for-this-test"
    spark.sql("CREATE SCHEMA IF NOT EXISTS raw")
    spark.sql("CREATE OR REPLACE TEMPORARY VIEW one AS SELECT 1 AS x")
    spark.sql("DROP TABLE IF EXISTS raw.left_over")
    spark.range(1).write.format("parquet").option("path", f"{scratch}/left_over").saveAsTable("raw.left_over")
    raw = RawLayer(spark, sf001)
    try:
        for _ in range(2):
            report = {(r.layer, r.table_name): r.row_count for r in persist_named_layers(raw, salt, scratch).collect()}
        later = spark.newSession()
        held = {(schema, r.tableName) for schema in ("raw", "anonymized") for r in later.sql(f"SHOW TABLES IN {schema}").where("NOT isTemporary").collect()}
        assert held == set(report) and len(held) == 18
        source, stored = raw["shop_orders"], later.table("raw.orders")
        assert stored.columns == source.columns and sorted(map(str, stored.collect())) == sorted(map(str, source.collect()))
        for layer, name in report:
            assert salt not in later.sql(f"SHOW CREATE TABLE {layer}.{name}").first()[0]
            assert salt not in str(later.sql(f"DESCRIBE TABLE EXTENDED {layer}.{name}").collect())
        joined = later.sql("SELECT count(*) FROM anonymized.orders JOIN anonymized.customers USING (customer_id_hash)").first()[0]
        assert joined > 0 and report["anonymized", "orders"] == source.count()
    finally:
        spark.sql("DROP SCHEMA IF EXISTS raw CASCADE")
        spark.sql("DROP SCHEMA IF EXISTS anonymized CASCADE")


HEADERS = {name: ",".join(RAW_SCHEMAS[name].names) + "\n" for name in RAW_LAYER_TABLES}


@pytest.fixture
def exports(scratch):
    """One file per table, all of them empty but for reviews and items."""
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)

    def write(table, text):
        with open(f"{folder}/{table}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(HEADERS[table] + text)

    for name in RAW_LAYER_TABLES:
        write(name, "")
    write("order_reviews", 'r1,o1,5,"","line one\r\nline ""two"",\n\tthree ",2024-01-02 00:00:00,\nr1,o1,5,"","line one\r\nline ""two"",\n\tthree ",2024-01-02 00:00:00,\n')
    write("order_items", "o1,1,p1,s1,2024-01-02 10:00:00,10.50,1.2\n")
    return folder, write
