"""Raw-layer reading: declared schemas are enforced, CSV exports load exactly."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from veiled_orders.sources.raw import SchemaMismatch, conform_to_schema, ingest_csv, read_raw_table


def test_wrong_type_or_missing_column_fails(spark, sf001, scratch):
    orders = read_raw_table(spark, os.path.join(sf001, "shop_orders.parquet"), "shop_orders")
    with pytest.raises(SchemaMismatch, match="order_purchase_timestamp"):
        conform_to_schema(orders.withColumn("order_purchase_timestamp", F.col("order_purchase_timestamp").cast("string")), "shop_orders")
    with pytest.raises(SchemaMismatch, match="missing column customer_id"):
        conform_to_schema(orders.drop("customer_id"), "shop_orders")
    with pytest.raises(SchemaMismatch, match="undeclared"):
        conform_to_schema(orders.withColumn("extra", F.lit(1)), "shop_orders")


def test_csv_round_trip_keeps_values(spark, sf001, scratch):
    # Review text with commas, quotes and line breaks; the values are made up for the test.
    rows = [
        ("r1", "o1", 5, "Ótimo, recomendo", 'disse "ok"\nsegunda linha', None, None),
        ("r2", "o2", None, None, "\t", None, None),
    ]
    reviews = spark.createDataFrame(rows, read_raw_table(spark, os.path.join(sf001, "order_reviews.parquet"), "order_reviews").schema)
    path = os.path.join(scratch, "reviews_csv")
    (
        reviews.write.option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    back = ingest_csv(spark, path, "order_reviews")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, reviews.collect()), key=str)
    items = os.path.join(scratch, "items.csv")
    with open(items, "w") as f:
        f.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n")
        f.write("o1,1,p1,s1,2024-01-02 10:00:00,10.50,1.25\n")
    assert ingest_csv(spark, items, "order_items").first().price == Decimal("10.50")
    with open(items, "a") as f:
        f.write("o2,not-a-number,p1,s1,2024-01-02 10:00:00,10.50,1.25\n")
    with pytest.raises(Exception):
        ingest_csv(spark, items, "order_items").collect()


def test_registering_a_layer_resets_its_namespace(spark):
    from veiled_orders.sources.raw import register_layer

    df = spark.range(3)
    register_layer({"a": df, "b": df}, "ns")
    register_layer({"b": df, "c": df}, "ns")
    names = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert {"ns_b", "ns_c"} <= names and "ns_a" not in names
    assert spark.table("ns_c").count() == 3
