"""Column functions on hand-made edge cases: hashing, dates, shares, text flags, bands, means."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veiled_orders.functions import (
    DELIVERY_TIME_RANGE,
    FREIGHT_RANGE,
    INSTALLMENT_RANGE,
    PAYMENT_VALUE_RANGE,
    PRICE_RANGE,
    PRODUCT_WEIGHT_RANGE,
    REVIEW_SENTIMENT,
    calendar_days,
    elapsed_days,
    freight_pct,
    has_text,
    hash_id,
    on_time,
    register_hash_function,
    require_salt,
    rounded_mean,
    to_month,
)
from veiled_orders.operators.deidentify import truncate_toward_zero


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype, True)]))


def values_of(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_hash_vectors(spark):
    df = one_column(spark, ["abc", "", None, "são"], T.StringType())
    got = values_of(df, hash_id("x", "test-salt"))
    assert got == [
        "1c1867bbc39cd4c56a3ecd1c75fb0b60c00c892a19fb8dfec39b7836074e8a82",
        "087280357dfdc5a3177e17b7424c7dfb1eab2d08ba3bedeb243dc51d5c18dc88",
        "087280357dfdc5a3177e17b7424c7dfb1eab2d08ba3bedeb243dc51d5c18dc88",
        "d35f7a5612e85e3ced6e2d59078e7067592207913b431951d6a1abd96e7a0fef",
    ]


def test_salt_is_required():
    for bad in ("", None):
        with pytest.raises(ValueError):
            require_salt(bad)
    with pytest.raises(ValueError):
        hash_id("x", "")


def test_sql_hash_function_matches_column_hash(spark):
    register_hash_function(spark, "it's-a-salt")
    row = spark.sql("select hash_id('abc') a, hash_id(null) n, hash_id('') e").first()
    expected = one_column(spark, ["abc"], T.StringType()).select(hash_id("x", "it's-a-salt")).first()[0]
    assert row.a == expected
    assert row.n == row.e


def test_month_and_day_arithmetic(spark):
    ts = dt.datetime.fromisoformat
    rows = [
        (ts("2024-03-01 23:00:00"), ts("2024-03-05 01:00:00"), 3, 4),
        (ts("2024-03-05 01:00:00"), ts("2024-03-01 23:00:00"), -3, -4),
        (ts("2024-03-01 00:00:00.500000"), ts("2024-03-02 00:00:00"), 0, 1),
        (ts("2024-03-01 00:00:00"), ts("2024-04-15 12:00:00"), 45, 45),
        (None, ts("2024-04-15 12:00:00"), None, None),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz, e int, c int"
    df = spark.createDataFrame(rows, schema)
    for r in df.select(elapsed_days("a", "b").alias("e2"), calendar_days("a", "b").alias("c2"), "e", "c").collect():
        assert (r.e2, r.c2) == (r.e, r.c)
    month = spark.createDataFrame([(ts("2024-02-29 23:59:59"),), (None,)], "a timestamp_ntz")
    assert values_of(month, to_month("a")) == [dt.date(2024, 2, 1), None]


def test_on_time_is_three_valued(spark):
    ts = dt.datetime.fromisoformat
    df = spark.createDataFrame(
        [
            (ts("2024-03-01 00:00:00"), ts("2024-03-01 00:00:00")),
            (ts("2024-03-01 00:00:01"), ts("2024-03-01 00:00:00")),
            (None, ts("2024-03-01 00:00:00")),
            (ts("2024-03-01 00:00:00"), None),
        ],
        "d timestamp_ntz, e timestamp_ntz",
    )
    assert values_of(df, on_time("d", "e")) == [True, False, None, None]


def test_freight_share(spark):
    rows = [
        (Decimal("0.09"), Decimal("0.80"), 11.3),
        (Decimal("1.00"), Decimal("3.00"), 33.3),
        (Decimal("30.00"), Decimal("10.00"), 300.0),
        (Decimal("0.00"), Decimal("10.00"), 0.0),
        (Decimal("5.00"), Decimal("0.00"), None),
        (None, Decimal("10.00"), None),
        (Decimal("0.01"), Decimal("0.08"), 12.5),
    ]
    df = spark.createDataFrame(rows, "f decimal(12,2), p decimal(12,2), want double")
    for got, want in df.select(freight_pct("f", "p"), "want").collect():
        assert got == want


def test_text_presence(spark):
    # Made-up review texts covering blank and non-blank edge cases.
    df = one_column(spark, [None, "", "   ", "\t", " ", "ok", " padded "], T.StringType())
    assert values_of(df, has_text("x")) == [False, False, False, True, True, True, True]


def test_exact_mean_avoids_double_rounding(spark):
    values = [Decimal("0.01")] * 10_000 + [Decimal("0.00")] * 10_001
    df = one_column(spark, values, T.DecimalType(12, 2))
    ours = df.agg(rounded_mean("x", 2, 2)).first()[0]
    naive = df.agg(F.round(F.avg("x"), 2)).first()[0]
    assert ours == Decimal("0.00")
    assert naive == Decimal("0.01")


def test_mean_rounds_half_away_from_zero(spark):
    df = one_column(spark, [1, 2, 2, 2], T.IntegerType())
    assert df.agg(rounded_mean("x", 1)).first()[0] == Decimal("1.8")
    neg = one_column(spark, [-1, -2], T.IntegerType())
    assert neg.agg(rounded_mean("x", 0)).first()[0] == Decimal("-2")
    empty = one_column(spark, [None], T.IntegerType())
    assert empty.agg(rounded_mean("x", 2)).first()[0] is None


@pytest.mark.parametrize(
    "band, dtype, cases",
    [
        (PRODUCT_WEIGHT_RANGE, T.IntegerType(), [(499, "very_light"), (500, "light"), (1999, "light"), (2000, "medium"),
                                                  (4999, "medium"), (5000, "heavy"), (14999, "heavy"), (15000, "very_heavy"),
                                                  (None, None)]),
        (DELIVERY_TIME_RANGE, T.IntegerType(), [(-1, "0-3_days"), (3, "0-3_days"), (4, "4-7_days"), (7, "4-7_days"),
                                                 (8, "8-15_days"), (15, "8-15_days"), (16, "16-30_days"), (30, "16-30_days"),
                                                 (31, "30+_days"), (None, None)]),
        (PRICE_RANGE, T.DecimalType(12, 2), [(Decimal("-1"), "0-49"), (Decimal("49.99"), "0-49"), (Decimal("50"), "50-99"),
                                              (Decimal("99.99"), "50-99"), (Decimal("100"), "100-249"),
                                              (Decimal("249.99"), "100-249"), (Decimal("250"), "250-499"),
                                              (Decimal("499.99"), "250-499"), (Decimal("500"), "500-999"),
                                              (Decimal("999.99"), "500-999"), (Decimal("1000"), "1000+"), (None, None)]),
        (PAYMENT_VALUE_RANGE, T.DecimalType(12, 2), [(Decimal("49.99"), "0-49"), (Decimal("1000"), "1000+"), (None, None)]),
        (FREIGHT_RANGE, T.DecimalType(12, 2), [(Decimal("19.99"), "0-19"), (Decimal("20"), "20-49"), (Decimal("49.99"), "20-49"),
                                                (Decimal("50"), "50-99"), (Decimal("99.99"), "50-99"), (Decimal("100"), "100+"),
                                                (None, None)]),
        (INSTALLMENT_RANGE, T.IntegerType(), [(1, "single_payment"), (2, "2-3_installments"), (3, "2-3_installments"),
                                               (4, "4-6_installments"), (6, "4-6_installments"), (7, "7-12_installments"),
                                               (12, "7-12_installments"), (13, "13+_installments"), (0, "13+_installments"),
                                               (-1, "13+_installments"), (None, None)]),
        (REVIEW_SENTIMENT, T.IntegerType(), [(0, "negative"), (2, "negative"), (3, "neutral"), (4, "positive"),
                                              (6, "positive"), (None, None)]),
    ],
)
def test_band_boundaries(spark, band, dtype, cases):
    df = one_column(spark, [v for v, _ in cases], dtype)
    assert values_of(df, band("x")) == [label for _, label in cases]


def test_coordinates_truncate_toward_zero(spark):
    df = one_column(spark, [Decimal("-23.56"), Decimal("-0.04"), Decimal("4.99"), None], T.DecimalType(23, 20))
    got = values_of(df, truncate_toward_zero("x").cast("decimal(4,1)"))
    assert got == [Decimal("-23.5"), Decimal("0.0"), Decimal("4.9"), None]


def test_salt_is_redacted_from_plans(spark, sf001, capsys):
    from veiled_orders import jobs

    df = jobs.deidentify_customers(spark, sf001)
    df.explain(True)
    printed = capsys.readouterr().out
    assert "sha2" in printed
    salt = spark.conf.get("spark.veiled_orders.secret_salt")
    assert salt not in printed
    # Spark writes the session's settings to its event log, except those named as secrets.
    assert salt not in spark.conf.get("spark.sql.redaction.string.regex")
