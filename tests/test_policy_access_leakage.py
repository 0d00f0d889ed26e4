"""Policy masking, role filtering and the leakage check."""

import pytest

from veiled_orders.operators.access import visible_rows
from veiled_orders.operators.policy import POLICY, annotate_sensitivity, apply_policy
from veiled_orders.sources.raw import RawLayer


def test_policy_levels_travel_in_metadata(spark, sf001):
    raw = RawLayer(spark, sf001)
    masked = apply_policy(raw["order_reviews"], "order_reviews", "s")
    levels = {f.name: f.metadata.get("sensitivity") for f in masked.schema.fields}
    assert levels == {
        "review_id_hash": "high", "order_id_hash": "high", "review_score": "low", "has_review_title": "high",
        "has_review_comment": "high", "review_creation_month": "medium", "review_answer_timestamp": "low",
    }
    assert masked.count() == raw["order_reviews"].count()


def test_raw_columns_carry_their_level(spark, sf001):
    raw = RawLayer(spark, sf001)
    annotated = annotate_sensitivity(raw["sellers"], "sellers")
    assert {f.name: f.metadata["sensitivity"] for f in annotated.schema.fields} == {
        "seller_id": "high", "seller_zip_code_prefix": "unlabelled", "seller_city": "unlabelled",
        "seller_state": "unlabelled",
    }


def test_policy_decides_every_raw_column(spark, sf001):
    raw = RawLayer(spark, sf001)
    for table in POLICY:
        apply_policy(raw[table], table, "s")
    with pytest.raises(ValueError, match="does not decide"):
        apply_policy(raw["customers"].withColumnRenamed("customer_city", "town"), "customers", "s")


def test_role_grants(spark):
    rows = spark.createDataFrame([("SP", 1), ("RJ", 2), (None, 3), ("sp", 4), ("SP", 5)], "state string, n int")
    # Made-up grants: a repeated grant, a NULL value, a lower-case value, a padded value, a star.
    grants = spark.createDataFrame(
        [("a", "SP"), ("a", "SP"), ("a", None), ("b", "*"), ("c", " RJ"), ("C", "RJ"), ("d", None), (None, "*")],
        "role_name string, granted_value string",
    )

    def seen(role):
        return sorted(r.n for r in visible_rows(rows, grants, role, "state").collect())

    assert seen("a") == [1, 5]
    assert seen("b") == [1, 2, 3, 4, 5]
    assert seen("c") == []
    assert seen("C") == [2]
    assert seen("d") == []
    assert seen("nobody") == []
