"""Physical plans: no Python evaluation, no cartesian products, pruned scans, one shuffle per side."""

import pytest

from veiled_orders import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["order_summary_wide", "geo_analytics", "product_reviews_analytics", "state_flow_matrix", "seller_performance",
     "summary_row_count", "relationship_edges", "leakage_check", "role_visible_summary", "referential_gaps"],
)
def test_no_python_and_no_cartesian(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.geo_analytics(spark, sf001))
    assert "review_comment_message" not in text
    assert "ReadSchema: struct<order_id:string,customer_id:string>" in text
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(12,2)>" in text


def test_summary_shuffles_each_side_once(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = jobs.order_summary_wide(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # orders and customers by customer hash; items and products by product hash; enriched items
    # and sellers by seller hash; orders, enriched items, payments and reviews by order hash.
    assert text.count("Exchange hashpartitioning") == 10
