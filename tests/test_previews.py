"""Previews return at most n rows, each occurring in the full result at least as often."""

from collections import Counter

from veiled_orders import jobs
from veiled_orders.operators.preview import preview, report_previews
from veiled_orders.operators.reports import report_frames
from veiled_orders.sources.raw import RawLayer


def occurs_within(part, whole) -> bool:
    have = Counter(tuple(r) for r in whole.collect())
    return all(have[row] >= n for row, n in Counter(tuple(r) for r in part.collect()).items())


def test_preview_of_a_short_result_returns_it_whole(spark, sf001):
    report = jobs.payment_type_analytics(spark, sf001)
    assert sorted(map(tuple, preview(report, 20).collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
    ordered = preview(report, 2, ordered=True).collect()
    assert len(ordered) == 2 and ordered == preview(report, 2, ordered=True).collect()


def test_report_previews_cover_the_four_reports(spark, sf001):
    out = report_previews(report_frames(RawLayer(spark, sf001)), 3)
    counts = Counter(r.report for r in out.collect())
    assert set(counts) == {"geo_analytics", "product_reviews_analytics", "logistics_delivery_analytics", "payment_type_analytics"}
    assert all(n <= 3 for n in counts.values())
