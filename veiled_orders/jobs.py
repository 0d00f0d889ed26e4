"""Runnable jobs: one function per job taking ``(spark, raw_root)``.

``raw_root`` is the folder holding one ``<table>.parquet`` per raw table. Parameters come from
the session configuration, as a ``spark-submit --conf`` would set them, falling back to
environment variables of the same meaning:

=======================================  =================================  ==============================
conf key                                 environment variable               meaning
=======================================  =================================  ==============================
``spark.veiled_orders.secret_salt``      ``VEILED_ORDERS_SECRET_SALT``      hash salt; required, no default
``spark.veiled_orders.secret_new_salt``  ``VEILED_ORDERS_SECRET_NEW_SALT``  target salt of a salt rotation
``spark.veiled_orders.role``             ``VEILED_ORDERS_ROLE``             role for row filtering
``spark.veiled_orders.null_label``       ``VEILED_ORDERS_NULL_LABEL``       label for NULL report keys
``spark.veiled_orders.report``           ``VEILED_ORDERS_REPORT``           report read by load_report
``spark.veiled_orders.k``                ``VEILED_ORDERS_K``                group-size threshold (default 5)
``spark.veiled_orders.hot_threshold``    ``VEILED_ORDERS_HOT_THRESHOLD``    summary rows above which an order
                                                                            key is hot (default 20)
``spark.veiled_orders.inactive_since``   ``VEILED_ORDERS_INACTIVE_SINCE``   people who haven't bought since this
                                                                            date are erased (default 2024-01-01)
``spark.veiled_orders.output_root``      ``VEILED_ORDERS_OUTPUT_ROOT``      where jobs write, each to a folder of
                                                                            its own that later runs overwrite
                                                                            or resume; default a new folder
                                                                            per run under the checkpoint dir
=======================================  =================================  ==============================

Jobs that write return what they wrote, read back from the written files.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from veiled_orders.functions import redact_salt_in_plans
from veiled_orders.operators import analytics, baskets, cohorts, deidentify, distance, graph, k_anonymity, payment_risk, quality, reports
from veiled_orders.operators.access import visible_rows
from veiled_orders.operators.preview import preview, preview_customers, report_previews
from veiled_orders.operators.policy import apply_policy
from veiled_orders.operators.summary import SUMMARY_COLUMNS, build_order_summary, summary_of_orders, visible_summary
from veiled_orders.plans import curate, erasure, layer_jobs, named_layers, rekey, reports_job
from veiled_orders.plans.publish import TableStore, is_missing_table
from veiled_orders.schemas import RAW_SCHEMAS
from veiled_orders.sources.raw import RawLayer
from veiled_orders.storage import checkpoint_root
from veiled_orders.streaming import jobs as streaming

_PREFIX = "spark.veiled_orders."


def setting(spark: SparkSession, name: str, default: str | None = None, required: bool = False) -> str | None:
    """``spark.veiled_orders.<name>`` from the session, else ``VEILED_ORDERS_<NAME>``, else default."""
    value = spark.conf.get(_PREFIX + name, None) or os.environ.get("VEILED_ORDERS_" + name.upper()) or default
    if required and not value:
        raise ValueError(f"missing setting {_PREFIX + name} (or VEILED_ORDERS_{name.upper()})")
    return value


def salt_of(spark: SparkSession) -> str:
    """The configured salt; it is also redacted from every plan the session prints."""
    salt = setting(spark, "secret_salt", required=True)
    redact_salt_in_plans(spark)
    return salt


def output_root(spark: SparkSession, job: str) -> str:
    """The folder of ``job``: the same for every run under the configured output root, or else a
    new one in the cluster's shared checkpoint folder."""
    base = setting(spark, "output_root")
    if base:
        return os.path.join(base, job)
    return os.path.join(checkpoint_root(spark), "veiled_orders", f"{job}-{uuid.uuid4().hex}")


def raw_layer(spark: SparkSession, raw_root: str) -> RawLayer:
    """The raw tables under ``raw_root``, read lazily with schema checks."""
    return RawLayer(spark, raw_root)


# ---- de-identified views ----------------------------------------------------------------


def deidentify_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers with both ids hashed, state and city kept exactly, zip prefix dropped."""
    return deidentify.deidentify_customers(raw_layer(spark, raw_root)["customers"], salt_of(spark))


def deidentify_sellers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sellers with the id hashed, state and city kept, zip prefix dropped."""
    return deidentify.deidentify_sellers(raw_layer(spark, raw_root)["sellers"], salt_of(spark))


def deidentify_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Products with the id hashed, measures kept, a weight band added, text lengths dropped."""
    return deidentify.deidentify_products(raw_layer(spark, raw_root)["products"], salt_of(spark))


def category_translation_view(spark: SparkSession, raw_root: str) -> DataFrame:
    """The category translation table, unchanged (it holds no personal data)."""
    return deidentify.category_translation_view(raw_layer(spark, raw_root)["product_category_translation"])


def deidentify_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders with ids hashed, dates as months, on-time flag, delivery days and delivery band."""
    return deidentify.deidentify_orders(raw_layer(spark, raw_root)["shop_orders"], salt_of(spark))


def deidentify_order_items(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order items with ids hashed, shipping limit as a month, price and freight as bands and a share."""
    return deidentify.deidentify_order_items(raw_layer(spark, raw_root)["order_items"], salt_of(spark))


def deidentify_order_payments(spark: SparkSession, raw_root: str) -> DataFrame:
    """Payments with the order id hashed and the amount replaced by value and instalment bands."""
    return deidentify.deidentify_order_payments(raw_layer(spark, raw_root)["order_payments"], salt_of(spark))


def deidentify_order_reviews(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reviews with ids hashed, free text replaced by presence flags, score banded, dates as months."""
    return deidentify.deidentify_order_reviews(raw_layer(spark, raw_root)["order_reviews"], salt_of(spark))


def deidentify_geolocation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Geolocation points truncated toward zero to one decimal, zip prefix dropped."""
    return deidentify.deidentify_geolocation(raw_layer(spark, raw_root)["geolocation"])


def order_summary_wide(spark: SparkSession, raw_root: str) -> DataFrame:
    """The 32-column de-identified order summary joining all eight views (flagship job)."""
    return build_order_summary(raw_layer(spark, raw_root), salt_of(spark))


def summary_row_count(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows of the wide summary, fan-out included, computed from per-key counts."""
    return quality.summary_row_count(raw_layer(spark, raw_root))


def preview_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Any 20 rows of the wide summary, for inspection: those of the first 20 orders found."""
    raw = raw_layer(spark, raw_root)
    orders = raw["shop_orders"]
    some = spark.createDataFrame(orders.limit(20).collect(), orders.schema)  # each has a summary row at least
    return preview(summary_of_orders(raw, some, salt_of(spark)), 20)


def preview_customers_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Any 20 de-identified customers with state and city, for inspection."""
    return preview_customers(deidentify_customers(spark, raw_root), 20)


# ---- policy masking ---------------------------------------------------------------------


def _masked(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """One raw table masked by the sensitivity policy."""
    return apply_policy(raw_layer(spark, raw_root)[table], table, salt_of(spark))


def policy_masked_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers masked column by column from the sensitivity policy."""
    return _masked(spark, raw_root, "customers")


def policy_masked_sellers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sellers masked by the sensitivity policy (only the hashed id is labelled)."""
    return _masked(spark, raw_root, "sellers")


def policy_masked_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Products masked by the sensitivity policy: weight banded, text lengths dropped."""
    return _masked(spark, raw_root, "products")


def policy_masked_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders masked by the sensitivity policy: medium dates as months, low dates kept."""
    return _masked(spark, raw_root, "shop_orders")


def policy_masked_order_items(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order items masked by the sensitivity policy: amounts removed, limit date kept."""
    return _masked(spark, raw_root, "order_items")


def policy_masked_order_payments(spark: SparkSession, raw_root: str) -> DataFrame:
    """Payments masked by the sensitivity policy: amount removed, instalments banded."""
    return _masked(spark, raw_root, "order_payments")


def policy_masked_order_reviews(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reviews masked by the sensitivity policy: text as presence flags, creation month."""
    return _masked(spark, raw_root, "order_reviews")


# ---- the four reports and their publication ---------------------------------------------


def _published(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Overwrite the table of ``report`` if its rows are valid, and return the computed rows.

    Without a NULL label a report with a NULL key isn't written; its rows are returned all the
    same, the NULL group included.
    """
    store = TableStore(root=output_root(spark, "reports"))
    reports_job.publish_report(name, report, store, setting(spark, "null_label"))
    return report


def geo_analytics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders and average order payment per customer state, published and returned."""
    raw = raw_layer(spark, raw_root)
    return _published(spark, "geo_analytics", reports.geo_analytics(raw["shop_orders"], raw["customers"], raw["order_payments"]))


def product_reviews_analytics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Scored reviews and average score per product category, published and returned."""
    raw = raw_layer(spark, raw_root)
    report = reports.product_reviews_analytics(raw["order_reviews"], raw["order_items"], raw["products"])
    return _published(spark, "product_reviews_analytics", report)


def logistics_delivery_analytics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Average calendar days from purchase to delivery, one row with id 1, published and returned."""
    report = reports.logistics_delivery_analytics(raw_layer(spark, raw_root)["shop_orders"])
    return _published(spark, "logistics_delivery_analytics", report)


def payment_type_analytics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transactions and average amount per payment type, published and returned."""
    report = reports.payment_type_analytics(raw_layer(spark, raw_root)["order_payments"])
    return _published(spark, "payment_type_analytics", report)


def report_previews_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """The first rows of each of the four reports, before they are published."""
    return report_previews(reports.report_frames(raw_layer(spark, raw_root)), 20)


def report_contract_violations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every contract violation of the four computed reports, before any write."""
    return reports_job.report_contract_violations(raw_layer(spark, raw_root))


def _published_store(spark: SparkSession, raw_root: str, *names: str) -> TableStore:
    """The published reports: those under the configured output root as they are, or else the
    named ones, published to a new folder first."""
    store = TableStore(root=output_root(spark, "reports"))
    if not setting(spark, "output_root"):
        for name, report in reports.report_frames(raw_layer(spark, raw_root)).items():
            if name in names:
                reports_job.publish_report(name, report, store, setting(spark, "null_label"))
    return store


def run_reports(spark: SparkSession, raw_root: str) -> DataFrame:
    """Compute, check, conform and overwrite the four published reports; one status row each."""
    store = TableStore(root=output_root(spark, "reports"))
    result = reports_job.run_reports(raw_layer(spark, raw_root), store, setting(spark, "null_label"))
    return result


def report_status(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows held by each published report and whether it has data."""
    return reports_job.report_status(spark, _published_store(spark, raw_root, *reports_job.REPORT_NAMES))


def load_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """One published report read back by allow-listed name (default geo_analytics)."""
    name = setting(spark, "report", "geo_analytics")
    return reports_job.load_report(spark, _published_store(spark, raw_root, name), name)


# ---- persisted layers -------------------------------------------------------------------


def ingest_raw_layer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load the nine raw tables with schema checks, persist and register them as the raw layer."""
    return layer_jobs.ingest_raw_layer(spark, raw_root, output_root(spark, "raw"))


def anonymize_layer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Persist the eight de-identified views and the month-partitioned summary; rows per dataset."""
    return layer_jobs.anonymize_layer(raw_layer(spark, raw_root), salt_of(spark), output_root(spark, "anonymized"))


def publish_summary_by_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the summary partitioned by purchase month, replacing only this run's months."""
    raw = raw_layer(spark, raw_root)
    target = os.path.join(output_root(spark, "summary"), "ecommerce_orders_summary")
    return layer_jobs.publish_summary_by_month(build_order_summary(raw, salt_of(spark)), raw["shop_orders"], target)


def ingest_csv_layer(spark: SparkSession, exports_root: str) -> DataFrame:
    """Load the nine raw tables from their CSV exports (``<table>.csv``) as the raw layer, or change nothing."""
    return layer_jobs.ingest_csv_layer(spark, exports_root, output_root(spark, "raw"))


def persist_named_layers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rebuild the catalog schemas raw and anonymized, which later sessions query by name; rows per table."""
    return named_layers.persist_named_layers(raw_layer(spark, raw_root), salt_of(spark), output_root(spark, "catalog"))


def curate_raw_layer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the raw tables with one row per key, and what was quarantined; rows per table and outcome."""
    return curate.curate_raw_layer(raw_layer(spark, raw_root), output_root(spark, "curated"))


def erase_inactive_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Erase people who haven't bought since a date from the stored layers and reports; rows per table.

    The raw layer stored under the output root is the one that loses rows. If there is none yet, the
    tables of ``raw_root`` are stored first.
    """
    stored_root = output_root(spark, "raw")
    try:
        spark.read.parquet(f"{stored_root}/customers")
    except AnalysisException as error:
        if not is_missing_table(error):
            raise
        layer_jobs.ingest_raw_layer(spark, raw_root, stored_root)
    salt, anonymized_root, store = salt_of(spark), output_root(spark, "anonymized"), TableStore(root=output_root(spark, "reports"))

    def rebuild(raw: Mapping[str, DataFrame]) -> None:
        layer_jobs.anonymize_layer(raw, salt, anonymized_root)
        reports_job.run_reports(raw, store, setting(spark, "null_label"))

    before = dt.date.fromisoformat(setting(spark, "inactive_since", "2024-01-01"))
    return erasure.erase_inactive_customers(spark, stored_root, before, rebuild)


def salt_rotation_map(spark: SparkSession, raw_root: str) -> DataFrame:
    """Old-salt to new-salt hash for every distinct id of each kind, to re-key published data."""
    new_salt = setting(spark, "secret_new_salt", required=True)
    redact_salt_in_plans(spark)
    return rekey.salt_rotation_map(raw_layer(spark, raw_root), salt_of(spark), new_salt)


def sql_hash_function(spark: SparkSession, raw_root: str) -> DataFrame:
    """Register hash_id as a SQL function and pseudonymise customer ids from SQL text."""
    return rekey.sql_hash_function(spark, raw_layer(spark, raw_root)["customers"], salt_of(spark))


# ---- graph export -----------------------------------------------------------------------


def entity_triples(spark: SparkSession, raw_root: str) -> DataFrame:
    """De-identified entities of the nine ontology classes as typed triples."""
    return graph.entity_triples(raw_layer(spark, raw_root), salt_of(spark))


def geolocation_triples(spark: SparkSession, raw_root: str) -> DataFrame:
    """Places as triples: hashed zip nodes with truncated coordinates, city and state."""
    return graph.geolocation_triples(raw_layer(spark, raw_root)["geolocation"], salt_of(spark))


def relationship_edges(spark: SparkSession, raw_root: str) -> DataFrame:
    """The nine ontology relationships between pseudonymised entities as distinct edges."""
    return graph.relationship_edges(raw_layer(spark, raw_root), salt_of(spark))


def storefront_edges(spark: SparkSession, raw_root: str) -> DataFrame:
    """The three storefront relationships (buys, contains, reviews) as distinct edges."""
    return graph.storefront_edges(raw_layer(spark, raw_root), salt_of(spark))


def entity_graph_components(spark: SparkSession, raw_root: str) -> DataFrame:
    """Connected components of the entity graph, labelled by their smallest node."""
    return graph.entity_graph_components(raw_layer(spark, raw_root), salt_of(spark))


# ---- access -----------------------------------------------------------------------------


def role_visible_geo_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """The geography report rows the configured role is granted."""
    raw = raw_layer(spark, raw_root)
    report = reports.geo_analytics(raw["shop_orders"], raw["customers"], raw["order_payments"])
    return visible_rows(report, raw["role_grants"], setting(spark, "role", required=True), "customer_state")


def role_visible_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """The wide summary rows the configured role is granted, by customer state."""
    return visible_summary(raw_layer(spark, raw_root), salt_of(spark), setting(spark, "role", required=True))


# ---- data quality and privacy checks ----------------------------------------------------


def table_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Row counts of the eight raw marketplace tables, for a load check."""
    return quality.table_counts(raw_layer(spark, raw_root))


def raw_key_violations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Identifier values that are NULL, empty or repeated against each table's grain."""
    return quality.raw_key_violations(raw_layer(spark, raw_root))


def referential_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per reference between raw tables, child rows with no parent row."""
    return quality.referential_gaps(raw_layer(spark, raw_root))


def duplicate_raw_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per raw table, rows that exactly repeat another row."""
    return quality.duplicate_raw_rows(raw_layer(spark, raw_root), tuple(RAW_SCHEMAS))


def null_identifier_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per identifier column, NULL and empty values (they share one pseudonym)."""
    return quality.null_identifier_profile(raw_layer(spark, raw_root))


def quasi_identifier_group_sizes(spark: SparkSession, raw_root: str) -> DataFrame:
    """(state, city) groups shared by fewer than k people: re-identification risk."""
    k = int(setting(spark, "k", "5"))
    return quality.quasi_identifier_group_sizes(raw_layer(spark, raw_root)["customers"], k)


def k_anonymous_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """De-identified customers with every place hidden that fewer than k people share."""
    return k_anonymity.k_anonymous_customers(raw_layer(spark, raw_root)["customers"], salt_of(spark), int(setting(spark, "k", "5")))


def summary_hot_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per order key: its rows in each table, the summary rows they make, and whether it is hot."""
    threshold = int(setting(spark, "hot_threshold", "20"))
    return quality.summary_hot_keys(raw_layer(spark, raw_root), salt_of(spark), threshold)


def leakage_check(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw ids or review text found verbatim in any string column of the de-identified layer."""
    return quality.leakage_check(raw_layer(spark, raw_root), salt_of(spark))


# ---- analytics --------------------------------------------------------------------------


def monthly_geo_analytics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders and average order payment per purchase month and customer state."""
    raw = raw_layer(spark, raw_root)
    return analytics.monthly_geo_analytics(raw["shop_orders"], raw["customers"], raw["order_payments"])


def state_delivery_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Delivered, on-time and late orders and mean delivery days per customer state."""
    raw = raw_layer(spark, raw_root)
    return analytics.state_delivery_performance(raw["shop_orders"], raw["customers"])


def monthly_delivery_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Delivered, on-time and late orders, mean delivery days and late share per purchase month."""
    return analytics.monthly_delivery_performance(raw_layer(spark, raw_root)["shop_orders"])


def review_score_by_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Review rows and mean review score per customer state."""
    raw = raw_layer(spark, raw_root)
    return analytics.review_score_by_state(raw["order_reviews"], raw["shop_orders"], raw["customers"])


def category_delivery_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Items, mean delivery days and late share per product category."""
    raw = raw_layer(spark, raw_root)
    return analytics.category_delivery_performance(raw["order_items"], raw["products"], raw["shop_orders"])


def seller_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Items, orders, total price and mean review score per pseudonymised seller."""
    raw = raw_layer(spark, raw_root)
    return analytics.seller_performance(raw["order_items"], raw["order_reviews"], salt_of(spark))


def state_flow_matrix(spark: SparkSession, raw_root: str) -> DataFrame:
    """Item counts from seller state to customer state."""
    raw = raw_layer(spark, raw_root)
    return analytics.state_flow_matrix(raw["order_items"], raw["shop_orders"], raw["customers"], raw["sellers"])


def category_rating_english(spark: SparkSession, raw_root: str) -> DataFrame:
    """Review counts and mean rating per English category name."""
    raw = raw_layer(spark, raw_root)
    return analytics.category_rating_english(
        raw["order_reviews"], raw["order_items"], raw["products"], raw["product_category_translation"]
    )


def monthly_orders_by_status(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order rows and distinct orders per purchase month and status."""
    return analytics.monthly_orders_by_status(raw_layer(spark, raw_root)["shop_orders"])


def payment_installment_mix(spark: SparkSession, raw_root: str) -> DataFrame:
    """Payments, total and mean value per payment type and instalment band."""
    return analytics.payment_installment_mix(raw_layer(spark, raw_root)["order_payments"])


def review_text_presence_by_score(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reviews with a title or comment per score, with the sentiment band."""
    return analytics.review_text_presence_by_score(raw_layer(spark, raw_root)["order_reviews"])


def review_response_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """Answered reviews and mean hours to answer per sentiment band."""
    return analytics.review_response_days(raw_layer(spark, raw_root)["order_reviews"])


def price_band_by_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Item counts per product category and price band."""
    raw = raw_layer(spark, raw_root)
    return analytics.price_band_by_category(raw["order_items"], raw["products"])


def weight_band_freight_share(spark: SparkSession, raw_root: str) -> DataFrame:
    """Items and mean freight share of price per weight band."""
    raw = raw_layer(spark, raw_root)
    return analytics.weight_band_freight_share(raw["order_items"], raw["products"])


def order_fanout_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders per (items, payments, reviews) count, with the summary rows each yields."""
    raw = raw_layer(spark, raw_root)
    return analytics.order_fanout_profile(raw["shop_orders"], raw["order_items"], raw["order_payments"], raw["order_reviews"])


def customer_repeat_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """People per number of distinct orders placed."""
    raw = raw_layer(spark, raw_root)
    return analytics.customer_repeat_orders(raw["shop_orders"], raw["customers"])


def delivery_days_comparison(spark: SparkSession, raw_root: str) -> DataFrame:
    """Elapsed 24-hour periods against calendar days per delivered order row."""
    return analytics.delivery_days_comparison(raw_layer(spark, raw_root)["shop_orders"], salt_of(spark))


def approx_distinct_customers_by_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer rows and a sketch estimate of distinct people per state."""
    return analytics.approx_distinct_customers_by_state(raw_layer(spark, raw_root)["customers"])


def approx_delivery_days_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Median and 90th percentile of delivery days per customer state."""
    raw = raw_layer(spark, raw_root)
    return analytics.approx_delivery_days_quantiles(raw["shop_orders"], raw["customers"])


def approx_payment_value_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment value per type."""
    return analytics.approx_payment_value_quantiles(raw_layer(spark, raw_root)["order_payments"])


def delivery_distance_analysis(spark: SparkSession, raw_root: str) -> DataFrame:
    """Items, mean distance from seller to customer and mean freight per delivery time band."""
    raw = raw_layer(spark, raw_root)
    return distance.delivery_distance_analysis(raw["order_items"], raw["shop_orders"], raw["customers"], raw["sellers"], raw["geolocation"])


def customer_cohort_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    """People per month of first purchase who bought again in each later month."""
    raw = raw_layer(spark, raw_root)
    return cohorts.customer_cohort_retention(raw["shop_orders"], raw["customers"])


def categories_bought_together(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pairs of product categories that the same people buy, and how much more often than by chance."""
    raw = raw_layer(spark, raw_root)
    return baskets.categories_bought_together(raw["order_items"], raw["products"], raw["shop_orders"], raw["customers"])


def payment_risk_analytics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Payments and their value that belong to canceled or unavailable orders, per payment type."""
    raw = raw_layer(spark, raw_root)
    return payment_risk.payment_risk_analytics(raw["order_payments"], raw["shop_orders"])


# ---- streaming --------------------------------------------------------------------------


def _table_files(raw_root: str, table: str) -> str:
    """The files of one table as a glob, so a single file or a folder of files can be streamed."""
    return os.path.join(raw_root, f"{table}.parquet*")


def stream_deidentify_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """De-identify orders as a stream into an append-only sink; returns the sink."""
    base = output_root(spark, "stream-orders")
    sink = os.path.join(base, "orders")
    streaming.stream_deidentify(
        spark, _table_files(raw_root, "shop_orders"), "shop_orders", sink, os.path.join(base, "_progress"), salt_of(spark)
    ).awaitTermination()
    return spark.read.parquet(sink)


def stream_deidentify_reviews(spark: SparkSession, raw_root: str) -> DataFrame:
    """De-identify reviews as a stream into an append-only sink; returns the sink."""
    base = output_root(spark, "stream-reviews")
    sink = os.path.join(base, "order_reviews")
    streaming.stream_deidentify(
        spark, _table_files(raw_root, "order_reviews"), "order_reviews", sink, os.path.join(base, "_progress"), salt_of(spark)
    ).awaitTermination()
    return spark.read.parquet(sink)


def stream_payment_type_analytics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Keep the payment-type report current from a payment stream; returns it."""
    base = output_root(spark, "stream-payments")
    store = TableStore(root=base)
    streaming.stream_payment_type_analytics(
        spark, _table_files(raw_root, "order_payments"), store, os.path.join(base, "_progress")
    ).awaitTermination()
    return store.read(spark, "payment_type_analytics")


def stream_geo_analytics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Keep the geography report current from three streams; returns it."""
    base = output_root(spark, "stream-geo")
    store = TableStore(root=base)
    sources = {t: _table_files(raw_root, t) for t in streaming.GEO_TABLES}
    streaming.stream_geo_analytics(
        spark, sources, store, os.path.join(base, "_landed"), os.path.join(base, "_progress")
    ).awaitTermination()
    return store.read(spark, "geo_analytics")


def stream_order_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Keep the wide summary current from eight streams; returns it."""
    base = output_root(spark, "stream-summary")
    sink = os.path.join(base, "ecommerce_orders_summary")
    sources = {t: _table_files(raw_root, t) for t in streaming.SUMMARY_TABLES}
    streaming.stream_order_summary(
        spark, sources, salt_of(spark), sink, os.path.join(base, "_landed"), os.path.join(base, "_progress")
    ).awaitTermination()
    return spark.read.parquet(sink).select(*SUMMARY_COLUMNS)
