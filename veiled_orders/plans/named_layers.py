"""The raw and the de-identified layer as lasting tables of the session catalog."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from veiled_orders.functions import require_salt
from veiled_orders.operators.deidentify import deidentified_views
from veiled_orders.operators.summary import order_summary
from veiled_orders.schemas import RAW_LAYER_TABLES

RAW_SCHEMA, ANONYMIZED_SCHEMA = "raw", "anonymized"
#: Raw tables that are named differently in the catalog.
CATALOG_NAMES = {"shop_orders": "orders"}


def _new_schema(spark: SparkSession, name: str, location: str) -> None:
    """An empty schema in a folder of its own; all tables that the schema held are dropped."""
    spark.sql(f"DROP SCHEMA IF EXISTS {name} CASCADE")
    spark.sql(f"CREATE SCHEMA {name} LOCATION :folder", {"folder": f"{location}/{name}-{uuid.uuid4().hex}"})


def persist_named_layers(raw: Mapping[str, DataFrame], salt: str, location: str) -> DataFrame:
    """Rebuild the schemas ``raw`` and ``anonymized`` with tables that any later session finds by name.

    Both schemas belong to this job: **whatever they held before is dropped**. ``raw`` gets the nine
    tables unchanged. ``anonymized`` gets the eight de-identified views under the names of their
    raw tables and the wide summary as ``ecommerce_orders_summary``. All are written tables, not
    views, so no definition holds the salt. Grant access by schema: who may read ``anonymized``
    alone sees no raw value.

    How long tables last is up to the catalog: with a metastore they outlive the application, while
    Spark's in-memory catalog keeps them for the sessions of one application.

    Returns (layer, table_name, row_count) as a new session reads them.
    """
    require_salt(salt)
    sources = {name: raw[name] for name in RAW_LAYER_TABLES}  # checks every schema before anything is dropped
    spark = sources["customers"].sparkSession
    tables = []

    def save(schema: str, name: str, rows: DataFrame) -> DataFrame:
        rows.write.format("parquet").saveAsTable(f"{schema}.{name}")
        tables.append((schema, name))
        return spark.table(f"{schema}.{name}")

    _new_schema(spark, RAW_SCHEMA, location)
    stored = {name: save(RAW_SCHEMA, CATALOG_NAMES.get(name, name), rows) for name, rows in sources.items()}
    _new_schema(spark, ANONYMIZED_SCHEMA, location)
    views = {name: save(ANONYMIZED_SCHEMA, name, rows) for name, rows in deidentified_views(stored, salt).items()}
    save(ANONYMIZED_SCHEMA, "ecommerce_orders_summary", order_summary(views))
    later = spark.newSession()
    counts = [(schema, name, later.table(f"{schema}.{name}").count()) for schema, name in tables]
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")
