"""Readers for the raw marketplace layer and for published reports."""

from veiled_orders.sources.raw import (
    RawLayer,
    conform_to_schema,
    from_rows,
    ingest_csv,
    load_raw_layer,
    read_raw_table,
    register_layer,
)

__all__ = [
    "RawLayer",
    "conform_to_schema",
    "from_rows",
    "ingest_csv",
    "load_raw_layer",
    "read_raw_table",
    "register_layer",
]
