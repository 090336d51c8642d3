"""Scans of landing feeds and raw lines; catalog tables and sinks."""

from consentlake.sources.catalog import (
    ensure_database,
    full_refresh,
    publish_to_catalog,
    register_external_table,
    scan_catalog_table,
    sink_json,
    sink_parquet_snappy,
)
from consentlake.sources.landing import (
    lower_names,
    parse_lines,
    read_landing,
    scan_accelerometer_landing,
    scan_customer_landing,
    scan_feed_lines,
    scan_step_trainer_landing,
)

__all__ = [
    "ensure_database",
    "full_refresh",
    "publish_to_catalog",
    "register_external_table",
    "scan_catalog_table",
    "sink_json",
    "sink_parquet_snappy",
    "lower_names",
    "parse_lines",
    "read_landing",
    "scan_accelerometer_landing",
    "scan_customer_landing",
    "scan_feed_lines",
    "scan_step_trainer_landing",
]
