"""Reusable DataFrame operators, independent of any particular column name."""

from consentlake.operators.aggregates import (
    distinct_rows,
    flag_count,
    flag_sum,
    null_blank_profile,
    preview,
    row_count,
    stack_metrics,
    wide_to_metrics,
)
from consentlake.operators.filters import (
    consent_filter,
    missing_value_filter,
    normalize_keys,
    project_rename,
    require_keys,
)
from consentlake.operators.joins import (
    anti_join,
    anti_join_orphans,
    bridge_join,
    broadcast_budget,
    distinct_matching_rows,
    fits_broadcast,
    salt_buckets,
    keyed_join,
    measured_bytes,
    semi_join,
    semi_join_consent,
    semi_join_device,
    time_aligned_join,
)

__all__ = [
    "distinct_rows",
    "flag_count",
    "flag_sum",
    "null_blank_profile",
    "preview",
    "row_count",
    "stack_metrics",
    "wide_to_metrics",
    "consent_filter",
    "missing_value_filter",
    "normalize_keys",
    "project_rename",
    "require_keys",
    "anti_join",
    "anti_join_orphans",
    "bridge_join",
    "broadcast_budget",
    "distinct_matching_rows",
    "semi_join_consent",
    "semi_join_device",
    "time_aligned_join",
    "fits_broadcast",
    "salt_buckets",
    "keyed_join",
    "measured_bytes",
    "semi_join",
]
