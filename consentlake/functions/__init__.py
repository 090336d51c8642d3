"""Column expressions shared by the operators, all built-in Spark functions."""

from consentlake.functions.keys import has_value, is_missing, lowered, written_blank
from consentlake.functions.json_text import (
    first_object,
    fits_type,
    is_blank_line,
    is_single_object,
    json_kind,
    object_fields,
)

__all__ = [
    "has_value",
    "is_missing",
    "lowered",
    "written_blank",
    "first_object",
    "fits_type",
    "is_blank_line",
    "is_single_object",
    "json_kind",
    "object_fields",
]
