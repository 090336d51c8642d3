"""Row filters and projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.functions.keys import has_value, is_missing, lowered


def consent_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is neither NULL nor blank as text.

    Every present value counts, including zero, negative values and instants
    in the future.
    """
    return df.where(has_value(df[column]))


def missing_value_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL or blank as text; the complement of :func:`consent_filter`."""
    return df.where(is_missing(df[column]))


def all_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """True where none of the columns is NULL (NaN counts as present)."""
    return reduce(lambda a, b: a & b, [df[c].isNotNull() for c in columns], F.lit(True))


def require_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column; NaN is kept."""
    return df.where(all_present(df, columns))


def project_rename(df: DataFrame, columns: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Select, order and rename columns: ``{output: input}`` or a list of names."""
    if isinstance(columns, Mapping):
        return df.select(*[df[source].alias(name) for name, source in columns.items()])
    return df.select(*[df[c] for c in columns])


def normalize_keys(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Add case-folded copies of key columns: ``{new: source}``."""
    return df.withColumns({new: lowered(df[source]) for new, source in mapping.items()})
