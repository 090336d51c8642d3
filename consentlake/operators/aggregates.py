"""Counts, profiles, distinct rows and previews.

All of them are global or keyed aggregations that Spark computes partially
on each partition and merges after a small shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.functions.keys import written_blank


def row_count(df: DataFrame, alias: str) -> DataFrame:
    """One row holding the number of rows; 0 on an empty input."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(alias))


def flag_sum(predicate: Column) -> Column:
    """SUM of 1/0 over a predicate: NULL on an empty input, as SQL's SUM gives."""
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("long")


def flag_count(predicate: Column) -> Column:
    """Number of rows where the predicate holds; 0 on an empty input."""
    return F.count_if(F.coalesce(predicate, F.lit(False))).cast("long")


def null_blank_profile(
    df: DataFrame,
    column: str,
    null_alias: str,
    empty_alias: str,
) -> DataFrame:
    """NULL and blank-text counts of one column in a single pass.

    Both values are sums, so an empty input gives NULLs, not zeros.
    """
    c = df[column]
    return df.agg(flag_sum(c.isNull()).alias(null_alias), flag_sum(written_blank(c)).alias(empty_alias))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; NULLs compare equal."""
    return df.distinct()


def preview(df: DataFrame, n: int = 25) -> DataFrame:
    """Any ``n`` rows, unordered: a sub-bag of the input."""
    return df.limit(n)


def stack_metrics(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack one-row, one-column frames into ``(metric, value bigint)`` rows."""
    rows = [
        p.select(F.lit(p.columns[0]).alias("metric"), F.col(p.columns[0]).cast("long").alias("value")) for p in parts
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def wide_to_metrics(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn a one-row frame of counts into ``(metric, value)`` rows."""
    cols = list(columns or df.columns)
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {pairs}) AS (metric, value)")
