"""Monthly refreshes leave the tables that a whole build gives, also after a stop."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from consentlake.plans import increments


def test_months_are_those_of_utc(spark):
    edge = spark.sql("SELECT timestamp_micros(1740787199999999) AS a, timestamp_micros(1740787200000000) AS b")
    row = edge.select(
        increments.month_of(edge["a"]), increments.month_of(edge["b"]),
        increments.within_month(edge["a"], "2025-02"), increments.within_month(edge["b"], "2025-02"),
        increments.within_month(edge["b"], "2025-03"), increments.within_month(edge["b"], "2024-12"),
    ).first()
    assert tuple(row) == ("2025-02", "2025-03", True, False, True, False)


def test_only_days_with_new_readings_are_read(spark, scratch):
    day = 86_400_000
    spark.range(-5 * day, 5 * day, 3_600_000).withColumnRenamed("id", "timestamp").write.parquet(f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored")
    new = spark.createDataFrame([(-3 * day - 1,), (2 * day,), (3 * day + 5,), (-(2**63),), (2**63 - 1,), (None,)], "at long")
    near = increments.on_days_of(stored, "timestamp", new, "at")
    found = {r[0] // day for r in near.collect()}
    assert {-4, 2, 3} <= found and not found & {-1, 0, 1}
    assert "GreaterThanOrEqual(timestamp" in near._jdf.queryExecution().executedPlan().toString()
    assert increments.on_days_of(stored, "timestamp", new.limit(0), "at").count() == 0
