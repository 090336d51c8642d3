"""Row changes between two tables, and merging the files of refreshed tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from consentlake.plans import changes, compaction, increments


def test_old_table_with_changes_is_the_new_one(spark):
    def table(rows):
        return spark.createDataFrame(rows, "k string, v double, n int")

    old = [("a", 1.0, None)] * 3 + [("b", None, 1), (None, None, None), ("same", 2.0, 2), ("c", float("nan"), 1)]
    new = [("a", 1.0, None), ("b", None, 2), (None, None, None), (None, None, None), ("same", 2.0, 2), ("c", float("nan"), 1)]
    found = changes.row_changes(table(old), table(new))
    assert Counter(map(tuple, found.collect())) == Counter([("a", 1.0, None, -2), ("b", None, 1, -1), ("b", None, 2, 1), (None, None, None, 1)])
    turned = changes.row_changes(table(new), table(old)).collect()
    assert Counter((*r[:3], -r[3]) for r in turned) == Counter(map(tuple, found.collect()))
    assert Counter(map(str, changes.with_changes(table(old), found).collect())) == Counter(map(str, table(new).collect()))
    assert changes.row_changes(table(old), table(old)).count() == 0
    with pytest.raises(Exception, match="do not fit"):
        changes.with_changes(table(new), found).collect()


def test_no_two_small_files_stay(spark, scratch):
    name = "accelerometer_landing"
    rows = spark.range(24_000).selectExpr("CAST(id AS string) AS user", "id AS timestamp", "rand(1) AS x", "rand(2) AS y", "rand(3) AS z")
    entries = []
    for i in range(12):
        part = rows.where(f"timestamp % 12 = {i}")
        part.coalesce(1).write.parquet(f"{scratch}/{name}/{i}")
        entries.append(("2025-03", name, f"{scratch}/{name}/{i}", part.count(), None))
    increments.add_to_record(spark, scratch, entries)

    def sizes():
        return sorted(s for path in increments.table_folders(name, increments.recorded(spark, scratch)) for s in compaction.data_files(spark, path))

    before = sizes()
    assert len(before) == 12
    compaction.merge_table(spark, scratch, name, 2 * max(before))
    merged = sizes()
    assert 1 < len(merged) < 12 and sum(merged[:2]) >= 2 * max(before)
    assert increments.current_tables(spark, scratch).accelerometer_landing.select("timestamp").distinct().count() == 24_000
    compaction.merge_table(spark, scratch, name, min(merged))
    assert sizes() == merged
