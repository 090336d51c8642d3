"""The keyed join against a brute-force join, on broadcast, shuffle and salted paths."""

from __future__ import annotations

import collections
import itertools

import pytest
from pyspark.sql import functions as F

from consentlake.operators.joins import broadcast_budget, fits_broadcast, keyed_join, measured_bytes, salt_buckets

# Made-up readings: one hot key, NULL keys, repeated rows and keys that differ only in case.
LEFT = (
    [("HOT", i % 7) for i in range(60)]
    + [("a", 1), ("a", 1), ("A", 2), ("b", 3), (None, 4), (None, 4), ("zz", 5), (" a", 6)]
)
RIGHT = [("hot", "h1"), ("hot", "h2"), ("a", "x"), ("a", "x"), ("b", "y"), (None, "n"), ("q", "z")]

PATHS = {
    "broadcast": {},
    "shuffle": {"broadcast_bytes": -1},
    "salted": {"broadcast_bytes": -1, "hot_key_rows": 5},
}


def brute(how):
    out = collections.Counter()
    for lk, lv in LEFT:
        matches = [r for r in RIGHT if lk is not None and r[0] is not None and lk.lower() == r[0]]
        if how == "inner":
            for r in matches:
                out[(lk, lv, r[0], r[1])] += 1
        elif how == "left":
            for r in matches or [(None, None)]:
                out[(lk, lv, r[0], r[1])] += 1
        elif how == "left_semi" and matches:
            out[(lk, lv)] += 1
        elif how == "left_anti" and not matches:
            out[(lk, lv)] += 1
    return out


@pytest.mark.parametrize("how, path", list(itertools.product(["inner", "left", "left_semi", "left_anti"], PATHS)))
def test_keyed_join_matches_brute_force(spark, how, path):
    left = spark.createDataFrame(LEFT, "k string, v int")
    right = spark.createDataFrame(RIGHT, "rk string, payload string")
    out = keyed_join(left, right, [F.lower("k")], [F.col("rk")], how, **PATHS[path])
    assert collections.Counter(tuple(r) for r in out.collect()) == brute(how)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_rows_are_shuffled_without_a_copy_of_their_keys(spark, how):
    left = spark.createDataFrame(LEFT, "k string, v int")
    right = spark.createDataFrame(RIGHT, "rk string, payload string")
    out = keyed_join(left, right, [F.lower("k")], [F.col("rk")], how, broadcast_bytes=-1)
    joined = out._jdf.queryExecution().optimizedPlan().toString().split("Union")[-1]
    assert "Join" in joined and "_lk0" not in joined


def _rows_per_task(joined):
    tasks = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
    return sorted(r["count"] for r in tasks)


def test_every_hot_key_is_split_however_many_there_are(spark):
    # Made-up readings: 400 keys of 40 rows each, all of them hot.
    left = spark.range(400 * 40, numPartitions=8).select((F.col("id") % 400).alias("k"), F.col("id").alias("v"))
    right = spark.range(400).select(F.col("id").alias("rk"))
    buckets = salt_buckets(left, ["k"], hot_key_rows=10).collect()
    assert len(buckets) > 256 and {r["_buckets"] for r in buckets} == {4}
    out = keyed_join(left, right, [F.col("k")], [F.col("rk")], "inner", broadcast_bytes=-1, hot_key_rows=10)
    assert out.count() == 400 * 40 and out.distinct().count() == 400 * 40


def test_identical_rows_of_a_hot_key_are_spread(spark):
    left = spark.range(8000, numPartitions=8).select(F.lit("hot").alias("k"))
    right = spark.createDataFrame([("hot",)], "rk string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = keyed_join(left, right, [F.col("k")], [F.col("rk")], "left_semi", broadcast_bytes=-1, hot_key_rows=100)
        per_task = _rows_per_task(out)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(per_task) == 8000
    assert max(per_task) <= 5000


def test_salted_plan_has_no_cartesian_product(spark):
    left = spark.createDataFrame(LEFT, "k string, v int")
    right = spark.createDataFrame(RIGHT, "rk string, payload string")
    out = keyed_join(left, right, [F.lower("k")], [F.col("rk")], "inner", broadcast_bytes=-1, hot_key_rows=5)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_broadcast_budget_follows_session(spark):
    assert broadcast_budget(spark) > 0
    small = spark.createDataFrame([("a",)], "k string")
    assert fits_broadcast(small)
    assert not fits_broadcast(small, budget=1)


def test_measured_bytes_counts_container_contents(spark):
    df = spark.createDataFrame([("ab", [1, 2, 3], ["x", "yz"])], "s string, a array<bigint>, t array<string>")
    # 32 overhead + 2 + (3 * 8 + 16) + (1 + 2 + 16)
    assert measured_bytes(df) == 32 + 2 + 40 + 19


def test_inner_join_refuses_shared_column_names(spark):
    left = spark.createDataFrame(LEFT, "k string, v int")
    with pytest.raises(ValueError):
        keyed_join(left, left, [F.col("k")], [F.col("k")], "inner")
