"""The step detector learns a planted relation and is judged on held-out rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from consentlake.plans.training import train_step_detector


def test_recovers_planted_relation(spark, scratch):
    # Made-up readings whose distance follows a known linear rule plus noise.
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        x, y, z = rng.uniform(-2, 2), rng.uniform(-2, 2), rng.uniform(-2, 2)
        distance = int(100 + 40 * x - 25 * z + rng.gauss(0, 3))
        rows.append((f"p{i % 13}@x", 1_000 + i, x, y, z, f"d{i % 5}", 1_000 + i, distance))
    # Odd rows: missing axes and a repeated row.
    rows += [("p1@x", 9, None, 1.0, 1.0, "d1", 9, 50), rows[0]]
    table = spark.createDataFrame(
        rows,
        "user string, timestamp bigint, x double, y double, z double, serialnumber string, "
        "sensorreadingtime bigint, distancefromobject int",
    )
    trained = train_step_detector(table, model_path=f"{scratch}/model")
    metrics = {r.metric: r.value for r in trained.metrics.collect()}
    assert metrics["train_rows"] + metrics["test_rows"] == 3000
    assert metrics["test_rows"] > 300
    assert metrics["test_r2"] > 0.95
    assert metrics["test_rmse"] < 0.2 * metrics["baseline_rmse"]


def test_the_training_table_is_read_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def watched(x):
        seen.add(1)
        return x

    x = F.udf(watched, "double")(F.rand(1))
    columns = ["concat('p', id % 13) AS user", "id AS timestamp", "rand(2) AS y", "rand(3) AS z", "'d' AS serialnumber", "id AS sensorreadingtime"]
    table = spark.range(200).selectExpr(*columns, "int(id % 50) AS distancefromobject").withColumn("x", x)
    train_step_detector(table)
    assert seen.value == 200
