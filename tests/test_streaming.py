"""Stream stages equal their batch stages, across a stop and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from consentlake import jobs, schemas
from consentlake.plans.lakehouse import build_lakehouse
from consentlake.streaming import stages as streams
from tests.oracle import assert_same_bag


def _split(df, path, files):
    """Write rows in their order as ``files`` Parquet files under ``path``; return the file list."""
    ordered = df.withColumn("_o", F.monotonically_increasing_id())
    ordered.repartitionByRange(files, "_o").sortWithinPartitions("_o").drop("_o").write.parquet(path)
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def _arrive(src_dir, names, dst_dir):
    os.makedirs(dst_dir, exist_ok=True)
    for n in names:
        os.link(os.path.join(src_dir, n), os.path.join(dst_dir, n))


def test_training_pairs_survive_restart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    curated = jobs.build_through(spark, folder, "customer_curated").table("customer_curated")
    acc_src, step_src = f"{scratch}/src/acc", f"{scratch}/src/step"
    acc_files = _split(spark.read.parquet(jobs.table_path(folder, "accelerometer_landing")), acc_src, 3)
    step_files = _split(spark.read.parquet(jobs.table_path(folder, "step_trainer_landing")), step_src, 3)
    acc_dir, step_dir, out, ckpt = f"{scratch}/acc", f"{scratch}/step", f"{scratch}/out", f"{scratch}/ckpt"
    # First run: phone readings arrive early, step readings late, so pairs wait in state.
    _arrive(acc_src, acc_files[:2], acc_dir)
    _arrive(step_src, step_files[:1], step_dir)
    streams.run_to_end(streams.machine_learning_curated_stream(spark, acc_dir, step_dir, curated, out, ckpt, "parquet", 1))
    _arrive(acc_src, acc_files[2:], acc_dir)
    _arrive(step_src, step_files[1:], step_dir)
    streams.run_to_end(streams.machine_learning_curated_stream(spark, acc_dir, step_dir, curated, out, ckpt, "parquet", 1))
    batch = jobs.machine_learning_curated(spark, folder)
    assert_same_bag(spark.read.parquet(out).collect(), batch.collect())


def test_running_counts_survive_restart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    folders, files = {}, {}
    for spec in schemas.LANDING_TABLES:
        src = f"{scratch}/src/{spec.name}"
        files[spec.name] = _split(spark.read.parquet(jobs.table_path(folder, spec.name)), src, 2)
        folders[spec.name] = f"{scratch}/arriving/{spec.name}"
        _arrive(src, files[spec.name][:1], folders[spec.name])
    out, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    streams.run_to_end(streams.landing_counts_stream(spark, folders, out, ckpt, "parquet", 1))
    streams.run_to_end(streams.landing_counts_stream(spark, folders, out, ckpt, "parquet", 1))
    for spec in schemas.LANDING_TABLES:
        _arrive(f"{scratch}/src/{spec.name}", files[spec.name][1:], folders[spec.name])
    streams.run_to_end(streams.landing_counts_stream(spark, folders, out, ckpt, "parquet", 1))
    got = {r.metric: r.value for r in spark.read.parquet(out).collect()}
    want = {f"{spec.name}_count": jobs.read_table(spark, folder, spec.name).count() for spec in schemas.LANDING_TABLES}
    assert got == want


@pytest.fixture(params=["broadcast", "shuffled"])
def lookup(request, spark):
    """Both ways of looking keys up from a stream."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    if request.param == "shuffled":
        spark.conf.set(name, "-1")
    yield request.param
    spark.conf.set(name, before)


def test_a_feed_without_rows_counts_zero(spark, scratch):
    folders = {spec.name: f"{scratch}/{spec.name}" for spec in schemas.LANDING_TABLES}
    for spec in schemas.LANDING_TABLES:
        os.makedirs(folders[spec.name])
    one = spark.createDataFrame([(5, "s1", 7)], schemas.LANDING_SCHEMAS["step_trainer"])
    one.write.mode("append").parquet(folders["step_trainer_landing"])
    streams.run_to_end(streams.landing_counts_stream(spark, folders, f"{scratch}/out", f"{scratch}/ckpt", "parquet"))
    got = {r.metric: r.value for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {"customer_landing_count": 0, "accelerometer_landing_count": 0, "step_trainer_landing_count": 1}


def test_landing_counts_go_on_when_nothing_is_broadcast(spark, scratch, lookup):
    folders = {}
    for spec in schemas.LANDING_TABLES:
        folders[spec.name] = f"{scratch}/{spec.name}"
        schema = schemas.LANDING_SCHEMAS[spec.entity]
        for _ in range(3):
            spark.createDataFrame([(None,) * len(schema)] * 2, schema).coalesce(1).write.mode("append").parquet(folders[spec.name])
    streams.run_to_end(streams.landing_counts_stream(spark, folders, f"{scratch}/out", f"{scratch}/ckpt", "parquet", 1))
    got = {r.metric: r.value for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {f"{spec.name}_count": 6 for spec in schemas.LANDING_TABLES}


def test_waiting_readings_are_kept_on_disk(spark, scratch):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    landing = {spec.entity: schemas.LANDING_SCHEMAS[spec.entity] for spec in schemas.LANDING_TABLES}
    spark.createDataFrame([("A@x", 5, 0.1, 0.2, 0.3)], landing["accelerometer"]).write.parquet(f"{scratch}/phone")
    spark.createDataFrame([(5, "S1", 7)], landing["step_trainer"]).write.parquet(f"{scratch}/steps")
    curated = spark.createDataFrame([("a@x", "s1")], "email string, serialnumber string")
    folders = (f"{scratch}/phone", f"{scratch}/steps")
    spark.conf.unset(name)
    try:
        streams.run_to_end(streams.machine_learning_curated_stream(spark, *folders, curated, f"{scratch}/out", f"{scratch}/ckpt", "parquet"))
        assert spark.conf.get(name, None) is None
    finally:
        spark.conf.set(name, before)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [("a@x", 5, 0.1, 0.2, 0.3, "s1", 5, 7)]
    with open(f"{scratch}/ckpt/offsets/0") as log:
        assert "RocksDBStateStoreProvider" in log.read()
