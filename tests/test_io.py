"""Catalog tables, reruns and withdrawn consent."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.__main__ import main
from consentlake.plans.lakehouse import build_lakehouse, landing_table_report, register_landing_tables
from consentlake.session import new_database_name
from consentlake.sources import catalog
from consentlake.sources.catalog import ensure_database, publish_to_catalog, scan_catalog_table


def _write(folder, objects):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        for o in objects:
            f.write(json.dumps(o) + "\n")


def _landing(root, consent):
    # Made-up people and readings.
    _write(
        f"{root}/customer/landing",
        [
            {"customerName": "A", "email": "a@x", "serialNumber": "D1", "shareWithResearchAsOfDate": consent},
            {"customerName": "B", "email": "b@x", "serialNumber": "D2", "shareWithResearchAsOfDate": 5},
        ],
    )
    _write(
        f"{root}/accelerometer/landing",
        [{"user": "a@x", "timestamp": 1, "x": 0.1}, {"user": "b@x", "timestamp": 2, "x": 0.2}],
    )
    _write(
        f"{root}/step_trainer/landing",
        [{"sensorReadingTime": 1, "serialNumber": "d1", "distanceFromObject": 3}, {"sensorReadingTime": 2, "serialNumber": "d2"}],
    )


def test_rerun_replaces_and_withdrawn_consent_disappears(spark, scratch):
    root = f"{scratch}/lake"
    _landing(root, 7)
    first = build_lakehouse(spark, root, "io_rerun")
    assert first.machine_learning_curated.count() == 2
    _landing(root, None)
    second = build_lakehouse(spark, root, "io_rerun")
    for name, df in second.items():
        if name.endswith("landing"):
            continue
        users = {r[0] for r in df.select(*[c for c in df.columns if c in ("email", "user")] or ["serialnumber"]).collect()}
        assert "a@x" not in users and "A@x" not in users
    assert second.machine_learning_curated.count() == 1
    assert second.step_trainer_trusted.count() == 1


def test_declaring_twice_changes_nothing(spark, scratch):
    root = f"{scratch}/lake"
    _landing(root, 7)
    paths = {spec.name: spec.path(root) for spec in schemas.LANDING_TABLES}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS io_declare LOCATION '{scratch}/catalog'")
    assert all(register_landing_tables(spark, "io_declare", paths).values())
    assert not any(register_landing_tables(spark, "io_declare", paths).values())
    counts = {r.table_name: r.row_count for r in landing_table_report(spark, "io_declare", paths).collect()}
    assert counts == {"customer_landing": 2, "accelerometer_landing": 2, "step_trainer_landing": 2}
    step = scan_catalog_table(spark, "io_declare", "step_trainer_landing")
    assert step.columns == ["sensorreadingtime", "serialnumber", "distancefromobject"]


def test_all_null_column_survives_json_round_trip(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS io_nulls LOCATION '{scratch}/catalog'")
    df = spark.createDataFrame([(1, None), (2, None)], "sensorreadingtime bigint, serialnumber string").withColumn(
        "distancefromobject", F.lit(None).cast("int")
    )
    stored = publish_to_catalog(df, "io_nulls", schemas.STEP_TRAINER_TRUSTED, scratch)
    assert stored.columns == ["sensorreadingtime", "serialnumber", "distancefromobject"]
    assert stored.count() == 2
    empty = publish_to_catalog(df.limit(0), "io_nulls", schemas.STEP_TRAINER_TRUSTED, scratch)
    assert empty.count() == 0 and len(empty.columns) == 3


def test_unknown_and_miscased_keys_change_nothing(spark, scratch):
    """Landing files that gain an unknown key or a lower-case spelling build the same tables."""
    root = f"{scratch}/lake"
    _landing(root, 7)
    before = build_lakehouse(spark, root, "io_drift_a").machine_learning_curated.collect()
    _write(
        f"{root}/accelerometer/landing",
        [
            {"user": "a@x", "timestamp": 1, "x": 0.1, "deviceModel": "p1"},
            {"user": "b@x", "timestamp": 2, "x": 0.2, "Timestamp": 9},
        ],
    )
    after = build_lakehouse(spark, f"{scratch}/lake", "io_drift_b").machine_learning_curated.collect()
    assert sorted(map(tuple, after)) == sorted(map(tuple, before))


def test_refresh_refuses_to_overwrite_landing(spark, scratch):
    root = f"{scratch}/lake"
    _landing(root, 7)
    paths = {spec.name: spec.path(root) for spec in schemas.LANDING_TABLES}
    paths["customer_landing"] = f"{root}/customer/trusted"
    with pytest.raises(ValueError):
        build_lakehouse(spark, root, "io_overlap", landing=paths)


def test_command_line_builds_and_audits(spark, scratch, capsys):
    root = f"{scratch}/lake"
    _landing(root, 7)
    main(["build", "--root", root, "--database", "io_cli", "--broadcast-bytes", "-1", "--hot-key-rows", "1"])
    main(["audit", "--database", "io_cli"])
    out = capsys.readouterr().out
    assert "machine_learning_curated_count" in out and "orphan_step_rows" in out
    assert spark.table("io_cli.machine_learning_curated").count() == 2


def test_json_tables_are_stored_compressed_in_files_of_bounded_length(spark, scratch, monkeypatch):
    monkeypatch.setattr(catalog, "ROWS_PER_JSON_FILE", 40)
    database = ensure_database(spark, new_database_name(), f"{scratch}/_catalog")
    spec = next(s for s in schemas.DERIVED_TABLES if s.fmt == "json")
    rows = spark.range(100).coalesce(1).selectExpr(*[f"cast(id AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.stored_schema(spec.name)])
    stored = publish_to_catalog(rows, database, spec, scratch)
    assert len(stored.inputFiles()) == 3 and all(f.endswith(".json.gz") for f in stored.inputFiles())
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
