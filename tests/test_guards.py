"""Broken records, damaged values and misdirected builds, on made-up rows."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from consentlake import schemas
from consentlake.plans import ingest, training
from consentlake.plans.lakehouse import build_lakehouse, refuse_overlapping_targets
from consentlake.session import new_database_name
from consentlake.sources.landing import scan_feed_lines

LINES = "line_id bigint, feed string, file_name string, line_no int, line string"


def _lines(spark, feed, texts):
    return spark.createDataFrame([(i, feed, "f", i, t) for i, t in enumerate(texts)], LINES)


@pytest.mark.parametrize("feed", schemas.FEEDS)
def test_no_cut_line_keeps_a_value(spark, feed):
    whole = json.dumps({f.name: {"a": {"b": 1}} if i % 2 else 5 for i, f in enumerate(schemas.LANDING_SCHEMAS[feed].fields)})
    cuts = [whole[:n] for n in range(1, len(whole))]
    rows = scan_feed_lines(_lines(spark, feed, cuts), feed).collect()
    assert len(rows) == len(cuts) and all(v is None for r in rows for v in r)


def test_a_cut_customer_line_admits_nobody(spark, scratch):
    cut = '{"email":"a@x","serialNumber":"s","shareWithResearchAsOfDate":5,"phone":{"a":'
    lines = _lines(spark, "customer", [cut]).unionByName(_lines(spark, "accelerometer", ['{"user":"a@x","timestamp":1}']))
    counts = {r[0]: r[1] for r in ingest.build_lakehouse_from_lines(lines, scratch, new_database_name()).collect()}
    assert counts["customer_landing_count"] == 1
    assert counts["customer_trusted_count"] == counts["accelerometer_trusted_count"] == 0


def test_repeated_keys_and_form_feeds_are_no_corruption(spark):
    lines = _lines(spark, "customer", ['{"email":"a","email":"b"}', '\f{"email":"a"}\v', '{"email":"a"}{}', "{'email':1}"])
    assert sorted(r.line_id for r in ingest.corrupt_lines(lines).collect()) == [2, 3]


def test_training_on_an_empty_table(spark):
    empty = spark.createDataFrame([], schemas.stored_schema("machine_learning_curated"))
    trained = training.train_step_detector(empty)
    values = {r.metric: r.value for r in trained.metrics.collect()}
    assert trained.model is None and values["train_rows"] == 0 and values["test_rmse"] is None


def test_two_spellings_of_a_folder_overlap(spark, scratch):
    landing = {"customer_landing": f"file://{scratch}/customer/trusted/new"}
    with pytest.raises(ValueError, match="overlaps"):
        refuse_overlapping_targets(spark, scratch, landing)


def _land(spark, root, emails):
    for spec in schemas.LANDING_TABLES:
        empty = spark.createDataFrame([], schemas.LANDING_SCHEMAS[spec.entity])
        empty.write.mode("overwrite").json(spec.path(root))
    customers = spark.createDataFrame([(e, 1) for e in emails], "email string, shareWithResearchAsOfDate long")
    customers.write.mode("overwrite").json(schemas.LANDING_TABLES[0].path(root))


def test_build_refresh_and_audit_as_separate_applications(spark, scratch):
    _land(spark, f"{scratch}/lake", ["a@x", "b@x"])

    def command(*args):
        run = subprocess.run(
            [sys.executable, "-m", "consentlake", *args, "--root", f"{scratch}/lake", "--database", "lake"],
            capture_output=True, text=True, timeout=300,
            env=os.environ | {
                "PYTHONPATH": os.pathsep.join(sys.path),
                "PYSPARK_SUBMIT_ARGS": f"--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2 --conf spark.sql.warehouse.dir={scratch}/warehouse pyspark-shell",
            },
        )
        assert run.returncode == 0, run.stderr[-2000:]
        return run.stdout

    command("build")
    assert "customer_trusted: 2 rows" in command("refresh", "--stage", "customer_trusted")
    assert "customer_trusted_count" in command("audit")
