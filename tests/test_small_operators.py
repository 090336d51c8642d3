"""The small operators against rows written by hand."""

from __future__ import annotations

import pytest

from consentlake.operators.aggregates import distinct_rows
from consentlake.operators.filters import normalize_keys, project_rename
from consentlake.plans import ingest
from consentlake.sources.catalog import full_refresh, sink_json, sink_parquet_snappy
from tests.oracle import assert_same_bag

ROWS = [("A@x ", 1), ("a@x ", 1), (None, 2), (None, 2), ("", None), ("", None)]


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, "email string, n int")


def test_project_rename_selects_orders_and_renames(table):
    renamed = project_rename(table, {"count": "n", "who": "email"})
    assert renamed.columns == ["count", "who"]
    assert_same_bag(renamed.collect(), [(1, "A@x "), (1, "a@x "), (2, None), (2, None), (None, ""), (None, "")])
    assert project_rename(table, ["n"]).columns == ["n"]


def test_normalize_keys_folds_case_but_keeps_blanks(table):
    folded = normalize_keys(table, {"key": "email"})
    want = [("A@x ", 1, "a@x "), ("a@x ", 1, "a@x "), (None, 2, None), (None, 2, None), ("", None, ""), ("", None, "")]
    assert_same_bag(folded.collect(), want)


def test_distinct_rows_treats_nulls_as_equal(table):
    assert_same_bag(distinct_rows(table).collect(), [("A@x ", 1), ("a@x ", 1), (None, 2), ("", None)])


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_sinks_replace_what_was_there(spark, table, scratch, fmt):
    path = f"{scratch}/out"
    sink = sink_json if fmt == "json" else sink_parquet_snappy
    sink(table, path)
    assert_same_bag(spark.read.schema(table.schema).format(fmt).load(path).collect(), ROWS)
    full_refresh(table.where("n = 2"), path, fmt)
    assert_same_bag(spark.read.schema(table.schema).format(fmt).load(path).collect(), [(None, 2), (None, 2)])


def test_an_object_that_repeats_a_key_is_a_mismatch(spark):
    lines = ['{"email":{"a":1,"a":2},"phone":"5"}', '{"email":null,"Phone":"5"}', '{"phone":5}']
    frame = spark.createDataFrame([("customer", line) for line in lines], "feed string, line string")
    found = {r.column_name: (r.mismatches, r.missing) for r in ingest.type_mismatches(frame).collect() if r.feed == "customer"}
    assert found["email"] == (1, 1) and found["phone"] == (1, 1) and found["birthday"] == (0, 3)
