"""Pseudonyms of the training table and the erasure of people who withdrew consent."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from consentlake.plans.erasure import erase_withdrawn_people
from consentlake.plans.pseudonyms import pseudonymised

# Made-up secrets.
SECRET, OTHER = b"made-up secret for tests", b"another made-up secret"
ROWS = [("a@x", 1, 0.5, None, 1.0, "s1", 1, 7), ("a@x", 1, 0.5, None, 1.0, "s1", 1, 7), ("s1", 2, 0.1, 0.2, 0.3, "a@x", 2, None)]
TYPES = "user string, timestamp long, x double, y double, z double, serialnumber string, sensorreadingtime long, distancefromobject int"


def test_pseudonyms_keep_rows_apart_and_together(spark):
    table = spark.createDataFrame(ROWS, TYPES)
    got = pseudonymised(table, SECRET).collect()
    assert Counter(tuple(r)[2:] for r in got) == Counter((*r[1:5], *r[6:]) for r in ROWS)
    people, devices = {r["timestamp"]: r["person"] for r in got}, {r["timestamp"]: r["device"] for r in got}
    assert len({*people.values(), *devices.values()}) == 4
    assert not any(value in name for name in people.values() for value in ("a@x", "s1"))
    again = {r["person"] for r in pseudonymised(table.limit(1), SECRET).collect()}
    assert again == {people[1]}
    assert not {r["person"] for r in pseudonymised(table, OTHER).collect()} & set(people.values())


def test_plan_does_not_show_the_secret(spark):
    plan = pseudonymised(spark.createDataFrame(ROWS, TYPES), SECRET)._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()


def test_short_secret_is_refused(spark):
    with pytest.raises(ValueError, match="at least"):
        pseudonymised(spark.createDataFrame(ROWS, TYPES), b"short")
