"""Estimated distances against a direct fit per person, on made-up readings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from consentlake import jobs, schemas
from consentlake.plans.gap_filling import missing_step_distances

PHONE = "user string, timestamp long, x double, y double, z double"
STEPS = "serialnumber string, sensorreadingtime long, distancefromobject int"


def customers(spark, people):
    rows = [tuple({"email": e, "serialnumber": s, "sharewithresearchasofdate": c}.get(n) for n in schemas.CUSTOMER_COLUMNS) for e, s, c in people]
    kinds = {"sharewithresearchasofdate": "long"}
    return spark.createDataFrame(rows, ", ".join(f"{n} {kinds.get(n, 'string')}" for n in schemas.CUSTOMER_COLUMNS))


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": -1, "hot_key_rows": 20}])
def test_estimates_equal_a_direct_fit_on_the_others(spark, options):
    pick = random.Random(1)
    people = [(f"P{i}@x", f"S{i}", 0) for i in range(4)] + [("p0@x", "s0", 5), ("no@x", "s9", None)]
    phone, steps, known = [], [], {}
    for i in range(4):
        for t in range(60):
            x, y, z = (pick.gauss(0, 1) for _ in range(3))
            phone += [(f"p{i}@X", t, x, y, z)] * pick.choice([1, 1, 2])
            distance = int(200 + (40 + 10 * i) * x - 5 * y + pick.gauss(0, 5))
            if t % 3:
                steps += [(f"s{i}", t, distance), (f"S{i}", t, distance + 2), (f"s{i}", t, None)]
                known[f"p{i}@x", t] = (x, y, z, distance + 1)
    phone += [("p1@x", 100, None, None, float("nan")), ("p1@x", 101, 150.0, 0.0, 0.0), ("p1@x", None, 1.0, 1.0, 1.0), ("no@x", 1, 1.0, 1.0, 1.0)]
    got = missing_step_distances(spark.createDataFrame(phone, PHONE), spark.createDataFrame(steps, STEPS), customers(spark, people), **options).collect()
    found = {(r.user, r.timestamp): r for r in got}
    assert len(got) == len(found) == 4 * 60 + 2
    assert {k: r.measured for k, r in found.items() if r.measured is not None} == {k: v[3] for k, v in known.items()}
    motion = {(u.lower(), t): (x, y, z) for u, t, x, y, z in phone}
    for person in ("p0@x", "p3@x"):
        others = np.array([v for (u, _), v in known.items() if u != person])
        fit = np.linalg.lstsq(np.column_stack([np.ones(len(others)), others[:, :3]]), others[:, 3], rcond=None)[0]
        for t in range(60):
            expected = min(400, max(0, fit @ [1, *motion[person, t]]))
            assert found[person, t].estimated == pytest.approx(expected, abs=0.1)
    assert 150 < found["p1@x", 100].estimated < 250 and found["p1@x", 101].estimated == 400


def test_one_person_alone_gets_the_middle(spark):
    args = spark.createDataFrame([("a@x", 1, 1.0, 1.0, 1.0)], PHONE), spark.createDataFrame([("s", 1, 7)], STEPS)
    assert list(map(tuple, missing_step_distances(*args, customers(spark, [("a@x", "s", 1)])).collect())) == [("a@x", 1, 7.0, 200.0)]
    assert missing_step_distances(args[0].limit(0), args[1], customers(spark, [("a@x", "s", 1)])).count() == 0


def test_estimates_beat_the_median_on_delivered_readings(spark, data_dir):
    rows = jobs.missing_step_distances(spark, f"{data_dir}/sf0.1").where("measured IS NOT NULL").toPandas()
    plain = (rows.measured - rows.measured.median()).abs().mean()
    assert (rows.measured - rows.estimated).abs().mean() <= 0.6 * plain
