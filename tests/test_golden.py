"""Hand-written landing rows that pin down every join, NULL and duplicate rule.

All names, e-mails and serials below are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest

from consentlake import schemas
from consentlake.plans.lakehouse import build_lakehouse
from consentlake.sources.landing import read_landing

CUSTOMERS = [
    {"customerName": "Ann", "email": "Ann@X.io", "serialNumber": "SN-1", "lastUpdateDate": 1, "shareWithResearchAsOfDate": 100},
    {"customerName": "Ann", "email": "Ann@X.io", "serialNumber": "SN-1", "lastUpdateDate": 1, "shareWithResearchAsOfDate": 100},
    {"customerName": "Bob", "email": "bob@x.io", "serialNumber": "SN-2", "lastUpdateDate": 1, "shareWithResearchAsOfDate": None},
    {"customerName": "Cy", "email": "cy@x.io", "serialNumber": "SN-3", "lastUpdateDate": 1, "shareWithResearchAsOfDate": 0},
    {"customerName": "Di", "email": "di@x.io", "serialNumber": "sn-1", "lastUpdateDate": 1, "shareWithResearchAsOfDate": 100},
    {"customerName": "Di", "email": "di@x.io", "serialNumber": "sn-1", "lastUpdateDate": 2, "shareWithResearchAsOfDate": 100},
    {"customerName": "Ed", "email": None, "serialNumber": "SN-5", "lastUpdateDate": 1, "shareWithResearchAsOfDate": 100},
    {"customerName": "Fay", "email": "fay@x.io", "serialNumber": None, "lastUpdateDate": 1, "shareWithResearchAsOfDate": 100},
    {"customerName": "Gus", "email": "gus@x.io", "serialNumber": "SN-7", "lastUpdateDate": 1, "shareWithResearchAsOfDate": ""},
]
READINGS = [
    ("ann@x.io", 50, 1.0), ("ANN@X.IO", 200, 2.0), ("ANN@X.IO", 200, 2.0), ("bob@x.io", 200, 4.0),
    ("di@x.io", 300, 5.0), ("fay@x.io", 200, 6.0), (None, 200, 7.0), ("cy@x.io", None, 8.0),
    (" ann@x.io", 400, 9.0), ("gus@x.io", 200, 10.0),
]
STEPS = [
    (50, "sn-1", 10), (200, "SN-1", 20), (300, "SN-1", 30), (301, "SN-1", 40), (None, "SN-1", 50),
    (200, "SN-2", 60), (200, None, 70), (200, "SN-3", 80),
]


def _write_lines(folder: str, name: str, objects: list[dict]) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.json"), "w") as f:
        for obj in objects:
            f.write(json.dumps({k: v for k, v in obj.items() if v is not None}) + "\n")
    return path


@pytest.fixture()
def golden(spark, scratch):
    paths = {
        "customer_landing": _write_lines(scratch, "customer", CUSTOMERS),
        "accelerometer_landing": _write_lines(
            scratch, "accelerometer", [{"user": u, "timestamp": t, "x": x} for u, t, x in READINGS]
        ),
        "step_trainer_landing": _write_lines(
            scratch,
            "step_trainer",
            [{"sensorReadingTime": t, "serialNumber": s, "distanceFromObject": d} for t, s, d in STEPS],
        ),
    }
    return paths


def _landing(spark, paths):
    return (
        read_landing(spark, paths["customer_landing"], schemas.CUSTOMER),
        read_landing(spark, paths["accelerometer_landing"], schemas.ACCELEROMETER),
        read_landing(spark, paths["step_trainer_landing"], schemas.STEP_TRAINER),
    )


def _check(zones):
    ct = sorted((r.customername, r.lastupdatedate) for r in zones.customer_trusted.collect())
    assert ct == sorted([("Ann", 1), ("Ann", 1), ("Cy", 1), ("Di", 1), ("Di", 2), ("Ed", 1), ("Fay", 1)])
    at = sorted(r.x for r in zones.accelerometer_trusted.collect())
    assert at == [1.0, 2.0, 2.0, 5.0, 6.0]
    cc = sorted((r.customername, r.lastupdatedate) for r in zones.customer_curated.collect())
    assert cc == [("Ann", 1), ("Di", 1), ("Di", 2), ("Fay", 1)]
    st = sorted(r.distancefromobject for r in zones.step_trainer_trusted.collect())
    assert st == [10, 20, 30, 40, 50]
    ml = sorted(tuple(r) for r in zones.machine_learning_curated.select("user", "timestamp", "x", "serialnumber", "sensorreadingtime", "distancefromobject").collect())
    assert ml == sorted(
        [
            ("ann@x.io", 50, 1.0, "sn-1", 50, 10),
            ("ann@x.io", 200, 2.0, "sn-1", 200, 20),
            ("ann@x.io", 200, 2.0, "sn-1", 200, 20),
            ("di@x.io", 300, 5.0, "sn-1", 300, 30),
            ("di@x.io", 300, 5.0, "sn-1", 300, 30),
        ]
    )


def test_blank_consent_in_json_reads_as_null(spark, golden):
    customers, _, _ = _landing(spark, golden)
    gus = customers.where("customername = 'Gus'").first()
    assert gus.sharewithresearchasofdate is None
