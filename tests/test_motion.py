"""Monthly drift and walking cadence against direct versions, on made-up readings."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone

from consentlake.plans import cadence, drift

HOUR = 3_600_000
PHONE = "user string, timestamp long, x double, y double, z double"


def month_start(month):
    return int(datetime(2025, month, 1, tzinfo=timezone.utc).timestamp() * 1000)


def test_quantiles_and_drift_lie_within_the_error(spark):
    pick = random.Random(1)
    values = {3: [pick.gauss(0, 1) for _ in range(6_000)], 4: [pick.gauss(0.5, 2) for _ in range(3_000)], 5: [7.0] * 500}
    rows = [("a", month_start(m) + i, v, None, math.nan) for m, own in values.items() for i, v in enumerate(own)]
    rows += [("a", None, 1.0, 1.0, 1.0), ("a", 2**62, 1.0, 1.0, 1.0), ("a", month_start(3) - 1, 1.0, None, None)]
    steps = spark.createDataFrame([("s", month_start(4), d % 20) for d in range(100)], "serialnumber string, sensorreadingtime long, distancefromobject int")
    got = {(r.measure, r.month): r for r in drift.reading_drift_by_month(spark.createDataFrame(rows, PHONE), steps).collect()}
    assert set(got) == {("x", f"2025-0{m}") for m in (2, 3, 4, 5)} | {("distancefromobject", "2025-04")}
    assert got["distancefromobject", "2025-04"].drift <= 0.02
    every = sorted([v for own in values.values() for v in own] + [1.0])
    for month, own in values.items():
        r, own = got["x", f"2025-0{month}"], sorted(own)
        assert r.readings == len(own)
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert bisect_left(own, value) <= (q + 0.01) * len(own) and bisect_right(own, value) >= (q - 0.01) * len(own)
        apart = max(abs(bisect_right(own, v) / len(own) - bisect_right(every, v) / len(every)) for v in every)
        assert abs(r.drift - apart) <= 0.02


def direct_period(readings):
    """The step period of one session given as {time: motion}."""
    mean = [sum(m[i] for m in readings.values()) / len(readings) for i in range(3)]
    motion = {t: [m[i] - mean[i] for i in range(3)] for t, m in readings.items()}
    likeness = []
    for lag in range(200, max(motion) - min(motion) + 1, 200):
        pairs = [(motion[t], motion[t + lag]) for t in motion if t + lag in motion]
        if len(pairs) >= 10:
            scale = math.sqrt(sum(v * v for a, _ in pairs for v in a) * sum(v * v for _, b in pairs for v in b))
            likeness.append((lag, sum(p * q for a, b in pairs for p, q in zip(a, b, strict=True)) / scale if scale else 0.0))
    lost, run = False, []
    for lag, r in [*likeness, (0, -1.0)]:
        if r > 0 and lost:
            run.append((r, -lag))
        elif r <= 0:
            if run and max(run)[0] >= 0.5:
                return -max(run)[1], max(run)[0]
            lost, run = True, []
    return None, None


def test_planted_steps_are_found_across_hours(spark):
    pick = random.Random(2)
    starts = {"walk": HOUR - 9_000, "idle": 5 * HOUR, "still": 7 * HOUR, "short": 9 * HOUR}
    rows = []
    for kind, start in starts.items():
        for i in range(3 if kind == "short" else 100):
            wave = math.sin(2 * math.pi * i / 7) if kind == "walk" else pick.gauss(0, 1) if kind == "idle" else 1.0
            if i % 13 != 5:
                rows.append((pick.choice(["a@x", "A@x"]), start + 200 * i, wave, 0.3 * wave, 1.0))
    rows += rows[:20] + [("a@x", rows[0][1], 5.0, 0.0, 0.0), ("a@x", 1, math.nan, 0.0, 0.0), ("a@x", 2, None, 0.0, 0.0), ("b@x", 3, 0.0, 0.0, 0.0)]
    customer = spark.createDataFrame([("a@x", 1), ("b@x", None)], "email string, sharewithresearchasofdate long")
    for c in ("customername", "phone", "birthday", "serialnumber", "registrationdate", "lastupdatedate", "sharewithpublicasofdate", "sharewithfriendsasofdate"):
        customer = customer.selectExpr("*", f"CAST(NULL AS {'long' if c.endswith('date') else 'string'}) AS {c}")
    got = {r.session_start: r for r in cadence.walking_cadence(spark.createDataFrame(rows, PHONE), customer).collect()}
    assert set(got) == set(starts.values())
    readings = {}
    for _, t, *axes in set(rows):
        if None not in axes and not math.isnan(axes[0]) and t > 3:
            readings.setdefault(t, []).append(axes)
    readings = {t: [sum(a) / len(a) for a in zip(*own, strict=True)] for t, own in readings.items()}
    for start, r in got.items():
        own = {t: m for t, m in readings.items() if start <= t <= r.session_end}
        period, strength = direct_period(own)
        assert (r.user, r.readings, r.period_ms) == ("a@x", len(own), period)
        assert strength is None and r.strength is None or abs(r.strength - strength) < 1e-9
    assert got[starts["walk"]].period_ms == 1_400
