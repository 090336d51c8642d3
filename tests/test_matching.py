"""One-to-one pairs and clock offsets against direct searches."""

from __future__ import annotations

import random
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import pytest

from consentlake.plans.clocks import device_clock_offsets
from consentlake.plans.matching import best_pairs, one_to_one_training_pairs, paired_readings

OWNERS = [("A@x", "S1"), ("a@x", "s1"), ("b@x", "S1"), ("b@x", "s2"), ("c@x", "s2"), ("d@x", None), (None, "s2")]
HOUR = 3_600_000


def direct(steps, phone):
    """(most pairs, least total difference) by trying everything."""

    @lru_cache(maxsize=None)
    def best(i, used):
        if i == len(steps):
            return 0, 0
        options = [best(i + 1, used)]
        for j, at in enumerate(phone):
            if abs(at - steps[i]) < 100 and not used >> j & 1:
                n, total = best(i + 1, used | 1 << j)
                options.append((n + 1, total - abs(at - steps[i])))
        return max(options)

    return best(0, 0)


def test_pairing_is_the_best_of_all():
    pick = random.Random(1)
    for _ in range(400):
        spread = pick.choice([50, 300, 1_500])
        steps, phone = (sorted(pick.randrange(spread) for _ in range(pick.randrange(8))) for _ in range(2))
        pairs = best_pairs(steps, phone)
        assert len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)
        apart = [abs(steps[i] - phone[j]) for i, j in pairs]
        assert all(a < 100 for a in apart)
        assert (len(pairs), -sum(apart)) == direct(tuple(steps), tuple(phone))


def frames(spark, steps, phone):
    return (
        spark.createDataFrame(steps, "serialnumber string, sensorreadingtime long, distancefromobject int"),
        spark.createDataFrame([(u, t, x, x, None) for u, t, x in phone], "user string, timestamp long, x double, y double, z double"),
        spark.createDataFrame(OWNERS, "email string, serialnumber string"),
    )


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": -1, "hot_key_rows": 20}])
def test_no_reading_serves_twice(spark, options):
    pick = random.Random(4)
    # Around the turn of hours, before and after the epoch, and a stretch of over an hour without a pause.
    times = [pick.choice([-HOUR, 0, HOUR, 2 * HOUR]) + pick.randrange(-2_000, 2_000) for _ in range(300)] + list(range(10 * HOUR, 11 * HOUR + 40_000, 90))
    steps = [(pick.choice(["s1", "S1", "s2", "s3", None]), t, pick.choice([None, 7])) for t in times if pick.random() < 0.5]
    phone = [(pick.choice(["a@x", "A@x", "b@x", "c@x", None]), t + pick.randrange(-120, 120), 1.0) for t in times if pick.random() < 0.7]
    steps += [steps[0], ("s1", None, 1), ("s1", 2**63 - 1, 2), ("s1", -(2**63), 3)]
    phone += [phone[0], ("a@x", None, 1.0), ("a@x", 2**63 - 1, 2.0)]
    got = one_to_one_training_pairs(*frames(spark, steps, phone), **options).collect()
    own_steps = {(s.lower(), t, d) for s, t, d in steps if s and t is not None}
    own_phone = {(u.lower(), t, x) for u, t, x in phone if u and t is not None}
    pairs = {(e.lower(), s.lower()) for e, s in OWNERS if e and s}
    assert max(Counter((r.user, r.timestamp, r.x) for r in got).values()) == 1
    assert max(Counter((r.user, r.serialnumber, r.sensorreadingtime, r.distancefromobject) for r in got).values()) == 1
    for person in ("a@x", "b@x", "c@x"):
        mine = [r for r in got if r.user == person]
        assert all((r.user, r.timestamp, r.x) in own_phone and (person, r.serialnumber) in pairs for r in mine)
        assert all((r.serialnumber, r.sensorreadingtime, r.distancefromobject) in own_steps for r in mine)
        s = sorted(t for serial, t, _ in own_steps if (person, serial) in pairs)
        p = sorted(t for u, t, _ in own_phone if u == person)
        apart = [abs(s[i] - p[j]) for i, j in best_pairs(s, p)]
        assert (len(mine), sum(abs(r.timestamp - r.sensorreadingtime) for r in mine)) == (len(apart), sum(apart))


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": -1, "hot_key_rows": 20}])
def test_planted_clock_offsets_are_found(spark, options):
    pick = random.Random(6)
    walk = [i * 200 + 600_000 * (i // 50) - 5_000_000 for i in range(400)]
    phone = [("a@x", t, 1.0) for t in walk] + [("c@x", t + 77, 1.0) for t in walk[:9]] + [("c@x", walk[0] + 77, 2.0), ("a@x", None, 1.0)]
    steps = [("S1", t + 43_210, 1) for t in walk if pick.random() < 0.7] + [("s2", t + 77 + d, 1) for t in walk[:3] for d in (-60_000, 60_000)]
    steps += [steps[0], ("s3", 1, 1), ("s3", None, 1)]
    got = {r.serialnumber: tuple(r)[1:] for r in device_clock_offsets(*frames(spark, steps, phone), **options).collect()}
    users = {"s1": ["a@x", "b@x"], "s2": ["b@x", "c@x"], "s3": []}
    for serial, people in users.items():
        own = {t for s, t, _ in steps if s and s.lower() == serial and t is not None}
        seen = {t for u, t, _ in phone if u in people and t is not None}
        counts = Counter(a - b for a in own for b in seen if abs(a - b) <= 60_000)
        best = min(counts, key=lambda d: (-counts[d], abs(d), d), default=None)
        assert got[serial] == (len(own), best, counts[best], counts[0])
    assert got["s1"][1] == 43_210


def test_one_call_pairs_many_people():
    rows = [(who, block, at, at if phone else None) for who in ("a@x", "b@x") for block, at, phone in [(0, 5, True), (0, 9, False), (7, 60, False), (7, 70, True)]]
    table = pa.table({"user": [r[0] for r in rows], "block": [r[1] for r in rows], "at": [r[2] for r in rows], "timestamp": pa.array([r[3] for r in rows], pa.int64())})
    for name in ("x", "y", "z", "serialnumber", "distancefromobject"):
        table = table.append_column(name, table["at"])
    table = table.append_column("sensorreadingtime", pa.array([None if r[3] else r[2] for r in rows], pa.int64()))
    got = paired_readings(table).select(["user", "timestamp", "sensorreadingtime"]).to_pylist()
    assert sorted(tuple(r.values()) for r in got) == [(who, *pair) for who in ("a@x", "b@x") for pair in [(5, 9), (70, 60)]]
