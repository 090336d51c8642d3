"""Sessions against a direct Python sessionisation, including one that crosses an hour."""

from __future__ import annotations

import collections

from consentlake.plans.sessions import BUCKET_MS, session_coverage


def brute(readings, paired, gap):
    by_user = collections.defaultdict(collections.Counter)
    for user, t in readings:
        by_user[user.lower()][t] += 1
    out = set()
    for user, counts in by_user.items():
        run = []
        for t in sorted(counts):
            if run and t - run[-1] > gap:
                out.add(_summary(user, run, counts, paired))
                run = []
            run.append(t)
        out.add(_summary(user, run, counts, paired))
    return out


def _summary(user, run, counts, paired):
    n = sum(counts[t] for t in run)
    p = sum(counts[t] for t in run if (user, t) in paired)
    return (user, run[0], run[-1], n, p, p / n)


def test_sessions_match_python(spark):
    edge = 5 * BUCKET_MS
    # Made-up readings: a session across an hour edge, repeats, a 1 s gap (same session), a 1.2 s gap (new session).
    readings = [("A@x", edge - 600 + 200 * i) for i in range(6)] + [("a@x", edge - 400)]
    readings += [("b@x", 1_000), ("b@x", 2_000), ("b@x", 3_200), ("b@x", 3_400), (None, 5), ("c@x", None)]
    table = spark.createDataFrame(
        [(u, t, 0.0, 0.0, 0.0) for u, t in readings], "user string, timestamp bigint, x double, y double, z double"
    )
    paired_rows = [("a@x", edge - 400), ("b@x", 3_400)]
    ml = spark.createDataFrame(
        [(u, t, 0.0, 0.0, 0.0, "d", t, 1) for u, t in paired_rows],
        "user string, timestamp bigint, x double, y double, z double, serialnumber string, "
        "sensorreadingtime bigint, distancefromobject int",
    )
    got = {tuple(r) for r in session_coverage(table, ml).collect()}
    usable = [(u, t) for u, t in readings if u is not None and t is not None]
    assert got == brute(usable, set(paired_rows), 1_000)
    assert len(got) == 3


def test_long_session_over_many_hours_and_many_short_sessions(spark):
    # Made-up readings: one session running 3.5 hours at 0.9 s steps, then
    # many single-reading sessions 1.5 s apart inside one hour.
    readings = [("l@x", 7 * BUCKET_MS - 1_800_000 + 900 * i) for i in range(14_000)]
    readings += [("m@x", 20 * BUCKET_MS + 1_500 * i) for i in range(200)]
    table = spark.createDataFrame([(u, t, 0.0, 0.0, 0.0) for u, t in readings], "user string, timestamp bigint, x double, y double, z double")
    ml = spark.createDataFrame(
        [("l@x", readings[5][1], 0.0, 0.0, 0.0, "d", readings[5][1], 1)],
        "user string, timestamp bigint, x double, y double, z double, serialnumber string, "
        "sensorreadingtime bigint, distancefromobject int",
    )
    got = {tuple(r) for r in session_coverage(table, ml).collect()}
    assert got == brute(readings, {("l@x", readings[5][1])}, 1_000)
    assert len(got) == 201
