"""The consent timeline against a direct Python reading, salted and broadcast."""

from __future__ import annotations

import pytest

from consentlake import schemas
from consentlake.plans.consent import consent_timeline

# Made-up records: grant, withdraw and re-grant; two rows at one instant; NULL keys.
CUSTOMERS = [
    ("A@x", 10, 5), ("a@x", 20, None), ("a@x", 30, 7), ("a@x", 30, None),
    ("b@x", 15, None), ("c@x", None, 3), (None, 12, 3),
]
READINGS = [("a@x", t) for t in (5, 10, 11, 19, 20, 25, 30, 99, 99)] + [("B@X", 16), ("b@x", 14), ("z@x", 40)]


def brute():
    versions = {}
    for email, at, consent in CUSTOMERS:
        if email is None or at is None:
            continue
        key = (email.lower(), at)
        versions[key] = versions.get(key, False) or consent is not None
    out = set()
    for email in {e for e, _ in versions}:
        instants = sorted(t for e, t in versions if e == email)
        prev = None
        for i, start in enumerate(instants):
            end = instants[i + 1] if i + 1 < len(instants) else None
            now = versions[(email, start)]
            if prev is None:
                change = "first_granted" if now else "first_withheld"
            else:
                change = "unchanged" if prev == now else ("granted" if now else "withdrawn")
            n = sum(1 for u, t in READINGS if u.lower() == email and t >= start and (end is None or t < end))
            out.add((email, start, end, now, change, n))
            prev = now
    return out


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": -1, "hot_key_rows": 2}])
def test_timeline_matches_python(spark, options):
    customers = spark.createDataFrame(
        [("n", e, None, None, "s", None, u, c, None, None) for e, u, c in CUSTOMERS],
        schemas.lower_cased(schemas.CUSTOMER_LANDING_SCHEMA),
    )
    readings = spark.createDataFrame([(u, t, 0.0, 0.0, 0.0) for u, t in READINGS], schemas.lower_cased(schemas.ACCELEROMETER_LANDING_SCHEMA))
    got = {tuple(r) for r in consent_timeline(customers, readings, **options).collect()}
    assert got == brute()
