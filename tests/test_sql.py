"""SQL over bound frames, on made-up rows with the expected result written out."""

from __future__ import annotations

import datetime

from consentlake.plans import sql

DAY = 86_400_000


def test_daily_activity(spark):
    readings = spark.createDataFrame([("A@x", 5), ("a@x", 6), ("b@x", 7), ("b@x", DAY)], "user string, timestamp long")
    customers = spark.createDataFrame([("a@X", "s1"), ("a@x", "s2"), ("b@x", None)], "email string, serialnumber string")
    frames = {"accelerometer_trusted": readings, "customer_curated": customers}
    rows = {tuple(r) for r in sql.sql_over_frames(spark, sql.DAILY_ACTIVITY_QUERY, frames).collect()}
    assert rows == {(datetime.date(1970, 1, 1), 3, 2, 1), (datetime.date(1970, 1, 2), 1, 1, 0)}
    assert not [t for t in spark.catalog.listTables() if t.isTemporary]
