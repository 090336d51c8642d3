"""SQL over DataFrames bound to names.

Stages written in SQL can refer to DataFrames by name, including in CTEs
and correlated subqueries. The frames are bound for this one query only;
no temporary view is left behind in the session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_frames(spark: SparkSession, query: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``query`` with each ``{name}`` placeholder bound to ``frames[name]``."""
    return spark.sql(query, **frames)


# How many people were active on each day (UTC), how many readings they sent,
# and how many of them own a device.
DAILY_ACTIVITY_QUERY = """
SELECT date(timestamp_millis(r.`timestamp`)) AS day,
       count(*) AS readings,
       count(DISTINCT lower(r.`user`)) AS people,
       count(DISTINCT d.person) AS people_with_device
FROM {accelerometer_trusted} r
LEFT JOIN (SELECT DISTINCT lower(email) AS person FROM {customer_curated} WHERE serialnumber > '') d
  ON d.person = lower(r.`user`)
GROUP BY 1
"""
