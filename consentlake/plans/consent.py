"""How each person's research consent changed across their customer records.

Customer records are versions of a person: each landing row carries the
instant of its version (``lastupdatedate``). Per lower-cased e-mail and
version instant, the person consents when any row of that version has a
research consent. A version is in force from its instant until the next
version's; the timeline says whether each version granted, withdrew or kept
consent, and counts the trusted phone readings taken while it was in force
(the trusted zone admits them all, whatever the newest version says).

Readings are assigned to versions by an as-of lookup keyed by person and
day, so that no task holds a person's readings and no reading is paired
with all of a person's versions:

* the version in force at the start of each day on which a person has
  readings comes from carrying the latest version forward over the
  person's versions and reading days (a few rows per person and day);
* versions made during that day form a small array per person and day;
* each reading meets its ``(person, day)`` row once and takes the latest
  version at or before its instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlake.functions.keys import lowered
from consentlake.operators.joins import keyed_join
from consentlake.plans.zones import CONSENT_COLUMN

DAY_MS = 86_400_000


def consent_versions(customer: DataFrame) -> DataFrame:
    """One row per person and version instant: ``email, effective_from, consents``."""
    rows = customer.where(customer["email"].isNotNull() & customer["lastupdatedate"].isNotNull())
    return rows.groupBy(lowered(rows["email"]).alias("email"), rows["lastupdatedate"].alias("effective_from")).agg(
        F.max(rows[CONSENT_COLUMN].isNotNull()).alias("consents")
    )


def version_lookup(versions: DataFrame, reading_days: DataFrame) -> DataFrame:
    """Per person and reading day: the version in force at the day's start and the day's own versions."""
    day_starts = reading_days.select(
        "_email", F.coalesce(F.try_multiply("_day", F.lit(DAY_MS).cast("long")), F.lit(-(2**63))).alias("_t"), F.lit(1).alias("_kind"), "_day"
    ).withColumn("_from", F.lit(None).cast("long"))
    marks = versions.select(
        F.col("email").alias("_email"),
        F.col("effective_from").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("_day"),
        F.col("effective_from").alias("_from"),
    )
    order = Window.partitionBy("_email").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (
        marks.unionByName(day_starts)
        .withColumn("_at_start", F.last("_from", ignorenulls=True).over(order))
        .where(F.col("_kind") == 1)
        .select("_email", "_day", "_at_start")
    )
    same_day = versions.groupBy(
        F.col("email").alias("_email"), F.floor(F.col("effective_from") / F.lit(DAY_MS)).alias("_day")
    ).agg(F.collect_list("effective_from").alias("_during"))
    return carried.join(same_day, ["_email", "_day"], "left")


def consent_timeline(customer: DataFrame, accelerometer_trusted: DataFrame, **join_options) -> DataFrame:
    """Per person and version: its period, consent, change from the previous version and readings in it."""
    versions = consent_versions(customer)
    order = Window.partitionBy("email").orderBy("effective_from")
    previous = F.lag("consents").over(order)
    timeline = versions.select(
        "email",
        "effective_from",
        F.lead("effective_from").over(order).alias("effective_to"),
        "consents",
        F.when(previous.isNull(), F.when(F.col("consents"), "first_granted").otherwise("first_withheld"))
        .when(previous == F.col("consents"), "unchanged")
        .when(F.col("consents"), "granted")
        .otherwise("withdrawn")
        .alias("change"),
    )

    at = accelerometer_trusted.where(accelerometer_trusted["timestamp"].isNotNull() & accelerometer_trusted["user"].isNotNull())
    readings = at.select(
        lowered(at["user"]).alias("_user"), at["timestamp"], F.floor(at["timestamp"] / F.lit(DAY_MS)).alias("_rday")
    )
    reading_days = readings.select(F.col("_user").alias("_email"), F.col("_rday").alias("_day")).distinct()
    lookup = version_lookup(versions, reading_days)
    located = keyed_join(
        readings, lookup, [F.col("_user"), F.col("_rday")], [F.col("_email"), F.col("_day")], "inner", **join_options
    )
    earlier_today = F.array_max(F.filter(F.coalesce("_during", F.array().cast("array<bigint>")), lambda v: v <= F.col("timestamp")))
    in_force = F.greatest(F.col("_at_start"), earlier_today)
    counts = (
        located.select(F.col("_user").alias("_ce"), in_force.alias("_cf"))
        .where(F.col("_cf").isNotNull())
        .groupBy("_ce", "_cf")
        .agg(F.count(F.lit(1)).alias("_readings"))
    )
    joined = timeline.join(counts, (F.col("email") == F.col("_ce")) & (F.col("effective_from") == F.col("_cf")), "left")
    return joined.select(
        "email",
        "effective_from",
        "effective_to",
        "consents",
        "change",
        F.coalesce(F.col("_readings"), F.lit(0)).cast("long").alias("readings"),
    )


# Reference SQL for DuckDB; landing and derived tables are views under their own names:
# the same timeline with readings counted by a range join.
CONSENT_TIMELINE_SQL = (
    """
WITH versions AS (
  SELECT lower(email) AS email, lastUpdateDate AS effective_from,
         bool_or(shareWithResearchAsOfDate IS NOT NULL) AS consents
  FROM customer_landing WHERE email IS NOT NULL AND lastUpdateDate IS NOT NULL GROUP BY 1, 2),
timeline AS (
  SELECT email, effective_from,
         lead(effective_from) OVER (PARTITION BY email ORDER BY effective_from) AS effective_to,
         consents, lag(consents) OVER (PARTITION BY email ORDER BY effective_from) AS prev
  FROM versions)
SELECT t.email, t.effective_from, t.effective_to, t.consents,
       CASE WHEN t.prev IS NULL THEN CASE WHEN t.consents THEN 'first_granted' ELSE 'first_withheld' END
            WHEN t.prev = t.consents THEN 'unchanged'
            WHEN t.consents THEN 'granted' ELSE 'withdrawn' END AS change,
       (SELECT CAST(count(*) AS BIGINT) FROM accelerometer_trusted a
        WHERE lower(a."user") = t.email AND a."timestamp" >= t.effective_from
          AND (t.effective_to IS NULL OR a."timestamp" < t.effective_to)) AS readings
FROM timeline t
"""
)
