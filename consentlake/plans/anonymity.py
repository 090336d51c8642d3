"""Publishing whom the curated data describes without letting anyone be singled out.

People are put into groups of at least ``SMALLEST`` by birth date and registration,
and only each group's ranges and size are published. Groups come from cutting
the people in two near the median, again and again, along whichever range is wider
for its group, until no cut would leave enough people on both sides.

The first cuts are made for all tasks at once: people are counted by birth date
(and, where one birth date has too many, by hour of registration), and those counts
are cut into parts that a task can finish alone.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.functions.dates import written_date
from consentlake.functions.keys import lowered
from consentlake.plans.zones import checkpointed

SMALLEST = 10
PART_PEOPLE = 200_000
HOUR_MS = 3_600_000
GROUPS = "birth_from date, birth_to date, registered_from long, registered_to long, people long"


def people(customer_curated: DataFrame) -> DataFrame:
    """Each person (lower-cased e-mail) with the earliest birth date and registration that their records name."""
    cc = customer_curated.where(F.col("email").isNotNull())
    days = F.datediff(written_date(F.col("birthday")), F.lit("1970-01-01").cast("date"))
    return cc.groupBy(lowered(cc["email"]).alias("person")).agg(F.min(days).alias("birth"), F.min("registrationdate").alias("registered"))


def parts(counts: list[tuple[int, int]], least: int) -> list[tuple[int, int]]:
    """(value, part) of every value: consecutive parts of at least ``least`` people, given (value, people)."""
    part, held, rest, found = 0, 0, sum(n for _, n in counts), []
    for value, n in sorted(counts):
        if held >= least and rest >= least:
            part, held = part + 1, 0
        held, rest = held + n, rest - n
        found.append((value, part))
    return found


def best_cut(values: np.ndarray, smallest: int) -> int | None:
    """How many of the ordered values lie below the cut nearest the middle that leaves enough on both sides, or None."""
    places = np.flatnonzero(values[1:] != values[:-1]) + 1
    places = places[(places >= smallest) & (places <= len(values) - smallest)]
    return int(places[np.abs(2 * places - len(values)).argmin()]) if len(places) else None


def groups(points: np.ndarray, smallest: int = SMALLEST) -> list[np.ndarray]:
    """The rows of ``points`` (one person each, two values) in groups that cannot be cut any further."""
    spread = np.maximum(np.ptp(points.astype(float), axis=0), 1) if len(points) else None
    waiting, done = [points] if len(points) else [], []
    while waiting:
        own = waiting.pop()
        for axis in np.argsort(-np.ptp(own.astype(float), axis=0) / spread, kind="stable"):
            ordered = own[np.argsort(own[:, axis], kind="stable")]
            cut = best_cut(ordered[:, axis], smallest)
            if cut is not None:
                waiting += [ordered[:cut], ordered[cut:]]
                break
        else:
            done.append(own)
    return done


def anonymised_customers(customer_curated: DataFrame, smallest: int = SMALLEST, part_people: int = PART_PEOPLE) -> DataFrame:
    """Groups of people by birth date and registration: the ranges and the number of people, ``smallest`` or more.

    People lacking either value form a group with NULL ranges. People who are too
    few for a group of their kind are left out.
    """
    everyone = checkpointed(people(customer_curated))
    known = everyone.where("birth IS NOT NULL AND registered IS NOT NULL")
    spark = known.sparkSession

    # Both tables of counts are bounded by the calendar, not by the number of people.
    births = parts([tuple(r) for r in known.groupBy("birth").count().collect()], part_people)
    days = F.broadcast(spark.createDataFrame(births, "birth int, part int"))
    placed = known.join(days, "birth").withColumn("hour", F.expr(f"registered div {HOUR_MS}"))
    crowded = [r["part"] for r in placed.groupBy("part").count().where(F.col("count") > 4 * part_people).collect()]
    by_hour: dict[int, list[tuple[int, int]]] = {}
    for r in placed.where(F.col("part").isin(crowded)).groupBy("part", "hour").count().collect() if crowded else []:
        by_hour.setdefault(r["part"], []).append((r["hour"], r["count"]))
    inner = [(part, *found) for part, counts in by_hour.items() for found in parts(counts, part_people)]
    hours = F.broadcast(spark.createDataFrame(inner, "part int, hour long, inner int"))

    def divide(part: pd.DataFrame) -> pd.DataFrame:
        found = groups(part[["birth", "registered"]].to_numpy(dtype=np.int64), smallest)
        day = [[date(1970, 1, 1) + timedelta(days=int(d)) for d in (g[:, 0].min(), g[:, 0].max())] for g in found if len(g) >= smallest]
        at = [(int(g[:, 1].min()), int(g[:, 1].max()), len(g)) for g in found if len(g) >= smallest]
        return pd.DataFrame([(*d, *a) for d, a in zip(day, at, strict=True)], columns=["birth_from", "birth_to", "registered_from", "registered_to", "people"])

    divided = placed.join(hours, ["part", "hour"], "left").groupBy("part", "inner").applyInPandas(divide, GROUPS)
    lacking = everyone.where("birth IS NULL OR registered IS NULL").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") >= smallest)
    return divided.unionByName(lacking, allowMissingColumns=True)
