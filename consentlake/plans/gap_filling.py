"""Distances estimated from phone motion where the step trainer delivered none.

A linear model relates the phone's axes to the measured distance. Every
person gets a model that learned from all others' readings: the sums that a
least-squares fit needs are added up per person, and a person's own are taken
off the total. All models together so cost one pass over the readings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.functions.keys import lowered
from consentlake.operators.joins import bridge_join, keyed_join
from consentlake.plans.lateness import device_people
from consentlake.plans.zones import accelerometer_trusted, checkpointed, customer_trusted

AXES = ["x", "y", "z"]
FARTHEST = 400
MIDDLE = FARTHEST / 2
# No phone measures more than this in any unit in use; other values are faults and count as missing.
LARGEST_MOTION = 200
# Keeps a fit on few or equal readings close to the plain middle distance.
RIDGE = 1e-3

TERMS = ["one", *AXES, "distance"]
PRODUCTS = list(combinations_with_replacement(range(len(TERMS)), 2))


def measured_distances(step_trainer: DataFrame, trusted: DataFrame, **join_options) -> DataFrame:
    """``_person, _time, measured``: the mean distance that a person's devices measured at each instant."""
    known = step_trainer.groupBy(lowered("serialnumber").alias("_serial"), F.col("sensorreadingtime").alias("_time")).agg(
        F.sum("distancefromobject").alias("_sum"), F.count("distancefromobject").alias("_n")
    )
    owned = bridge_join(known.where("_n > 0"), device_people(trusted), F.col("_serial"), F.col("_device"), **join_options)
    return owned.groupBy(F.col("person").alias("_person"), "_time").agg((F.sum("_sum") / F.sum("_n")).alias("measured"))


def _sums() -> list[Column]:
    """The sums of products of all terms, over readings with a measured distance and three axes."""
    terms = [F.lit(1.0), *[F.col(a) for a in AXES], F.col("measured") - MIDDLE]
    return [F.coalesce(F.sum(terms[i] * terms[j] + 0 * sum(terms)), F.lit(0.0)).alias(f"s{i}{j}") for i, j in PRODUCTS]


def models_without_own_readings(readings: DataFrame) -> DataFrame:
    """``_user`` and the model of every person: an intercept, a slope per axis, and each axis's mean."""
    own = checkpointed(readings.groupBy(F.col("user").alias("_user")).agg(*_sums()))
    names = [f"s{i}{j}" for i, j in PRODUCTS]
    total = np.array([v or 0.0 for v in own.agg(*[F.sum(n) for n in names]).first()])
    size = len(TERMS)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            others = np.zeros((len(batch), size, size))
            for (i, j), sums in zip(PRODUCTS, (total - batch[names].to_numpy()).T, strict=True):
                others[:, i, j] = others[:, j, i] = sums
            inner = others[:, :-1, :-1] + RIDGE * np.eye(size - 1)
            slopes = np.linalg.solve(inner, others[:, :-1, -1:])[:, :, 0]
            means = others[:, 0, 1:-1] / np.maximum(others[:, 0, :1], 1)
            columns = ["intercept", *[f"slope_{a}" for a in AXES], *[f"mean_{a}" for a in AXES]]
            found = pd.DataFrame(np.hstack([slopes, means]), columns=columns)
            found.insert(0, "_user", batch["_user"].to_numpy())
            yield found

    doubles = ", ".join(f"slope_{a} double" for a in AXES) + ", " + ", ".join(f"mean_{a} double" for a in AXES)
    return own.mapInPandas(fit, f"_user string, intercept double, {doubles}")


def missing_step_distances(accelerometer: DataFrame, step_trainer: DataFrame, customer: DataFrame, **join_options) -> DataFrame:
    """Per consenting person and instant of a phone reading: the measured distance, if any, and the estimated one.

    Repeated readings of an instant are averaged. A missing axis counts as the
    others' mean. With nobody else's readings to learn from, the estimate is
    the middle of the range.
    """
    trusted = customer_trusted(customer)
    phone = accelerometer_trusted(accelerometer, trusted, **join_options)
    motion = phone.groupBy(lowered("user").alias("user"), "timestamp").agg(
        *[F.avg(F.when(F.abs(a) <= LARGEST_MOTION, F.col(a))).alias(a) for a in AXES]
    )
    measured = measured_distances(step_trainer, trusted, **join_options)
    same = (F.col("user") == F.col("_person")) & (F.col("timestamp") == F.col("_time"))
    readings = checkpointed(motion.join(measured, same, "left").select("user", "timestamp", *AXES, "measured"))
    modelled = keyed_join(readings, models_without_own_readings(readings), [F.col("user")], [F.col("_user")], **join_options)
    estimate = F.col("intercept") + MIDDLE
    for axis in AXES:
        estimate += F.col(f"slope_{axis}") * F.coalesce(axis, f"mean_{axis}")
    return modelled.select("user", "timestamp", "measured", F.greatest(F.lit(0.0), F.least(F.lit(float(FARTHEST)), estimate)).alias("estimated"))
