"""How far each step trainer's clock runs ahead of its owners' phones.

A device whose clock is off by some milliseconds still follows its owner's
exercises. So the differences between its instants and the phone's pile up at
the clock's offset, and the highest pile tells it.

The differences of all instants up to a minute apart are far too many to store.
They are counted window by window: a window's step instants meet the phone
instants in and around it in one call, which returns the count of each difference.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.operators.joins import bridge_join
from consentlake.plans.zones import aligned_phone_readings, aligned_step_readings, device_owners

LARGEST_OFFSET_MS = 60_000
WINDOW_MS = 600_000
PAIRS_AT_ONCE = 1 << 22


def differences(steps: np.ndarray, phone: np.ndarray, largest: int = LARGEST_OFFSET_MS) -> np.ndarray:
    """How many pairs of instants differ by each number of milliseconds from ``-largest`` to ``largest``."""
    counts = np.zeros(2 * largest + 1, dtype=np.int64)
    for part in np.array_split(steps, 1 + len(steps) * len(phone) // PAIRS_AT_ONCE):
        apart = np.subtract.outer(part, phone).ravel()
        counts += np.bincount(apart[np.abs(apart) <= largest] + largest, minlength=len(counts))
    return counts


def device_clock_offsets(
    step_trainer_trusted: DataFrame, accelerometer_trusted: DataFrame, customer_curated: DataFrame, largest: int = LARGEST_OFFSET_MS, **join_options
) -> DataFrame:
    """Per device: its distinct reading times, its clock's offset and how many readings match a phone reading with and without it.

    The offset is positive if the device's clock is ahead. Of equally good offsets the
    one nearest 0 is taken, and then the negative one; it is NULL if none has a match.
    """
    steps = aligned_step_readings(step_trainer_trusted).select("serialnumber", F.col("sensorreadingtime").alias("at")).distinct()
    phone = aligned_phone_readings(accelerometer_trusted).select("user", F.col("timestamp").alias("at")).distinct()
    owners = device_owners(customer_curated).distinct()
    seen = bridge_join(phone, owners, F.col("user"), F.col("_owner"), **join_options).select("_device", "at").distinct()

    # Times are told from the start of their window, which keeps them small and exact.
    def window(at: str) -> Column:
        return F.expr(f"{at} div {WINDOW_MS} - if({at} % {WINDOW_MS} < 0, 1, 0)")

    own = steps.withColumn("window", window("at")).groupBy("serialnumber", "window").agg(
        F.collect_list(F.pmod("at", F.lit(WINDOW_MS)).cast("int")).alias("steps")
    )
    near = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])).alias("_shift")
    around = seen.select("_device", window("at").alias("_own"), F.pmod("at", F.lit(WINDOW_MS)).cast("int").alias("_in"), near)
    around = around.select("_device", (F.col("_own") + F.col("_shift")).alias("_window"), (F.col("_in") - F.col("_shift") * WINDOW_MS).alias("_from"))
    around = around.where(F.col("_from").between(-largest, WINDOW_MS + largest))
    around = around.groupBy("_device", "_window").agg(F.collect_list(F.col("_from").cast("int")).alias("phone"))

    def count(steps: pd.Series, phone: pd.Series) -> pd.DataFrame:
        offsets, numbers = [], []
        for own, others in zip(steps, phone, strict=True):
            counts = differences(np.asarray(own, dtype=np.int64), np.asarray(others, dtype=np.int64), largest)
            found = np.flatnonzero(counts)
            offsets.append(found - largest)
            numbers.append(counts[found])
        return pd.DataFrame({"offsets": offsets, "numbers": numbers})

    counted = F.pandas_udf(count, "offsets array<long>, numbers array<long>")("steps", "phone").alias("c")
    met = own.join(around, (F.col("serialnumber") == F.col("_device")) & (F.col("window") == F.col("_window"))).select("serialnumber", counted)
    pairs = F.inline(F.arrays_zip("c.offsets", "c.numbers")).alias("offset", "n")
    matches = met.select("serialnumber", pairs).groupBy("serialnumber", "offset").agg(F.sum("n").alias("n"))
    best = F.max(F.struct("n", (-F.abs("offset")).alias("near"), (-F.col("offset")).alias("minus"))).alias("best")
    unshifted = F.sum(F.when(F.col("offset") == 0, F.col("n"))).alias("unshifted")
    readings = steps.groupBy("serialnumber").agg(F.count(F.lit(1)).alias("readings"))
    return readings.join(matches.groupBy("serialnumber").agg(best, unshifted), "serialnumber", "left").select(
        "serialnumber",
        "readings",
        (-F.col("best.minus")).alias("offset_ms"),
        F.coalesce("best.n", F.lit(0).cast("long")).alias("matched_readings"),
        F.coalesce("unshifted", F.lit(0).cast("long")).alias("matched_unshifted"),
    )
