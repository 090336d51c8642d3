"""Training rows that slightly differing sensor clocks would lose.

The training table pairs readings of the same millisecond. A step reading
whose owner's phone has no reading at exactly that instant can still be
paired with the nearest one, if it is close enough.

Instants are put into slots at least as wide as the largest allowed gap, so
the nearest instant lies in the same slot or one next to it. An equi-join on
owner and slot finds it; no reading meets all readings of a person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.operators.joins import bridge_join, unmatched_in_time
from consentlake.plans.zones import aligned_phone_readings, aligned_step_readings, device_owners

# Half the phone's sampling interval.
GAP_MS = 100


def recovered_training_pairs(
    step_trainer_trusted: DataFrame,
    accelerometer_trusted: DataFrame,
    customer_curated: DataFrame,
    machine_learning_curated: DataFrame,
    gap_ms: int = GAP_MS,
    **join_options,
) -> DataFrame:
    """Step readings without a training row, each with its owners' nearest phone readings.

    A phone reading must be less than ``gap_ms`` away; of two equally near
    ones the earlier is taken. Copies of readings and of owner pairs are kept
    as in the training table, and a phone reading may serve several times.
    """
    steps, phone, ml = aligned_step_readings(step_trainer_trusted), aligned_phone_readings(accelerometer_trusted), machine_learning_curated
    device_time = ["serialnumber", "sensorreadingtime"]
    missed = unmatched_in_time(steps, ml, [steps[c] for c in device_time], [ml[c] for c in device_time])

    owners = device_owners(customer_curated).groupBy("_owner", "_device").agg(F.count(F.lit(1)).cast("int").alias("_pairs"))
    owned = bridge_join(missed.select(*device_time).distinct(), owners, F.col("serialnumber"), F.col("_device"), **join_options)
    bits = (gap_ms - 1).bit_length()
    probes = owned.withColumn("_slot", F.explode(F.array(*[F.shiftright("sensorreadingtime", bits) + i for i in (-1, 0, 1)])))
    # Dealt out by slot before copies are put together, so that phone readings are shuffled only once.
    slots = phone.withColumn("_phone_slot", F.shiftright("timestamp", bits)).repartition("user", "_phone_slot")
    instants = slots.groupBy(F.col("user").alias("_user"), "_phone_slot", F.col("timestamp").alias("_at")).agg(
        F.collect_list(F.struct("x", "y", "z")).alias("_axes")
    )
    gap = F.abs(F.try_subtract("_at", "sensorreadingtime"))
    near = probes.join(instants, (F.col("_owner") == F.col("_user")) & (F.col("_slot") == F.col("_phone_slot"))).where(gap < gap_ms)
    nearest = near.groupBy(*device_time, "_owner", "_pairs").agg(
        F.min_by(F.struct("_at", "_axes"), F.struct(gap.alias("gap"), F.col("_at").alias("at"))).alias("_best")
    )

    paired = missed.join(nearest, device_time).select(
        "*", F.col("_owner").alias("user"), F.col("_best._at").alias("timestamp"), F.inline("_best._axes")
    )
    return paired.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_pairs")))).select(*schemas.ML_COLUMNS)
