"""Training pairs in which every reading serves at most once.

Clocks of the two sensors differ slightly, so a step reading may pair with any
phone reading of its owner that is less than ``GAP_MS`` away. Of all ways to
pair a person's readings, one with the most pairs is taken, and of those one with
the least total difference.

Some best pairing never crosses: if two step readings swapped partners, neither
pair would get worse. So both sensors' readings are gone through in order of
time, by dynamic programming over how many of each have been dealt with. Only phone
readings near a step reading matter to it, which keeps the table narrow.

Most readings have one possible partner at most and are paired without that search.
A call takes many people's readings together, since most have few at a time.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.operators.gaps import with_blocks
from consentlake.operators.joins import bridge_join
from consentlake.plans.recovery import GAP_MS
from consentlake.plans.zones import aligned_phone_readings, aligned_step_readings, checkpointed, device_owners

PAIR = 1 << 80
# Readings that one call pairs, on average.
READINGS_AT_ONCE = 20_000


def best_pairs(steps: list[int], phone: list[int], gap_ms: int = GAP_MS) -> list[tuple[int, int]]:
    """The places (in ``steps``, in ``phone``) of the best pairing's readings; both lists of times are in order.

    A table row scores a prefix of the step readings: ``PAIR`` for each pair less
    all differences. It starts at the first phone reading near its step reading, and
    its last score holds for all later ones.
    """
    first = [bisect_right(phone, t - gap_ms) for t in steps]
    end = [bisect_left(phone, t + gap_ms) for t in steps]
    table: list[list[int]] = []

    def score(i: int, j: int) -> int:
        """The best score of the first ``i`` step and ``j`` phone readings."""
        return table[i - 1][min(j, end[i - 1]) - first[i - 1]] if i else 0

    for i, at in enumerate(steps):
        row = [score(i, first[i])]
        for j in range(first[i], end[i]):
            row.append(max(score(i, j + 1), row[-1], score(i, j) + PAIR - abs(phone[j] - at)))
        table.append(row)

    pairs = []
    i, j = len(steps), len(phone)
    while i:
        j = min(j, end[i - 1])
        here = score(i, j)
        if j <= first[i - 1] or here == score(i - 1, j):
            i -= 1
        elif here == score(i, j - 1):
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def paired_readings(readings: pa.Table, gap_ms: int = GAP_MS) -> pa.Table:
    """The training rows of any number of whole blocks; phone readings are those with a ``timestamp``."""
    readings = readings.sort_by([("user", "ascending"), ("block", "ascending"), ("at", "ascending")])
    user = pc.rank(readings.column("user").combine_chunks(), tiebreaker="dense").to_numpy()
    block, times = readings.column("block").to_numpy(), readings.column("at").to_numpy()
    # Nothing pairs across a pause; a difference too large for its type is negative.
    apart = np.diff(times)
    cuts = np.flatnonzero((np.diff(user.astype(np.int64)) != 0) | (block[1:] != block[:-1]) | (apart < 0) | (apart >= gap_ms)) + 1
    starts, ends = np.append(0, cuts), np.append(cuts, len(times))
    from_phone = readings.column("timestamp").is_valid().to_numpy()
    of_phone = np.add.reduceat(from_phone.astype(np.int64), starts)
    alone = starts[(of_phone == 1) & (ends - starts == 2)]
    steps, phone = [np.where(from_phone[alone], alone + 1, alone)], [np.where(from_phone[alone], alone, alone + 1)]
    several = (of_phone > 0) & (of_phone < ends - starts) & (ends - starts > 2)
    for start, end in zip(starts[several].tolist(), ends[several].tolist(), strict=True):
        phone_at = start + np.flatnonzero(from_phone[start:end])
        steps_at = start + np.flatnonzero(~from_phone[start:end])
        pairs = np.array(best_pairs(times[steps_at].tolist(), times[phone_at].tolist(), gap_ms), dtype=np.int64).reshape(-1, 2)
        steps.append(steps_at[pairs[:, 0]])
        phone.append(phone_at[pairs[:, 1]])
    sides = {True: readings.take(np.concatenate(phone)), False: readings.take(np.concatenate(steps))}
    return pa.table({c: sides[c in schemas.ACCELEROMETER_COLUMNS].column(c) for c in schemas.ML_COLUMNS})


def one_to_one_training_pairs(
    step_trainer_trusted: DataFrame, accelerometer_trusted: DataFrame, customer_curated: DataFrame, gap_ms: int = GAP_MS, **join_options
) -> DataFrame:
    """Training rows in which no reading occurs twice; columns as in the training table.

    Repeated deliveries count as one reading. A step reading counts once for each
    owner of its device. NULL axes and distances pass.
    """
    steps = aligned_step_readings(step_trainer_trusted).distinct()
    owned = bridge_join(steps, device_owners(customer_curated).distinct(), F.col("serialnumber"), F.col("_device"), **join_options)
    phone = aligned_phone_readings(accelerometer_trusted).distinct().withColumn("at", F.col("timestamp"))
    both = owned.withColumns({"user": F.col("_owner"), "at": F.col("sensorreadingtime")}).drop("_owner", "_device")
    readings = checkpointed(both.unionByName(phone, allowMissingColumns=True))
    calls = 1 + readings.count() // READINGS_AT_ONCE
    blocks = with_blocks(readings, "user", "at", gap_ms).withColumn("_call", F.pmod(F.xxhash64("user", "block"), F.lit(calls)))
    return blocks.groupBy("_call").applyInArrow(lambda whole: paired_readings(whole, gap_ms), schemas.stored_schema("machine_learning_curated"))
