"""How fast people move in each exercise, from the phone's motion.

Steps repeat, so the motion resembles itself one step later. A session's
readings are compared with those a while later (autocorrelation), for growing
whiles; the first clear peak after the resemblance has once been lost is the step.

Sessions are whole within the blocks that timelines are cut into, so none is
split between tasks, wherever its readings were stored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.functions.keys import lowered
from consentlake.operators.gaps import with_blocks
from consentlake.plans.zones import accelerometer_trusted, customer_trusted

SESSION_GAP_MS = 1_000
SAMPLING_MS = 200
LEAST_PAIRS = 10
CLEAR = 0.5
AXES = ["x", "y", "z"]
SESSIONS = "user string, session_start long, session_end long, readings long, period_ms long, strength double"


def resemblance(times: np.ndarray, motion: np.ndarray, lag: int) -> float | None:
    """The correlation of a session's motion with itself ``lag`` milliseconds later; None if too few readings are that far apart."""
    later = np.searchsorted(times, times + lag)
    paired = np.flatnonzero(times[np.minimum(later, len(times) - 1)] == times + lag)
    if len(paired) < LEAST_PAIRS:
        return None
    first, second = motion[paired], motion[later[paired]]
    scale = np.sqrt((first**2).sum() * (second**2).sum())
    return float((first * second).sum() / scale) if scale else 0.0


def step_period(times: np.ndarray, motion: np.ndarray) -> tuple[int | None, float | None]:
    """The lag and height of the first peak that is clear, after the resemblance was once 0 or less."""
    lost, best = False, (None, 0.0)
    for lag in range(SAMPLING_MS, int(times[-1] - times[0]) + 1, SAMPLING_MS):
        likeness = resemblance(times, motion, lag)
        if likeness is None:
            continue
        if likeness <= 0:
            if best[1] >= CLEAR:
                return best
            lost, best = True, (None, 0.0)
        elif lost and likeness > best[1]:
            best = (lag, likeness)
    return best if best[1] >= CLEAR else (None, None)


def walking_cadence(accelerometer: DataFrame, customer: DataFrame, **join_options) -> DataFrame:
    """Per person and session: its span, its instants with motion, the step period and how clear it is.

    Only consenting people's readings with three finite axes count. Differing
    readings of one instant are averaged, repeated ones count once. Period and
    strength are NULL where no step can be made out.
    """
    trusted = accelerometer_trusted(accelerometer, customer_trusted(customer), **join_options)
    finite = trusted.where(" AND ".join(f"abs({c}) < double('Infinity')" for c in AXES))
    motion = finite.select(lowered("user").alias("user"), "timestamp", *AXES).distinct()
    motion = motion.groupBy("user", "timestamp").agg(*[F.avg(c).alias(c) for c in AXES])

    def measure(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("timestamp")
        times, axes = block["timestamp"].to_numpy(), block[AXES].to_numpy()
        ends = [*(np.flatnonzero(np.diff(times) > SESSION_GAP_MS) + 1), len(times)]
        rows = []
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            own = times[start:end]
            period, strength = step_period(own, axes[start:end] - axes[start:end].mean(axis=0))
            rows.append((block["user"].iloc[0], own[0], own[-1], len(own), period, strength))
        found = pd.DataFrame(rows, columns=["user", "session_start", "session_end", "readings", "period_ms", "strength"])
        return found.astype({"period_ms": "Int64", "strength": "Float64"})

    blocks = with_blocks(motion, "user", "timestamp", SESSION_GAP_MS + 1)
    return blocks.groupBy("user", "block").applyInPandas(measure, SESSIONS)
