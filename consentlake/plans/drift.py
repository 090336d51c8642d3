"""How the distribution of each sensor value shifts from month to month.

Every month's values shrink to a quantile sketch of some kilobytes. Sketches
merge, so those of all months together give the whole distribution without
another pass over the readings, and a new month only needs a sketch of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.plans.increments import month_of

# The size parameter of a sketch; ranks are off by about 0.2% of the values.
SKETCH_SIZE = 2_000
# Distributions are compared at this many quantiles of each.
GRID = 400
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The instants of the years 1 to 9999 in epoch milliseconds.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def monthly_sketches(readings: DataFrame, time: str, measures: Sequence[str]) -> DataFrame:
    """``measure, month, readings, sketch`` of each measure and month with values; repeated readings count each time."""
    dated = readings.where(F.col(time).between(FIRST_MS, LAST_MS))
    values = {m: F.when(~F.isnan(F.col(m).cast("double")), F.col(m).cast("double")) for m in measures}
    named = dated.select(month_of(F.timestamp_millis(F.col(time))).alias("month"), *[v.alias(m) for m, v in values.items()])
    sketched = named.groupBy("month").agg(
        *[F.struct(F.lit(m).alias("measure"), F.count(m).alias("readings"), F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias("sketch")).alias(m) for m in measures]
    )
    return sketched.select("month", F.inline(F.array(*measures))).where("readings > 0").select("measure", "month", "readings", "sketch")


def reading_drift_by_month(accelerometer_trusted: DataFrame, step_trainer_trusted: DataFrame) -> DataFrame:
    """Per measure and month: the number of values, three quantiles and the drift.

    Drift is the greatest difference between the shares of values up to some
    number in this month and in all months (the Kolmogorov-Smirnov distance).
    NULL and NaN values and readings without a real date are left out.
    """
    months = monthly_sketches(accelerometer_trusted, "timestamp", ["x", "y", "z"]).unionByName(
        monthly_sketches(step_trainer_trusted, "sensorreadingtime", ["distancefromobject"])
    )
    listed = F.collect_list("sketch")
    merged = F.reduce(F.slice(listed, 2, F.greatest(F.size(listed) - 1, F.lit(0))), F.get(listed, F.lit(0)), F.kll_sketch_merge_double)
    whole = months.groupBy("measure").agg(merged.alias("whole"))
    ranks = F.lit([i / GRID for i in range(1, GRID + 1)])
    both = months.join(whole, "measure").withColumns(
        {"own": F.kll_sketch_get_quantile_double("sketch", ranks), "every": F.kll_sketch_get_quantile_double("whole", ranks)}
    )

    def share(grid: str, value: Column) -> Column:
        return F.size(F.filter(grid, lambda q: q <= value)) / GRID

    apart = F.transform(F.array_union("own", "every"), lambda v: F.abs(share("own", v) - share("every", v)))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return both.select("measure", "month", "readings", *quantiles, F.array_max(apart).alias("drift"))
