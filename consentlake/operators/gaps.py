"""Splitting each person's timeline into blocks that tasks can work on alone.

Work on neighbouring readings (matching, sessions) needs them together, but a
heavy user's readings must not meet in one task. So each timeline is cut once
an hour, at the first pause long enough that nothing on one side of it concerns
the other. An hour without such a pause stays with the block before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _hour(time: str) -> Column:
    return F.expr(f"{time} div {HOUR_MS} - if({time} % {HOUR_MS} < 0, 1, 0)")


def with_blocks(rows: DataFrame, who: str, time: str, pause_ms: int) -> DataFrame:
    """``rows`` with ``block``: rows of one person in different blocks are at least ``pause_ms`` apart.

    ``who`` and ``time`` (epoch milliseconds) must not be NULL. What reaches one
    task is an hour of a person's readings, or a longer stretch without a pause.
    """
    instants = rows.select(F.col(who).alias("_who"), F.col(time).alias("_at")).distinct().withColumn("_hour", _hour("_at"))
    earlier = F.lag("_at").over(Window.partitionBy("_who", "_hour").orderBy("_at"))
    # Instants too far apart to subtract are apart.
    paused = earlier.isNotNull() & F.coalesce(F.try_subtract("_at", earlier) >= pause_ms, F.lit(True))
    cuts = instants.withColumn("_paused", paused).groupBy("_who", "_hour").agg(F.min(F.when(F.col("_paused"), F.col("_at"))).alias("_cut"))
    before = Window.partitionBy("_who").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("_cut").isNotNull(), F.col("_hour")), ignorenulls=True).over(before)
    hours = cuts.withColumn("_last", F.coalesce(last, F.lit(-(2**63))))
    found = rows.withColumn("_own_hour", _hour(time)).join(hours, (F.col(who) == F.col("_who")) & (F.col("_own_hour") == F.col("_hour")))
    block = F.when(F.col(time) >= F.col("_cut"), F.col("_hour")).otherwise(F.col("_last"))
    return found.withColumn("block", block).drop("_own_hour", "_who", "_hour", "_cut", "_last")
