"""Recording sessions of the phone and how much of each reaches the training table.

A session of a person is a maximal run of their reading instants in which
consecutive instants are at most ``gap_ms`` apart. Sessions are found in
two passes so that no task holds all readings of a heavy user:

1. within each ``(person, hour)`` the distinct instants are ordered and a
   new local session starts after every gap; each local session shrinks to
   one summary row;
2. only the first and the last local session of an hour can continue
   across an hour boundary; these boundary pieces of a person (at most two
   per hour with readings, however many readings there are) are ordered
   and merged where one starts within ``gap_ms`` of the previous one's
   end. Interior local sessions are already whole sessions.

Readings count every trusted row, repeats included; a reading is *paired*
when the training table holds a row of the same person and instant. The
per-hour pieces are computed once into the checkpoint folder, since both
the boundary and the interior pieces are read from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentlake.functions.keys import lowered
from consentlake.operators.filters import require_keys
from consentlake.plans.zones import checkpointed

DEFAULT_GAP_MS = 1_000
BUCKET_MS = 3_600_000


def _close(start: Column, end: Column, gap_ms: int) -> Column:
    """Whether ``start`` is at most the gap after ``end``; instants too far apart to subtract are not."""
    return F.coalesce(F.try_subtract(start, end) <= F.lit(gap_ms), F.lit(False))


def _runs(df: DataFrame, partition: list[str], start: str, end: str, gap_ms: int) -> DataFrame:
    """Number runs within each partition: a run breaks where ``start`` exceeds the previous ``end`` by more than the gap."""
    order = Window.partitionBy(*partition).orderBy(start)
    breaks = ~_close(F.col(start), F.lag(end).over(order), gap_ms)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_run", F.sum(breaks.cast("int")).over(running))


def session_coverage(
    accelerometer_trusted: DataFrame,
    machine_learning_curated: DataFrame,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """One row per person and session: its span, readings, paired readings and coverage."""
    at = require_keys(accelerometer_trusted, ["user", "timestamp"])
    instants = at.groupBy(lowered(at["user"]).alias("user"), at["timestamp"].alias("t")).agg(
        F.count(F.lit(1)).alias("n")
    )
    paired_keys = machine_learning_curated.select(F.col("user").alias("_pu"), F.col("timestamp").alias("_pt")).distinct()
    marked = instants.join(
        paired_keys, (F.col("user") == F.col("_pu")) & (F.col("t") == F.col("_pt")), "left"
    ).select("user", "t", "n", F.when(F.col("_pu").isNotNull(), F.col("n")).otherwise(F.lit(0)).alias("paired"))

    local = _runs(marked.withColumn("_bucket", F.floor(F.col("t") / F.lit(BUCKET_MS))), ["user", "_bucket"], "t", "t", gap_ms)
    pieces = local.groupBy("user", "_bucket", "_run").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.sum("n").alias("n"), F.sum("paired").alias("paired")
    )
    pieces = checkpointed(pieces.withColumn("_last", F.max("_run").over(Window.partitionBy("user", "_bucket"))))
    on_edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_last"))

    boundary = pieces.where(on_edge)
    order = Window.partitionBy("user").orderBy("_bucket", "_run")
    continues = (F.col("_run") == 1) & _close(F.col("start"), F.lag("end").over(order), gap_ms)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grouped = boundary.withColumn("_session", F.sum((~F.coalesce(continues, F.lit(False))).cast("int")).over(running))
    crossing = grouped.groupBy("user", "_session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("n").alias("n"),
        F.sum("paired").alias("paired"),
    )
    interior = pieces.where(~on_edge).select(
        "user", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "n", "paired"
    )
    sessions = crossing.drop("_session").unionByName(interior).select(
        "user",
        "session_start",
        "session_end",
        F.col("n").cast("long").alias("readings"),
        F.col("paired").cast("long").alias("paired_readings"),
    )
    return sessions.select(
        "user",
        "session_start",
        "session_end",
        "readings",
        "paired_readings",
        (F.col("paired_readings") / F.col("readings")).alias("coverage"),
    )


# Reference SQL for DuckDB; landing and derived tables are views under their own names:
# gaps and islands over each person's distinct instants in one pass.
SESSION_COVERAGE_SQL_TEMPLATE = """
WITH instants AS (
  SELECT lower("user") AS u, "timestamp" AS t, count(*) AS n
  FROM accelerometer_trusted WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
marked AS (
  SELECT i.u, i.t, i.n,
         CASE WHEN EXISTS (SELECT 1 FROM machine_learning_curated m WHERE m."user" = i.u AND m."timestamp" = i.t)
              THEN i.n ELSE 0 END AS paired
  FROM instants i),
flagged AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY u ORDER BY t) <= {gap} THEN 0 ELSE 1 END AS brk FROM marked),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY u ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM flagged)
SELECT u AS "user", min(t) AS session_start, max(t) AS session_end, CAST(sum(n) AS BIGINT) AS readings,
       CAST(sum(paired) AS BIGINT) AS paired_readings, sum(paired) / sum(n) AS coverage
FROM numbered GROUP BY u, run
"""

SESSION_COVERAGE_SQL = (SESSION_COVERAGE_SQL_TEMPLATE.format(gap=DEFAULT_GAP_MS))
