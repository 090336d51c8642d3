"""Numbering rows over many tasks, and computing columns in Python next to the others."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from consentlake.operators.joins import keyed_join
from consentlake.session import ensure_checkpoint_dir

# A place is the number of a row's task, shifted by this many bits, plus the row's number in that task.
TASK_BITS = 33


def placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, a number that grows in the order of the given columns (NULLs first).

    Rows are dealt out by ranges of all these columns together, so a group of
    any size spreads over many tasks. The result is stored in the checkpoint
    folder, so places never change. ``rows`` are read twice, first to choose the ranges.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.withColumn("place", F.monotonically_increasing_id()).checkpoint()


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``number``, counting from 0 within each ``group`` (never NULL), and the group's ``size``."""
    task = F.shiftright("place", TASK_BITS)
    ranged = placed(rows, [group, *order])
    runs = ranged.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(
        F.min("place").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("_group", "_task", (F.col("_first") - before).alias("_start"), F.sum("_n").over(whole).alias("size"))
    found = keyed_join(ranged, starts, [F.col(group), task], [F.col("_group"), F.col("_task")])
    return found.withColumn("number", F.col("place") - F.col("_start")).drop("place", "_group", "_task", "_start")


def computed(rows: DataFrame, function: Callable[..., tuple], inputs: Sequence[str], outputs: str, at_once: int = 1_000) -> DataFrame:
    """``rows`` with the columns ``outputs`` (a DDL string), which ``function`` computes from each row's ``inputs``.

    Results leave the worker every ``at_once`` rows, which bounds its memory where they are large.
    """
    made = StructType.fromDDL(outputs)
    schema = StructType([*rows.schema.fields, *made.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [f.type for f in to_arrow_schema(made)]
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                batch = whole.slice(start, at_once)
                values = zip(*(batch.column(c).to_pylist() for c in inputs), strict=True)
                results = zip(*(function(*v) for v in values), strict=True)
                arrays = [pa.array(r, type=t) for r, t in zip(results, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=schema.names)

    return rows.mapInArrow(run, schema)
