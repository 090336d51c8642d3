"""Running a function over whole texts next to their rows, and joining what it found."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Compute = Callable[[list], Sequence[Iterable]]

FREQUENT_KEYS = 10_000


def column(name: str):
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def annotate(docs: DataFrame, compute: Compute, outputs: str, keep: Sequence[str], text: str = "text") -> DataFrame:
    """One row per document: ``row`` (a struct of the ``keep`` columns) and ``outputs``.

    ``compute`` takes a batch's texts as UTF-8 bytes (None where NULL) and
    returns one sequence per column of ``outputs``, a DDL string. The kept
    columns sit in a struct, so no name among them can clash with an output.
    """
    packed = docs.select(
        F.struct(*[column(c).alias(c) for c in keep]).alias("row"), column(text).cast("binary").alias("text")
    )
    schema = StructType([packed.schema["row"], *StructType.fromDDL(outputs).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [f.type for f in to_arrow_schema(schema)][1:]
        for batch in batches:
            results = compute(batch.column(1).to_pylist())
            arrays = [r if isinstance(r, pa.Array) else pa.array(r, type=t) for r, t in zip(results, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=schema.names)

    return packed.mapInArrow(run, schema)


def join_counted(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined to ``values`` on ``key``, of which ``values`` knows the number of rows, ``n``.

    Of ``total`` rows, at most ``FREQUENT_KEYS`` keys can have more than their
    share. Those are looked up in a broadcast table, so no task gets all rows
    of a key that many share; only the other rows are shuffled.
    """
    often = F.col("n") > max(1, total // FREQUENT_KEYS)
    frequent = F.broadcast(values.where(often))
    others = rows.join(frequent, key, "left_anti").join(values.where(~often), key)
    return rows.join(frequent, key).unionByName(others)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
