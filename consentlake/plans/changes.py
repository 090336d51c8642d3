"""What a full refresh changed in a table that allows repeated rows.

Tables are bags of rows, so a change is a row and by how many copies it became
more or less frequent. Whoever holds the old table and the changes has the new one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that the tables hold in different numbers, with ``change``: copies in ``new`` less those in ``old``.

    Both tables have the same columns. NULLs are equal to each other. Copies are
    counted in each partition before rows are shuffled, so a frequent row costs no more than others.
    """
    both = old.withColumn("change", F.lit(-1)).unionByName(new.withColumn("change", F.lit(1)))
    return both.groupBy(*old.columns).agg(F.sum("change").alias("change")).where("change != 0")


def with_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The table that ``old`` becomes by ``changes``; changes that take away more copies than there are fail."""
    columns = old.columns
    counted = old.withColumn("change", F.lit(1).cast("long")).unionByName(changes).groupBy(*columns).agg(F.sum("change").alias("copies"))
    text = reduce(lambda a, b: F.concat_ws(", ", a, b), [F.col(c).cast("string") for c in columns])
    wrong = F.raise_error(F.concat(F.lit("the changes do not fit the table at "), text))
    copies = F.when(F.col("copies") < 0, wrong.cast("array<int>")).when(F.col("copies") == 0, F.array().cast("array<int>"))
    copies = copies.otherwise(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return counted.select(*columns, F.explode(copies).alias("_copy")).drop("_copy")
