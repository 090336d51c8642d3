"""Finding which columns determine others, but for a few exceptions.

A set of columns splits the rows into classes of equal values; adding a column
refines them. The set determines another column if nearly all rows of each
class agree in it. Sets are tried by size, and no set is tried for a column that
a part of it already determines, so only the smallest determinants are found and
most sets are never looked at.

All sets of a size are counted in a few passes over the distinct rows. Each row
stands for its class by a hash of its values, so what is shuffled are numbers.

A row that shares its value of some column with no other distinct row is alone in
its class for every set with that column, and so is no exception. Each set is
thus counted over the rows that are left for its most telling column. Names,
addresses and the like leave few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.operators.joins import semi_join
from consentlake.plans.zones import checkpointed

TOLERATED_PERCENT = 1
# Pairs of a set and a column that one pass counts.
PAIRS_PER_PASS = 64


def _sharing(coded: DataFrame, column: str) -> tuple[int, DataFrame]:
    """The distinct rows whose value of the column another one has too, and their number."""
    values = coded.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    left = values.agg(F.sum("_rows")).first()[0] or 0
    if 2 * left > coded.count():
        return left, coded
    return left, checkpointed(semi_join(coded, values, F.col(column), F.col("_value")))


def _exceptions(coded: DataFrame, pairs: list[tuple[int, tuple[tuple[str, ...], str]]]) -> dict[int, int]:
    """For each numbered (set, column), the fewest rows to leave out so that the set determines the column."""
    found = dict.fromkeys((i for i, _ in pairs), 0)
    for start in range(0, len(pairs), PAIRS_PER_PASS):
        classes: list[Column] = [
            F.struct(F.lit(i).alias("pair"), F.xxhash64(F.lit(0), *own).alias("class"), F.col(other).alias("value"))
            for i, (own, other) in pairs[start : start + PAIRS_PER_PASS]
        ]
        counts = coded.select("n", F.inline(F.array(*classes))).groupBy("pair", "class", "value").agg(F.sum("n").alias("n"))
        per_class = counts.groupBy("pair", "class").agg((F.sum("n") - F.max("n")).alias("others"))
        for row in per_class.groupBy("pair").agg(F.sum("others").alias("others")).collect():
            found[row["pair"]] = row["others"]
    return found


def dependencies(rows: DataFrame, columns: Sequence[str], tolerated_percent: float = TOLERATED_PERCENT) -> DataFrame:
    """``determinant`` (names in order, comma-joined), ``dependent`` and ``exceptions`` for every smallest determinant.

    Repeated rows count each time, and NULL equals NULL. The empty set determines
    a column in which nearly all rows agree. An empty table gives no rows.
    """
    # The column's number keeps equal values of different columns apart, and a NULL from any value.
    codes = [F.xxhash64(F.lit(i), F.col(c).isNull(), F.col(c)).alias(c) for i, c in enumerate(columns)]
    coded = checkpointed(rows.select(*codes).groupBy(*columns).agg(F.count(F.lit(1)).alias("n")))
    total = coded.agg(F.sum("n")).first()[0] or 0
    sharing = {c: _sharing(coded, c) for c in columns} if total else {}
    telling = sorted(sharing, key=lambda c: sharing[c][0])
    known: dict[str, list[set[str]]] = {c: [] for c in columns}
    found = []
    for size in range(len(columns) if total else 0):
        pairs = [
            (own, other)
            for other in columns
            for own in combinations(sorted(set(columns) - {other}), size)
            if not any(smaller <= set(own) for smaller in known[other])
        ]
        counted: dict[int, int] = {}
        for column in [None, *telling]:
            own_pairs = [(i, pair) for i, pair in enumerate(pairs) if next((c for c in telling if c in pair[0]), None) == column]
            counted |= _exceptions(sharing[column][1] if column else coded, own_pairs)
        for i, (own, other) in enumerate(pairs):
            exceptions = counted[i]
            if 100 * exceptions <= tolerated_percent * total:
                known[other].append(set(own))
                found.append((",".join(own), other, exceptions))
    return rows.sparkSession.createDataFrame(found, "determinant string, dependent string, exceptions long")


def customer_dependencies(customer_landing: DataFrame) -> DataFrame:
    """Which columns of the customer feed determine others with at most 1% exceptions."""
    return dependencies(customer_landing, schemas.CUSTOMER_COLUMNS)
