"""Equi-joins that stay fast when the key side is large or a key is hot.

Readings are joined to customer keys. Two facts shape the plan:

* The key side (customers, devices) is far smaller than the readings but
  grows with the data, so it is broadcast only after its size has been
  measured against the session's broadcast budget.
* One person or device may own a large share of all readings. When the key
  side is too big to broadcast, readings are shuffled by key, and a hot key
  would land in one task. Keys holding more than ``hot_key_rows`` readings
  are found with an exact count per key (combined map-side, so the shuffle
  carries one row per key and partition) and their readings are spread over
  several salt buckets; the key-side rows of those keys are copied once per
  bucket. How many buckets a key needs is looked up by a hash of the key, in
  a table of at most ``KEY_CLASSES`` rows however many keys are hot. Other
  keys join as usual. The result is the same bag of rows.

NULL keys never match. In an anti-join their rows are kept without taking
part in the join, so they never pile up in one shuffle partition.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake.session import ensure_checkpoint_dir

DEFAULT_HOT_KEY_ROWS = 1_000_000
KEY_CLASSES = 65_536
ROW_OVERHEAD_BYTES = 32

_SIZE = re.compile(r"^\s*(-?\d+)\s*([kmgt]?)i?b?\s*$", re.IGNORECASE)
_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def broadcast_budget(spark: SparkSession) -> int:
    """Bytes the session allows a broadcast side to take; negative when disabled."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")
    match = _SIZE.match(raw or "")
    if not match:
        return -1
    value = int(match.group(1))
    return value if value < 0 else value * _UNITS[match.group(2).lower()]


def _value_bytes(value: Column, data_type: T.DataType) -> Column:
    """Bytes a value takes: text by its length, containers by their contents, others 8."""
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, T.ArrayType):
        widths = F.transform(value, lambda x: _value_bytes(x, data_type.elementType))
        return F.coalesce(F.aggregate(widths, F.lit(0).cast("long"), lambda acc, x: acc + x), F.lit(0)) + F.lit(16)
    if isinstance(data_type, T.MapType):
        keys = _value_bytes(F.map_keys(value), T.ArrayType(data_type.keyType))
        values = _value_bytes(F.map_values(value), T.ArrayType(data_type.valueType))
        return keys + values
    if isinstance(data_type, T.StructType):
        parts = [_value_bytes(value[f.name], f.dataType) for f in data_type.fields]
        return reduce(lambda a, b: a + b, parts, F.lit(0))
    return F.lit(8)


def measured_bytes(df: DataFrame) -> int:
    """Exact size of the rows' values plus a per-row overhead, by one aggregation."""
    widths = [_value_bytes(df[f.name], f.dataType) for f in df.schema.fields]
    row_bytes = reduce(lambda a, b: a + b, widths, F.lit(ROW_OVERHEAD_BYTES))
    total = df.agg(F.sum(row_bytes.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def fits_broadcast(df: DataFrame, budget: int | None = None) -> bool:
    """Whether the measured size of ``df`` is within the broadcast budget."""
    limit = broadcast_budget(df.sparkSession) if budget is None else budget
    if limit < 0:
        return False
    return measured_bytes(df) <= limit


def _key_class(key_cols: list[str]) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(KEY_CLASSES)).cast("int")


def salt_buckets(df: DataFrame, key_cols: list[str], hot_key_rows: int) -> DataFrame:
    """``(_class, _buckets)``: the salt buckets of every key class that has a hot key.

    A class holds the keys of one hash value. Its heaviest key decides, so
    no bucket gets many more than ``hot_key_rows`` rows of any key; a light
    key that shares the class is spread too, which changes no result.
    """
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_rows"))
    buckets = F.ceil(F.max("_rows") / F.lit(hot_key_rows)).cast("int")
    return (
        counts.where(F.col("_rows") > F.lit(hot_key_rows))
        .groupBy(_key_class(key_cols).alias("_class"))
        .agg(buckets.alias("_buckets"))
    )


def _materialized(side: DataFrame) -> DataFrame:
    """Compute the key side once into the reliable checkpoint folder.

    The side is both measured and joined; without this its whole lineage
    (for a semi-join, a distinct over a fact table) would run twice.
    """
    ensure_checkpoint_dir(side.sparkSession)
    return side.checkpoint(eager=True)


def _and(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[Column],
    right_keys: list[Column],
    how: str = "inner",
    *,
    broadcast_bytes: int | None = None,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``left`` to ``right`` where every left key equals its right key.

    ``how`` is ``inner``, ``left`` (outer), ``left_semi`` or ``left_anti``.
    Semi- and anti-joins return left rows once per occurrence, never
    multiplied. Inner and outer joins return left columns followed by right
    columns; their names must differ.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    shared = set(left.columns) & set(right.columns) if how in ("inner", "left") else set()
    if shared:
        raise ValueError(f"both sides have columns {sorted(shared)}; rename one side first")
    n = len(left_keys)
    lnames = [f"_lk{i}" for i in range(n)]
    rnames = [f"_rk{i}" for i in range(n)]
    left_cols = list(left.columns)

    keyed = left.withColumns(dict(zip(lnames, left_keys)))
    present = _and([F.col(c).isNotNull() for c in lnames])
    passthrough = keyed.where(~present) if how in ("left", "left_anti") else None
    keyed = keyed.where(present)

    if how in ("inner", "left"):
        side = right.withColumns(dict(zip(rnames, right_keys)))
    else:
        side = right.select(*[k.alias(r) for k, r in zip(right_keys, rnames)]).distinct()
    side = _materialized(side.where(_and([F.col(c).isNotNull() for c in rnames])))

    condition = _and([F.col(lc) == F.col(rc) for lc, rc in zip(lnames, rnames)])
    if fits_broadcast(side, broadcast_bytes):
        joined = keyed.join(F.broadcast(side), condition, how)
    else:
        hot = _materialized(salt_buckets(keyed, lnames, hot_key_rows))
        if not hot.isEmpty():
            joined = _salted_join(keyed, side, lnames, rnames, left_cols, hot, how)
        elif how in ("left_semi", "left_anti"):
            # Keys are worked out where they are compared, so rows are shuffled without a second copy of them.
            whole = left.where(_and([k.isNotNull() for k in left_keys]))
            joined = whole.join(side, _and([k == F.col(rc) for k, rc in zip(left_keys, rnames)]), how)
        else:
            joined = keyed.join(side, condition, how)

    right_cols = list(right.columns) if how in ("inner", "left") else []
    result = joined.select(*[F.col(c) for c in left_cols + right_cols])
    if passthrough is not None:
        missing = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
        result = result.unionByName(passthrough.select(*[F.col(c) for c in left_cols], *missing))
    return result


def _salted_join(
    keyed: DataFrame,
    side: DataFrame,
    lnames: list[str],
    rnames: list[str],
    left_cols: list[str],
    hot: DataFrame,
    how: str,
) -> DataFrame:
    """Shuffle join with the readings of hot keys spread over salt buckets.

    A row's bucket depends on its values and its input partition: equal rows
    delivered in different partitions are spread too, and a task that runs
    again deals its rows out as before.
    """
    place = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in left_cols])
    small = F.broadcast(hot)
    salted_left = (
        keyed.withColumn("_place", place)
        .withColumn("_class", _key_class(lnames))
        .join(small, "_class", "left")
        .withColumn("_ls", F.pmod(F.col("_place"), F.coalesce(F.col("_buckets"), F.lit(1))).cast("int"))
        .drop("_class", "_buckets", "_place")
    )
    salted_side = (
        side.withColumn("_class", _key_class(rnames))
        .join(small, "_class", "left")
        .withColumn("_rs", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
        .drop("_class", "_buckets")
    )
    condition = _and([F.col(lc) == F.col(rc) for lc, rc in zip(lnames, rnames)]) & (F.col("_ls") == F.col("_rs"))
    return salted_left.join(salted_side, condition, how)


def semi_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, **options) -> DataFrame:
    """Left rows whose key equals some right key; each kept once per occurrence."""
    return keyed_join(left, right, [left_key], [right_key], "left_semi", **options)


def anti_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, **options) -> DataFrame:
    """Left rows whose key equals no right key; a NULL left key never matches."""
    return keyed_join(left, right, [left_key], [right_key], "left_anti", **options)


def semi_join_consent(
    readings: DataFrame,
    customers: DataFrame,
    reading_key: Column,
    customer_key: Column,
    consent_column: str,
    **options,
) -> DataFrame:
    """Readings whose owner has a present consent; several owner rows never multiply a reading."""
    consenting = customers.where(customers[consent_column].isNotNull() & (customers[consent_column].cast("string") != ""))
    return keyed_join(readings, consenting, [reading_key], [customer_key], "left_semi", **options)


def distinct_matching_rows(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, **options) -> DataFrame:
    """Distinct left rows (over all columns, NULLs equal) with at least one match on the right.

    The semi-join runs first, so each left row is tested once instead of
    being expanded per match and collapsed again.
    """
    return keyed_join(left, right, [left_key], [right_key], "left_semi", **options).distinct()


def semi_join_device(readings: DataFrame, owners: DataFrame, reading_key: Column, owner_key: Column, **options) -> DataFrame:
    """Readings from a device some owner row names; kept once per occurrence."""
    return keyed_join(readings, owners, [reading_key], [owner_key], "left_semi", **options)


def bridge_join(readings: DataFrame, bridge: DataFrame, reading_key: Column, bridge_key: Column, **options) -> DataFrame:
    """Each reading once per bridge row with its key (many-to-many, copies kept)."""
    return keyed_join(readings, bridge, [reading_key], [bridge_key], "inner", **options)


def time_aligned_join(left: DataFrame, right: DataFrame, identity: tuple[str, str], time: tuple[str, str]) -> DataFrame:
    """Rows of the same identity at exactly the same instant.

    The key pairs an identity with a millisecond, so no key value is hot:
    both sides are shuffled once on it (or one side broadcast, when Spark
    finds it small at run time). Column names must differ between sides.
    """
    condition = (F.col(identity[0]) == F.col(identity[1])) & (F.col(time[0]) == F.col(time[1]))
    return left.join(right, condition, "inner")


def unmatched_in_time(left: DataFrame, right: DataFrame, left_keys: list[Column], right_keys: list[Column]) -> DataFrame:
    """Left rows for whose identity and instant no right row exists; NULL keys never match.

    Such keys are nearly unique, so there is nothing to measure or to salt.
    """
    names = [f"_k{i}" for i in range(len(right_keys))]
    keys = right.select(*[k.alias(n) for k, n in zip(right_keys, names)])
    return left.join(keys, _and([k == F.col(n) for k, n in zip(left_keys, names)]), "left_anti")


def anti_join_orphans(child: DataFrame, parent: DataFrame, child_key: Column, parent_key: Column, **options) -> DataFrame:
    """Child rows whose key no parent row has; a NULL child key is an orphan."""
    return keyed_join(child, parent, [child_key], [parent_key], "left_anti", **options)
