"""Bringing the lakehouse up to date month by month, without rebuilding it.

A refresh takes in one month of received landing lines and adds to the eight
stored tables what these lines change. Its rows go to new folders, and one
record in ``<root>/_refreshes`` then makes all of them part of the tables at
once. A refresh that stops before its record leaves the tables as they were,
and its repetition starts afresh. The record also names the lines taken in,
so lines that arrive later for the same month are the only ones that a
repeated refresh adds.

Tables only grow, so a derived table's new rows are those with at least one
new input row: new readings of known people, and stored readings of people
or devices that the new records admit. Where new readings pair with stored
ones, only stored readings of the same days are read.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.keys import lowered
from consentlake.operators.joins import anti_join
from consentlake.plans import zones as stages
from consentlake.plans.zones import Zones, checkpointed
from consentlake.sources.landing import scan_feed_lines

TAKEN_LINES = "taken_lines"
# What a refresh added. A merge of files has no month and names the folders that it replaces.
RECORD = "month string, table_name string, path string, rows_added bigint, replaces array<string>"
DAY_MICROS = 86_400_000_000
DAY_MS = 86_400_000
# Ranges of days that a scan is asked for at most; beyond that, one range spans them all.
MOST_RANGES = 100


def month_of(received: Column) -> Column:
    """The calendar month in UTC as 'YYYY-MM', whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_micros(received) / DAY_MICROS).cast("int")), "yyyy-MM")


def within_month(received: Column, month: str) -> Column:
    """Whether an instant lies in a month; two comparisons that a file scan can use."""
    year, number = map(int, month.split("-"))
    start = datetime(year, number, 1, tzinfo=timezone.utc)
    end = datetime(year + number // 12, number % 12 + 1, 1, tzinfo=timezone.utc)
    return (received >= F.lit(start)) & (received < F.lit(end))


def recorded(spark: SparkSession, root: str) -> list[Row]:
    """What finished refreshes added and merges replaced: a row per table and refresh or merge."""
    path = f"{root}/_refreshes"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return []
    return spark.read.schema(RECORD).parquet(path).collect()


def add_to_record(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    """Make new folders part of their tables, all at once: the record's new file appears whole or not at all."""
    spark.createDataFrame(entries, RECORD).coalesce(1).write.mode("append").parquet(f"{root}/_refreshes")


def table_folders(name: str, record: list[Row]) -> list[str]:
    """The folders that hold a table's rows now."""
    own = [r for r in record if r["table_name"] == name]
    replaced = {path for r in own for path in r["replaces"] or ()}
    return [r["path"] for r in own if r["rows_added"] and r["path"] not in replaced]


def _stored(spark: SparkSession, name: str, record: list[Row]) -> DataFrame:
    paths = table_folders(name, record)
    schema = schemas.stored_schema(name)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_tables(spark: SparkSession, root: str) -> Zones:
    """The eight tables as the finished refreshes left them."""
    record = recorded(spark, root)
    return Zones(**{name: _stored(spark, name, record) for name in schemas.TABLE_NAMES})


def on_days_of(stored: DataFrame, time: str, readings: DataFrame, other_time: str) -> DataFrame:
    """Stored readings taken on days on which ``readings`` were taken.

    The days are turned into ranges of ``time``, which let a file scan skip what lies
    outside. There are at most as many as the calendar has days.
    """
    day = F.expr(f"{other_time} div {DAY_MS}").alias("day")  # towards 0, so the day around 1970 is two days long
    days = sorted(r["day"] for r in readings.where(F.col(other_time).isNotNull()).select(day).distinct().collect())
    ranges: list[list[int]] = []
    for own in days:
        if ranges and own == ranges[-1][1] + 1:
            ranges[-1][1] = own
        else:
            ranges.append([own, own])
    if len(ranges) > MOST_RANGES:
        ranges = [[days[0], days[-1]]]
    touched = F.lit(False)
    for first, last in ranges:
        start, end = max(-(2**63), (first - (first <= 0)) * DAY_MS), min(2**63 - 1, (last + 1) * DAY_MS)
        touched |= F.col(time).between(start, end)
    return stored.where(touched)


def refresh_month(lines: DataFrame, month: str, root: str, **join_options) -> None:
    """Add what the month's lines that no earlier refresh took in change in the eight tables."""
    spark = lines.sparkSession
    record = recorded(spark, root)
    fresh = lines.where(within_month(lines["received_at"], month))
    taken = [r["path"] for r in record if r["table_name"] == TAKEN_LINES and r["month"] == month]
    if taken:
        fresh = fresh.join(spark.read.parquet(*taken), "line_id", "left_anti")
    fresh = checkpointed(fresh.select("line_id", "feed", "line"))

    attempt = f"{month}-{uuid.uuid4().hex[:12]}"
    old = {name: _stored(spark, name, record) for name in schemas.TABLE_NAMES}
    new: dict[str, DataFrame] = {}
    entries = []

    def add(name: str, *parts: DataFrame) -> None:
        path = f"{root}/{name}/{attempt}"
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        rows.write.parquet(path)
        new[name] = spark.read.schema(rows.schema).parquet(path)
        entries.append((month, name, path, new[name].count(), None))

    def now(name: str) -> DataFrame:
        return old[name].unionByName(new[name])

    def first_seen(name: str, key: str) -> DataFrame:
        return anti_join(new[name], old[name], lowered(new[name][key]), lowered(F.col(key)), **join_options)

    add(TAKEN_LINES, fresh.select("line_id"))
    for spec in schemas.LANDING_TABLES:
        add(spec.name, scan_feed_lines(fresh, spec.entity))
    add("customer_trusted", stages.customer_trusted(new["customer_landing"]))
    add(
        "accelerometer_trusted",
        stages.accelerometer_trusted(new["accelerometer_landing"], now("customer_trusted"), **join_options),
        stages.accelerometer_trusted(old["accelerometer_landing"], first_seen("customer_trusted", "email"), **join_options),
    )
    curated = stages.customer_curated(new["customer_trusted"], now("accelerometer_trusted"), **join_options).unionByName(
        stages.customer_curated(old["customer_trusted"], new["accelerometer_trusted"], **join_options)
    )
    add("customer_curated", curated.subtract(old["customer_curated"]))
    add(
        "step_trainer_trusted",
        stages.step_trainer_trusted(new["step_trainer_landing"], now("customer_curated"), **join_options),
        stages.step_trainer_trusted(old["step_trainer_landing"], first_seen("customer_curated", "serialnumber"), **join_options),
    )
    steps, phone, people = "step_trainer_trusted", "accelerometer_trusted", "customer_curated"
    add(
        "machine_learning_curated",
        stages.machine_learning_curated(
            new[steps], on_days_of(now(phone), "timestamp", new[steps], "sensorreadingtime"), now(people), **join_options
        ),
        stages.machine_learning_curated(old[steps], now(phone), new[people], **join_options),
        stages.machine_learning_curated(
            on_days_of(old[steps], "sensorreadingtime", new[phone], "timestamp"), new[phone], old[people], **join_options
        ),
    )
    add_to_record(spark, root, entries)


def incremental_refresh(lines: DataFrame, root: str, **join_options) -> DataFrame:
    """Refresh once for each month with lines, in order; ``month, table_name, rows_added``."""
    months = lines.select(month_of(lines["received_at"]).alias("month")).distinct().collect()
    for month in sorted(r["month"] for r in months):
        refresh_month(lines, month, root, **join_options)
    added = lines.sparkSession.read.schema(RECORD).parquet(f"{root}/_refreshes").where(
        (F.col("table_name") != TAKEN_LINES) & F.col("month").isNotNull()
    )
    return added.groupBy("month", "table_name").agg(F.sum("rows_added").alias("rows_added"))
