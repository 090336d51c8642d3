"""Ingest of raw landing lines: classify, type, quarantine.

A raw line is *blank* (only white space: it yields nothing), *one object*
(exactly one complete JSON object: it is typed into its feed's landing
table) or *corrupt* (anything else: it is set aside with its text). All
tests run as JVM expressions over the line column; nothing is parsed in
Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.json_text import (
    first_object,
    fits_type,
    is_blank_line,
    is_single_object,
    json_kind,
    object_fields,
    trimmed,
)
from consentlake.operators.aggregates import flag_count
from consentlake.plans.checks import ZONE_COUNTS_SELECT, zone_counts
from consentlake.plans.lakehouse import build_lakehouse
from consentlake.sources.catalog import ensure_database, register_external_table
from consentlake.session import ensure_checkpoint_dir
from consentlake.sources.landing import lines_of_feed, lower_names, scan_feed_lines, sink_landing_json

LINE_COLUMNS = ["line_id", "feed", "file_name", "line_no"]
QUARANTINE_TABLE = "landing_quarantine"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind``: 'blank', 'object' or 'corrupt'."""
    return lines.withColumn(
        "line_kind",
        F.when(is_blank_line("line"), F.lit("blank"))
        .when(is_single_object("line"), F.lit("object"))
        .otherwise(F.lit("corrupt")),
    )


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor exactly one JSON object."""
    bad = lines.where(~is_blank_line("line") & ~is_single_object("line"))
    return bad.select(*LINE_COLUMNS)


def typed_objects(classified: DataFrame, feed: str) -> DataFrame:
    """Typed landing rows of one feed from its classified lines that are exactly one object."""
    good = lines_of_feed(classified, feed).where(F.col("line_kind") == "object")
    return lower_names(good.select(first_object("line", schemas.LANDING_SCHEMAS[feed]).alias("_row")).select("_row.*"))


def type_mismatches(lines: DataFrame) -> DataFrame:
    """Per feed and declared column: present values of the wrong kind, and absent keys.

    Only lines that are exactly one object take part. A JSON null is neither
    a mismatch nor absent; a key in another letter case is absent. An object
    that repeats a key cannot be read as a value, but is of the wrong kind anyway. One
    aggregation over the lines computes all 18 pairs of counts.
    """
    names = {feed: schemas.LANDING_SCHEMAS[feed].fieldNames() for feed in schemas.FEEDS}
    objects = lines.where(~is_blank_line("line") & is_single_object("line")).select(
        "feed", F.json_object_keys(trimmed("line")).alias("_keys"), *[F.when(F.col("feed") == feed, object_fields("line", own)).alias(f"_{feed}") for feed, own in names.items()]
    )
    aggs, entries = [], []
    for feed in schemas.FEEDS:
        in_feed = F.col("feed") == F.lit(feed)
        for field in schemas.LANDING_SCHEMAS[feed].fields:
            value = F.col(f"_{feed}").getField(field.name)
            present = F.array_contains("_keys", field.name)
            fitting = value.isNotNull() & ((json_kind(value) == F.lit("VOID")) | fits_type(value, field.dataType))
            tag = f"{feed}__{field.name.lower()}"
            aggs.append(flag_count(in_feed & present & ~fitting).alias(f"m__{tag}"))
            aggs.append(flag_count(in_feed & ~present).alias(f"a__{tag}"))
            entries.append(f"'{feed}', '{field.name.lower()}', `m__{tag}`, `a__{tag}`")
    wide = objects.agg(*aggs)
    return wide.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS (feed, column_name, mismatches, missing)")


def line_counts(classified: DataFrame) -> DataFrame:
    """Per feed: all lines and blank lines."""
    return classified.groupBy("feed").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        flag_count(F.col("line_kind") == "blank").alias("blank"),
    )


def _feeds_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f,) for f in schemas.FEEDS], "feed string")


def ingest_with_quarantine(lines: DataFrame, root: str, database: str) -> DataFrame:
    """Write the three typed landing tables and the quarantine table; report per feed.

    Typed rows go to ``<root>/<entity>/landing`` as JSON lines with the
    feeds' key spelling and are declared as the landing tables; corrupt
    lines go to ``<root>/quarantine`` as Parquet with their text. Each write
    replaces its folder. The report counts what was written: ``loaded`` and
    ``quarantined`` are read back from the written tables, so
    ``loaded + quarantined + blank = lines`` checks the write itself.
    """
    spark = lines.sparkSession
    ensure_database(spark, database, f"{root.rstrip('/')}/_catalog")
    ensure_checkpoint_dir(spark)
    classified = classify_lines(lines.select(*LINE_COLUMNS, "line")).checkpoint()  # every line is tested once
    loaded_parts = []
    for spec in schemas.LANDING_TABLES:
        feed = spec.entity
        sink_landing_json(typed_objects(classified, feed), spec.path(root), feed)
        register_external_table(spark, database, spec.name, schemas.LANDING_SCHEMAS[feed], spec.path(root), "json")
        written = spark.read.schema(schemas.LANDING_SCHEMAS[feed]).json(spec.path(root))
        loaded_parts.append(written.agg(F.count(F.lit(1)).cast("long").alias("loaded")).select(F.lit(feed).alias("feed"), "loaded"))
    quarantine_path = f"{root.rstrip('/')}/quarantine"
    bad = classified.where(F.col("line_kind") == "corrupt").select(*LINE_COLUMNS, "line")
    bad.write.mode("overwrite").option("compression", "snappy").parquet(quarantine_path)
    stored_bad = spark.read.schema(bad.schema).parquet(quarantine_path)
    register_external_table(spark, database, QUARANTINE_TABLE, bad.schema, quarantine_path, "parquet")
    quarantined = stored_bad.groupBy("feed").agg(F.count(F.lit(1)).cast("long").alias("quarantined"))
    loaded = loaded_parts[0].unionByName(loaded_parts[1]).unionByName(loaded_parts[2])
    return _feed_report(_feeds_frame(spark), line_counts(classified), loaded, quarantined)


def _feed_report(feeds: DataFrame, counts: DataFrame, loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    report = feeds.join(counts, "feed", "left").join(loaded, "feed", "left").join(quarantined, "feed", "left")
    zero = F.lit(0).cast("long")
    return report.select(
        "feed",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("loaded", zero).alias("loaded"),
        F.coalesce("quarantined", zero).alias("quarantined"),
        F.coalesce("blank", zero).alias("blank"),
    )


def write_landing_from_lines(lines: DataFrame, root: str) -> None:
    """Write each feed's scanned lines as its landing JSON folder under ``root``.

    Every non-blank line gives a row: the first object typed, or all NULLs
    for an unreadable line, which no later stage keeps.
    """
    for spec in schemas.LANDING_TABLES:
        sink_landing_json(scan_feed_lines(lines, spec.entity), spec.path(root), spec.entity)


def build_lakehouse_from_lines(lines: DataFrame, root: str, database: str, **join_options) -> DataFrame:
    """Land raw lines as the three landing tables, build all zones, report row counts."""
    write_landing_from_lines(lines, root)
    zones = build_lakehouse(lines.sparkSession, root, database, **join_options)
    return zone_counts(zones)


# Reference SQL for DuckDB over ``landing_lines``. DuckDB's validity test
# also accepts NaN tokens and duplicate keys, which the data does not hold.

_BLANK = "regexp_matches(line, '^\\s*$')"
_OBJECT = "(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)"

LANDING_CORRUPT_LINES_SQL = f"""
SELECT line_id, feed, file_name, line_no
FROM landing_lines
WHERE NOT {_BLANK} AND NOT coalesce({_OBJECT}, false)
"""

LANDING_INGEST_WITH_QUARANTINE_SQL = f"""
WITH feeds(feed) AS (VALUES ('customer'), ('accelerometer'), ('step_trainer')),
c AS (
  SELECT feed,
         count(*) AS lines,
         count(*) FILTER (WHERE NOT {_BLANK} AND coalesce({_OBJECT}, false)) AS loaded,
         count(*) FILTER (WHERE NOT {_BLANK} AND NOT coalesce({_OBJECT}, false)) AS quarantined,
         count(*) FILTER (WHERE {_BLANK}) AS blank
  FROM landing_lines GROUP BY feed)
SELECT f.feed, CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(loaded, 0) AS BIGINT) AS loaded,
       CAST(coalesce(quarantined, 0) AS BIGINT) AS quarantined, CAST(coalesce(blank, 0) AS BIGINT) AS blank
FROM feeds f LEFT JOIN c ON c.feed = f.feed
"""


def _mismatch_sql() -> str:
    def fits(path: str, data_type) -> str:
        t = f"json_type(line, '{path}')"
        as_text = f"json_extract_string(line, '{path}')"
        if data_type.typeName() == "string":
            return f"{t} = 'VARCHAR'"
        if data_type.typeName() == "long":
            return f"({t} = 'BIGINT' OR ({t} = 'UBIGINT' AND TRY_CAST({as_text} AS BIGINT) IS NOT NULL))"
        if data_type.typeName() == "integer":
            return f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({as_text} AS INTEGER) IS NOT NULL)"
        return f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

    parts = []
    for feed in schemas.FEEDS:
        for field in schemas.LANDING_SCHEMAS[feed].fields:
            path = f'$."{field.name}"'
            present = f"(json_exists(line, '{path}') AND json_type(line, '{path}') <> 'NULL')"
            parts.append(
                f"""SELECT '{feed}' AS feed, '{field.name.lower()}' AS column_name,
       CAST(count(*) FILTER (WHERE feed = '{feed}' AND {present} AND NOT {fits(path, field.dataType)}) AS BIGINT)
         AS mismatches,
       CAST(count(*) FILTER (WHERE feed = '{feed}' AND NOT json_exists(line, '{path}')) AS BIGINT) AS missing
FROM objects"""
            )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH objects AS (
  SELECT feed, line FROM landing_lines
  WHERE NOT {_BLANK} AND coalesce({_OBJECT}, false))
{body}
"""


LANDING_TYPE_MISMATCHES_SQL = _mismatch_sql()


def _scan_sql(feed: str) -> str:
    """Typed rows of one feed's lines: the first flat object cut out by a regex, typed field by field."""
    first = "regexp_extract(line, '^\\s*(\\{[^{}]*\\})', 1)"
    columns = []
    for field in schemas.LANDING_SCHEMAS[feed].fields:
        path = f'$."{field.name}"'
        kind = f"json_type(o, '{path}')"
        text = f"json_extract_string(o, '{path}')"
        name = field.dataType.typeName()
        if name == "string":
            expr = f"CASE WHEN {kind} = 'VARCHAR' THEN {text} END"
        elif name == "long":
            expr = f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) END"
        elif name == "integer":
            expr = f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS INTEGER) END"
        else:
            expr = f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({text} AS DOUBLE) END"
        columns.append(f"{expr} AS {field.name.lower()}")
    return f"""SELECT {', '.join(columns)}
FROM (SELECT CASE WHEN json_valid({first}) THEN {first} END AS o
      FROM landing_lines WHERE feed = '{feed}' AND NOT {_BLANK})"""


# The scans state the first object with a regex, which holds for lines whose
# first object has no nested object, as in the landing feeds.
SCAN_CUSTOMER_LANDING_SQL = _scan_sql(schemas.CUSTOMER)
SCAN_ACCELEROMETER_LANDING_SQL = _scan_sql(schemas.ACCELEROMETER)
SCAN_STEP_TRAINER_LANDING_SQL = _scan_sql(schemas.STEP_TRAINER)
