"""Scans of the three landing feeds.

Every scan applies the declared schema and never infers one, then
lower-cases the column names. Feeds arrive either as folders of JSON lines
(one object per line) or as columnar files with the same columns, or as a
table of raw text lines that still has to be parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.json_text import STRICT_JSON_OPTIONS, first_object, is_blank_line


def lower_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping values and order."""
    return df.toDF(*[c.lower() for c in df.columns])


def reader_options(fmt: str) -> dict[str, str]:
    """Reader options for a landing format: JSON is read as standard JSON only."""
    return dict(STRICT_JSON_OPTIONS) if fmt == "json" else {}


def batch_reader_options(fmt: str) -> dict[str, str]:
    """Reader options for a landing folder read as a whole, sub-folders included."""
    return {**reader_options(fmt), "recursiveFileLookup": "true"}


def read_landing(spark: SparkSession, path: str, feed: str, fmt: str = "json") -> DataFrame:
    """Read one landing feed from ``path`` with its declared schema.

    JSON files go through Spark's JSON reader in permissive mode with
    standard-JSON options: a number of the wrong kind becomes NULL and an
    unreadable line a row of NULLs; a text field holding another JSON kind
    keeps Spark's rendering of it. Raw lines parsed with :func:`parse_lines`
    give NULL there instead.
    """
    schema = schemas.LANDING_SCHEMAS[feed]
    return lower_names(spark.read.schema(schema).format(fmt).options(**batch_reader_options(fmt)).load(path))


def scan_customer_landing(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Customer records as the ten declared typed columns."""
    return read_landing(spark, path, schemas.CUSTOMER, fmt)


def scan_accelerometer_landing(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Accelerometer readings as the five declared typed columns."""
    return read_landing(spark, path, schemas.ACCELEROMETER, fmt)


def scan_step_trainer_landing(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Step-trainer readings as the three declared typed columns."""
    return read_landing(spark, path, schemas.STEP_TRAINER, fmt)


def parse_lines(lines: DataFrame, feed: str, line_col: str = "line") -> DataFrame:
    """Type raw JSON lines of one feed as that feed's landing table.

    Blank lines give no row. Every other line gives one row: the first JSON
    object on it, typed by the declared schema with exact key matching, or a
    row of NULLs when the line does not start with a complete object.
    """
    schema = schemas.LANDING_SCHEMAS[feed]
    parsed = lines.where(~is_blank_line(line_col)).select(first_object(line_col, schema).alias("_row"))
    return lower_names(parsed.select("_row.*"))


def lines_of_feed(lines: DataFrame, feed: str) -> DataFrame:
    """The raw lines delivered for one feed."""
    return lines.where(F.col("feed") == F.lit(feed))


def scan_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Typed landing rows of one feed from a table of raw lines with a ``feed`` column."""
    return parse_lines(lines_of_feed(lines, feed), feed)


def to_feed_spelling(df: DataFrame, feed: str) -> DataFrame:
    """Rename lower-cased landing columns back to the feed's own key spelling."""
    declared = [f.name for f in schemas.LANDING_SCHEMAS[feed].fields]
    by_lower = {name.lower(): name for name in declared}
    return df.select(*[df[c].alias(by_lower[c.lower()]) for c in df.columns])


def sink_landing_json(df: DataFrame, path: str, feed: str) -> None:
    """Write typed landing rows as JSON lines with the feed's key spelling.

    NULL fields are omitted, as the feeds deliver them; the declared schema
    restores them on read. Replaces what the folder held.
    """
    to_feed_spelling(df, feed).write.mode("overwrite").format("json").save(path)
