"""Catalog tables and sinks.

Tables are external: their files stay in the lakehouse folders and the
catalog only records name, schema, format and location. A stage refresh
replaces all rows of its target (overwrite, never append) and updates the
catalog entry in the same write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from consentlake.schemas import TableSpec
from consentlake.session import checked_identifier
from consentlake.sources.landing import lower_names

# A compressed JSON file is read by one task, so files of large tables are many rather than long.
ROWS_PER_JSON_FILE = 1_000_000


def ensure_database(spark: SparkSession, database: str, location: str) -> str:
    """Create the database at ``location`` unless it exists."""
    checked_identifier(database)
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return database


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: T.StructType,
    path: str,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> bool:
    """Declare a typed table over files in ``path`` without copying them.

    Returns True when the table was created, False when it already existed;
    declaring an existing table changes nothing but drops its cached file
    listing, so files replaced since are read afresh. ``options`` are reader
    options stored with the table, such as ``recursiveFileLookup`` for
    folders written batch by batch.
    """
    name = f"{checked_identifier(database)}.{checked_identifier(table)}"
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
        return False
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **(options or {}))
    return True


def register_external_json(
    spark: SparkSession, database: str, table: str, schema: T.StructType, path: str
) -> bool:
    """Declare a typed table over a folder of JSON lines; a no-op if it exists."""
    return register_external_table(spark, database, table, schema, path, "json")


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A whole table by name, column names lower-cased."""
    return lower_names(spark.table(f"{checked_identifier(database)}.{checked_identifier(table)}"))


def sink_json(df: DataFrame, path: str) -> None:
    """Write unpartitioned JSON lines, replacing what the folder held."""
    df.write.mode("overwrite").format("json").save(path)


def sink_parquet_snappy(df: DataFrame, path: str) -> None:
    """Write unpartitioned Snappy Parquet, replacing what the folder held."""
    df.write.mode("overwrite").format("parquet").option("compression", "snappy").save(path)


def publish_to_catalog(
    df: DataFrame,
    database: str,
    spec: TableSpec,
    root: str,
) -> DataFrame:
    """Replace the table's files and catalog entry, then read it back.

    JSON tables are written as gzipped JSON lines and the training table as Snappy
    Parquet, each unpartitioned under ``<root>/<entity>/<zone>``. The write is
    an overwrite: a rerun replaces all rows, and the catalog keeps the schema
    so all-NULL columns survive the JSON round trip.
    """
    spark = df.sparkSession
    name = f"{checked_identifier(database)}.{checked_identifier(spec.name)}"
    writer = df.write.mode("overwrite").format(spec.fmt).option("path", spec.path(root))
    if spec.fmt == "parquet":
        writer = writer.option("compression", "snappy")
    else:
        writer = writer.option("compression", "gzip").option("maxRecordsPerFile", str(ROWS_PER_JSON_FILE))
    writer.saveAsTable(name)
    return lower_names(spark.table(name))


def full_refresh(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Replace everything under ``path`` with the rows of ``df``."""
    if fmt == "parquet":
        sink_parquet_snappy(df, path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)
