"""Continuous ingest of raw landing lines.

Raw lines arrive as files in a folder. Each micro-batch is classified and
typed exactly as the batch ingest does it; its typed rows, quarantined
lines and per-feed counts are written to folders named after the batch, so
a replayed batch overwrites its own output instead of adding a copy. The
landing tables are the union of their batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from consentlake import schemas
from consentlake.operators.aggregates import flag_count
from consentlake.plans.ingest import LINE_COLUMNS, QUARANTINE_TABLE, classify_lines, typed_objects
from consentlake.sources.catalog import ensure_database, register_external_table
from consentlake.sources.landing import to_feed_spelling

LINES_SCHEMA = "line_id bigint, feed string, file_name string, line_no int, received_at timestamp, line string"
BATCH_FOLDERS = {"recursiveFileLookup": "true"}


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch-{batch_id:012d}"


def stats_path(root: str) -> str:
    """Folder of the per-batch ingest counts."""
    return f"{root.rstrip('/')}/_ingest_stats"


def quarantine_path(root: str) -> str:
    """Folder of the quarantined lines."""
    return f"{root.rstrip('/')}/quarantine"


def ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Classify, type and write one micro-batch of raw lines, idempotently."""
    classified = classify_lines(batch).persist()
    try:
        for spec in schemas.LANDING_TABLES:
            rows = typed_objects(classified, spec.entity)
            to_feed_spelling(rows, spec.entity).write.mode("overwrite").json(_batch_folder(spec.path(root), batch_id))
        bad = classified.where(F.col("line_kind") == "corrupt").select(*LINE_COLUMNS, "line")
        bad.write.mode("overwrite").parquet(_batch_folder(quarantine_path(root), batch_id))
        counts = classified.groupBy("feed").agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            flag_count(F.col("line_kind") == "object").alias("loaded"),
            flag_count(F.col("line_kind") == "corrupt").alias("quarantined"),
            flag_count(F.col("line_kind") == "blank").alias("blank"),
        )
        counts.write.mode("overwrite").parquet(_batch_folder(stats_path(root), batch_id))
    finally:
        classified.unpersist()


def landing_ingest_stream(
    spark: SparkSession,
    lines_folder: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest raw line files continuously into the landing tables and quarantine."""
    reader = spark.readStream.schema(LINES_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    lines = reader.load(lines_folder)
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, root))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def register_ingested_tables(spark: SparkSession, root: str, database: str) -> None:
    """Declare the batch-written landing and quarantine folders as tables."""
    ensure_database(spark, database, f"{root.rstrip('/')}/_catalog")
    for spec in schemas.LANDING_TABLES:
        register_external_table(
            spark, database, spec.name, schemas.LANDING_SCHEMAS[spec.entity], spec.path(root), "json", BATCH_FOLDERS
        )
    quarantine_schema = spark.createDataFrame([], LINES_SCHEMA).select(*LINE_COLUMNS, "line").schema
    register_external_table(spark, database, QUARANTINE_TABLE, quarantine_schema, quarantine_path(root), "parquet", BATCH_FOLDERS)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: lines, loaded, quarantined and blank over all committed batches."""
    stats = spark.read.schema("feed string, lines bigint, loaded bigint, quarantined bigint, blank bigint").options(
        **BATCH_FOLDERS
    ).parquet(stats_path(root))
    totals = stats.groupBy("feed").agg(*[F.sum(c).cast("long").alias(c) for c in ("lines", "loaded", "quarantined", "blank")])
    feeds = spark.createDataFrame([(f,) for f in schemas.FEEDS], "feed string")
    zero = F.lit(0).cast("long")
    return feeds.join(totals, "feed", "left").select(
        "feed", *[F.coalesce(c, zero).alias(c) for c in ("lines", "loaded", "quarantined", "blank")]
    )
