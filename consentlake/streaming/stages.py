"""Continuous zone stages over landing folders that grow file by file.

Each stage reads a landing folder as a file stream with the declared
schema, applies the same transform as the batch stage, and appends to the
stage's folder through Spark's file sink. The sink's commit log and the
query's checkpoint make delivery exactly-once: a restart resumes after the
last committed batch and never repeats or loses a row.

Readings are never dropped for lateness: the trusted stages only filter,
and the pairing stage keeps every unmatched reading of a curated owner in
its join state, so a pair forms even when its two readings arrive weeks
apart. That state is partitioned by ``(owner, instant)`` across the shuffle
partitions; tables a stage looks keys up in are fixed for the stream's life
and computed once before it starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from consentlake import schemas
from consentlake.functions.keys import lowered
from consentlake.operators.filters import require_keys
from consentlake.operators.joins import fits_broadcast
from consentlake.plans import zones as stages
from consentlake.session import ROCKSDB_STATE_STORE, ensure_checkpoint_dir
from consentlake.sources.landing import lower_names, reader_options

# Over how many tasks a shuffled lookup spreads the readings of one key.
LOOKUP_BUCKETS = 16

# Keeps growing state on the executors' disks, saves only what a batch changed, and does not look rows up to count them.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session sets otherwise.

    A stream takes the session's settings when it starts; afterwards they are as before.
    """
    added = {key: value for key, value in STATE_ON_DISK.items() if spark.conf.get(key, None) is None}
    try:
        for key, value in added.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def landing_stream(
    spark: SparkSession,
    folder: str,
    feed: str,
    fmt: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A landing feed read as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(schemas.LANDING_SCHEMAS[feed]).format(fmt).options(**reader_options(fmt))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return lower_names(reader.load(folder))


def lookup(stream: DataFrame, static: DataFrame, condition, how: str) -> DataFrame:
    """Stream-to-table join against a table fixed for the stream's life.

    The table (a key set or owner pairs) is computed once into the reliable
    checkpoint folder instead of once per micro-batch, and broadcast when
    its measured size allows. Otherwise both sides are shuffled. Which keys
    will be hot is unknown before they arrive, so every key's readings are
    spread over several buckets, each of which gets a copy of the table.
    """
    ensure_checkpoint_dir(static.sparkSession)
    fixed = static.checkpoint(eager=True)
    if fits_broadcast(fixed):
        return stream.join(F.broadcast(fixed), condition, how)
    place = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in stream.columns])
    spread = stream.withColumn("_place", F.pmod(place, F.lit(LOOKUP_BUCKETS)).cast("int"))
    copies = fixed.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_BUCKETS - 1))))
    return spread.join(copies, condition & (F.col("_place") == F.col("_bucket")), how).drop("_place", "_bucket")


def append_to_folder(df: DataFrame, path: str, checkpoint: str, fmt: str, available_now: bool) -> StreamingQuery:
    """Start appending a stream's rows to a folder, until it is stopped or only through what is there now."""
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if fmt == "parquet":
        writer = writer.option("compression", "snappy")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def customer_trusted_stream(
    spark: SparkSession,
    landing_folder: str,
    out_path: str,
    checkpoint: str,
    fmt: str = "json",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append consenting customer records to the trusted JSON folder as they land."""
    landing = landing_stream(spark, landing_folder, schemas.CUSTOMER, fmt, files_per_batch)
    return append_to_folder(stages.customer_trusted(landing), out_path, checkpoint, "json", available_now)


def accelerometer_trusted_stream(
    spark: SparkSession,
    landing_folder: str,
    customer_trusted: DataFrame,
    out_path: str,
    checkpoint: str,
    fmt: str = "json",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append readings of consenting customers to the trusted JSON folder as they land."""
    readings = require_keys(landing_stream(spark, landing_folder, schemas.ACCELEROMETER, fmt, files_per_batch), ["user", "timestamp"])
    consenting = customer_trusted.select(lowered(customer_trusted["email"]).alias("_email")).where(F.col("_email").isNotNull()).distinct()
    kept = lookup(readings, consenting, lowered(readings["user"]) == F.col("_email"), "left_semi")
    return append_to_folder(kept.select(*schemas.ACCELEROMETER_COLUMNS), out_path, checkpoint, "json", available_now)


def step_trainer_trusted_stream(
    spark: SparkSession,
    landing_folder: str,
    customer_curated: DataFrame,
    out_path: str,
    checkpoint: str,
    fmt: str = "json",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append readings of curated customers' devices to the trusted JSON folder as they land."""
    readings = landing_stream(spark, landing_folder, schemas.STEP_TRAINER, fmt, files_per_batch)
    devices = customer_curated.select(lowered(customer_curated["serialnumber"]).alias("_device")).where(F.col("_device").isNotNull()).distinct()
    kept = lookup(readings, devices, lowered(readings["serialnumber"]) == F.col("_device"), "left_semi")
    return append_to_folder(kept.select(*schemas.STEP_TRAINER_COLUMNS), out_path, checkpoint, "json", available_now)


def machine_learning_curated_stream(
    spark: SparkSession,
    accelerometer_folder: str,
    step_trainer_folder: str,
    customer_curated: DataFrame,
    out_path: str,
    checkpoint: str,
    fmt: str = "json",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append training pairs to the Parquet folder as either reading of a pair lands.

    Step readings take their owners from the curated pairs as they arrive;
    the owned step readings and the phone readings then meet in a
    stream-to-stream equi-join on ``(owner, instant)``. Phone readings of
    people who own no curated device could never pair, so they are dropped
    before the join and never enter its state. Belonging to a curated owner
    implies both trusted filters, so the pairs equal the batch training
    table, copies included. The state only grows, so it is kept on disk.
    """
    owners = stages.device_owners(customer_curated)
    steps = stages.aligned_step_readings(landing_stream(spark, step_trainer_folder, schemas.STEP_TRAINER, fmt, files_per_batch))
    owned = lookup(steps, owners, F.col("serialnumber") == F.col("_device"), "inner")
    phone = stages.aligned_phone_readings(landing_stream(spark, accelerometer_folder, schemas.ACCELEROMETER, fmt, files_per_batch))
    owner_emails = owners.select(F.col("_owner").alias("_email")).distinct()
    phone = lookup(phone, owner_emails, F.col("user") == F.col("_email"), "left_semi")
    c = F.col
    pairs = owned.join(phone, (c("_owner") == c("user")) & (c("sensorreadingtime") == c("timestamp")), "inner")
    out = pairs.select(*schemas.ML_COLUMNS)
    with state_on_disk(spark):
        return append_to_folder(out, out_path, checkpoint, "parquet", available_now)


def landing_counts_stream(
    spark: SparkSession,
    folders: dict[str, str],
    out_path: str,
    checkpoint: str,
    fmt: str = "json",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running row counts of the landing feeds.

    ``folders`` maps a landing table name to its folder. The counts live in
    the query's state store; after each batch the full count table, 0 for a feed without rows yet, replaces
    the Parquet folder at ``out_path`` (an idempotent write, so a replayed
    batch changes nothing). Zeros are added to the counts rather than joined
    with them: a join may skip counts that have no partner, and state that
    is not read to its end is not saved.
    """
    feeds = {s.name: s.entity for s in schemas.LANDING_TABLES}
    labelled = None
    for table, folder in folders.items():
        rows = landing_stream(spark, folder, feeds[table], fmt, files_per_batch).select(F.lit(f"{table}_count").alias("metric"))
        labelled = rows if labelled is None else labelled.unionByName(rows)
    counts = labelled.groupBy("metric").agg(F.count(F.lit(1)).cast("long").alias("value"))

    zeros = [(f"{table}_count", 0) for table in folders]

    def publish(batch: DataFrame, batch_id: int) -> None:
        every = batch.unionByName(batch.sparkSession.createDataFrame(zeros, "metric string, value long"))
        every.groupBy("metric").agg(F.sum("value").alias("value")).write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with an available-now trigger has finished."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
