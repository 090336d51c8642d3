"""Session settings and the shared working folder.

Stage outputs, checkpoints and stream progress must live in a folder every
executor can reach. On a cluster that folder is the one the session names in
``spark.checkpoint.dir``; only a local session without it gets a fresh
temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# RocksDB keeps streaming state on local disk rather than in executor memory
# and checkpoints it to the shared folder; the pairing stream's state only grows.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings for a local session: AQE re-plans joins and splits skewed
# partitions at run time; checkpoint files go once their frames are
# garbage-collected; the UI server stays off.
LOCAL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "consentlake") -> SparkSession:
    """A local session configured like the tests and the timing runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which
    also becomes its checkpoint folder. A cluster session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="consentlake-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to.

    A session that names ``spark.checkpoint.dir`` already checkpoints there
    and is left alone; only a local session without it gets a folder set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_folder(spark)}/checkpoints")
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run under the shared folder."""
    return f"{shared_folder(spark)}/consentlake/{purpose}-{uuid.uuid4().hex[:12]}"


def new_database_name(prefix: str = "lakehouse") -> str:
    """A unique catalog database name, so runs never see each other's tables."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def checked_identifier(name: str) -> str:
    """Reject names that are not plain SQL identifiers."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name
