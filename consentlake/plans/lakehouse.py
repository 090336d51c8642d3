"""Refresh of the whole lakehouse, stage by stage, through stored tables.

Each stage reads its inputs back from the catalog, computes a pure
transform and replaces its target table. Writing and re-reading every stage
cuts the lineage: the training table is computed from five stored tables
instead of re-deriving the trusted zone on several branches, and a lost
executor only costs the current stage.

Order follows the inputs: customer_trusted, accelerometer_trusted,
customer_curated, step_trainer_trusted (which reads the curated customers),
machine_learning_curated. A refresh overwrites, so consent withdrawn in
landing disappears from every derived table on the next run. The overwrite
is not atomic: a run that stops midway leaves the stage being written
incomplete, and the next run rebuilds everything from landing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.plans import zones as stages
from consentlake.plans.zones import Zones
from consentlake.sources.catalog import (
    ensure_database,
    publish_to_catalog,
    register_external_table,
    scan_catalog_table,
)


# Landing folders are never partitioned; files may sit in sub-folders (one per
# ingest batch), so every file below the folder belongs to the table.
LANDING_READ_OPTIONS = {"recursiveFileLookup": "true"}


def register_landing_tables(
    spark: SparkSession,
    database: str,
    paths: Mapping[str, str],
    fmt: str = "json",
) -> dict[str, bool]:
    """Declare the three landing feeds as typed tables over their folders.

    ``paths`` maps a landing table name to its folder. Files stay in place,
    including those in sub-folders; a table that is already declared is left
    as it is. Returns, per table, whether it was newly declared.
    """
    created = {}
    for spec in schemas.LANDING_TABLES:
        feed = spec.entity
        created[spec.name] = register_external_table(
            spark, database, spec.name, schemas.LANDING_SCHEMAS[feed], paths[spec.name], fmt, LANDING_READ_OPTIONS
        )
    return created


def landing_table_report(
    spark: SparkSession,
    database: str,
    paths: Mapping[str, str],
    fmt: str = "json",
) -> DataFrame:
    """Declare the landing tables, then count each through its declared table.

    Returns ``(table_name, row_count)``: the rows read back through the
    catalog entry, which must equal the rows in the folder.
    """
    register_landing_tables(spark, database, paths, fmt)
    parts = [
        scan_catalog_table(spark, database, spec.name)
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(spec.name).alias("table_name"), "row_count")
        for spec in schemas.LANDING_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _inside(path: str, folder: str) -> bool:
    a, b = path.rstrip("/") + "/", folder.rstrip("/") + "/"
    return a.startswith(b)


def qualified(spark: SparkSession, path: str) -> str:
    """The path as its file system names it, so that two spellings of one folder are equal."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def refuse_overlapping_targets(spark: SparkSession, root: str, landing: Mapping[str, str]) -> None:
    """Stop before a refresh could overwrite landing data.

    A refresh replaces everything in a derived table's folder, so no landing
    folder may lie inside one, and no derived table inside a landing folder.
    """
    for spec in schemas.DERIVED_TABLES:
        target = qualified(spark, spec.path(root))
        for name, path in landing.items():
            source = qualified(spark, path)
            if _inside(source, target) or _inside(target, source):
                raise ValueError(f"{spec.name} at {target} overlaps landing table {name} at {source}")


def refuse_other_landing(spark: SparkSession, database: str, landing: Mapping[str, str]) -> None:
    """Stop if the database declares a landing table over another folder than the one given."""
    for name, path in landing.items():
        if spark.catalog.tableExists(f"{database}.{name}"):
            details = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{name}").where("col_name = 'Location'").first()
            if details and qualified(spark, details["data_type"]) != qualified(spark, path):
                raise ValueError(f"{database}.{name} is declared over {details['data_type']}, not {path}")


def declare_stored_tables(spark: SparkSession, database: str, root: str, landing_format: str = "json") -> None:
    """Declare the landing tables and every derived table already written under ``root``.

    A catalog that ends with its application finds the lakehouse again this way.
    """
    ensure_database(spark, database, f"{root.rstrip('/')}/_catalog")
    paths = landing_paths(root)
    refuse_other_landing(spark, database, paths)
    register_landing_tables(spark, database, paths, landing_format)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for spec in schemas.DERIVED_TABLES:
        folder = jvm.org.apache.hadoop.fs.Path(spec.path(root))
        if folder.getFileSystem(conf).exists(folder):
            register_external_table(spark, database, spec.name, schemas.stored_schema(spec.name), spec.path(root), spec.fmt)


def landing_paths(root: str) -> dict[str, str]:
    """Default landing folders under a lakehouse root."""
    return {spec.name: spec.path(root) for spec in schemas.LANDING_TABLES}


def stored_zones(spark: SparkSession, database: str) -> Zones:
    """The eight tables as they are stored in the catalog."""
    return Zones(**{name: scan_catalog_table(spark, database, name) for name in schemas.TABLE_NAMES})


def refresh_stage(
    spark: SparkSession,
    database: str,
    root: str,
    name: str,
    **join_options,
) -> DataFrame:
    """Rebuild one derived table from the stored tables it depends on."""
    def t(table: str) -> DataFrame:
        return scan_catalog_table(spark, database, table)

    if name == "customer_trusted":
        df = stages.customer_trusted(t("customer_landing"))
    elif name == "accelerometer_trusted":
        df = stages.accelerometer_trusted(t("accelerometer_landing"), t("customer_trusted"), **join_options)
    elif name == "customer_curated":
        df = stages.customer_curated(t("customer_trusted"), t("accelerometer_trusted"), **join_options)
    elif name == "step_trainer_trusted":
        df = stages.step_trainer_trusted(t("step_trainer_landing"), t("customer_curated"), **join_options)
    elif name == "machine_learning_curated":
        df = stages.machine_learning_curated(
            t("step_trainer_trusted"), t("accelerometer_trusted"), t("customer_curated"), **join_options
        )
    else:
        raise ValueError(f"not a derived table: {name}")
    spec = next(s for s in schemas.DERIVED_TABLES if s.name == name)
    return publish_to_catalog(df, database, spec, root)


def build_lakehouse(
    spark: SparkSession,
    root: str,
    database: str,
    landing: Mapping[str, str] | None = None,
    landing_format: str = "json",
    **join_options,
) -> Zones:
    """Declare the landing tables, refresh the five derived tables in order.

    ``root`` is the lakehouse folder (shared by all executors); derived
    tables go to ``<root>/<entity>/<zone>``. ``landing`` maps landing table
    names to folders and defaults to ``<root>/<entity>/landing``.
    """
    paths = landing or landing_paths(root)
    refuse_overlapping_targets(spark, root, paths)
    ensure_database(spark, database, f"{root.rstrip('/')}/_catalog")
    refuse_other_landing(spark, database, paths)
    register_landing_tables(spark, database, paths, landing_format)
    for spec in schemas.DERIVED_TABLES:
        refresh_stage(spark, database, root, spec.name, **join_options)
    return stored_zones(spark, database)


# Reference SQL for DuckDB: the declared landing tables hold the source rows.

REGISTER_LANDING_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {spec.name}"
    for spec in schemas.LANDING_TABLES
)
