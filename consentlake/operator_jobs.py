"""One job per reusable operator, applied to the landing tables of a folder.

Each function takes a session and a folder of Parquet tables (as in
:mod:`consentlake.jobs`) and returns the operator's result on the whole
tables, so every operator can be run, timed and checked on its own. Sinks
write to a fresh folder under the session's shared folder and return the
rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import jobs, schemas
from consentlake.functions.keys import lowered
from consentlake.operators import aggregates, filters
from consentlake.operators import joins as join_ops
from consentlake.plans import sql as sql_plans
from consentlake.plans import zones
from consentlake.session import new_run_folder
from consentlake.sources import catalog

CONSENT = zones.CONSENT_COLUMN


def _landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        jobs.read_table(spark, folder, "customer_landing"),
        jobs.read_table(spark, folder, "accelerometer_landing"),
        jobs.read_table(spark, folder, "step_trainer_landing"),
    )


def _zones(spark: SparkSession, folder: str, through: str = "machine_learning_curated") -> zones.Zones:
    return jobs.computed_zones(spark, folder, through)


def scan_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """The step-trainer landing table read by name through the catalog."""
    ws = jobs.landing_workspace(spark, folder, "scan_catalog_table")
    return catalog.scan_catalog_table(spark, ws.database, "step_trainer_landing")


def sink_json(spark: SparkSession, folder: str) -> DataFrame:
    """Step-trainer landing rows written as JSON lines and read back."""
    path = f"{new_run_folder(spark, 'sink_json')}/step_trainer"
    catalog.sink_json(jobs.read_table(spark, folder, "step_trainer_landing"), path)
    return spark.read.schema(schemas.lower_cased(schemas.STEP_TRAINER_LANDING_SCHEMA)).json(path)


def sink_parquet_snappy(spark: SparkSession, folder: str) -> DataFrame:
    """Accelerometer landing rows written as Snappy Parquet and read back."""
    path = f"{new_run_folder(spark, 'sink_parquet')}/accelerometer"
    catalog.sink_parquet_snappy(jobs.read_table(spark, folder, "accelerometer_landing"), path)
    return spark.read.schema(schemas.lower_cased(schemas.ACCELEROMETER_LANDING_SCHEMA)).parquet(path)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Customer landing rows refreshed twice into one folder: the second replaces the first."""
    path = f"{new_run_folder(spark, 'full_refresh')}/customer"
    customers = jobs.read_table(spark, folder, "customer_landing")
    catalog.full_refresh(customers, path, "json")
    catalog.full_refresh(customers, path, "json")
    return spark.read.schema(schemas.lower_cased(schemas.CUSTOMER_LANDING_SCHEMA)).json(path)


def publish_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The trusted customers published as a catalog table and read back by name."""
    ws = jobs.Workspace.fresh(spark, "publish_to_catalog")
    trusted = zones.customer_trusted(jobs.read_table(spark, folder, "customer_landing"))
    return catalog.publish_to_catalog(trusted, ws.database, schemas.CUSTOMER_TRUSTED, ws.root)


def consent_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Customer landing rows with a present research consent."""
    return filters.consent_filter(jobs.read_table(spark, folder, "customer_landing"), CONSENT)


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Accelerometer landing rows with both a user and a time."""
    return filters.require_keys(jobs.read_table(spark, folder, "accelerometer_landing"), ["user", "timestamp"])


def missing_value_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Customer landing rows whose research consent is NULL or blank."""
    return filters.missing_value_filter(jobs.read_table(spark, folder, "customer_landing"), CONSENT)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Accelerometer readings projected and renamed to (email, instant, x)."""
    readings = jobs.read_table(spark, folder, "accelerometer_landing")
    return filters.project_rename(readings, {"email": "user", "instant": "timestamp", "x": "x"})


def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer landing rows with case-folded e-mail and serial keys added."""
    customers = jobs.read_table(spark, folder, "customer_landing")
    return filters.normalize_keys(customers, {"email_key": "email", "serial_key": "serialnumber"})


def semi_join_consent(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a user and a time whose owner has a consenting landing record."""
    customers, readings, _ = _landing(spark, folder)
    readings = filters.require_keys(readings, ["user", "timestamp"])
    return join_ops.semi_join_consent(readings, customers, lowered(readings["user"]), lowered(F.col("email")), CONSENT)


def distinct_matching_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trusted customer rows that have a trusted reading."""
    return _zones(spark, folder, "customer_curated").customer_curated


def semi_join_device(spark: SparkSession, folder: str) -> DataFrame:
    """Step readings from devices of curated customers."""
    return _zones(spark, folder, "step_trainer_trusted").step_trainer_trusted


def bridge_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each aligned trusted step reading once per curated owner of its device."""
    z = _zones(spark, folder, "step_trainer_trusted")
    steps = zones.aligned_step_readings(z.step_trainer_trusted)
    owned = join_ops.bridge_join(steps, zones.device_owners(z.customer_curated), steps["serialnumber"], F.col("_device"))
    return owned.select("serialnumber", "sensorreadingtime", "distancefromobject", F.col("_owner").alias("owner"))


def time_aligned_join(spark: SparkSession, folder: str) -> DataFrame:
    """Owned step readings meeting the owner's phone reading at the same instant."""
    return _zones(spark, folder).machine_learning_curated


def anti_join_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Step landing rows whose device belongs to no curated customer."""
    z = _zones(spark, folder, "customer_curated")
    steps = z.step_trainer_landing
    return join_ops.anti_join_orphans(steps, z.customer_curated, lowered(steps["serialnumber"]), lowered(F.col("serialnumber")))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the customer landing table."""
    return aggregates.row_count(jobs.read_table(spark, folder, "customer_landing"), "customer_landing_count")


def null_blank_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and blank research consents of the customer landing table."""
    customers = jobs.read_table(spark, folder, "customer_landing")
    return aggregates.null_blank_profile(customers, CONSENT, "null_share_with_research", "empty_string_share_with_research")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accelerometer landing rows."""
    return aggregates.distinct_rows(jobs.read_table(spark, folder, "accelerometer_landing"))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any 25 customer landing rows."""
    return aggregates.preview(jobs.read_table(spark, folder, "customer_landing"))


def sql_over_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and people per day, by SQL over frames bound to names."""
    z = jobs.computed_zones(spark, folder, "customer_curated")
    frames = {"accelerometer_trusted": z.accelerometer_trusted, "customer_curated": z.customer_curated}
    return sql_plans.sql_over_frames(spark, sql_plans.DAILY_ACTIVITY_QUERY, frames)


# Reference SQL for DuckDB over the landing tables.

_CUSTOMER_COLUMNS = """customerName AS customername, email, phone, birthDay AS birthday,
  serialNumber AS serialnumber, registrationDate AS registrationdate, lastUpdateDate AS lastupdatedate,
  shareWithResearchAsOfDate AS sharewithresearchasofdate, shareWithPublicAsOfDate AS sharewithpublicasofdate,
  shareWithFriendsAsOfDate AS sharewithfriendsasofdate"""

STEP_TRAINER_LANDING_SQL = """
SELECT sensorReadingTime AS sensorreadingtime, serialNumber AS serialnumber, distanceFromObject AS distancefromobject
FROM step_trainer_landing
"""
ACCELEROMETER_LANDING_SQL = 'SELECT "user", "timestamp", x, y, z FROM accelerometer_landing'
CUSTOMER_LANDING_SQL = f"SELECT {_CUSTOMER_COLUMNS} FROM customer_landing"
MISSING_CONSENT_SQL = f"""
SELECT {_CUSTOMER_COLUMNS} FROM customer_landing
WHERE shareWithResearchAsOfDate IS NULL OR CAST(shareWithResearchAsOfDate AS VARCHAR) = ''
"""
REQUIRE_KEYS_SQL = 'SELECT "user", "timestamp", x, y, z FROM accelerometer_landing WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL'
PROJECT_RENAME_SQL = 'SELECT "user" AS email, "timestamp" AS instant, x FROM accelerometer_landing'
NORMALIZE_KEYS_SQL = f"SELECT {_CUSTOMER_COLUMNS}, lower(email) AS email_key, lower(serialNumber) AS serial_key FROM customer_landing"

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS customer_landing_count FROM customer_landing"
DISTINCT_ROWS_SQL = 'SELECT DISTINCT "user", "timestamp", x, y, z FROM accelerometer_landing'
