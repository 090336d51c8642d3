"""Runnable jobs over a folder of Parquet tables.

Each job takes a session and a folder holding one ``<table>.parquet`` per
landing table (``customer_landing``, ``accelerometer_landing``,
``step_trainer_landing``, ``landing_lines``) and returns a DataFrame.

The zone-stage jobs, the lakehouse build and the validation checks write
their tables as the stages define to a fresh lakehouse folder under the
session's shared folder and register them in a fresh catalog database, so
runs never see each other's tables. Analyses that only need the derived
rows compute each stage once into the reliable checkpoint folder instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from consentlake import schemas
from consentlake.operators.aggregates import preview
from consentlake.plans import (
    anonymity,
    cadence,
    checks,
    clocks,
    compaction,
    consent,
    dependencies,
    drift,
    erasure,
    exports,
    gap_filling,
    increments,
    ingest,
    lateness,
    matching,
    profiling,
    pseudonyms,
    recovery,
    sessions,
    training,
)
from consentlake.plans import zones as stages
from consentlake.plans.lakehouse import (
    refresh_stage,
    refuse_overlapping_targets,
    register_landing_tables,
    stored_zones,
)
from consentlake.plans.zones import Zones
from consentlake.session import new_database_name, new_run_folder
from consentlake.sources.catalog import ensure_database, scan_catalog_table
from consentlake.sources.landing import lower_names, read_landing, scan_feed_lines


def table_path(folder: str, table: str) -> str:
    """Location of one table in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A landing table from the folder, with its declared schema."""
    feed = next(s.entity for s in schemas.LANDING_TABLES if s.name == table)
    return read_landing(spark, table_path(folder, table), feed, fmt="parquet")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw landing lines table."""
    return spark.read.parquet(table_path(folder, "landing_lines"))


@dataclass
class Workspace:
    """A lakehouse folder and catalog database made for one run."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Workspace:
        root = new_run_folder(spark, purpose)
        database = ensure_database(spark, new_database_name(), f"{root}/_catalog")
        return cls(spark, root, database)

    def table(self, name: str) -> DataFrame:
        return scan_catalog_table(self.spark, self.database, name)


def landing_workspace(spark: SparkSession, folder: str, purpose: str) -> Workspace:
    """A fresh workspace whose landing tables are declared over the folder's files."""
    ws = Workspace.fresh(spark, purpose)
    paths = {spec.name: table_path(folder, spec.name) for spec in schemas.LANDING_TABLES}
    refuse_overlapping_targets(spark, ws.root, paths)
    register_landing_tables(spark, ws.database, paths, fmt="parquet")
    return ws


def build_through(spark: SparkSession, folder: str, last: str, purpose: str | None = None) -> Workspace:
    """Build the derived tables in order up to and including ``last``."""
    ws = landing_workspace(spark, folder, purpose or last)
    for spec in schemas.DERIVED_TABLES:
        refresh_stage(spark, ws.database, ws.root, spec.name)
        if spec.name == last:
            break
    return ws


def built_zones(spark: SparkSession, folder: str, purpose: str) -> Zones:
    """All eight tables after a full build from the folder's landing tables, as stored in the catalog."""
    ws = build_through(spark, folder, "machine_learning_curated", purpose)
    return stored_zones(spark, ws.database)


def computed_zones(spark: SparkSession, folder: str, through: str = "machine_learning_curated") -> Zones:
    """All eight tables, each derived stage up to ``through`` computed once into the checkpoint folder.

    Analyses need the rows of the derived tables, not their catalog entries,
    so they skip the JSON round trip of the stored build; stages after the
    last one an analysis reads are never computed.
    """
    landing = (read_table(spark, folder, spec.name) for spec in schemas.LANDING_TABLES)
    return stages.derive_zones(*landing, materialize=stages.checkpointed, through=through)


# Zone stages: each builds its table (and the stages before it) and returns it as stored.


def customer_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Landing customer records of people who consented to research."""
    return build_through(spark, folder, "customer_trusted").table("customer_trusted")


def accelerometer_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Phone readings with a user and a time that belong to a consenting customer."""
    return build_through(spark, folder, "accelerometer_trusted").table("accelerometer_trusted")


def customer_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct consenting customer records of people who have a trusted reading."""
    return build_through(spark, folder, "customer_curated").table("customer_curated")


def step_trainer_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Step-trainer readings from devices of curated customers."""
    return build_through(spark, folder, "step_trainer_trusted").table("step_trainer_trusted")


def machine_learning_curated(spark: SparkSession, folder: str) -> DataFrame:
    """The training table: step readings paired with the owner's phone reading at the same instant."""
    return build_through(spark, folder, "machine_learning_curated").table("machine_learning_curated")


def machine_learning_curated_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The training table with each distinct row once."""
    return stages.machine_learning_curated_distinct(computed_zones(spark, folder).machine_learning_curated)


def build_lakehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all five derived tables and report the eight table row counts."""
    zones = built_zones(spark, folder, "build_lakehouse")
    return checks.zone_counts(zones)


# Validation over a fresh build; analyses over freshly computed zones.


def zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each landing and derived table."""
    return checks.zone_counts(computed_zones(spark, folder))


def trusted_missing_share_with_research(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted customers lacking research consent; 0 on a correct build."""
    ws = build_through(spark, folder, "customer_trusted")
    return checks.trusted_missing_share_with_research(ws.table("customer_trusted"))


def curated_without_accel(spark: SparkSession, folder: str) -> DataFrame:
    """Curated customers with no trusted phone reading; 0 on a correct build."""
    ws = build_through(spark, folder, "customer_curated")
    return checks.curated_without_accel(ws.table("customer_curated"), ws.table("accelerometer_trusted"))


def orphan_step_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted step rows whose device no curated customer holds; 0 on a correct build."""
    ws = build_through(spark, folder, "step_trainer_trusted")
    return checks.orphan_step_rows(ws.table("step_trainer_trusted"), ws.table("customer_curated"))


def share_with_research_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and blank research consents in the customer landing table."""
    return checks.share_with_research_profile(read_table(spark, folder, "customer_landing"))


def validation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The whole validation script over a fresh build, as ``(metric, value)`` rows."""
    zones = built_zones(spark, folder, "validation_audit")
    report = checks.validation_audit(zones)
    for frame in report.previews.values():
        frame.collect()
    return report.metrics


def consent_leak_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of non-consenting people in each derived table; 0 on a correct build."""
    return checks.consent_leak_by_zone(computed_zones(spark, folder))


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan child rows for every relationship between derived tables."""
    return checks.referential_integrity_report(computed_zones(spark, folder))


# Analyses of the landing feeds and of the computed zones.


def _landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "customer_landing"),
        read_table(spark, folder, "accelerometer_landing"),
        read_table(spark, folder, "step_trainer_landing"),
    )


def landing_null_blank_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and blank counts of every column of the three landing feeds."""
    return profiling.landing_null_blank_profile(*_landing(spark, folder))


def distinct_people_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people and devices in each zone table."""
    return profiling.distinct_people_per_zone(computed_zones(spark, folder))


def approx_distinct_people_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people and devices in each zone table."""
    return profiling.distinct_people_per_zone(computed_zones(spark, folder), approximate=True)


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries of identical readings in both sensor feeds."""
    _, accelerometer, step_trainer = _landing(spark, folder)
    return profiling.duplicate_readings(accelerometer, step_trainer)


def approx_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct readings of both sensor feeds."""
    _, accelerometer, step_trainer = _landing(spark, folder)
    return profiling.approx_distinct_readings(accelerometer, step_trainer)


def curated_customers_without_device(spark: SparkSession, folder: str) -> DataFrame:
    """Curated customer records that name no device."""
    return profiling.curated_customers_without_device(computed_zones(spark, folder, "customer_curated").customer_curated)


def unknown_user_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Phone readings that no registered customer can own."""
    customer, accelerometer, _ = _landing(spark, folder)
    return profiling.unknown_user_readings(accelerometer, customer)


def readings_before_consent(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted phone readings taken before their owner first consented."""
    zones = computed_zones(spark, folder, "accelerometer_trusted")
    return profiling.readings_before_consent(zones.accelerometer_trusted, zones.customer_trusted)


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices used by more than one curated person."""
    return profiling.shared_devices(computed_zones(spark, folder, "customer_curated").customer_curated)


def email_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer e-mails delivered in more than one letter case."""
    return profiling.email_spelling_variants(read_table(spark, folder, "customer_landing"))


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """People with several differing customer records."""
    return profiling.customer_versions(read_table(spark, folder, "customer_landing"))


def withdrawn_consent_residue(spark: SparkSession, folder: str) -> DataFrame:
    """People whose newest record withdrew consent but whose readings stay trusted."""
    zones = computed_zones(spark, folder, "accelerometer_trusted")
    return profiling.withdrawn_consent_residue(zones.customer_landing, zones.accelerometer_trusted)


def ml_rows_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's share of the training table."""
    return profiling.ml_rows_per_person(computed_zones(spark, folder).machine_learning_curated)


def ml_row_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """How much the training table repeats rows."""
    return profiling.ml_row_multiplicity(computed_zones(spark, folder).machine_learning_curated)


def unpaired_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted readings of either sensor that reach no training row."""
    zones = computed_zones(spark, folder)
    return profiling.unpaired_readings(
        zones.step_trainer_trusted, zones.accelerometer_trusted, zones.machine_learning_curated
    )


def alignment_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted step readings by distance to the owner's phone reading: 0 ms, 1 ms or none."""
    zones = computed_zones(spark, folder, "step_trainer_trusted")
    return profiling.alignment_near_misses(zones.step_trainer_trusted, zones.accelerometer_trusted, zones.customer_curated)


# Raw landing lines.


def scan_customer_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Customer JSON lines typed as the ten declared columns."""
    return scan_feed_lines(read_lines(spark, folder), schemas.CUSTOMER)


def scan_accelerometer_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Accelerometer JSON lines typed as the five declared columns."""
    return scan_feed_lines(read_lines(spark, folder), schemas.ACCELEROMETER)


def scan_step_trainer_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Step-trainer JSON lines typed as the three declared columns."""
    return scan_feed_lines(read_lines(spark, folder), schemas.STEP_TRAINER)


def landing_corrupt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that are not exactly one JSON object, for quarantine."""
    return ingest.corrupt_lines(read_lines(spark, folder))


def landing_type_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and declared column, values of the wrong kind and absent keys."""
    return ingest.type_mismatches(read_lines(spark, folder))


def landing_ingest_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Type raw lines into the three landing tables, set unreadable lines aside, report per feed."""
    ws = Workspace.fresh(spark, "landing_ingest")
    return ingest.ingest_with_quarantine(read_lines(spark, folder), ws.root, ws.database)


def build_lakehouse_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain from raw lines to the training table, as eight row counts."""
    ws = Workspace.fresh(spark, "build_from_lines")
    return ingest.build_lakehouse_from_lines(read_lines(spark, folder), ws.root, ws.database)


# Previews: any 25 rows, for a visual check.


def customer_landing_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any 25 raw customer records."""
    return preview(read_table(spark, folder, "customer_landing"))


def accelerometer_landing_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any 25 raw accelerometer readings."""
    return preview(read_table(spark, folder, "accelerometer_landing"))


def step_trainer_landing_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any 25 raw step-trainer readings."""
    return preview(read_table(spark, folder, "step_trainer_landing"))


def customer_trusted_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any 25 trusted customer records; each carries a research consent."""
    return preview(customer_trusted(spark, folder))


def device_owner_components(spark: SparkSession, folder: str) -> DataFrame:
    """Customers clustered by shared devices and e-mails."""
    return profiling.device_owner_components(read_table(spark, folder, "customer_landing"))


def step_detector_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train the step-detection model on a fresh training table; held-out metrics."""
    ws = build_through(spark, folder, "machine_learning_curated", "step_detector_training")
    trained = training.train_step_detector(
        ws.table("machine_learning_curated"), model_path=f"{ws.root}/models/step_detector"
    )
    return trained.metrics


def session_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and recording session, the share of phone readings that reach the training table."""
    zones = computed_zones(spark, folder)
    return sessions.session_coverage(zones.accelerometer_trusted, zones.machine_learning_curated)


def consent_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and customer-record version: consent change and readings while in force."""
    zones = computed_zones(spark, folder, "accelerometer_trusted")
    return consent.consent_timeline(zones.customer_landing, zones.accelerometer_trusted)


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and person, how late readings arrive after newer ones."""
    phone, steps = (
        lower_names(spark.read.parquet(table_path(folder, name))) for name in ("accelerometer_deliveries", "step_trainer_deliveries")
    )
    return lateness.late_readings(phone, steps, read_table(spark, folder, "customer_landing"))


def recovered_training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Step readings without a training row, paired with the owner's nearest phone reading."""
    zones = computed_zones(spark, folder)
    return recovery.recovered_training_pairs(
        zones.step_trainer_trusted, zones.accelerometer_trusted, zones.customer_curated, zones.machine_learning_curated
    )


def pseudonymised_training_table(spark: SparkSession, folder: str, secret: bytes) -> DataFrame:
    """The training table with pseudonyms in place of e-mails and serial numbers, as stored."""
    ws = build_through(spark, folder, "machine_learning_curated", "pseudonymised_training_table")
    return pseudonyms.publish_pseudonymised(ws.table("machine_learning_curated"), secret, ws.database, ws.root)


def erase_withdrawn_people(spark: SparkSession, folder: str) -> DataFrame:
    """Remove people who withdrew consent from a fresh build; row counts before and after."""
    ws = build_through(spark, folder, "machine_learning_curated", "erase_withdrawn_people")
    return erasure.erase_withdrawn_people(spark, ws.database, ws.root)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the raw lines month by month; rows that each refresh added to the eight tables."""
    return increments.incremental_refresh(read_lines(spark, folder), new_run_folder(spark, "incremental_refresh"))


def one_to_one_training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """A training table in which each reading serves at most once, despite slightly differing clocks."""
    zones = computed_zones(spark, folder, "step_trainer_trusted")
    return matching.one_to_one_training_pairs(zones.step_trainer_trusted, zones.accelerometer_trusted, zones.customer_curated)


def device_clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """How far each step trainer's clock runs ahead of its owners' phones."""
    zones = computed_zones(spark, folder, "step_trainer_trusted")
    return clocks.device_clock_offsets(zones.step_trainer_trusted, zones.accelerometer_trusted, zones.customer_curated)


def anonymised_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Curated people by birth date and registration, in groups too large to single anyone out."""
    return anonymity.anonymised_customers(computed_zones(spark, folder, "customer_curated").customer_curated)


def compacted_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the raw lines month by month, then merge the small files this leaves; files before and after."""
    root = new_run_folder(spark, "compacted_refreshes")
    increments.incremental_refresh(read_lines(spark, folder), root)
    return compaction.merge_small_files(spark, root)


def reading_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How the distribution of each sensor value shifts from month to month."""
    zones = computed_zones(spark, folder, "step_trainer_trusted")
    return drift.reading_drift_by_month(zones.accelerometer_trusted, zones.step_trainer_trusted)


def customer_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which customer columns determine others with few exceptions."""
    return dependencies.customer_dependencies(read_table(spark, folder, "customer_landing"))


def walking_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each person moves in each exercise, from the delivered phone readings."""
    phone = lower_names(spark.read.parquet(table_path(folder, "accelerometer_deliveries")))
    return cadence.walking_cadence(phone, read_table(spark, folder, "customer_landing"))


def missing_step_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distances estimated from phone motion, to fill gaps where the step trainer delivered no reading."""
    phone, steps = (
        lower_names(spark.read.parquet(table_path(folder, name))) for name in ("accelerometer_deliveries", "step_trainer_deliveries")
    )
    return gap_filling.missing_step_distances(phone, steps, read_table(spark, folder, "customer_landing"))


def personal_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """A copy for every person of all that the eight tables hold about them, written to a folder per person."""
    return exports.export_personal_data(computed_zones(spark, folder), new_run_folder(spark, "personal_data_export"))
