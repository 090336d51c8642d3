"""Declared schemas and table layout of the lakehouse.

The three landing feeds have fixed schemas that are applied on read and never
inferred. Derived tables take the columns their stage returns. Column names
are compared without regard to case, so every table exposes lower-cased names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

CUSTOMER = "customer"
ACCELEROMETER = "accelerometer"
STEP_TRAINER = "step_trainer"
FEEDS = (CUSTOMER, ACCELEROMETER, STEP_TRAINER)

# Declared landing columns, spelt as the feeds spell their JSON keys.
CUSTOMER_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("customerName", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("birthDay", T.StringType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("registrationDate", T.LongType()),
        T.StructField("lastUpdateDate", T.LongType()),
        T.StructField("shareWithResearchAsOfDate", T.LongType()),
        T.StructField("shareWithPublicAsOfDate", T.LongType()),
        T.StructField("shareWithFriendsAsOfDate", T.LongType()),
    ]
)

ACCELEROMETER_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

STEP_TRAINER_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("sensorReadingTime", T.LongType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("distanceFromObject", T.IntegerType()),
    ]
)

LANDING_SCHEMAS = {
    CUSTOMER: CUSTOMER_LANDING_SCHEMA,
    ACCELEROMETER: ACCELEROMETER_LANDING_SCHEMA,
    STEP_TRAINER: STEP_TRAINER_LANDING_SCHEMA,
}

CUSTOMER_COLUMNS = [f.name.lower() for f in CUSTOMER_LANDING_SCHEMA.fields]
ACCELEROMETER_COLUMNS = [f.name.lower() for f in ACCELEROMETER_LANDING_SCHEMA.fields]
STEP_TRAINER_COLUMNS = [f.name.lower() for f in STEP_TRAINER_LANDING_SCHEMA.fields]

ML_COLUMNS = [
    "user",
    "timestamp",
    "x",
    "y",
    "z",
    "serialnumber",
    "sensorreadingtime",
    "distancefromobject",
]


def lower_cased(schema: T.StructType) -> T.StructType:
    """The same schema with every field name lower-cased."""
    return T.StructType([T.StructField(f.name.lower(), f.dataType, f.nullable) for f in schema.fields])


def stored_schema(table: str) -> T.StructType:
    """The schema under which a derived table is stored."""
    customer, phone, steps = (
        lower_cased(s) for s in (CUSTOMER_LANDING_SCHEMA, ACCELEROMETER_LANDING_SCHEMA, STEP_TRAINER_LANDING_SCHEMA)
    )
    if table == "machine_learning_curated":
        types = {f.name: f.dataType for f in [*phone.fields, *steps.fields]}
        return T.StructType([T.StructField(c, types[c]) for c in ML_COLUMNS])
    if table.startswith("customer"):
        return customer
    own, columns = (phone, ACCELEROMETER_COLUMNS) if table.startswith("accelerometer") else (steps, STEP_TRAINER_COLUMNS)
    return T.StructType([own[c] for c in columns])


@dataclass(frozen=True)
class TableSpec:
    """Name, folder and storage format of one lakehouse table."""

    name: str
    entity: str
    zone: str
    fmt: str

    def path(self, root: str) -> str:
        """Folder of the table under a lakehouse root: ``<root>/<entity>/<zone>``."""
        return f"{root.rstrip('/')}/{self.entity}/{self.zone}"


CUSTOMER_LANDING = TableSpec("customer_landing", CUSTOMER, "landing", "json")
ACCELEROMETER_LANDING = TableSpec("accelerometer_landing", ACCELEROMETER, "landing", "json")
STEP_TRAINER_LANDING = TableSpec("step_trainer_landing", STEP_TRAINER, "landing", "json")
CUSTOMER_TRUSTED = TableSpec("customer_trusted", CUSTOMER, "trusted", "json")
ACCELEROMETER_TRUSTED = TableSpec("accelerometer_trusted", ACCELEROMETER, "trusted", "json")
CUSTOMER_CURATED = TableSpec("customer_curated", CUSTOMER, "curated", "json")
STEP_TRAINER_TRUSTED = TableSpec("step_trainer_trusted", STEP_TRAINER, "trusted", "json")
# The training table lives beside the step-trainer data and is the only columnar table.
MACHINE_LEARNING_CURATED = TableSpec("machine_learning_curated", STEP_TRAINER, "curated", "parquet")

LANDING_TABLES = (CUSTOMER_LANDING, ACCELEROMETER_LANDING, STEP_TRAINER_LANDING)
DERIVED_TABLES = (
    CUSTOMER_TRUSTED,
    ACCELEROMETER_TRUSTED,
    CUSTOMER_CURATED,
    STEP_TRAINER_TRUSTED,
    MACHINE_LEARNING_CURATED,
)
ALL_TABLES = LANDING_TABLES + DERIVED_TABLES
TABLE_NAMES = tuple(t.name for t in ALL_TABLES)
LANDING_BY_FEED = {CUSTOMER: CUSTOMER_LANDING, ACCELEROMETER: ACCELEROMETER_LANDING, STEP_TRAINER: STEP_TRAINER_LANDING}
