"""Removing people who withdrew their research consent from the stored tables.

A consenting older record keeps admitting a person's readings after a newer
record withdrew consent. Erasure removes these people from the five derived
tables without rebuilding them. Landing data stays as it is, so a later
refresh from the same landing data admits them again and needs a new erasure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.keys import lowered
from consentlake.operators.joins import anti_join, semi_join_device
from consentlake.plans.profiling import withdrawn_people
from consentlake.plans.zones import checkpointed
from consentlake.sources.catalog import publish_to_catalog, scan_catalog_table

PERSON_COLUMN = {
    "customer_trusted": "email",
    "accelerometer_trusted": "user",
    "customer_curated": "email",
    "machine_learning_curated": "user",
}


def erase_withdrawn_people(spark: SparkSession, database: str, root: str, **join_options) -> DataFrame:
    """Replace each derived table by one without withdrawn people; row counts before and after.

    A device's readings stay while a remaining curated person has the device.
    Each table is computed in full before its files are replaced. Running
    this again changes nothing, and after a stop between two tables it
    finishes the work.
    """
    withdrawn = checkpointed(withdrawn_people(scan_catalog_table(spark, database, "customer_landing")).select("email"))
    report = []
    for spec in schemas.DERIVED_TABLES:
        stored = scan_catalog_table(spark, database, spec.name)
        before = stored.count()
        if spec.name in PERSON_COLUMN:
            person = lowered(stored[PERSON_COLUMN[spec.name]])
            kept = anti_join(stored, withdrawn, person, F.col("email"), **join_options)
        else:
            curated = scan_catalog_table(spark, database, "customer_curated")
            kept = semi_join_device(
                stored, curated, lowered(stored["serialnumber"]), lowered(curated["serialnumber"]), **join_options
            )
        after = publish_to_catalog(checkpointed(kept), database, spec, root).count()
        report.append((spec.name, before, after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")
