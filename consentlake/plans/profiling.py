"""Data-quality and coverage analyses of the landing feeds and the zones.

Every analysis is a keyed or global aggregation, with partial aggregation
on each partition so that a heavy user or device only adds one row per
partition to the shuffle. Keys are lower-cased and untrimmed throughout;
NULL keys never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.keys import lowered, written_blank
from consentlake.operators.aggregates import flag_count
from consentlake.operators.components import bipartite_components, component_sizes
from consentlake.operators.joins import anti_join, keyed_join, unmatched_in_time
from consentlake.plans.zones import (
    CONSENT_COLUMN,
    Zones,
    aligned_phone_readings,
    aligned_step_readings,
    checkpointed,
    device_owners,
)

# Which key columns each table carries: (e-mail column, serial column).
PEOPLE_KEYS = {
    "customer_landing": ("email", "serialnumber"),
    "accelerometer_landing": ("user", None),
    "step_trainer_landing": (None, "serialnumber"),
    "customer_trusted": ("email", "serialnumber"),
    "accelerometer_trusted": ("user", None),
    "customer_curated": ("email", "serialnumber"),
    "step_trainer_trusted": (None, "serialnumber"),
    "machine_learning_curated": ("user", "serialnumber"),
}

APPROX_RELATIVE_SD = 0.01


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def landing_null_blank_profile(customer: DataFrame, accelerometer: DataFrame, step_trainer: DataFrame) -> DataFrame:
    """NULL and blank counts of every landing column, one row per column.

    One aggregation per table computes all of its columns at once.
    """
    frames = []
    for table, df in (
        ("customer_landing", customer),
        ("accelerometer_landing", accelerometer),
        ("step_trainer_landing", step_trainer),
    ):
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs.append(flag_count(df[c].isNull()).alias(f"n_{c}"))
            aggs.append(flag_count(written_blank(df[c])).alias(f"e_{c}"))
        wide = df.agg(*aggs)
        entries = ", ".join(f"'{c}', `n_{c}`, `e_{c}`" for c in df.columns)
        frames.append(
            wide.selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(df.columns)}, {entries}) AS (column_name, null_count, empty_count)",
                "_rows",
            ).select(
                "table_name",
                "column_name",
                F.col("_rows").cast("long").alias("rows"),
                F.col("null_count").cast("long").alias("null_count"),
                F.col("empty_count").cast("long").alias("empty_count"),
            )
        )
    return _union_all(frames)


def distinct_people_per_zone(zones: Zones, approximate: bool = False) -> DataFrame:
    """Distinct lower-cased e-mails and serials in each of the eight tables.

    Columns a table lacks give NULL. With ``approximate`` the counts are
    HyperLogLog++ estimates (relative error about 1%) that need no shuffle
    of the distinct values.
    """
    frames = []
    prefix = "approx_" if approximate else ""
    value_type = "double" if approximate else "long"
    for table, df in zones.items():
        email_col, serial_col = PEOPLE_KEYS[table]
        aggs = []
        for col, alias in ((email_col, "distinct_emails"), (serial_col, "distinct_serials")):
            if col is None:
                aggs.append(F.lit(None).cast(value_type).alias(prefix + alias))
            elif approximate:
                aggs.append(
                    F.approx_count_distinct(lowered(df[col]), APPROX_RELATIVE_SD).cast("double").alias(prefix + alias)
                )
            else:
                aggs.append(F.count_distinct(lowered(df[col])).cast("long").alias(prefix + alias))
        frames.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), "*"))
    return _union_all(frames)


def duplicate_readings(accelerometer: DataFrame, step_trainer: DataFrame) -> DataFrame:
    """Rows, distinct rows and extra copies of both sensor feeds (NULLs equal)."""
    frames = []
    for table, df in (("accelerometer_landing", accelerometer), ("step_trainer_landing", step_trainer)):
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            copies.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            ).select(
                F.lit(table).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )
    return _union_all(frames)


def approx_distinct_readings(accelerometer: DataFrame, step_trainer: DataFrame) -> DataFrame:
    """Exact rows and an estimate of distinct rows, without shuffling the rows."""
    frames = []
    for table, df in (("accelerometer_landing", accelerometer), ("step_trainer_landing", step_trainer)):
        frames.append(
            df.agg(
                F.count(F.lit(1)).cast("long").alias("rows"),
                F.approx_count_distinct(F.struct(*df.columns), APPROX_RELATIVE_SD).cast("double").alias(
                    "approx_distinct_rows"
                ),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return _union_all(frames)


def curated_customers_without_device(customer_curated: DataFrame) -> DataFrame:
    """Curated rows, those naming no device, and the people behind them."""
    cc = customer_curated
    no_device = cc["serialnumber"].isNull()
    return cc.agg(
        F.count(F.lit(1)).cast("long").alias("curated_rows"),
        flag_count(no_device).alias("null_serial_rows"),
        F.count_distinct(F.when(no_device, lowered(cc["email"]))).cast("long").alias("null_serial_people"),
    )


def unknown_user_readings(accelerometer: DataFrame, customer: DataFrame, **join_options) -> DataFrame:
    """Readings without a user, and readings whose user no customer row has.

    Readings are counted per user first, and the counts stored, so that users are looked up, not readings.
    """
    users = checkpointed(accelerometer.groupBy(lowered(accelerometer["user"]).alias("_user")).agg(F.count(F.lit(1)).alias("_rows")))
    unknown = anti_join(users, customer, F.col("_user"), lowered(F.col("email")), **join_options)

    def rows(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("_rows"))), F.lit(0)).cast("long")

    return unknown.agg(
        rows(F.col("_user").isNull()).alias("null_user_rows"),
        rows(F.col("_user").isNotNull()).alias("unmatched_rows"),
        F.count("_user").cast("long").alias("unmatched_users"),
    )


def readings_before_consent(
    accelerometer_trusted: DataFrame, customer_trusted: DataFrame, **join_options
) -> DataFrame:
    """Trusted readings, and those taken before their owner first consented.

    The first consent per e-mail is a small keyed minimum; readings meet it
    through the size-checked, skew-aware lookup join.
    """
    first = (
        customer_trusted.where(customer_trusted["email"].isNotNull())
        .groupBy(lowered(customer_trusted["email"]).alias("_email"))
        .agg(F.min(CONSENT_COLUMN).alias("_first_consent"))
    )
    at = accelerometer_trusted
    matched = keyed_join(at, first, [lowered(at["user"])], [F.col("_email")], "left", **join_options)
    return matched.agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        flag_count(F.col("timestamp") < F.col("_first_consent")).alias("before_consent"),
    )


def shared_devices(customer_curated: DataFrame) -> DataFrame:
    """Devices held by two or more distinct curated people."""
    pairs = device_owners(customer_curated).distinct()
    return (
        pairs.groupBy(F.col("_device").alias("serialnumber"))
        .agg(F.count(F.lit(1)).cast("long").alias("owners"))
        .where(F.col("owners") >= 2)
    )


def email_spelling_variants(customer: DataFrame) -> DataFrame:
    """Lower-cased e-mails delivered in two or more exact spellings."""
    rows = customer.where(customer["email"].isNotNull())
    per_spelling = rows.groupBy(lowered(rows["email"]).alias("_email"), rows["email"].alias("_spelling")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_spelling.groupBy(F.col("_email").alias("email"))
        .agg(F.count(F.lit(1)).cast("long").alias("spellings"), F.sum("_n").cast("long").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def customer_versions(customer: DataFrame) -> DataFrame:
    """People with two or more differing customer records (NULLs equal)."""
    rows = customer.where(customer["email"].isNotNull())
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(lowered(versions["email"]).alias("email"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.sum("_n").cast("long").alias("rows"),
            F.sum(F.when(F.col(CONSENT_COLUMN).isNotNull(), F.col("_n")).otherwise(0)).cast("long").alias(
                "consenting_rows"
            ),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def withdrawn_people(customer: DataFrame) -> DataFrame:
    """``(email, consenting_rows)`` of people whose newest record withdrew a consent that an older one gave.

    One aggregation per e-mail finds the newest update instant and whether
    any newest record consents (the maximum of ``(update, consents)``
    pairs), plus the number of consenting rows.
    """
    rows = customer.where(customer["email"].isNotNull())
    consents = rows[CONSENT_COLUMN].isNotNull()
    latest = F.max(
        F.when(rows["lastupdatedate"].isNotNull(), F.struct(rows["lastupdatedate"].alias("u"), consents.alias("c")))
    )
    people = rows.groupBy(lowered(rows["email"]).alias("email")).agg(
        latest.alias("_latest"), flag_count(consents).alias("consenting_rows")
    )
    withdrawn = people.where(F.col("_latest").isNotNull() & ~F.col("_latest.c") & (F.col("consenting_rows") > 0))
    return withdrawn.select("email", "consenting_rows")


def withdrawn_consent_residue(customer: DataFrame, accelerometer_trusted: DataFrame) -> DataFrame:
    """People whose newest record withdrew consent while an older one still admits readings.

    The few people found are matched with a per-user count of trusted readings.
    """
    at = accelerometer_trusted
    per_user = at.groupBy(lowered(at["user"]).alias("_user")).agg(F.count(F.lit(1)).alias("_readings"))
    return withdrawn_people(customer).join(per_user, F.col("email") == F.col("_user"), "left").select(
        "email",
        "consenting_rows",
        F.coalesce(F.col("_readings"), F.lit(0)).cast("long").alias("trusted_readings"),
    )


def ml_rows_per_person(machine_learning_curated: DataFrame) -> DataFrame:
    """Rows, distinct instants and devices of each person in the training table."""
    ml = machine_learning_curated
    return ml.groupBy("user").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("timestamp").cast("long").alias("distinct_instants"),
        F.count_distinct("serialnumber").cast("long").alias("devices"),
    )


def ml_row_multiplicity(machine_learning_curated: DataFrame) -> DataFrame:
    """How often rows of the training table repeat."""
    ml = machine_learning_curated
    copies = ml.groupBy(*ml.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("max_copies"),
        flag_count(F.col("_n") > 1).alias("repeated_rows"),
    )


def unpaired_readings(
    step_trainer_trusted: DataFrame,
    accelerometer_trusted: DataFrame,
    machine_learning_curated: DataFrame,
) -> DataFrame:
    """Trusted readings of either sensor that reach no training row."""
    st, at, ml = step_trainer_trusted, accelerometer_trusted, machine_learning_curated
    step_left = unmatched_in_time(
        st, ml, [lowered(st["serialnumber"]), st["sensorreadingtime"]], [ml["serialnumber"], ml["sensorreadingtime"]]
    )
    phone_left = unmatched_in_time(at, ml, [lowered(at["user"]), at["timestamp"]], [ml["user"], ml["timestamp"]])
    return step_left.agg(F.count(F.lit(1)).cast("long").alias("unpaired_rows")).select(
        F.lit("step_trainer_trusted").alias("table_name"), "unpaired_rows"
    ).unionByName(
        phone_left.agg(F.count(F.lit(1)).cast("long").alias("unpaired_rows")).select(
            F.lit("accelerometer_trusted").alias("table_name"), "unpaired_rows"
        )
    )


def alignment_near_misses(
    step_trainer_trusted: DataFrame,
    accelerometer_trusted: DataFrame,
    customer_curated: DataFrame,
    **join_options,
) -> DataFrame:
    """Step readings whose owner's phone reading is at 0 ms, at 1 ms, or absent.

    Step readings are first collapsed to distinct ``(device, instant)`` with
    their number of copies. Each meets its owners through the skew-aware
    lookup, then probes the owner's distinct phone instants at offsets -1, 0
    and +1 with one equi-join on ``(owner, instant)``. The best offset found
    classifies the reading; copies count once each.
    """
    st = aligned_step_readings(step_trainer_trusted)
    steps = st.groupBy("serialnumber", "sensorreadingtime").agg(F.count(F.lit(1)).alias("_copies"))
    owned = keyed_join(
        steps, device_owners(customer_curated).distinct(), [F.col("serialnumber")], [F.col("_device")], "inner",
        **join_options,
    )
    probes = owned.select(
        "serialnumber",
        "sensorreadingtime",
        "_owner",
        F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_offset"),
    ).withColumn("_probe", F.try_add("sensorreadingtime", F.col("_offset").cast("long")))
    phone = aligned_phone_readings(accelerometer_trusted).select("user", "timestamp").distinct()
    hits = probes.join(phone, (F.col("_owner") == F.col("user")) & (F.col("_probe") == F.col("timestamp")), "inner")
    best = hits.groupBy("serialnumber", "sensorreadingtime").agg(
        F.max(F.when(F.col("_offset") == 0, 1).otherwise(0)).alias("_exact"),
        F.lit(1).alias("_near"),
    )
    classified = steps.join(best, ["serialnumber", "sensorreadingtime"], "left")
    return classified.agg(
        F.coalesce(F.sum(F.when(F.col("_exact") == 1, F.col("_copies"))), F.lit(0)).cast("long").alias("exact"),
        F.coalesce(F.sum(F.when(F.col("_exact") == 0, F.col("_copies"))), F.lit(0)).cast("long").alias("off_by_one"),
        F.coalesce(F.sum(F.when(F.col("_near").isNull(), F.col("_copies"))), F.lit(0)).cast("long").alias("unaligned"),
    )


def device_owner_components(customer: DataFrame, **join_options) -> DataFrame:
    """Clusters of customers linked by shared devices or e-mails.

    Nodes are lower-cased e-mails and serials; each landing row with both is
    an edge. One row per e-mail: the smallest e-mail of its cluster and the
    numbers of distinct e-mails and serials in it.
    """
    rows = customer.where(customer["email"].isNotNull() & customer["serialnumber"].isNotNull())
    edges = rows.select(lowered(rows["email"]).alias("left"), lowered(rows["serialnumber"]).alias("right"))
    left_labels, right_labels = bipartite_components(edges, **join_options)
    return component_sizes(left_labels, right_labels, **join_options).select(
        F.col("node").alias("email"),
        F.col("label").alias("component"),
        F.col("left_nodes").alias("emails_in_component"),
        F.col("right_nodes").alias("serials_in_component"),
    )


# Reference SQL for DuckDB; landing and derived tables are views under their own names.

DEVICE_OWNER_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT lower(email) AS e, lower(serialNumber) AS s
  FROM customer_landing WHERE email IS NOT NULL AND serialNumber IS NOT NULL),
linked AS (SELECT DISTINCT a.e AS e1, b.e AS e2 FROM edges a JOIN edges b ON a.s = b.s),
reach(e, r) AS (
  SELECT e1, e2 FROM linked
  UNION
  SELECT reach.e, linked.e2 FROM reach JOIN linked ON reach.r = linked.e1),
labelled AS (SELECT e, min(r) AS component FROM reach GROUP BY e),
sizes AS (
  SELECT l.component,
         count(DISTINCT l.e) AS emails,
         (SELECT count(DISTINCT s) FROM edges x JOIN labelled y ON x.e = y.e WHERE y.component = l.component) AS serials
  FROM labelled l GROUP BY l.component)
SELECT l.e AS email, l.component, CAST(z.emails AS BIGINT) AS emails_in_component,
       CAST(z.serials AS BIGINT) AS serials_in_component
FROM labelled l JOIN sizes z ON z.component = l.component
"""


def _profile_sql() -> str:
    parts = []
    for spec in schemas.LANDING_TABLES:
        for field in schemas.LANDING_SCHEMAS[spec.entity].fields:
            parts.append(
                f"""SELECT '{spec.name}' AS table_name, '{field.name.lower()}' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "{field.name}" IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE CAST("{field.name}" AS VARCHAR) = '') AS BIGINT) AS empty_count
FROM {spec.name}"""
            )
    return "\nUNION ALL\n".join(parts)


LANDING_NULL_BLANK_PROFILE_SQL = _profile_sql()


def _distinct_people_sql() -> str:
    parts = []
    for table, (email_col, serial_col) in PEOPLE_KEYS.items():
        e = f'CAST(count(DISTINCT lower("{email_col}")) AS BIGINT)' if email_col else "CAST(NULL AS BIGINT)"
        s = f'CAST(count(DISTINCT lower("{serial_col}")) AS BIGINT)' if serial_col else "CAST(NULL AS BIGINT)"
        parts.append(f"SELECT '{table}' AS table_name, {e} AS distinct_emails, {s} AS distinct_serials FROM {table}")
    return ("\nUNION ALL\n".join(parts))


DISTINCT_PEOPLE_PER_ZONE_SQL = _distinct_people_sql()

DUPLICATE_READINGS_SQL = """
SELECT 'accelerometer_landing' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM accelerometer_landing)) AS distinct_rows,
       CAST(count(*) AS BIGINT)
         - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM accelerometer_landing)) AS extra_copies
FROM accelerometer_landing
UNION ALL
SELECT 'step_trainer_landing', CAST(count(*) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM step_trainer_landing)),
       CAST(count(*) AS BIGINT)
         - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM step_trainer_landing))
FROM step_trainer_landing
"""

CURATED_CUSTOMERS_WITHOUT_DEVICE_SQL = (
    """
SELECT CAST(count(*) AS BIGINT) AS curated_rows,
       CAST(count(*) FILTER (WHERE serialnumber IS NULL) AS BIGINT) AS null_serial_rows,
       CAST(count(DISTINCT CASE WHEN serialnumber IS NULL THEN lower(email) END) AS BIGINT) AS null_serial_people
FROM customer_curated
"""
)

UNKNOWN_USER_READINGS_SQL = """
WITH unmatched AS (
  SELECT a."user" FROM accelerometer_landing a
  WHERE a."user" IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM customer_landing c WHERE lower(c.email) = lower(a."user")))
SELECT (SELECT CAST(count(*) AS BIGINT) FROM accelerometer_landing WHERE "user" IS NULL) AS null_user_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM unmatched) AS unmatched_rows,
       (SELECT CAST(count(DISTINCT lower("user")) AS BIGINT) FROM unmatched) AS unmatched_users
"""

READINGS_BEFORE_CONSENT_SQL = (
    """
WITH first_consent AS (
  SELECT lower(email) AS email_l, min(sharewithresearchasofdate) AS first_at
  FROM customer_trusted WHERE email IS NOT NULL GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE a."timestamp" < f.first_at) AS BIGINT) AS before_consent
FROM accelerometer_trusted a LEFT JOIN first_consent f ON f.email_l = lower(a."user")
"""
)

SHARED_DEVICES_SQL = (
    """
SELECT lower(serialnumber) AS serialnumber, CAST(count(DISTINCT lower(email)) AS BIGINT) AS owners
FROM customer_curated
WHERE email IS NOT NULL AND serialnumber IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT lower(email)) >= 2
"""
)

EMAIL_SPELLING_VARIANTS_SQL = """
SELECT lower(email) AS email, CAST(count(DISTINCT email) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM customer_landing
WHERE email IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT email) >= 2
"""

CUSTOMER_VERSIONS_SQL = """
WITH versions AS (
  SELECT customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate,
         shareWithResearchAsOfDate, shareWithPublicAsOfDate, shareWithFriendsAsOfDate, count(*) AS n
  FROM customer_landing WHERE email IS NOT NULL
  GROUP BY ALL)
SELECT lower(email) AS email, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN shareWithResearchAsOfDate IS NOT NULL THEN n ELSE 0 END) AS BIGINT) AS consenting_rows
FROM versions
GROUP BY 1
HAVING count(*) >= 2
"""

WITHDRAWN_CONSENT_RESIDUE_SQL = (
    """
WITH people AS (
  SELECT lower(email) AS email_l,
         max(lastUpdateDate) AS latest_at,
         count(*) FILTER (WHERE shareWithResearchAsOfDate IS NOT NULL) AS consenting_rows
  FROM customer_landing WHERE email IS NOT NULL GROUP BY 1),
latest_consent AS (
  SELECT p.email_l, count(*) FILTER (WHERE c.shareWithResearchAsOfDate IS NOT NULL) AS latest_consenting
  FROM people p JOIN customer_landing c
    ON lower(c.email) = p.email_l AND c.lastUpdateDate = p.latest_at
  GROUP BY 1)
SELECT p.email_l AS email, CAST(p.consenting_rows AS BIGINT) AS consenting_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM accelerometer_trusted a WHERE lower(a."user") = p.email_l)
         AS trusted_readings
FROM people p JOIN latest_consent l ON l.email_l = p.email_l
WHERE p.latest_at IS NOT NULL AND l.latest_consenting = 0 AND p.consenting_rows > 0
"""
)

ML_ROWS_PER_PERSON_SQL = (
    """
SELECT "user", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT "timestamp") AS BIGINT) AS distinct_instants,
       CAST(count(DISTINCT serialnumber) AS BIGINT) AS devices
FROM machine_learning_curated GROUP BY 1
"""
)

ML_ROW_MULTIPLICITY_SQL = (
    """
WITH copies AS (SELECT *, count(*) AS n FROM machine_learning_curated GROUP BY ALL)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(coalesce(max(n), 0) AS BIGINT) AS max_copies,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_rows
FROM copies
"""
)

UNPAIRED_READINGS_SQL = (
    """
SELECT 'step_trainer_trusted' AS table_name, CAST(count(*) AS BIGINT) AS unpaired_rows
FROM step_trainer_trusted s
WHERE NOT EXISTS (SELECT 1 FROM machine_learning_curated m
                  WHERE m.serialnumber = lower(s.serialnumber) AND m.sensorreadingtime = s.sensorreadingtime)
UNION ALL
SELECT 'accelerometer_trusted', CAST(count(*) AS BIGINT)
FROM accelerometer_trusted a
WHERE NOT EXISTS (SELECT 1 FROM machine_learning_curated m
                  WHERE m."user" = lower(a."user") AND m."timestamp" = a."timestamp")
"""
)
