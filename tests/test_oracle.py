"""Every query with reference SQL matches DuckDB, bag for bag.

One lakehouse is built per dataset and shared by the checks, which read its
derived tables under their names; the stages themselves are checked against
plain Python in ``test_properties``.
"""

from __future__ import annotations

import os

import pytest

from consentlake import jobs
from consentlake.plans import consent, ingest, profiling, sessions
from consentlake.sources.landing import scan_feed_lines
from consentlake.operators.aggregates import preview
from tests.oracle import assert_same_bag, bag, duck

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    built = jobs.built_zones(spark, folder, "oracle")
    con = duck(folder)
    for name, table in built.items():
        if not name.endswith("_landing"):
            con.register(name, table.toArrow())
    return folder, built, con


def _landing(spark, folder):
    return (
        jobs.read_table(spark, folder, "customer_landing"),
        jobs.read_table(spark, folder, "accelerometer_landing"),
        jobs.read_table(spark, folder, "step_trainer_landing"),
    )


ZONE_QUERIES = {
    "distinct_people_per_zone": (profiling.distinct_people_per_zone, profiling.DISTINCT_PEOPLE_PER_ZONE_SQL),
    "curated_customers_without_device": (
        lambda z: profiling.curated_customers_without_device(z.customer_curated),
        profiling.CURATED_CUSTOMERS_WITHOUT_DEVICE_SQL,
    ),
    "readings_before_consent": (
        lambda z: profiling.readings_before_consent(z.accelerometer_trusted, z.customer_trusted),
        profiling.READINGS_BEFORE_CONSENT_SQL,
    ),
    "shared_devices": (lambda z: profiling.shared_devices(z.customer_curated), profiling.SHARED_DEVICES_SQL),
    "withdrawn_consent_residue": (
        lambda z: profiling.withdrawn_consent_residue(z.customer_landing, z.accelerometer_trusted),
        profiling.WITHDRAWN_CONSENT_RESIDUE_SQL,
    ),
    "ml_rows_per_person": (lambda z: profiling.ml_rows_per_person(z.machine_learning_curated), profiling.ML_ROWS_PER_PERSON_SQL),
    "ml_row_multiplicity": (
        lambda z: profiling.ml_row_multiplicity(z.machine_learning_curated),
        profiling.ML_ROW_MULTIPLICITY_SQL,
    ),
    "unpaired_readings": (
        lambda z: profiling.unpaired_readings(z.step_trainer_trusted, z.accelerometer_trusted, z.machine_learning_curated),
        profiling.UNPAIRED_READINGS_SQL,
    ),
    "consent_timeline": (
        lambda z: consent.consent_timeline(z.customer_landing, z.accelerometer_trusted),
        consent.CONSENT_TIMELINE_SQL,
    ),
    "session_coverage": (
        lambda z: sessions.session_coverage(z.accelerometer_trusted, z.machine_learning_curated),
        sessions.SESSION_COVERAGE_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(ZONE_QUERIES))
def test_zone_query_matches_sql(dataset, name):
    folder, built, con = dataset
    compute, sql = ZONE_QUERIES[name]
    assert_same_bag(compute(built).collect(), con.execute(sql).fetchall())


LANDING_QUERIES = {
    "landing_null_blank_profile": (profiling.landing_null_blank_profile, profiling.LANDING_NULL_BLANK_PROFILE_SQL),
    "duplicate_readings": (lambda c, a, s: profiling.duplicate_readings(a, s), profiling.DUPLICATE_READINGS_SQL),
    "unknown_user_readings": (lambda c, a, s: profiling.unknown_user_readings(a, c), profiling.UNKNOWN_USER_READINGS_SQL),
    "email_spelling_variants": (lambda c, a, s: profiling.email_spelling_variants(c), profiling.EMAIL_SPELLING_VARIANTS_SQL),
    "customer_versions": (lambda c, a, s: profiling.customer_versions(c), profiling.CUSTOMER_VERSIONS_SQL),
    "device_owner_components": (
        lambda c, a, s: profiling.device_owner_components(c),
        profiling.DEVICE_OWNER_COMPONENTS_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(LANDING_QUERIES))
def test_landing_query_matches_sql(spark, dataset, name):
    folder, _, con = dataset
    compute, sql = LANDING_QUERIES[name]
    assert_same_bag(compute(*_landing(spark, folder)).collect(), con.execute(sql).fetchall())


def test_lines_queries_match_sql(spark, dataset, scratch):
    folder, _, con = dataset
    lines = jobs.read_lines(spark, folder)
    assert_same_bag(ingest.corrupt_lines(lines).collect(), con.execute(ingest.LANDING_CORRUPT_LINES_SQL).fetchall())
    assert_same_bag(ingest.type_mismatches(lines).collect(), con.execute(ingest.LANDING_TYPE_MISMATCHES_SQL).fetchall())
    for feed, sql in (
        ("customer", ingest.SCAN_CUSTOMER_LANDING_SQL),
        ("accelerometer", ingest.SCAN_ACCELEROMETER_LANDING_SQL),
        ("step_trainer", ingest.SCAN_STEP_TRAINER_LANDING_SQL),
    ):
        assert_same_bag(scan_feed_lines(lines, feed).collect(), con.execute(sql).fetchall())
    database = "ingest_" + os.path.basename(scratch).replace("-", "_")
    report = ingest.ingest_with_quarantine(lines, os.path.join(scratch, "lake"), database)
    assert_same_bag(report.collect(), con.execute(ingest.LANDING_INGEST_WITH_QUARANTINE_SQL).fetchall())


def test_approximate_counts_within_five_percent(spark, dataset):
    folder, built, _ = dataset
    exact = {r.table_name: r for r in profiling.distinct_people_per_zone(built).collect()}
    for r in profiling.distinct_people_per_zone(built, approximate=True).collect():
        for approx, true in (
            (r.approx_distinct_emails, exact[r.table_name].distinct_emails),
            (r.approx_distinct_serials, exact[r.table_name].distinct_serials),
        ):
            assert (approx is None) == (true is None)
            if true is not None:
                assert abs(approx - true) <= 0.05 * true
    _, a, s = _landing(spark, folder)
    exact_rows = {r.table_name: r.distinct_rows for r in profiling.duplicate_readings(a, s).collect()}
    for r in profiling.approx_distinct_readings(a, s).collect():
        assert abs(r.approx_distinct_rows - exact_rows[r.table_name]) <= 0.05 * exact_rows[r.table_name]


def test_scan_counts_follow_lines(spark, dataset):
    """Every non-blank line of a feed gives one typed row."""
    folder, _, con = dataset
    lines = jobs.read_lines(spark, folder)
    for feed in ("customer", "accelerometer", "step_trainer"):
        want = con.execute(
            f"SELECT count(*) FROM landing_lines WHERE feed = '{feed}' AND NOT regexp_matches(line, '^\\s*$')"
        ).fetchall()[0][0]
        assert scan_feed_lines(lines, feed).count() == want


def test_previews_are_sub_bags(spark, dataset):
    folder, built, _ = dataset
    for name in ("customer_landing", "accelerometer_landing", "step_trainer_landing", "customer_trusted"):
        table = built.table(name)
        rows = bag(preview(table).collect())
        assert sum(rows.values()) == min(25, table.count())
        assert not rows - bag(table.collect())
    assert all(r.sharewithresearchasofdate is not None for r in preview(built.customer_trusted).collect())
