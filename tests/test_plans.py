"""Plan shape: pruned and filtered scans, no Python UDF, no cartesian product."""

from __future__ import annotations

import os

import pytest

from consentlake import jobs
from consentlake.plans import profiling


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return (
        jobs.read_table(spark, folder, "customer_landing"),
        jobs.read_table(spark, folder, "accelerometer_landing"),
        jobs.read_table(spark, folder, "step_trainer_landing"),
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unknown_users_are_looked_up_once_each(landing):
    """Readings are counted per user below the join, so no task sorts readings."""
    customers, readings, _ = landing
    plan = profiling.unknown_user_readings(readings, customers, broadcast_bytes=-1)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "timestamp" not in plan
