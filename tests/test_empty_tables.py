"""Every job runs on empty tables (the right schemas, no rows) without failing."""

from __future__ import annotations

import pytest

from riderisk.plans import JOBS
from tests.tables import write_tables


@pytest.fixture(scope="module")
def empty_folder(spark):
    return write_tables(spark, {"trips": [], "crashes": [], "crash_vehicles": [], "late_crashes": []})


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty_folder, name):
    df = JOBS[name](spark, empty_folder)
    df.collect()
