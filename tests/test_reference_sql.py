"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from riderisk.plans import JOBS, REFERENCE_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(JOBS[name](spark, folder), folder, REFERENCE_SQL[name])
