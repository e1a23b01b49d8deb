"""Every job with reference SQL returns what DuckDB computes from the same tables."""

import os

import pytest

from compare import duckdb_rows, mismatches
from shelfwise.plans.catalog import JOBS
from shelfwise.plans.reference_sql import REFERENCE_SQL

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no tables at {base}")
    df = JOBS[name](spark, base)
    names, expected = duckdb_rows(base, REFERENCE_SQL[name])
    assert df.columns == names
    problems = mismatches(df.collect(), expected)
    assert not problems, problems
