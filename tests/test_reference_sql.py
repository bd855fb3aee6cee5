"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from ticklake.plans import JOBS
from ticklake.plans.oracle import reference_sql

from compare import assert_same_rows, duckdb_frame

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    expected = duckdb_frame(sf001, SQL[name])
    actual = JOBS[name](spark, sf001).toPandas()
    assert_same_rows(actual, expected)
