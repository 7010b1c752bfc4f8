"""Verify job output against a reference SQL query or brute-force implementation."""

import sys

from edgewise.cli import discover_jobs
from tests import brute_force
from tests.helpers import assert_same_rows, connect_duckdb

JOBS = discover_jobs()


def assert_job_output(job_name, columns, rows, data_dir):
    """Assert that `rows` match the job's expected output for the tables in `data_dir`."""
    reference_sql = getattr(
        sys.modules[JOBS[job_name].__module__], f"{job_name.upper()}_SQL", None
    )
    if reference_sql:
        expected = connect_duckdb(data_dir).sql(reference_sql)
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
    elif hasattr(brute_force, job_name):
        assert_same_rows(
            rows, getattr(brute_force, job_name)(brute_force.ReferenceData(data_dir))
        )
    else:
        getattr(brute_force, f"check_{job_name}")(
            brute_force.ReferenceData(data_dir), rows
        )


def run_and_verify(spark, job_name, data_dir):
    result_df = JOBS[job_name](spark, str(data_dir))
    rows = result_df.collect()
    assert_job_output(job_name, result_df.columns, rows, data_dir)
    return rows
