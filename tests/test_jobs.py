"""Check every job against its SQL or brute-force reference implementation on three datasets.

Query planning dominates the runtime on small tables, so several jobs run concurrently,
each in its own Spark session.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from edgewise.plans.skew import HOT_ROWS_SETTING
from edgewise.session import scoped_settings
from tests.verify import JOBS, assert_job_output

SETTINGS = {
    "sample": {},
    # Lower the hot-key threshold so that these small tables exercise the skew-handling code paths.
    "odd": {HOT_ROWS_SETTING: 6, "spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}
JOBS_DOC_PATH = Path(__file__).parents[1] / "docs" / "jobs.md"


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, empty_dir):
    return {"sample": data_dir / "sf0.001", "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Submit the job for each selected test and yield futures keyed by (job name, dataset)."""

    def run_job(name, dataset):
        session = spark.newSession()
        with scoped_settings(session, SETTINGS[dataset]):
            result_df = JOBS[name](session, str(folders[dataset]))
            return result_df, result_df.collect()

    tests = (item for item in request.session.items if item.module is request.module)
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", JOBS)
def test_job(runs, folders, name, tables):
    result_df, rows = runs[name, tables].result()
    assert_job_output(name, result_df.columns, rows, folders[tables])
    assert rows or tables != "sample"
    documented_schema = re.search(
        rf"### `{name}`.*?Returns `(.*?)`", JOBS_DOC_PATH.read_text(), re.DOTALL
    )[1]
    assert documented_schema == ", ".join(map(" ".join, result_df.dtypes))
