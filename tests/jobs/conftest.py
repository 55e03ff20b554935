from collections.abc import Callable
from concurrent.futures import Future

import pytest
from pyspark.sql import Row

from tests.jobs.tables import Tables


@pytest.fixture(scope="session")
def tables(data_dir: str) -> Tables:
    return Tables(data_dir)


@pytest.fixture(scope="package")
def started_jobs(
    request: pytest.FixtureRequest, spark, data_dir: str, threads
) -> dict[Callable, Future]:
    """Submit each distinct `job` parameter of the selected tests to the thread pool."""
    callspecs = (getattr(test, "callspec", None) for test in request.session.items)
    jobs = dict.fromkeys(
        callspec.params["job"]
        for callspec in callspecs
        if callspec and "job" in callspec.params
    )
    return {
        job: threads.submit(lambda job=job: job(spark, data_dir).collect())
        for job in jobs
    }


@pytest.fixture
def result(job: Callable, started_jobs: dict[Callable, Future]) -> list[Row]:
    return started_jobs[job].result()
