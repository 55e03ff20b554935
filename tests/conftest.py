"""Shared Spark session and support for running slow tests concurrently.

On tiny inputs, Spark jobs are dominated by overhead. Tests marked `side_by_side` are therefore submitted
to a thread pool up front, each with its own session, and are awaited when pytest reaches them.
"""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tablegap import build_session
from tests.helpers import PLAN_CONFIGS

_OUTCOME = pytest.StashKey[Future]()


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="folder in TEST_DATA_DIR that the job tests read",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[8]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session", autouse=True)
def threads(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[ThreadPoolExecutor]:
    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            if test.get_closest_marker("side_by_side"):
                test.stash[_OUTCOME] = pool.submit(_run_in_own_session, test, spark)
        yield pool
        pool.shutdown(cancel_futures=True)


@pytest.fixture(autouse=True)
def plan() -> None:
    """Allow `parametrize_plans` to parametrize tests that do not take a `plan` argument."""


def _run_in_own_session(test: pytest.Function, spark: SparkSession) -> None:
    test_args = {"spark": spark.newSession(), **test.callspec.params}
    for name, row_limit in PLAN_CONFIGS[test_args["plan"]].items():
        test_args["spark"].conf.set(f"spark.tablegap.{name}", str(row_limit))
    test.function(
        **{
            name: test_args[name]
            for name in inspect.signature(test.function).parameters
        }
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True
