import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from rillworks import Job, build_session
from tests.support.feeding import Inbox
from tests.support.odd_tables import write_empty_tables, write_edge_case_tables

_MAX_CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone far from UTC, since results must not depend on that setting."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("rillworks-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> Path:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def started_cases():
    with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, started_cases):
    """Run `check(session, **params)` for this case concurrently with the test's other cases.

    Small streaming queries mostly wait, so running them sequentially would leave the cores idle.
    """
    pool, futures = started_cases

    def run(check):
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                session = spark.newSession()
                futures[case.nodeid] = pool.submit(
                    check, session, **case.callspec.params
                )
        futures[request.node.nodeid].result()

    return run


@pytest.fixture
def new_job(spark, tmp_path):
    """A factory for jobs that share an output directory, so each resumes from the previous one."""
    return lambda **options: Job(spark, "test", str(tmp_path / "output"), **options)


@pytest.fixture
def live_job(new_job):
    """A job that runs until stopped and processes new input immediately."""
    return new_job(every=timedelta(0), malformed="skip")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def other_inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "other_inbox")
