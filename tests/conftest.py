import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kilowatch.session import session_builder
from tests import archives
from tests.sites import Site


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        session_builder("kilowatch-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def hostile_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast joins and ANSI mode disabled, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return archives.write_dirty_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def site(spark, tmp_path) -> Site:
    return Site(spark, tmp_path)


@pytest.fixture(scope="module")
def ahead(request) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Yield a function that submits ``check(**params)`` to a thread pool for each selected case in the module.

    Queries on small tables mostly wait on Spark, so concurrency makes the suite several times faster.
    """
    with ThreadPoolExecutor(5) as pool:

        def submit_checks(check: Callable) -> dict[str, Future]:
            cases = [
                item
                for item in request.session.items
                if item.module is request.module and "outcomes" in item.fixturenames
            ]
            return {
                item.nodeid: pool.submit(check, **item.callspec.params)
                for item in cases
            }

        yield submit_checks
        pool.shutdown(cancel_futures=True)
