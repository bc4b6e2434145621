"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir

import pytest
from pyspark.sql import DataFrame, SparkSession

from bidsieve.plans.scoring import score_contracts
from bidsieve.session import session_builder
from bidsieve.sources.dataset import valid_contracts
from tests.odd_data import write_edge_case_data
from tests.support import LARGE_INPUT_SPARK_CONF, spark_settings

# Test jobs are too short to benefit from large memory pages or the optimizing JIT compiler.
_SMALL_INPUT_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local Spark session with one retry per task and a time zone that observes daylight saving."""
    builder = (
        session_builder("bidsieve tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(map=_SMALL_INPUT_SPARK_CONF)
    )
    # Start in a temp directory so Python workers cannot import the package, as on a cluster without it.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small-input plans", "large-input plans"])
def any_plan(request, spark) -> Iterator[None]:
    """Run a test twice: with the default query plans, then with those for large and skewed inputs."""
    with spark_settings(
        spark, LARGE_INPUT_SPARK_CONF if request.param.startswith("large") else {}
    ):
        yield


@pytest.fixture
def side_by_side(subtests) -> Callable[[Callable[..., None], dict[str, tuple]], None]:
    """Run a check concurrently on named cases, each as a subtest, since small jobs are mostly idle."""

    def run_cases(check: Callable[..., None], cases: dict[str, tuple]) -> None:
        with ThreadPoolExecutor(os.cpu_count()) as pool:
            futures = {name: pool.submit(check, *args) for name, args in cases.items()}
            for name, future in futures.items():
                with subtests.test(name):
                    future.result()

    return run_cases


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to a small dataset of realistic contracts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Path to a dataset of edge-case rows."""
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_data(spark, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def contracts(spark, data_dir) -> DataFrame:
    """Valid contracts from the small dataset."""
    return valid_contracts(spark, data_dir)


@pytest.fixture(scope="session")
def scores(contracts) -> DataFrame:
    """Full scoring output for the ``contracts`` fixture."""
    return score_contracts(contracts)
