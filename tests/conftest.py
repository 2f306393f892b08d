"""Shared fixtures and pytest hooks for running tests concurrently.

Spark jobs on small tables spend most of their time waiting, so a module's independent tests are submitted together
and each reports its own result. Tests that use any fixture not listed here run serially, after the others.
"""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from assayer.session import build_session, setting
from assayer.sources.scratch import get_scratch_root
from tests import untidy
from tests.support import export_tables

READ_ONLY_FIXTURES = {
    "spark",
    "exports",
    "small_dir",
    "medium_dir",
    "untidy_dir",
    "empty_dir",
    "lab",
    "train",
    "test",
}
PRIVATE_FIXTURES = {"tmp_path", "store"}
MAX_CONCURRENT_TESTS = 4


def _parameters(item: pytest.Function) -> dict[str, object]:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _can_run_concurrently(item: pytest.Function) -> bool:
    safe_names = {
        *READ_ONLY_FIXTURES,
        *PRIVATE_FIXTURES,
        *_parameters(item),
        "started",
        "request",
        "tmp_path_factory",
    }
    return "started" in item.fixturenames and set(item.fixturenames) <= safe_names


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=lambda item: (item.path, not _can_run_concurrently(item)))


@pytest.fixture(scope="module", autouse=True)
def started(request, tmp_path_factory) -> Iterator[dict[pytest.Function, Future]]:
    def resolve_arguments(item: pytest.Function) -> dict[str, object]:
        tmp_dir = tmp_path_factory.mktemp("case")
        overrides = {
            "tmp_path": tmp_dir,
            "store": str(tmp_dir / "store"),
            **_parameters(item),
        }
        names = inspect.signature(item.function).parameters
        return {
            name: (
                overrides[name] if name in overrides else request.getfixturevalue(name)
            )
            for name in names
        }

    items = [
        item
        for item in request.session.items
        if item.module is request.module and _can_run_concurrently(item)
    ]
    # Resolve all fixtures first: starting the JVM forks, which can deadlock a test during a matrix multiplication.
    kwargs_by_item = {item: resolve_arguments(item) for item in items}
    with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
        yield {
            item: pool.submit(item.function, **kwargs)
            for item, kwargs in kwargs_by_item.items()
        }
        pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if not _can_run_concurrently(pyfuncitem):
        return None
    pyfuncitem.funcargs["started"][pyfuncitem].result()
    return True


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    jvm_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    # As on a cluster, workers cannot import the package from their working directory.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    session = build_session("local[*]", spark_conf | jvm_conf)
    session.sparkContext.setLogLevel("ERROR")
    get_scratch_root(session)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session settings for the rest of the test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


@pytest.fixture
def many_slices(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so small tables shuffle like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return export_tables(tmp_path_factory.mktemp("untidy"), **untidy.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return export_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def exports(medium_dir: str, untidy_dir: str, empty_dir: str) -> dict[str, str]:
    return {"medium": medium_dir, "untidy": untidy_dir, "empty": empty_dir}


@pytest.fixture
def store(tmp_path: Path) -> str:
    return str(tmp_path / "store")
