import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from kerbtime.catalog import get_named_queries
from kerbtime.scratch import delete_scratch_folder
from kerbtime.session import LOCAL_DISK_SETTINGS, build_session
from kerbtime.sources.warehouse import Warehouse
from tests.roughen import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **LOCAL_DISK_SETTINGS,
            "spark.sql.shuffle.partitions": "3",
            # A DST zone that is neither UTC nor the network's own: results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    delete_scratch_folder(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_data(medium_data, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(medium_data, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def query_runs(request, spark, rough_data) -> dict[str, Future]:
    """Run the named queries required by the selected tests, concurrently to save time."""

    def run_query(name: str) -> pa.Table:
        return get_named_queries()[name](spark, rough_data).toArrow()

    names = {
        mark.args[0]
        for test in request.session.items
        for mark in test.iter_markers("query")
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name) for name in sorted(names, reverse=True)
        }


@pytest.fixture
def result(request, query_runs) -> pa.Table:
    """Return the result of the query named in the test's `query` marker on the dirty dataset."""
    return query_runs[request.node.get_closest_marker("query").args[0]].result()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
