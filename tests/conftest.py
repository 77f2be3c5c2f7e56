from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from docmart.catalog import discover_queries
from docmart.operators import graph, joins
from docmart.session import checkpointed, create_session, session_settings
from docmart.sources import warehouse as warehouse_module
from docmart.sources.warehouse import Warehouse
from docmart.streaming import purchase_tickets
from tests import odd_shop
from tests.helpers import assert_scalable_plan, write_data_folder

# On tiny tables the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A half-hour offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_shop.generate_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@contextmanager
def _force_large_data_paths(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_KEYS", 3)
        patch.setattr(purchase_tickets, "TICKETS_PER_SHARD", 2)
        for name, value in {
            "KEYS_PER_RANGE": 7,
            "RANGES": 3,
            "_FEW_TASKS_BYTES": 0,
        }.items():
            patch.setattr(warehouse_module, name, value)
        for module in (joins, graph):
            patch.setattr(module, "HOT_KEY_ROWS", 4)
        yield


@contextmanager
def _check_all_plans(spark):
    """Check the plan of every DataFrame that is written, checkpointed or collected, including intermediate ones."""

    def with_plan_check(action):
        def wrapper(target, *args, **kwargs):
            assert_scalable_plan(
                target if isinstance(target, DataFrame) else target._df
            )
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        type(spark.range(0)): "checkpoint collect count isEmpty",
        DataFrameWriter: "save parquet",
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names.split():
                patch.setattr(cls, name, with_plan_check(getattr(cls, name)))
        yield


@pytest.fixture
def checked_plans(spark):
    with _check_all_plans(spark):
        yield


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths on small inputs: no broadcast joins, multiple ranges, hot keys and shards."""
    with _force_large_data_paths(spark):
        yield


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def query_runs(request, spark, data_dir, odd_dir) -> dict[str, Future]:
    """Run the queries needed by the selected tests concurrently and return their futures by name.

    The edge-case data (``odd_dir``) uses the large-data code paths. For the other directories, every plan is checked.
    """
    queries = discover_queries()

    def run_query(name: str) -> DataFrame:
        return checkpointed(queries[name](spark, data_dir))

    names = {
        _query_name(test)
        for test in request.session.items
        if "result" in test.fixturenames
    }
    with (_force_large_data_paths if data_dir == odd_dir else _check_all_plans)(
        spark
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(names)}


@pytest.fixture
def result(request, query_runs) -> DataFrame:
    """Return the result on ``data_dir`` of the query given by the test's ``name`` parameter, or else by its name."""
    return query_runs[_query_name(request.node)].result()


def _query_name(test: pytest.Function) -> str:
    return test.callspec.params.get("name") or test.originalname.removeprefix("test_")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
