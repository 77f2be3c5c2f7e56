"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from docmart.sources.files import HadoopFileSystems

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and restarted jobs rerun the same generated code. These two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCK = threading.Lock()
# Maps (session id, config key) to the original value, followed by each active override in the order applied.
_CONF_OVERRIDES: dict[tuple[str, str], dict[object, str | None]] = {}
_CONTEXTS_WITH_PACKAGE: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("docmart").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may overlap and exit in any order."""
    session_id = spark._jsparkSession.sessionUUID()
    override_token = object()

    def apply_latest(name: str) -> None:
        *previous_values, value = _CONF_OVERRIDES[session_id, name].values()
        if not previous_values:
            del _CONF_OVERRIDES[session_id, name]
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

    with _LOCK:
        for name, value in settings.items():
            _CONF_OVERRIDES.setdefault(
                (session_id, name), {None: spark.conf.get(name, None)}
            )[override_token] = value
            apply_latest(name)
    try:
        yield
    finally:
        with _LOCK:
            for name in settings:
                del _CONF_OVERRIDES[session_id, name][override_token]
                apply_latest(name)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session in local mode may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="docmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/docmart-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application."""
    package_dir = Path(__file__).parent
    with _LOCK:
        # A package imported from an archive was submitted with --py-files and is already on the executors.
        if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as zip_file:
            for source_file in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        fs = HadoopFileSystems(spark)
        zip_path = f"{new_work_dir(spark)}.zip"
        fs.create(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.absolute(zip_path))
        _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, **options: str) -> DataFrame:
    """Materialise ``rows`` as Parquet and read them back, giving the optimizer accurate size statistics.

    ``checkpointed`` propagates the optimizer's size estimate instead. In an iterative self-join that
    estimate is squared on every iteration, until computing it takes longer than the job itself.
    """
    work_dir = new_work_dir(rows.sparkSession)
    rows.write.options(**options).parquet(work_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(work_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions, then raises the first failure or returns their results in order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
