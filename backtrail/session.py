"""Spark session setup, library configuration and shared scratch storage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.backtrail.broadcastBytes"
SLICE_ROWS = "spark.backtrail.sliceRows"
RETAINED_VERSIONS = "spark.backtrail.keptVersions"
KEEP_WORKING_DATA = "spark.backtrail.keepWorkingData"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the user count, so keep it on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def build_session(
    app_name: str = "backtrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with recommended settings. The library also runs on any other session.

    SQL settings supplied by the cluster, ``spark-submit`` or ``settings`` are not overridden.
    """
    config = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    defaults = dict(_SQL_DEFAULTS)
    if _is_local_mode(spark):
        defaults[_SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    for key in defaults.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, defaults[key])
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the measured size in bytes below which a table or partition may be held in memory."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def allows_broadcasts(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a user's history is split across multiple tasks."""
    return int(spark.conf.get(SLICE_ROWS, "50000"))


def retained_versions(spark: SparkSession) -> int:
    """Return the number of batches for which superseded table files are retained for slow readers."""
    return int(spark.conf.get(RETAINED_VERSIONS, "60"))


def keeps_working_data(spark: SparkSession) -> bool:
    """Return whether intermediate tables and staged outputs are retained for debugging."""
    return spark.conf.get(KEEP_WORKING_DATA, "false").lower() == "true"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="backtrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/backtrail/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    # toDF gives the columns new expression IDs. Without adaptive query execution, Spark cannot
    # join a checkpoint to a DataFrame that shares its IDs.
    return df.toDF(*df.columns).checkpoint()


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library root to ``PYTHONPATH`` for workers that share the driver's file system.

    Other workers need the library installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).absolute().parents[1])
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
