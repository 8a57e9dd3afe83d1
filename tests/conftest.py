from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from backtrail.operators.lookback import Lookback
from backtrail.queries.inputs import load_stored_lookback
from backtrail.session import CHECKPOINT_DIR, changed_settings
from tests.build import LARGE_SCALE_CONF
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone far from UTC, to catch results that depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with changed_settings(spark, LARGE_SCALE_CONF):
        yield


def _sample_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_dir, empty=True)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_lookback(spark, odd_dir) -> Lookback:
    return load_stored_lookback(spark, odd_dir)


@pytest.fixture
def scans(monkeypatch) -> list[str]:
    """Record every path passed to ``DataFrameReader.parquet``."""
    scanned_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        scanned_paths.extend(paths)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return scanned_paths


@pytest.fixture
def out(tmp_path) -> str:
    """A path that does not exist yet."""
    return str(tmp_path / "out")
