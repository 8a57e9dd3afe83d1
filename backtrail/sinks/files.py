"""File output utilities for any file system that Spark can write to."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from backtrail.session import keeps_working_data, get_shared_dir


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``. PySpark has no API to list or move files."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local or mounted disk rather than HDFS or an object store."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_size_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


class UniquePath:
    """A randomly named path under a parent directory, so a run only ever deletes its own data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._spark = spark

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def working_folder(
    spark: SparkSession, name: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary path under ``parent``, which defaults to the shared directory.

    The path is deleted on exit unless ``KEEP_WORKING_DATA`` is enabled.
    """
    temp_dir = UniquePath(
        spark, parent or f"{get_shared_dir(spark).rstrip('/')}/backtrail", f"{name}-"
    )
    try:
        yield temp_dir.path
    finally:
        if not keeps_working_data(spark):
            temp_dir.remove()


@contextmanager
def drafts_for(
    spark: SparkSession, output_dir: str, *names: str
) -> Iterator[list[str]]:
    """Yield a staging path for each of ``names`` and publish them to ``output_dir`` on success.

    Staging keeps an interrupted job from leaving partial output that would block a rerun.
    """
    require_absent(spark, *(f"{output_dir}/{name}" for name in names))
    with working_folder(spark, "draft", output_dir) as staging_dir:
        yield [f"{staging_dir}/{name}" for name in names]
        for name in list_names(spark, staging_dir):
            publish(spark, f"{staging_dir}/{name}", f"{output_dir}/{name}")


def publish_in_order(spark: SparkSession, staging_dir: str, folder: str) -> None:
    """Publish a staged table's part files in order, with increasing modification times.

    The file stream source orders files by modification time, not by name.
    """
    now_ms = round(time.time() * 1000)
    part_files = [
        name for name in list_names(spark, staging_dir) if name.startswith("part-")
    ]
    for index, name in enumerate(
        sorted(part_files, key=lambda name: int(name.split("-")[1]))
    ):
        fs, hadoop_path = _get_fs_and_path(spark, f"{staging_dir}/{name}")
        fs.setTimes(hadoop_path, now_ms + index, -1)
        publish(spark, f"{staging_dir}/{name}", f"{folder}/{name}")


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move a staged file or directory to its final path, which must not already exist."""
    require_absent(spark, path)
    (fs, source), (_, target) = _get_fs_and_path(spark, staging_path), _get_fs_and_path(
        spark, path
    )
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"could not move {staging_path} to {path}")


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Atomically write a small JSON file to a new path."""
    staging_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value).encode())
    publish(spark, staging_path, path)


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def pin_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Persist a table's settings on first use and raise if later calls pass different ones."""
    path = f"{folder}/_settings.json"
    if not exists(spark, path):
        write_json(spark, path, settings)
    elif (stored_settings := read_json(spark, path)) != json.loads(
        json.dumps(settings)
    ):
        raise ValueError(f"{folder} was built with other settings: {stored_settings}")


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any output path exists, to avoid wasted work and partial output."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def check_file_count(num_files: int | None) -> None:
    if num_files is not None and num_files < 1:
        raise ValueError(
            f"the number of output files must be at least 1, got {num_files}"
        )


def write_table(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    require_absent(spark, path)
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_lines(rows: DataFrame, line: Column | str, path: str) -> None:
    """Write a new directory of text files with one ``line`` per row."""
    require_absent(rows.sparkSession, path)
    rows.select(line).write.text(path)
