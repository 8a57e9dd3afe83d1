from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from backtrail.session import (
    CHECKPOINT_DIR,
    SLICE_ROWS,
    changed_settings,
    materialize,
    run_concurrently,
    scratch_path,
    get_shared_dir,
)


def mock_cluster_session(master, settings):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(conf=settings, sparkContext=spark_context)


def test_scratch_paths_use_configured_checkpoint_dir():
    spark = mock_cluster_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared/"})
    first_path = scratch_path(spark, "work")
    second_path = scratch_path(spark, "work")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/backtrail/work-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(mock_cluster_session(master, {}))


def test_materialize_checkpoints_to_shared_dir_and_survives_source_overwrite(
    spark, tmp_path
):
    source = tmp_path / "source.txt"
    source.write_text("kept")
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_checkpoints = set(shared_dir.glob("**/rdd-*"))
    df = materialize(spark.read.text(str(source)))
    source.write_text("lost")
    assert (
        set(shared_dir.glob("**/rdd-*")) > existing_checkpoints
        and df.first().value == "kept"
    )


def test_checkpoint_joins_to_its_source_with_aqe_disabled(spark, odd_lookback):
    events = odd_lookback.events
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        user_counts_df = materialize(events.groupBy("user_id").count())
        assert events.join(user_counts_df, "user_id").count() == events.count()


def test_settings_are_restored_after_an_error(spark):
    with pytest.raises(KeyError), changed_settings(spark, {SLICE_ROWS: "1"}):
        raise KeyError
    assert spark.conf.get(SLICE_ROWS, None) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
