"""Tests for upsert tables with atomic commits."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from backtrail.session import RETAINED_VERSIONS, changed_settings
from backtrail.sinks import parts
from backtrail.sinks.parts import UpsertTable
from tests.build import fail_on_read
from tests.compare import assert_same_rows, count_shuffled_rows, rows_of


def make_key_values(spark, rows):
    return spark.createDataFrame(rows, "key int, value int").coalesce(1)


def test_failed_write_leaves_table_unchanged(spark, out):
    table = UpsertTable(spark, out, key=["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(make_key_values(spark, [(1, 10)]), 1)
    with pytest.raises(Exception, match="stopped on purpose"):
        table.upsert(fail_on_read(make_key_values(spark, [(1, 11)])), 2)
    assert table.last_batch() == 1 and rows_of(table.read()) == [(1, 10)]


def test_read_ignores_uncommitted_files(spark, out):
    for batch_id in (1, 2):
        UpsertTable(spark, out).upsert(
            make_key_values(spark, [(1, batch_id)]), batch_id
        )
    Path(out, "versions", "1.json").rename(Path(out, "versions", "1.json.draft"))
    assert rows_of(UpsertTable(spark, out).read()) == [(1, 1)]


@pytest.mark.parametrize("segments", [None, 3])
def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, out, scans, segments
):
    rng, expected = random.Random(1), {}
    for batch_id in range(6, 12):
        segment = segments and col("key") % segments
        table = UpsertTable(spark, out, ["key"], segment, max_layers=2)
        deleted_keys = rng.sample(range(8), 2)
        keys = (
            range(9000 if segments is None else 8)
            if batch_id == 6
            else rng.sample(range(8), 3)
        )
        upserts = {key: range(batch_id, batch_id + 2) for key in keys}
        rows = [(key, value) for key, values in upserts.items() for value in values]
        table.upsert(
            make_key_values(spark, rows),
            batch_id,
            make_key_values(spark, [(key, 0) for key in deleted_keys]),
        )
        expected |= dict.fromkeys(deleted_keys, []) | upserts
        scans.clear()
        assert_same_rows(
            table.read(), [(key, v) for key in expected for v in expected[key]]
        )
        assert len(set(scans)) <= 2 * (segments or 1)
        if batch_id == 6:
            base_layer = scans[0]
    assert (base_layer in scans) == (segments is None)


@pytest.mark.parametrize("threshold", ["-1", "1"], ids=["sieved", "broadcast"])
def test_large_table_read_shuffles_few_unchanged_rows(
    spark, out, as_if_huge, threshold
):
    base_rows = [(key, 0) for key in [None, *range(5000)] for _ in range(2)]
    upserts = [(None, 1), (7, 1), (7, 2), (4000, 1), (6000, 1)]
    table = UpsertTable(spark, out, key=["key"])
    table.upsert(make_key_values(spark, base_rows), 0)
    table.upsert(
        make_key_values(spark, upserts), 1, cleared=make_key_values(spark, [(9, 0)])
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        df = table.read()
        assert_same_rows(
            df, [row for row in base_rows if row[0] not in (7, 9, 4000)] + upserts
        )
        assert count_shuffled_rows(df) < len(base_rows) / 10


def test_upsert_is_idempotent_and_rejects_out_of_order_batches(spark, out):
    table = UpsertTable(spark, out, key=["key"])
    assert table.upsert(make_key_values(spark, [(1, 10)]), 5, mark="first")
    assert not table.upsert(make_key_values(spark, [(1, 11)]), 5, mark="again")
    with pytest.raises(ValueError, match="cannot follow"):
        table.upsert(make_key_values(spark, [(1, 12)]), 4)
    assert rows_of(table.read()) == [(1, 10)] and table.notes() == {"mark": "first"}


def test_writer_skips_version_listing_and_deletes_only_its_own_expired_dirs(
    spark, out, monkeypatch
):
    UpsertTable(spark, out, key=["key"]).upsert(make_key_values(spark, [(1, 0)]), 0)
    (previous_run_dir,) = Path(out, "data").iterdir()
    table = UpsertTable(spark, out, ["key"], max_layers=1)
    listed_paths = []
    list_names = parts.list_names
    monkeypatch.setattr(
        parts,
        "list_names",
        lambda *args: listed_paths.append(args[1]) or list_names(*args),
    )
    with changed_settings(spark, {RETAINED_VERSIONS: "1"}):
        for batch_id in (1, 2, 3):
            snapshot_df = table.read()
            listed_paths.clear()
            table.upsert(make_key_values(spark, [(1, batch_id)]), batch_id)
    assert f"{out}/versions" not in listed_paths and len(listed_paths) == 2
    assert rows_of(snapshot_df) == [(1, 2)] and rows_of(table.read()) == [(1, 3)]
    assert previous_run_dir.exists() and len(list(Path(out, "data").iterdir())) == 3
