"""Test warehouse commits, upserts and scratch storage."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from peerlake import Warehouse, read_tables
from peerlake.runtime.files import TemporaryFolder
from peerlake.runtime.scratch import materialize, scratch_scope, shared_folder
from peerlake.sources import warehouse as warehouse_module
from peerlake.sources.folders import create_working_copy
from tests.comparing import collect_rows
from tests.datasets import frame

KEY_VALUE_SCHEMA = "key int, value int"


def test_new_warehouse_has_empty_tables_with_expected_schema(warehouse, school):
    checks_df = warehouse.snapshot().checks
    assert checks_df.dtypes == school.checks.dtypes
    assert checks_df.isEmpty()


def test_tables_are_copied_once_and_readable_by_path(spark, warehouse, school):
    warehouse.copy_from(school, ["peers"])
    warehouse.copy_from(school, ["peers", "tasks"])
    tables = read_tables(spark, warehouse.root)
    assert (tables.peers.count(), tables.tasks.count()) == (5, 4)


def test_temporary_copy_reads_unchanged_tables_in_place(
    spark, school, school_dir, tmp_path
):
    temporary_copy = create_working_copy(
        spark, school_dir, changed=["xp"], read=["peers"]
    ).snapshot()
    persistent_copy = create_working_copy(
        spark, school_dir, str(tmp_path), read=["peers"]
    ).snapshot()
    derived_copy = create_working_copy(spark, str(tmp_path), read=["peers"]).snapshot()
    assert temporary_copy.peers.inputFiles() == school.peers.inputFiles()
    assert all(temporary_copy.root in file for file in temporary_copy.xp.inputFiles())
    assert all(str(tmp_path) in file for file in persistent_copy.peers.inputFiles())
    for tables in (temporary_copy, persistent_copy, derived_copy):
        assert sorted(collect_rows(tables.peers)) == sorted(collect_rows(school.peers))


def test_linked_table_accepts_writes_without_modifying_source(
    spark, school, school_dir, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PARTS", 2)
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_SETS", 1)
    original = sorted(collect_rows(school.peers))
    warehouse = create_working_copy(spark, school_dir, read=["peers"])
    expected = dict(original)
    batches = [["x"], ["y"], ["z"], ["ann"], ["ann", "x"], [*expected, "x", "y", "z"]]
    for day, names in enumerate(batches, start=1):
        updates = dict.fromkeys(names, date(2001, 1, day))
        updates_df = frame(
            spark, "nickname string, birthday date", list(updates.items())
        )
        assert set(school.peers.inputFiles()) <= set(
            warehouse.snapshot().peers.inputFiles()
        )
        with warehouse.transaction() as transaction:
            if updates.keys() & expected.keys():
                transaction.upsert("peers", updates_df, ["nickname"])
            else:
                transaction.append("peers", updates_df)
        expected |= updates
        assert sorted(collect_rows(warehouse.snapshot().peers)) == sorted(
            expected.items()
        )
    assert set(school.peers.inputFiles()).isdisjoint(
        warehouse.snapshot().peers.inputFiles()
    )
    assert sorted(collect_rows(read_tables(spark, school_dir).peers)) == original


def test_failed_write_aborts_entire_transaction(warehouse, school):
    with pytest.raises(
        Exception, match="broken"
    ), warehouse.transaction() as transaction:
        transaction.append("peers", school.peers)
        transaction.append("tasks", school.tasks.where("raise_error('broken') IS NULL"))
    assert warehouse.snapshot().peers.isEmpty()


def test_snapshot_is_isolated_from_later_commits(warehouse, school):
    warehouse.copy_from(school, ["peers"])
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        transaction.overwrite("peers", transaction.peers.where("nickname = 'ann'"))
    assert (old_snapshot.peers.count(), warehouse.snapshot().peers.count()) == (5, 1)
    (superseded_dir,) = warehouse.unused_folders()
    assert all(superseded_dir in file for file in old_snapshot.peers.inputFiles())


def test_commit_on_stale_version_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_transaction:
        stale_transaction.marks["slow"] = 1
        with warehouse.transaction() as concurrent_transaction:
            concurrent_transaction.marks["fast"] = 1
    assert warehouse.snapshot().marks == {"fast": 1}


def test_compaction_and_rewrites_preserve_upserts_and_deletes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_SETS", 2)
    rng, expected = random.Random(0), {}
    for batch_size in (12, 2, 2, 2, 0, 9, 9, 3):
        rows = [(key, rng.randint(-2, 9)) for key in rng.sample(range(14), batch_size)]
        with warehouse.transaction() as transaction:
            transaction.upsert(
                "pairs", frame(spark, KEY_VALUE_SCHEMA, rows), ["key"], keep="value > 0"
            )
        expected = {
            key: value for key, value in (expected | dict(rows)).items() if value > 0
        }
        assert sorted(collect_rows(warehouse.snapshot()["pairs"])) == sorted(
            expected.items()
        )


def test_small_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PARTS", 4)
    for key in range(7):
        with warehouse.transaction() as transaction:
            transaction.append("pairs", frame(spark, KEY_VALUE_SCHEMA, [(key, 0)]))
    pairs_df = warehouse.snapshot()["pairs"]
    assert sorted(collect_rows(pairs_df)) == [(key, 0) for key in range(7)]
    assert len({Path(file).parent for file in pairs_df.inputFiles()}) <= 4


def test_deleted_key_can_be_appended_again(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append("pairs", frame(spark, KEY_VALUE_SCHEMA, [(1, 1), (2, 2)]))
    with warehouse.transaction() as transaction:
        transaction.upsert(
            "pairs", frame(spark, KEY_VALUE_SCHEMA, [(1, 1)]), ["key"], keep="false"
        )
    with warehouse.transaction() as transaction:
        transaction.append("pairs", frame(spark, KEY_VALUE_SCHEMA, [(1, 5)]))
    assert sorted(collect_rows(warehouse.snapshot()["pairs"])) == [(1, 5), (2, 2)]


def test_increments_accumulate_across_compactions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PARTS", 4)
    for amount in range(6):
        with warehouse.transaction() as transaction:
            transaction.increment(
                "pairs", frame(spark, KEY_VALUE_SCHEMA, [(amount % 2, amount)]), ["key"]
            )
    assert sorted(collect_rows(warehouse.snapshot()["pairs"])) == [(0, 6), (1, 9)]


def test_commit_is_durable_when_writer_crashes_before_finalizing(
    spark, warehouse, school, monkeypatch
):
    monkeypatch.setattr(
        warehouse, "_finish_commit", Mock(side_effect=OSError("power cut"))
    )
    with pytest.raises(OSError, match="power cut"):
        warehouse.copy_from(school, ["peers"])
    snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert snapshot.peers.count() == snapshot.appended_since("peers", 0).count() == 5


def test_snapshot_resolves_latest_version(spark, warehouse):
    for version in range(1, 40):
        with warehouse.transaction():
            pass
        assert Warehouse(spark, warehouse.root).snapshot().version == version


def test_scratch_tables_remain_in_checkpoint_dir_until_scope_exits(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_release_rejects_unallocated_path(spark, tmp_path):
    with pytest.raises(KeyError):
        TemporaryFolder(spark, str(tmp_path)).release(str(tmp_path))
    assert tmp_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = Mock(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
