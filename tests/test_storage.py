"""Tests for sink behaviour under retries, crashes and concurrent writes."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from stationflow import schemas
from stationflow.storage.folders import Folder
from stationflow.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from stationflow.storage.versioned import RETAINED_VERSIONS
from stationflow.storage.workspace import Workspace
from tests.support import (
    assert_same_rows,
    crash_after_moves,
    crash_inside_move,
    list_data_files,
    create_df,
    build_lake_row,
)


def _create_numbers_df(spark, *values):
    return create_df(spark, "n int", [(value,) for value in values])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_its_own_files(spark):
    file_before_scope = materialize(spark.range(3)).inputFiles()[0]
    with scratch_scope():
        file_in_scope = materialize(spark.range(3)).inputFiles()[0]
    file_after_scope = materialize(spark.range(3)).inputFiles()[0]
    assert [
        Folder.at(spark, file).exists()
        for file in (file_before_scope, file_in_scope, file_after_scope)
    ] == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_failed_publish_keeps_previous_version_and_removes_staging_files(
    spark, workspace
):
    table = workspace.table("numbers", "n int")
    table.create(_create_numbers_df(spark, 1), source="first")
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(4).selectExpr("int(1 / (id - 2)) AS n"),
            table.snapshot(),
            source="second",
        )
    assert {file.split("/")[0] for file in list_data_files(table.folder)} == {
        "version-000000000001"
    }
    assert (table.folder / "version-000000000002").names() == []
    assert table.snapshot().notes == {"source": "first"}
    assert_same_rows(table.entry.read(), [(1,)])


def test_publish_from_stale_snapshot_fails(spark, workspace):
    table = workspace.table("numbers", "n int")
    base_snapshot = table.snapshot()
    table.publish(_create_numbers_df(spark, 1), base_snapshot)
    with pytest.raises(FileExistsError):
        table.publish(_create_numbers_df(spark, 2), base_snapshot)
    assert_same_rows(table.read(), [(1,)])


def test_process_prunes_only_its_own_versions(spark, workspace):
    workspace.table("numbers", "n int").create(_create_numbers_df(spark, 0))
    table = Workspace(spark, workspace.root.path, workspace.database).table(
        "numbers", "n int"
    )
    for batch_id in [*range(RETAINED_VERSIONS + 2), RETAINED_VERSIONS + 1]:
        table.apply_batch(batch_id, lambda df: df.selectExpr("n + 1 AS n"))
    stored_versions = {
        int(file.split("/")[0][-2:]) for file in list_data_files(table.folder)
    }
    assert sorted(stored_versions) == [1, *range(4, RETAINED_VERSIONS + 4)]
    assert [int(path[-2:]) for path in workspace.reclaimable()] == [1, 2, 3]
    assert_same_rows(table.entry.read(), [(RETAINED_VERSIONS + 2,)])
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.apply_batch(0, lambda df: df)


def test_orphaned_files_are_never_read_and_can_be_reclaimed(spark, workspace):
    versioned_table = workspace.table("whole", "n int")
    batch_table = workspace.batch_table("growing", "n int")
    versioned_table.create(_create_numbers_df(spark, 1))
    batch_table.write(0, _create_numbers_df(spark, 1))
    orphaned_paths = [
        f"{versioned_table.folder.path}/version-000000000002/attempt=a",
        f"{batch_table.folder.path}/batch=1/attempt=a",
    ]
    _create_numbers_df(spark, 666).write.parquet(orphaned_paths[0])
    _create_numbers_df(spark, 666).write.parquet(f"{orphaned_paths[1]}/settled=true")
    for name in ("whole", "growing"):
        assert_same_rows(workspace.read(name), [(1,)])

    versioned_table.publish(
        _create_numbers_df(spark, 1, 2, 3), versioned_table.snapshot()
    )
    for batch_id in (1, 2):
        batch_table.write(batch_id, _create_numbers_df(spark, batch_id + 1))
    for df in (
        versioned_table.read(),
        versioned_table.entry.read(),
        batch_table.read(),
    ):
        assert_same_rows(df, [(1,), (2,), (3,)])
    assert workspace.reclaimable() == orphaned_paths[:1]


def test_batch_table_returns_settled_rows_and_latest_pending_rows(spark, workspace):
    table = workspace.batch_table("numbers", "n int")
    assert table.read().isEmpty()
    batch_ids = range(RETAINED_VERSIONS + 2)
    for batch_id in batch_ids:
        table.write(
            batch_id,
            _create_numbers_df(spark, batch_id, 100 + batch_id),
            settled=col("n") < 100,
        )
    table.write(batch_ids[-1], _create_numbers_df(spark, 999))
    assert_same_rows(table.read(), [(n,) for n in [*batch_ids, 100 + batch_ids[-1]]])
    assert_same_rows(table.pending_before(len(batch_ids)), [(100 + batch_ids[-1],)])
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.write(0, _create_numbers_df(spark, 0))


@pytest.mark.parametrize("crash", [crash_after_moves, crash_inside_move])
@pytest.mark.parametrize("moves", range(6))
def test_lake_append_is_atomic_on_crash_and_idempotent_on_retry(
    spark, workspace, crash, moves
):
    first_batch = [build_lake_row("A", 0, 1), build_lake_row("A", 0, 1)]
    second_batch = [build_lake_row("B", seconds, 2) for seconds in (0, 3_600, 86_400)]
    lake = workspace.lake()
    lake.append(create_df(spark, schemas.RENT_HISTORY, first_batch), "first")
    with crash(moves):
        lake.append(create_df(spark, schemas.RENT_HISTORY, second_batch), "second")
    assert_same_rows(lake.read(), first_batch)
    for _ in range(2):
        lake.append(create_df(spark, schemas.RENT_HISTORY, second_batch), "second")
    assert_same_rows(lake.read(), first_batch + second_batch)


def test_refresh_registers_new_partitions_and_preserves_leading_zeros(spark, workspace):
    lake = workspace.lake()
    rows = [build_lake_row("A", 0, 1), build_lake_row("A", 86_400, 2)]
    for day_number in (1, 2):
        lake.append(
            create_df(spark, schemas.RENT_HISTORY, [rows[day_number - 1]]),
            f"day-{day_number}",
        )
        lake.refresh()
        assert_same_rows(
            spark.sql(f"SELECT * FROM {lake.entry.name}"), rows[:day_number]
        )
    assert lake.days() == ["20250310", "20250311"]


def test_lake_read_lists_only_requested_day_partitions(spark, workspace):
    lake = workspace.lake()
    rows = [build_lake_row("A", day * 86_400, day) for day in range(3)]
    lake.append(create_df(spark, schemas.RENT_HISTORY, rows), "rows")
    selected_df = lake.read(["20250311", "20990101"])
    assert_same_rows(selected_df, [rows[1]])
    assert len(selected_df.inputFiles()) == 1
    assert lake.read([]).dtypes == selected_df.dtypes


def test_workspace_reads_any_table_by_name(spark, workspace):
    workspace.save("whole", _create_numbers_df(spark, 1))
    workspace.save("whole", _create_numbers_df(spark, 2))
    workspace.batch_table("growing", "n int").write(0, _create_numbers_df(spark))
    assert workspace.table_names() == ["growing", "rent_history", "whole"]
    assert_same_rows(workspace.read("whole"), [(2,)])
    assert workspace.read("growing").dtypes == [("n", "int")]


def test_overwrite_rejects_schema_mismatch(spark, workspace):
    workspace.save("numbers", _create_numbers_df(spark, 1))
    with pytest.raises(ValueError, match="other columns"):
        workspace.save("numbers", spark.range(1))
    assert_same_rows(workspace.read("numbers"), [(1,)])


def test_two_workspaces_cannot_share_a_table_name_in_the_catalog(
    spark, workspace, tmp_path
):
    first_workspace, second_workspace = (
        Workspace(spark, str(tmp_path / name), workspace.database)
        for name in ("a b", "a b2")
    )
    for _ in range(2):
        first_workspace.lake().create()
        first_workspace.save("numbers", _create_numbers_df(spark, 1))
    with pytest.raises(ValueError, match="another database"):
        second_workspace.lake().create()
    with pytest.raises(ValueError, match="another database"):
        second_workspace.save("numbers", _create_numbers_df(spark, 2))
    assert_same_rows(first_workspace.entry("numbers").read(), [(1,)])
