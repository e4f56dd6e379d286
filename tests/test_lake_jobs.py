from unittest.mock import patch

import pytest

from stationflow import schemas
from stationflow.jobs import lake as upkeep
from stationflow.jobs import retention
from stationflow.storage import scratch
from stationflow.storage.workspace import Workspace
from tests.support import (
    assert_same_rows,
    crash_after_moves,
    crash_inside_move,
    list_data_files,
    create_df,
    build_lake_row,
    build_message_log,
    timestamp_at,
    snapshot,
)

SECONDS_PER_HOUR = 3_600


def _list_partition_files(lake, hh):
    return {file for file in list_data_files(lake.folder) if f"hh={hh}" in file}


@pytest.fixture
def fragmented(spark, workspace):
    """Return a lake with three hourly partitions of four files each, along with its rows."""
    rows = [
        build_lake_row("A", hour * SECONDS_PER_HOUR + i // 2, i // 2)
        for hour in range(3)
        for i in range(8)
    ]
    lake = workspace.lake()
    writer = (
        create_df(spark, schemas.RENT_HISTORY, rows)
        .coalesce(1)
        .write.option("maxRecordsPerFile", 2)
    )
    writer.partitionBy("ymd", "hh").parquet(lake.folder.path)
    return lake, rows


def test_compaction_rewrites_only_closed_partitions_and_is_idempotent(fragmented):
    lake, rows = fragmented
    open_partition_files = _list_partition_files(lake, "10")
    expected = [
        ("20250310", "08", True, 4, 1),
        ("20250310", "09", True, 4, 1),
        ("20250310", "10", False, 4, 4),
    ]
    assert_same_rows(upkeep.compact(lake), expected)
    assert_same_rows(lake.read(), rows)
    assert _list_partition_files(lake, "10") == open_partition_files

    files = list_data_files(lake.folder)
    upkeep.compact(lake)
    assert list_data_files(lake.folder) == files


def test_partitions_with_large_files_are_compacted_only_once(fragmented):
    lake, rows = fragmented
    closed_partitions = (
        upkeep.compact(lake, target_file_bytes=100).filter("is_closed").collect()
    )
    assert len(closed_partitions) == 2 and all(
        1 <= row.files_after < row.files_before for row in closed_partitions
    )
    files = list_data_files(lake.folder)
    upkeep.compact(lake, target_file_bytes=100)
    assert list_data_files(lake.folder) == files
    assert_same_rows(lake.read(), rows)


@pytest.mark.parametrize(
    "crash, moves",
    [(crash_after_moves, n) for n in (0, 2, 3, 6)]
    + [(crash_inside_move, n) for n in (2, 5, 7)],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    fragmented, crash, moves
):
    lake, rows = fragmented
    with crash(moves):
        upkeep.compact(lake)
    assert_same_rows(lake.read(), rows)
    if moves:
        with pytest.raises(RuntimeError, match="rewrite"):
            lake.refresh()

    upkeep.compact(lake)
    assert_same_rows(lake.read(), rows)
    assert len(list_data_files(lake.folder)) == 6


def test_compaction_fails_until_interrupted_append_completes(spark, fragmented):
    lake, rows = fragmented
    late_rows = [build_lake_row("B", 0, 1), build_lake_row("B", SECONDS_PER_HOUR, 1)]
    with crash_after_moves(3):
        lake.append(create_df(spark, schemas.RENT_HISTORY, late_rows), "late")
    with pytest.raises(RuntimeError, match="delivery late"):
        upkeep.compact(lake)
    lake.append(create_df(spark, schemas.RENT_HISTORY, late_rows), "late")
    upkeep.compact(lake)
    assert_same_rows(lake.read(), rows + late_rows)


def test_backfill_preserves_older_rows_in_overlapping_partition(
    spark, workspace, caplog
):
    lake = workspace.lake()
    older_rows = [
        build_lake_row("A", 5, 3),
        build_lake_row("A", 5, 3),
        build_lake_row("A", 100, 9),
        build_lake_row("B", 115, 1),
    ]
    lake.append(
        create_df(
            spark, schemas.RENT_HISTORY, [*older_rows, build_lake_row("A", 115, 8)]
        ),
        "history",
    )
    upkeep.backfill(
        lake,
        create_df(
            spark,
            schemas.MESSAGES,
            build_message_log([snapshot("A", 100, 9), snapshot("A", 115, -(2**31))]),
        ),
    )
    assert_same_rows(
        lake.read(), [*older_rows, build_lake_row("A", 115, -(2**31), rents=2**31 - 1)]
    )
    assert "1 changes reach the largest value" in caplog.text


def test_expired_days_are_not_double_counted_before_file_deletion(spark, workspace):
    rows = [
        build_lake_row("A", day * 24 * SECONDS_PER_HOUR, count, rents=1)
        for day in (0, 1, 2, 8)
        for count in (4, 4, None)
    ]
    lake = workspace.lake()
    lake.append(create_df(spark, schemas.RENT_HISTORY, rows), "history")
    files = list_data_files(lake.folder)

    def assert_tiers(*tiers):
        days = ["20250310", "20250311", "20250312", "20250318"]
        expected = [
            ("A", day, "08", tier, 3, 3, 0, 8, 2)
            for day, tier in zip(days, tiers, strict=True)
        ]
        assert_same_rows(retention.hourly_history(workspace), expected)

    with crash_after_moves(0):
        retention.expire_days(workspace)
    assert_tiers("lake", "lake", "lake", "lake")
    retention.expire_days(workspace, kept_days=8)
    for _ in range(2):
        assert [path[-8:] for path in retention.expire_days(workspace)] == [
            "20250310",
            "20250311",
        ]
        assert_tiers("archive", "archive", "lake", "lake")
    assert list_data_files(lake.folder) == files
    assert_same_rows(lake.entry.read(), rows[6:])

    lake.append(create_df(spark, schemas.RENT_HISTORY, rows[:1]), "late")
    assert [path[-8:] for path in retention.expire_days(workspace)] == ["20250311"]


def test_expired_files_are_deleted_immediately_in_scratch_workspace(spark):
    workspace = Workspace.scratch(spark)
    rows = [build_lake_row("A", day * 24 * SECONDS_PER_HOUR, 1) for day in (0, 7)]
    workspace.lake().append(create_df(spark, schemas.RENT_HISTORY, rows), "history")
    assert retention.expire_days(workspace) == []
    assert_same_rows(workspace.lake().read(), rows[1:])


def test_backfill_rerun_overwrites_only_affected_partitions(spark, workspace):
    lake = workspace.lake()
    older_row = build_lake_row("A", -SECONDS_PER_HOUR, 3)
    lake.append(create_df(spark, schemas.RENT_HISTORY, [older_row]), "history")
    for count in (5, 4):
        upkeep.backfill(
            lake,
            create_df(
                spark,
                schemas.MESSAGES,
                build_message_log([snapshot("A", 0, 9), snapshot("A", 15, count)]),
            ),
        )
    assert_same_rows(lake.read(), [older_row, build_lake_row("A", 15, 4, rents=5)])


def test_repair_upserts_only_into_changed_partitions(spark, workspace):
    lake = workspace.lake()
    lake_only_row = build_lake_row("old", 10, 1)
    unchanged_row = build_lake_row("A", SECONDS_PER_HOUR, 5)
    lake.append(
        create_df(
            spark,
            schemas.RENT_HISTORY,
            [
                lake_only_row,
                build_lake_row("A", SECONDS_PER_HOUR - 100, 5, rents=4),
                unchanged_row,
            ],
        ),
        "stream",
    )
    polls = [
        (SECONDS_PER_HOUR - 300, 9),
        (SECONDS_PER_HOUR - 100, 5),
        (SECONDS_PER_HOUR, 5),
        (SECONDS_PER_HOUR - 200, 2),
    ]
    messages_df = create_df(
        spark,
        schemas.MESSAGES,
        build_message_log([snapshot("A", *poll) for poll in polls]),
    )
    unchanged_files = _list_partition_files(lake, "09")

    expected_changes = [
        (
            "A",
            timestamp_at(SECONDS_PER_HOUR - 200),
            "insert",
            None,
            None,
            None,
            7,
            0,
            2,
        ),
        ("A", timestamp_at(SECONDS_PER_HOUR - 100), "update", 4, 0, 5, 0, 3, 5),
    ]
    assert_same_rows(upkeep.repair(lake, messages_df), expected_changes)
    repaired_rows = [
        build_lake_row("A", SECONDS_PER_HOUR - 200, 2, rents=7),
        build_lake_row("A", SECONDS_PER_HOUR - 100, 5, returns=3),
    ]
    assert_same_rows(lake.read(), [lake_only_row, unchanged_row, *repaired_rows])
    assert _list_partition_files(lake, "09") == unchanged_files
    assert upkeep.repair(lake, messages_df).isEmpty()


def test_repair_materializes_only_changed_rows(spark, workspace):
    lake, times = workspace.lake(), range(0, 300, 15)
    lake.append(
        create_df(
            spark,
            schemas.RENT_HISTORY,
            [build_lake_row("A", time, 5) for time in times[1:-1]],
        ),
        "stream",
    )
    messages_df = create_df(
        spark,
        schemas.MESSAGES,
        build_message_log([snapshot("A", time, 5) for time in times]),
    )
    with patch.object(scratch, "_store", wraps=scratch._store) as store_spy:
        changes_df = upkeep.repair(lake, messages_df)
    assert_same_rows(
        changes_df,
        [("A", timestamp_at(times[-1]), "insert", None, None, None, 0, 0, 5)],
    )
    assert (
        max(
            spark.read.parquet(call.args[1].path).count()
            for call in store_spy.call_args_list
        )
        == 1
    )


def test_repair_compares_all_days_when_max_gap_spans_days(spark, workspace):
    lake = workspace.lake()
    times = range(0, 9 * 24 * SECONDS_PER_HOUR, 24 * SECONDS_PER_HOUR)
    lake.append(
        create_df(
            spark,
            schemas.RENT_HISTORY,
            [build_lake_row("A", time, 5) for time in times[1:]],
        ),
        "stream",
    )
    messages_df = create_df(
        spark,
        schemas.MESSAGES,
        build_message_log([snapshot("A", time, 5) for time in times]),
    )
    assert upkeep.repair(lake, messages_df, max_gap_s=100 * SECONDS_PER_HOUR).isEmpty()


def test_repair_handles_nulls_duplicates_and_invalid_messages(spark, workspace):
    lake = workspace.lake()
    seconds_per_day = 24 * SECONDS_PER_HOUR
    unchanged_rows = [
        build_lake_row("A", 15, None),
        build_lake_row("A", 15, None),
        build_lake_row(None, 30, 1),
        build_lake_row("A", -seconds_per_day, 7),
    ]
    lake.append(
        create_df(
            spark,
            schemas.RENT_HISTORY,
            [*unchanged_rows, build_lake_row("A", 30, 2), build_lake_row("A", 30, 3)],
        ),
        "stream",
    )
    assert upkeep.repair(lake, create_df(spark, schemas.MESSAGES, [])).isEmpty()

    polls = [
        ("A", 0, 9),
        ("A", 15, None),
        ("A", 30, 4),
        (None, 600, 1),
        ("A", 1_100, 6),
    ]
    other_day_polls = [
        ("A", -seconds_per_day, 1),
        (None, 15 - seconds_per_day, 1),
        (None, seconds_per_day, 1),
    ]
    # The malformed keys are synthetic test data.
    message_log = build_message_log(
        [snapshot(*poll) for poll in polls + other_day_polls]
        + [(None, None), (b"{cut", b"")]
    )
    with patch.object(lake, "read", wraps=lake.read) as read_spy:
        changes_df = upkeep.repair(
            lake, create_df(spark, schemas.MESSAGES, message_log + message_log)
        )
    read_spy.assert_called_once_with(["20250310"])
    assert_same_rows(
        changes_df,
        [
            ("A", timestamp_at(30), "update", 0, 0, 3, 5, 0, 4),
            ("A", timestamp_at(1_100), "insert", None, None, None, 0, 2, 6),
        ],
    )
    assert_same_rows(
        lake.read(),
        [
            *unchanged_rows,
            build_lake_row("A", 30, 4, rents=5),
            build_lake_row("A", 1_100, 6, returns=2),
        ],
    )
