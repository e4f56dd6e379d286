import pytest

from stationflow import schemas
from stationflow.analytics.statistics import with_day_type
from stationflow.jobs import statistics as daily
from stationflow.plans.demand import latest_day_board
from stationflow.plans.statistics import daily_stats_merge
from stationflow.storage.lake import Lake
from tests.support import assert_same_rows, crash_after_moves, create_df, build_lake_row

SECONDS_PER_DAY = 86_400
HOLIDAY_OR_WEEKEND = "HOLIDAY_OR_WEEKEND"
PRIOR_STATS = [
    ("A", "08", "WEEKDAY", 100, 10),
    ("gone", "23", HOLIDAY_OR_WEEKEND, 7, 1),
]


@pytest.fixture
def holidays(spark):
    return create_df(
        spark,
        schemas.HOLIDAY_CALENDAR,
        [("20250311", "Kite Day"), ("20250311", None), ("never", None)],
    )


@pytest.fixture
def prior(spark):
    return create_df(spark, schemas.HOURLY_STATS, PRIOR_STATS)


@pytest.fixture
def filled(spark, workspace):
    """Return a workspace with lake data for Monday to Thursday, including a duplicate poll on Monday."""
    rows = [
        build_lake_row("A", 0, 1),
        build_lake_row("A", 0, 2),
        build_lake_row("A", SECONDS_PER_DAY, 4),
        build_lake_row("A", 2 * SECONDS_PER_DAY, 8),
    ]
    rows += [
        build_lake_row("A", 3 * SECONDS_PER_DAY, 16),
        build_lake_row("B", 3 * SECONDS_PER_DAY, None),
    ]
    workspace.lake().append(create_df(spark, schemas.RENT_HISTORY, rows), "history")
    return workspace


def test_day_types(spark, holidays):
    expected_types = {
        "20250310": "WEEKDAY",
        "20250311": HOLIDAY_OR_WEEKEND,
        "20250315": HOLIDAY_OR_WEEKEND,
        "20250316": HOLIDAY_OR_WEEKEND,
    }
    expected_types |= dict.fromkeys(["never", "20250230", "2025315", None], "WEEKDAY")
    assert_same_rows(
        with_day_type(
            create_df(spark, "ymd string", [(day,) for day in expected_types]), holidays
        ),
        list(expected_types.items()),
    )


def test_merge_latest_day_is_idempotent(filled, holidays, prior):
    assert daily.merge_latest_day(filled, holidays, prior) == ["20250313"]
    assert daily.merge_latest_day(filled, holidays, prior) == []
    assert_same_rows(
        filled.statistics().entry.read(),
        [("A", "08", "WEEKDAY", 116, 11), ("B", "08", "WEEKDAY", 0, 0), PRIOR_STATS[1]],
    )
    assert filled.reclaimable() == []


def test_backfill_completes_partially_merged_day(spark, filled, holidays):
    daily.merge_latest_day(filled, holidays)
    filled.lake().append(
        create_df(
            spark,
            schemas.RENT_HISTORY,
            [build_lake_row("A", 3 * SECONDS_PER_DAY + 60, 32)],
        ),
        "evening",
    )
    assert daily.merge_latest_day(filled, holidays) == []
    filled.lake().append(
        create_df(
            spark, schemas.RENT_HISTORY, [build_lake_row("A", 4 * SECONDS_PER_DAY, 64)]
        ),
        "next-day",
    )
    assert daily.merge_closed_days(filled, holidays) == [
        "20250310",
        "20250311",
        "20250312",
        "20250313",
    ]
    assert daily.merge_closed_days(filled, holidays) == []
    expected = [
        ("A", "08", "WEEKDAY", 59, 5),
        ("A", "08", HOLIDAY_OR_WEEKEND, 4, 1),
        ("B", "08", "WEEKDAY", 0, 0),
    ]
    assert_same_rows(filled.statistics().read(), expected)


def test_only_latest_day_is_loaded_from_unpartitioned_history(
    spark, tiny_dir, monkeypatch
):
    loaded_days, original_append = [], Lake.append
    monkeypatch.setattr(
        Lake,
        "append",
        lambda lake, *args: (
            original_append(lake, *args),
            loaded_days.extend(lake.days()),
        ),
    )
    daily_stats_merge(spark, tiny_dir)
    assert len(loaded_days) == 1


def test_missing_calendar_raises_before_any_write(filled):
    for job in (daily.merge_latest_day, daily.merge_closed_days):
        with pytest.raises(ValueError, match="calendar"):
            job(filled, None)
    assert not filled.statistics().folder.exists()


def test_reclassify_moves_only_merged_contributions_and_is_reversible(
    spark, filled, prior
):
    def create_calendar(*days):
        return create_df(
            spark, schemas.HOLIDAY_CALENDAR, [(f"202503{day}", None) for day in days]
        )

    stats_table = filled.statistics()
    daily.merge_closed_days(filled, create_calendar(), prior)
    daily.restate(stats_table, filled.lake().read(), create_calendar())
    daily.merge_latest_day(filled, create_calendar())
    filled.lake().append(
        create_df(
            spark,
            schemas.RENT_HISTORY,
            [build_lake_row("A", 3 * SECONDS_PER_DAY + 60, 32)],
        ),
        "evening",
    )

    history_df = filled.lake().read()
    corrected_calendar_df = create_calendar(10, 10, 13, 25)
    assert_same_rows(
        daily.reclassify(stats_table, history_df, corrected_calendar_df),
        [("A", "08", 18, 2, 112, 12, 18, 2)],
    )
    version = stats_table.snapshot().number
    assert (
        daily.reclassify(stats_table, history_df, corrected_calendar_df).isEmpty()
        and stats_table.snapshot().number == version
    )
    assert_same_rows(
        daily.reclassify(stats_table, history_df, create_calendar(10)),
        [("A", "08", 16, 1, 128, 13, 2, 1)],
    )
    assert PRIOR_STATS[1] in stats_table.read().collect()


def test_daily_job_and_board_read_only_latest_day_partition(
    filled, holidays, prior, tmp_path, monkeypatch
):
    history_path = tmp_path / "rent_history.parquet"
    filled.lake().read().write.partitionBy("ymd", "hh").parquet(str(history_path))
    prior.write.parquet(str(tmp_path / "prior_hourly_stats.parquet"))
    holidays.write.parquet(str(tmp_path / "holiday_calendar.parquet"))
    # Add a deliberately corrupt file so that any read of the first day fails.
    (history_path / "ymd=20250310" / "hh=08" / "part-junk.parquet").write_text(
        "not Parquet"
    )
    monkeypatch.delattr(Lake, "append")

    expected = [
        ("A", "08", "WEEKDAY", 116, 11),
        ("B", "08", "WEEKDAY", 0, 0),
        PRIOR_STATS[1],
    ]
    assert_same_rows(daily_stats_merge(filled.spark, str(tmp_path)), expected)
    board_df = latest_day_board(filled.spark, str(tmp_path))
    assert_same_rows(
        board_df.select("stt_id", "current_prk_cnt"), [("A", 16), ("B", None)]
    )


def test_null_day_is_skipped_and_unparseable_day_defaults_to_weekday(
    spark, workspace, holidays, caplog
):
    rows = [
        (*build_lake_row("A", 0, count)[:-2], ymd, "08")
        for count, ymd in [(3, "2025/03/15"), (9, None)]
    ]
    workspace.lake().append(create_df(spark, schemas.RENT_HISTORY, rows), "history")
    assert daily.merge_latest_day(workspace, holidays) == ["2025/03/15"]
    assert_same_rows(workspace.statistics().read(), [("A", "08", "WEEKDAY", 3, 1)])
    assert "no date" in caplog.text


def test_missing_lake_raises_before_any_write(workspace, holidays, prior):
    with pytest.raises(FileNotFoundError):
        daily.merge_latest_day(workspace, holidays, prior)
    assert not workspace.root.exists()


def test_backfill_merges_each_closed_day_exactly_once_after_crash(
    filled, holidays, prior
):
    assert daily.merge_closed_days(filled, holidays, prior, max_days=1) == ["20250310"]
    with crash_after_moves(0):
        daily.merge_closed_days(filled, holidays)
    assert daily.applied_days(filled.statistics()) == ["20250310"]
    assert_same_rows(
        filled.statistics().read(), [("A", "08", "WEEKDAY", 103, 12), PRIOR_STATS[1]]
    )

    assert daily.merge_closed_days(filled, holidays) == ["20250311", "20250312"]
    assert daily.merge_closed_days(filled, holidays) == []
    expected = [
        ("A", "08", "WEEKDAY", 111, 13, 111 / 13),
        ("A", "08", HOLIDAY_OR_WEEKEND, 4, 1, 4.0),
        (*PRIOR_STATS[1], 7.0),
    ]
    assert_same_rows(daily.publish_forecast(filled), expected)


def test_restate_removes_duplicates_once_and_preserves_other_keys(
    filled, holidays, prior
):
    daily.merge_closed_days(filled, holidays, prior)
    stats_table = filled.statistics()
    history_df = filled.lake().read()
    assert_same_rows(
        daily.restate(stats_table, history_df, holidays),
        [("A", "08", "WEEKDAY", 111, 13, 110, 12, 110 / 12)],
    )
    assert daily.restate(stats_table, history_df, holidays).isEmpty()
    assert_same_rows(
        stats_table.read(),
        [
            ("A", "08", "WEEKDAY", 110, 12),
            ("A", "08", HOLIDAY_OR_WEEKEND, 4, 1),
            PRIOR_STATS[1],
        ],
    )
