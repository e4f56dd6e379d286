"""Boundary-condition tests for reports and live views, using small inputs and hand-calculated expected results."""

from stationflow import schemas
from stationflow.analytics import availability, demand
from stationflow.feed import clock
from tests.support import (
    assert_same_rows,
    create_df,
    build_lake_row,
    build_message_log,
    timestamp_at,
    snapshot,
)

HOUR, DAY, WEEK = 3_600, 86_400, 7 * 86_400


def _create_history_df(spark, rows):
    return create_df(spark, schemas.RENT_HISTORY, rows)


def _create_empty_holidays_df(spark):
    return create_df(spark, schemas.HOLIDAY_CALENDAR, [])


def test_exactly_three_standard_deviations_is_not_an_anomaly(spark):
    # The five baseline weeks have a mean of 10 and a standard deviation of 1.
    baseline = [9, 9, 10, 11, 11]
    weekly_rents = {
        "at +3": [*baseline, 13],
        "at -3": [*baseline, 7],
        "above": [*baseline, 14],
        "below": [*baseline, 6],
    }
    weekly_rents |= {"too new": [*baseline[:4], 99], "constant": [10] * 5 + [99]}
    rows = [
        build_lake_row(station, week * WEEK, 1, rents)
        for station, series in weekly_rents.items()
        for week, rents in enumerate(series)
    ]
    assert_same_rows(
        demand.anomalies(
            _create_history_df(spark, rows), _create_empty_holidays_df(spark)
        ),
        [
            ("above", "20250414", "08", "WEEKDAY", 14, 5, 10.0, 1.0, 4.0),
            ("below", "20250414", "08", "WEEKDAY", 6, 5, 10.0, 1.0, -4.0),
        ],
    )


def test_stockout_spans_midnight_and_600s_gap_but_splits_on_601s_gap(spark):
    start = 16 * HOUR - 300
    polls = [
        (0, 0),
        (600, -1),
        (1_201, 0),
        (1_500, None),
        (1_801, 2),
        (1_900, 0),
        (2_501, 5),
    ]
    rows = [build_lake_row("A", start + offset, count) for offset, count in polls]
    assert_same_rows(
        availability.stockout_episodes(_create_history_df(spark, rows)),
        [
            ("A", timestamp_at(start), timestamp_at(start + 600), None, 2, 600),
            (
                "A",
                timestamp_at(start + 1_201),
                timestamp_at(start + 1_201),
                timestamp_at(start + 1_801),
                1,
                600,
            ),
            ("A", timestamp_at(start + 1_900), timestamp_at(start + 1_900), None, 1, 0),
        ],
    )


def test_covered_time_is_split_at_hour_boundaries(spark):
    polls = [
        (HOUR - 400, 0),
        (HOUR - 100, 8),
        (HOUR + 500, 2),
        (HOUR + 1_101, 9),
        (2 * HOUR - 60, -3),
        (2 * HOUR, 1),
    ]
    assert_same_rows(
        availability.time_weighted(
            _create_history_df(spark, [build_lake_row("A", *poll) for poll in polls])
        ),
        [
            ("A", timestamp_at(0), 400, 300, 2.0),
            ("A", timestamp_at(HOUR), 560, 60, (8 * 500 - 3 * 60) / 560),
        ],
    )


def test_ties_are_broken_by_lowest_station_id_and_earliest_hour(spark):
    rows = [
        build_lake_row(station, 0, 1, rents)
        for station, rents in [("b", 3), ("B", 3), ("a", 3), ("idle", 0)]
    ]
    rows += [
        build_lake_row("a", 0, 0, rents=50),
        build_lake_row("b", HOUR, 1, rents=3, returns=1),
    ]
    assert_same_rows(
        demand.top_stations(_create_history_df(spark, rows), places=2),
        [("20250310", 1, "b", 6, 1, 0.5), ("20250310", 2, "B", 3, 0, 0.25)],
    )
    peaks_df = demand.peak_hours(
        _create_history_df(spark, rows), _create_empty_holidays_df(spark)
    )
    assert_same_rows(
        peaks_df.filter("stt_id = 'b'"), [("b", "WEEKDAY", "08", 3.0, "09", 1.0)]
    )


def test_session_splits_only_on_gaps_over_600s_including_gaps_over_a_day(spark):
    polls = [
        ("A", 0),
        ("A", 600),
        (None, 1_201),
        ("A", 1_300),
        ("B", 1_300),
        ("A", 1_600 + DAY),
    ]
    assert_same_rows(
        clock.sessions(
            create_df(
                spark,
                schemas.MESSAGES,
                build_message_log([snapshot(*poll, 1) for poll in polls]),
            )
        ),
        [
            (1, timestamp_at(0), timestamp_at(600), 2, 2, None, timestamp_at(0)),
            (
                2,
                timestamp_at(1_201),
                timestamp_at(1_300),
                2,
                3,
                601,
                timestamp_at(1_300),
            ),
            (
                3,
                timestamp_at(1_600 + DAY),
                timestamp_at(1_600 + DAY),
                1,
                1,
                DAY + 300,
                timestamp_at(1_600 + DAY),
            ),
        ],
    )
