"""End-to-end tests for the CLI commands on small input files."""

import inspect
import json

import pytest

from stationflow import schemas
from stationflow.cli import main, reports
from stationflow.plans import demand_sql, feed_sql, forecasts_sql
from stationflow.sources.tables import read_table, table_path
from stationflow.streaming.live_views import StockoutAlerts
from stationflow.streaming.outcomes import ForecastOutcomes
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_df,
    build_lake_row,
    build_message_log,
    timestamp_at,
    snapshot,
    write_parquet,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def command(workspace):
    def run(*args):
        main(
            [
                *map(str, args),
                "--root",
                workspace.root.path,
                "--database",
                workspace.database,
            ]
        )

    return run


def _write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_text(text)
    return str(path)


def test_service_resumes_and_rerun_is_idempotent(command, workspace, tmp_path):
    log = build_message_log(
        [
            snapshot("A", *poll)
            for poll in [
                (0, 9),
                (15, 0),
                (30, 4),
                (SECONDS_PER_DAY, 1),
                (SECONDS_PER_DAY + 15, 2),
            ]
        ]
    )
    history_path = write_parquet(
        tmp_path / "history.parquet", schemas.RENT_HISTORY, [build_lake_row("A", 1, 8)]
    )
    (tmp_path / "feed").mkdir()
    for batch_index, batch in enumerate([log[:2], log[2:], None]):
        if batch:
            write_parquet(
                tmp_path / "feed" / f"{batch_index}.parquet", schemas.MESSAGES, batch
            )
        source_args = [
            "--folder",
            tmp_path / "feed",
            "--history",
            history_path,
            "--no-holidays",
        ]
        command("service", *source_args, "--views", "stockout-alerts")
    assert_same_rows(
        workspace.entry("station_forecast").read(), [("A", "08", "WEEKDAY", 12, 3, 4.0)]
    )
    assert_same_rows(
        StockoutAlerts(workspace).read(),
        [
            ("A", timestamp_at(15), "raised", 0, None),
            ("A", timestamp_at(30), "cleared", 4, 15),
        ],
    )


def test_lake_maintenance_and_daily_statistics(command, workspace, tmp_path):
    log_path = write_parquet(
        tmp_path / "log.parquet",
        schemas.MESSAGES,
        build_message_log(
            [snapshot("A", SECONDS_PER_DAY, 9), snapshot("A", SECONDS_PER_DAY + 15, 5)]
        ),
    )
    history_path = write_parquet(
        tmp_path / "rows.parquet", schemas.RENT_HISTORY, [build_lake_row("A", 0, 3)]
    )
    for delivery_id in ("first", "second", "second"):
        command("append", history_path, delivery_id)
    for job in (["backfill", log_path], ["repair", log_path], ["compact"]):
        command(*job)
    for job in ("daily-stats", "catch-up", "reclassify"):
        command(job, "--no-holidays")
    assert len(list_data_files(workspace.lake().folder)) == 2
    assert_same_rows(workspace.statistics().read(), [("A", "08", "WEEKDAY", 11, 3)])
    command("restate", "--no-holidays")
    assert_same_rows(workspace.statistics().read(), [("A", "08", "WEEKDAY", 8, 2)])


def test_profile_ingest_is_idempotent_and_tap_does_not_truncate(
    command, workspace, tmp_path, caplog
):
    name = "A made-up name that is much longer than the twenty characters which Spark prints by default"
    log_path = write_parquet(
        tmp_path / "log.parquet",
        schemas.MESSAGES,
        build_message_log([(None, f'{{"name": "{name}"}}'.encode())] * 4),
    )
    for _ in range(2):
        command("person-ingest", "--replay", log_path)
    assert_same_rows(
        workspace.entry("person_info").read(), [(name, None, None, None)] * 4
    )
    assert "batch 0: 3 rows" in caplog.text and "batch 1: 1 rows" in caplog.text

    command("watch", "demographics", "--replay", log_path)
    assert workspace.entry("person_demographics").read().first().message_cnt == 4
    command("tap", "--replay", log_path)
    command("tap", "--replay", log_path, "--to-table")
    assert name in workspace.entry("message_text").read().first().value_text


def test_tap_prints_every_message(spark, command, small_dir, capsys, caplog):
    command("tap", "--replay", table_path(small_dir, "person_messages"))
    printed = [json.loads(line) for line in capsys.readouterr().out.split("\n") if line]
    offsets_df = read_table(spark, small_dir, "person_messages").select(
        "msg_partition", "msg_offset"
    )
    assert_same_rows(
        [(message["msg_partition"], message["msg_offset"]) for message in printed],
        offsets_df,
    )
    assert len(printed) > 2_000 and "batch 1: 1000 rows" in caplog.text


def test_buffered_polls_are_flushed_at_end_of_input(command, workspace, tmp_path):
    polls = [snapshot("A", *poll) for poll in [(0, 9), (30, 4), (15, 5)]]
    write_parquet(
        tmp_path / "feed" / "0.parquet", schemas.MESSAGES, build_message_log(polls)
    )
    command(
        "rent-return",
        "--folder",
        tmp_path / "feed",
        "--hold-back",
        60,
        "--more-to-come",
    )
    assert workspace.lake().days() == []
    command("rent-return", "--folder", tmp_path / "feed", "--hold-back", 60)
    assert_same_rows(
        workspace.lake().read(),
        [build_lake_row("A", 15, 5, rents=4), build_lake_row("A", 30, 4, rents=1)],
    )


def test_expired_partitions_and_old_versions_are_listed_as_reclaimable(
    command, workspace, tmp_path, capsys
):
    for day in range(2):
        history_path = write_parquet(
            tmp_path / f"{day}.parquet",
            schemas.RENT_HISTORY,
            [build_lake_row("A", day * SECONDS_PER_DAY, 3)],
        )
        command("deliver-days", history_path, "--no-holidays")
    command("expire", "--keep-days", 1)
    command("reclaimable", "--keep-versions", 2)
    assert [path.split("/")[-1] for path in capsys.readouterr().out.split()] == [
        "ymd=20250310",
        "version-000000000001",
    ]
    assert_same_rows(workspace.statistics().read(), [("A", "08", "WEEKDAY", 6, 2)])


def test_forecast_requests_from_directory_are_joined_with_feed(
    spark, command, workspace, tmp_path
):
    write_parquet(
        tmp_path / "feed" / "0.parquet",
        schemas.MESSAGES,
        build_message_log([snapshot("A", 0, 9), snapshot("A", 15, 5)]),
    )
    write_parquet(
        tmp_path / "requests" / "0.parquet",
        schemas.FORECAST_REQUESTS,
        [(1, timestamp_at(0), "A", timestamp_at(1), None, None)],
    )
    prior_path = write_parquet(
        tmp_path / "prior.parquet",
        schemas.HOURLY_STATS,
        [("A", "08", "WEEKDAY", 14, 2)],
    )
    command(
        "forecast-outcomes",
        tmp_path / "requests",
        "--folder",
        tmp_path / "feed",
        "--prior",
        prior_path,
    )
    outcomes_table = workspace.batch_table("forecast_outcomes", ForecastOutcomes.SCHEMA)
    assert_same_rows(
        outcomes_table.read(),
        [(1, "A", timestamp_at(1), timestamp_at(15), 5, 7.0, 2.0)],
    )


def test_csv_reports(spark, tmp_path, caplog, capsys):
    counts_path = _write(
        tmp_path / "counts.csv",
        "a,b,c,d\n1,50,0,2024-01-01 00:00:00\n1,5,0,2024-02-01 00:00:00\n2,9,0,\n3,,0,\n",
    )
    industries_path = _write(
        tmp_path / "industries.csv",
        "a,b\n"
        + "".join(
            f"{company_id},IT Services and IT Consulting\n" for company_id in (3, 1, 2)
        ),
    )
    main(["headcounts", counts_path, industries_path])
    table_lines = [
        line.replace(" ", "")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert table_lines == ["|company_id|employee_count|", "|2|9|", "|1|5|", "|3|NULL|"]
    assert "4 headcount records of 3 companies, 3 industry records" in caplog.text
    main(
        ["headcounts", counts_path, industries_path, "--smallest-first", "--show", "1"]
    )
    assert "|1|5|" in capsys.readouterr().out.replace(" ", "")

    job_skills_path = _write(tmp_path / "adverts.csv", "a,b\n1,AA\n2,AA\n")
    skills_path = _write(tmp_path / "skills.csv", "a,b\nAA,Rowing\n")
    main(
        [
            "skill-counts",
            job_skills_path,
            skills_path,
            "--single-line",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "report")), [("Rowing", 2)])


def test_csv_files_are_loaded_upserted_and_streamed(command, workspace, tmp_path):
    newer_path = _write(
        tmp_path / "newer.csv", "header\n1,5,0,2024-02-01 00:00:00\nbroken\n"
    )
    command("load-csv", "employee_counts", newer_path)
    assert (
        workspace.entry("employee_counts_quarantine").read().first().record == "broken"
    )
    for csv_path in (
        newer_path,
        _write(tmp_path / "older.csv", "header\n1,50,0,2024-01-01 00:00:00\n"),
    ):
        command("upsert-headcounts", csv_path)
    assert_same_rows(
        workspace.entry("company_headcounts")
        .read()
        .select("company_id", "employee_count"),
        [(1, 5)],
    )

    job_skills_path = _write(tmp_path / "adverts.csv", "a,b\n1,AA\n")
    skills_path = _write(tmp_path / "skills.csv", "a,b\nAA,Rowing\n")
    for job_id in (2, 3):
        _write(tmp_path / "uploads" / f"{job_id}.csv", f"a,b\n{job_id},AA\n")
        command("skill-uploads", job_skills_path, skills_path, tmp_path / "uploads")
    assert_same_rows(workspace.entry("skill_counts").read(), [("Rowing", 3, 2)])


def test_reports_require_only_available_inputs():
    available_inputs = {"workspace", *dir(reports.Inputs)}
    for report in (
        reports.REPORTS | reports.AUDITS | reports.FORECASTS | reports.MODELS
    ).values():
        parameters = inspect.signature(report).parameters.values()
        assert {
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        } <= available_inputs


def test_reports_audits_forecasts_and_models_run_on_a_workspace(
    spark, command, workspace, odd_dir
):
    holiday_args = ["--holidays", table_path(odd_dir, "holiday_calendar")]
    command("append", table_path(odd_dir, "rent_history"), "history")
    workspace.statistics().create(read_table(spark, odd_dir, "prior_hourly_stats"))

    command("report", "peak-hours", *holiday_args, "--save-as", "peaks")
    assert_matches_sql(workspace.read("peaks"), odd_dir, demand_sql.STATION_PEAK_HOURS)
    command(
        "report",
        "top-stations",
        "--from-day",
        "20250301",
        "--to-day",
        "20250302",
        "--save-as",
        "top",
    )
    date_range_sql = (
        f"FROM ({demand_sql.TOP_STATIONS_DAILY}) WHERE ymd IN ('20250301', '20250302')"
    )
    assert_matches_sql(workspace.read("top"), odd_dir, date_range_sql)
    command(
        "audit",
        "sessions",
        table_path(odd_dir, "station_messages"),
        "--save-as",
        "sessions",
    )
    assert_matches_sql(workspace.read("sessions"), odd_dir, feed_sql.TICK_SESSIONS)
    command(
        "forecast",
        "area",
        table_path(odd_dir, "forecast_requests"),
        *holiday_args,
        "--save-as",
        "answers",
    )
    assert_matches_sql(
        workspace.read("answers"), odd_dir, forecasts_sql.AREA_AVAILABILITY_FORECAST
    )
    command("train", "hourly-rents", *holiday_args)
    assert "hourly_rent_model" in workspace.table_names()
    command("predict", "week-ahead", *holiday_args, "--save-as", "coming")
    assert not workspace.read("coming").isEmpty()

    command("report", "stations", "--save-as", "directory")
    saved_stations_args = [
        "--stations",
        "directory",
        "--to-day",
        "19990101",
        "--save-as",
        "answers",
    ]
    command(
        "forecast",
        "area",
        table_path(odd_dir, "forecast_requests"),
        *holiday_args,
        *saved_stations_args,
    )
    assert_matches_sql(
        workspace.read("answers"), odd_dir, forecasts_sql.AREA_AVAILABILITY_FORECAST
    )


def test_external_lake_is_registered_cleaned_and_queried(
    spark, command, workspace, tmp_path
):
    lake_path = str(tmp_path / "elsewhere")
    history_df = create_df(
        spark, schemas.RENT_HISTORY, [build_lake_row("A", 0, 3, rents=2)] * 2
    )
    history_df.write.partitionBy("ymd", "hh").parquet(lake_path)
    for job in (
        ["register"],
        ["daily-stats", "--no-holidays"],
        ["publish-forecast"],
        ["clean", tmp_path / "clean"],
    ):
        command(*job, "--lake", lake_path)
    assert spark.read.parquet(str(tmp_path / "clean")).first().copy_cnt == 2

    query = "SELECT hh, rent_cnt, mean_prk_cnt FROM rent_history JOIN station_forecast USING (stt_id, hh)"
    command("sql", query, "--lake", lake_path, "--output", tmp_path / "answer")
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")), [("08", 2, 3.0)] * 2)


@pytest.mark.parametrize(
    "arguments",
    [
        ["report", "stations", "--from-day", "2025-03-10"],
        ["compact", "--file-bytes", "0"],
        ["daily-stats"],
        ["catch-up"],
        ["reclassify"],
    ],
)
def test_rejects_invalid_or_missing_options(command, arguments):
    with pytest.raises(SystemExit):
        command(*arguments)


def test_check_command_prints_spark_version(spark, command, capsys):
    command("check")
    assert spark.version in capsys.readouterr().out


def test_plans_are_listed_and_run_by_name(spark, tiny_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "tick_sessions" in capsys.readouterr().out
    main(["run", "tick_sessions", tiny_dir])
    assert "warm_up_dttm" in capsys.readouterr().out
