"""Helpers for building small inputs and comparing results. All test messages, names and payloads are synthetic."""

import importlib.util
import itertools
import json
import math
import shutil
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationflow import schemas
from stationflow.storage.folders import Folder

START_TIME = datetime(2025, 3, 10, 8, 0, 0)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Crash(Exception):
    """Raised to simulate a process crash at a chosen point."""


@contextmanager
def crash_after_moves(allowed):
    """Let ``allowed`` file or directory renames succeed, then inject a crash on the next and assert it propagates."""
    original_move_to = Folder.move_to
    move_counter = itertools.count()

    def move_or_crash(source, target):
        if next(move_counter) >= allowed:
            raise Crash
        original_move_to(source, target)

    with patch.object(Folder, "move_to", move_or_crash), pytest.raises(Crash):
        yield


@contextmanager
def crash_inside_move(allowed):
    """Like `crash_after_moves`, but simulate a non-atomic rename: the failing move copies one file before crashing."""
    original_move_to = Folder.move_to
    move_counter = itertools.count()

    def move_or_crash(source, target):
        if next(move_counter) < allowed:
            return original_move_to(source, target)
        source_path, target_path = (
            Path(folder.path.removeprefix("file:")) for folder in (source, target)
        )
        for source_file in (
            [source_path]
            if source_path.is_file()
            else sorted(source_path.rglob("part-*"))[:1]
        ):
            target_file = target_path / source_file.relative_to(source_path)
            target_file.parent.mkdir(parents=True, exist_ok=True)
            shutil.copyfile(source_file, target_file)
        raise Crash

    with patch.object(Folder, "move_to", move_or_crash), pytest.raises(Crash):
        yield


def batch_by_offsets(log, max_offsets):
    """Yield Kafka-style micro-batches, splitting ``max_offsets`` across partitions in proportion to their backlog."""
    offsets_by_partition = group_by_key((message[3], message[4]) for message in log)
    batch_start, log_end = {
        key: min(offsets) for key, offsets in offsets_by_partition.items()
    }, {key: max(offsets) + 1 for key, offsets in offsets_by_partition.items()}
    while backlog := sum(log_end[key] - batch_start[key] for key in log_end):
        quotas = {
            key: max(1, max_offsets * (log_end[key] - batch_start[key]) // backlog)
            for key in log_end
        }
        batch_end = {
            key: min(log_end[key], batch_start[key] + quotas[key]) for key in log_end
        }
        yield [
            message
            for message in log
            if batch_start[message[3]] <= message[4] < batch_end[message[3]]
        ]
        batch_start = batch_end


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def create_arrow_table(schema, rows):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet(Path(folder) / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def snapshot(station, seconds, count, name="Pier"):
    """Return the JSON-encoded key and value of a valid snapshot message."""
    key = {"STT_ID": station, "CRT_DTTM": str(timestamp_at(seconds))}
    value = {
        "STT_NM": name,
        "TOT_RACK_CNT": 10,
        "TOT_PRK_CNT": count,
        "STT_LTTD": "41.2",
        "STT_LGTD": "161.3",
    }
    return json.dumps(key).encode(), json.dumps(value).encode()


def build_message_log(payloads):
    """Build a log of messages that arrive in the given order, three at a time, round-robin across three partitions."""
    return [
        (
            key,
            value,
            "feed",
            index % 3,
            index // 3,
            START_TIME + timedelta(milliseconds=index // 3),
        )
        for index, (key, value) in enumerate(payloads)
    ]


def build_lake_row(
    station, event_time, count, rents=0, returns=0, name="Pier", place=("41.2", "161.3")
):
    event_time = timestamp_at(event_time) if isinstance(event_time, int) else event_time
    return (
        station,
        name,
        rents,
        returns,
        count,
        *place,
        event_time,
        f"{event_time:%Y%m%d}",
        f"{event_time:%H}",
    )


def great_circle_metres(point_a, point_b):
    """Compute great-circle distance from the chord between unit vectors, independently of the library's formula."""

    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(1, math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
        )
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def list_data_files(folder):
    """Return the relative paths of the Parquet files visible to readers of a local directory."""
    root = Path(folder.path.removeprefix("file:"))
    paths = (path.relative_to(root) for path in root.rglob("*.parquet"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith("_") for part in path.parts)
    }


def get_reference_sql(plan):
    """Return the plan's reference DuckDB query, or None if its result cannot be expressed in SQL."""
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to row tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected):
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_equal(left, right)
            for left, right in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, data_dir, sql):
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual, expected)


def _values_equal(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
