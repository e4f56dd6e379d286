"""Replays an archived log as a stream, in its original order."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from stationflow.sources.files import read_parquet_stream
from stationflow.sources.tables import read_table
from stationflow.storage.folders import Folder, OwnFolder
from stationflow.storage.workspace import Workspace

ROWS_PER_CORE = 1_000_000

_MIN_ROWS_PER_FILE = 2_000


class Replay:
    """Splits a log into consecutive slices and releases them to a file stream one at a time.

    Rows with the same ``order`` value (a timestamp or number) stay in the same slice. Slices are limited to
    roughly ``batch_limit`` rows, by default `ROWS_PER_CORE` per core, and there are at least two slices if
    the values differ. The log is copied into the workspace once, without a shuffle. A replay with the same
    ``name`` resumes where the previous one stopped, so no row is delivered twice.

    If tie-breaker columns (``ties``) and ``batch_limit`` are both given, the log is sorted and the limit is strict.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        log: DataFrame,
        order: str = "msg_ts",
        batch_limit: int | None = None,
        ties: Sequence[str] = (),
    ):
        replay_folder = workspace.root / "replays" / name
        self._own_copy: OwnFolder | None = None
        if not replay_folder.is_published():
            with replay_folder.publishing() as attempt:
                if ties and batch_limit:
                    _write_bounded_slices(
                        log, [order, *ties], batch_limit, attempt.folder / "waiting"
                    )
                else:
                    _write_slices(log, order, batch_limit, attempt.folder / "waiting")
            self._own_copy = attempt.folder

        published_folder = replay_folder.published().folder
        self._waiting = published_folder / "waiting"
        self._released = published_folder / "released"
        self._slices = sorted(
            int(entry.removeprefix("slice=")) for entry in self._waiting.names("slice=")
        )
        self._released.create()
        self.stream = read_parquet_stream(
            workspace.spark, self._released.path, log.schema
        )

    @property
    def slices_left(self) -> int:
        return len(self._slices)

    def release_next(self) -> None:
        """Move the next slice, if any, into the stream's source folder."""
        if self._slices:
            slice_id = self._slices.pop(0)
            source = self._waiting / f"slice={slice_id}"
            target = self._released / f"slice-{slice_id}"
            if target.exists():
                source.merge_into(target)
            else:
                source.move_to(target)

    def discard_earlier(self) -> None:
        """Like `discard_released`, but keep the latest slice. Reduces the stream's per-batch file listing cost."""
        if self._own_copy:
            slice_ids = sorted(
                int(name.removeprefix("slice-"))
                for name in self._released.names("slice-")
            )
            for slice_id in slice_ids[:-1]:
                (self._own_copy / self._released.name / f"slice-{slice_id}").remove()

    def discard_released(self) -> None:
        """Delete the released slices, but only if this instance wrote them."""
        if self._own_copy:
            (self._own_copy / self._released.name).remove()


def replay_table(
    workspace: Workspace,
    data_dir: str,
    name: str = "station_messages",
    order: str = "msg_ts",
) -> Replay:
    """Create a `Replay` for an input table."""
    return Replay(workspace, name, read_table(workspace.spark, data_dir, name), order)


def _write_slices(
    log: DataFrame, order: str, batch_limit: int | None, folder: Folder
) -> None:
    """Write each slice as evenly sized files, roughly one per core, to avoid skew within a micro-batch."""
    num_cores = log.sparkSession.sparkContext.defaultParallelism
    batch_limit = batch_limit or ROWS_PER_CORE * num_cores
    row_count, boundaries = _compute_slice_boundaries(log, order, slices=2)
    if row_count > 2 * batch_limit:
        _, boundaries = _compute_slice_boundaries(
            log, order, slices=math.ceil(row_count / batch_limit)
        )

    rows_per_file = max(
        math.ceil(row_count / (len(boundaries) + 1) / num_cores), _MIN_ROWS_PER_FILE
    )
    sliced_df = log.selectExpr("*", f"{_slice_index_sql(order, boundaries)} AS slice")
    sliced_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "slice"
    ).parquet(folder.path)


def _write_bounded_slices(
    log: DataFrame, order: Sequence[str], batch_limit: int, folder: Folder
) -> None:
    """Assign increasing IDs to the sorted rows and write one slice per range of ``batch_limit`` IDs.

    IDs are not consecutive across partitions, so a slice may hold fewer rows.
    """
    indexed_df = log.orderBy(*order).withColumn("slice", monotonically_increasing_id())
    indexed_df.withColumn("slice", expr(f"slice DIV {batch_limit}")).write.partitionBy(
        "slice"
    ).parquet(folder.path)


def _compute_slice_boundaries(
    log: DataFrame, order: str, slices: int
) -> tuple[int, list[str]]:
    """Return the row count and the values at which a new slice starts, as ascending SQL literals."""
    percentiles = ", ".join(f"{i / slices}D" for i in range(1, slices))
    row_count, min_value, max_value, quantiles = log.selectExpr(
        "count(*)",
        f"string(min({order}))",
        f"string(max({order}))",
        f"CAST(percentile_approx({order}, array({percentiles}), {20 * slices}) AS ARRAY<STRING>)",
    ).first()
    if min_value == max_value:
        return row_count, []
    boundaries = [
        value for value in dict.fromkeys(quantiles) if value != min_value
    ] or [max_value]
    return row_count, [
        f"CAST('{value}' AS {dict(log.dtypes)[order]})" for value in boundaries
    ]


def _slice_index_sql(order: str, boundaries: list[str], offset: int = 0) -> str:
    """Build a SQL expression that counts the boundaries at or below a row's ``order`` value by binary search."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    lower_sql = _slice_index_sql(order, boundaries[:mid], offset)
    upper_sql = _slice_index_sql(order, boundaries[mid + 1 :], offset + mid + 1)
    return f"IF({order} >= {boundaries[mid]}, {upper_sql}, {lower_sql})"
