"""Starts streaming jobs and logs their progress."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stationflow.sources.replay import Replay
from stationflow.storage.batches import BatchTable
from stationflow.storage.versioned import VersionedTable
from stationflow.storage.workspace import Workspace

log = logging.getLogger(__name__)

_PROGRESS_INTERVAL_S = 5


def build_checkpointed_writer(
    stream: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to the workspace and resumes from that checkpoint."""
    return stream.writeStream.option("checkpointLocation", workspace.checkpoint(name))


def build_foreach_batch_writer(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    process: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a checkpointed writer that calls ``process`` with each micro-batch's DataFrame and batch ID."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce the partitions of cached plans to fit the batch size.
        # Each stream has its own session, so this setting does not affect other queries.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        log.debug("%s: batch %d starts", name, batch_id)
        process(batch_df, batch_id)
        log.debug("%s: batch %d is done", name, batch_id)

    return build_checkpointed_writer(stream, workspace, name).foreachBatch(handle_batch)


class MicroBatchJob(ABC):
    """Base class for streaming jobs that update a single table on each micro-batch."""

    NAME: str

    def __init__(self, workspace: Workspace, table: BatchTable | VersionedTable):
        self.workspace = workspace
        self.table = table

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int, /) -> None:
        """Process one micro-batch. Must be idempotent, as a batch may be redelivered after a crash."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that runs this job on ``stream`` when started."""
        return build_foreach_batch_writer(
            stream, self.workspace, self.NAME, self.process
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        return self.table.read()


def run_stream(writer: DataStreamWriter, follow: bool = False) -> None:
    """Process the available data and stop, or keep running if ``follow`` is set. Log each batch's row count."""
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        finished, last_logged_batch_id = False, -1
        while not finished:
            finished = query.awaitTermination(_PROGRESS_INTERVAL_S)
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_logged_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    last_logged_batch_id = progress.batchId
                    row_cnt, duration_ms = progress.numInputRows, progress.batchDuration
                    log.info(
                        "batch %d: %d rows in %d ms",
                        last_logged_batch_id,
                        row_cnt,
                        duration_ms,
                    )
    finally:
        query.stop()


def run_until_idle(writer: DataStreamWriter) -> None:
    """Process all available data, including data that arrives during the run, then stop."""
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_replay(build_writer: Callable[..., DataStreamWriter], *replays: Replay) -> None:
    """Replay archived logs, one slice per micro-batch. ``build_writer`` takes one stream per replay.

    The query stops after each slice and restarts from its persisted state, like a streaming job that a
    scheduler triggers periodically.
    """
    for _ in range(max(1, *[replay.slices_left for replay in replays])):
        for replay in replays:
            replay.discard_earlier()
            replay.release_next()
        run_stream(build_writer(*[replay.stream for replay in replays]))
    for replay in replays:
        replay.discard_released()
