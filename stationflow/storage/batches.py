"""A streaming table that grows by one micro-batch at a time, without rewriting finalized rows."""

from collections import deque
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from stationflow.sources.tables import empty_dataframe
from stationflow.storage.folders import ATTEMPT, Edition, Folder, OwnFolder
from stationflow.storage.versioned import RETAINED_VERSIONS

_BATCH_PREFIX = "batch="
_PENDING_PARTITION = "settled=false"
_ABANDONED_ATTEMPTS = "abandoned_attempts"


class BatchTable:
    """Stores each micro-batch in its own folder, partitioned into finalized (``settled``) and pending rows.

    The table consists of the finalized rows of all batches plus the pending rows of the latest one. The cost
    of a batch therefore depends on the number of pending rows, not on how long the stream has been running.
    """

    def __init__(self, spark: SparkSession, folder: Folder, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._written: deque[OwnFolder] = deque()

    @classmethod
    def find(cls, spark: SparkSession, folder: Folder) -> Self | None:
        """Open the table in ``folder`` with its stored schema, or return None if it does not exist."""
        latest_batch = cls(spark, folder, "")._last()
        return (
            cls(spark, folder, latest_batch.notes["schema"]) if latest_batch else None
        )

    def batch_cnt(self) -> int:
        """Return the ID of the next batch to write."""
        batch_ids = sorted(
            (
                int(name.removeprefix(_BATCH_PREFIX))
                for name in self.folder.names(_BATCH_PREFIX)
            ),
            reverse=True,
        )
        return next(
            (
                batch_id + 1
                for batch_id in batch_ids
                if self._batch(batch_id).is_published()
            ),
            0,
        )

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed. Spark only ever retries its latest batch."""
        if self._batch(batch_id + 1).is_published():
            raise RuntimeError(
                f"{self.folder.path} is past batch {batch_id}: the checkpoint was lost"
            )
        return self._batch(batch_id).is_published()

    def write(
        self, batch_id: int, df: DataFrame, settled: Column | bool = True, **notes: Any
    ) -> None:
        """Write a batch unless it is already committed. Rows that are not ``settled`` expire with the next batch."""
        if self.includes_batch(batch_id):
            return
        flagged_df = df.withColumn("settled", coalesce(lit(settled), lit(False)))
        target_schema = StructType.fromDDL(f"{self.schema}, settled boolean")
        batch_folder = self._batch(batch_id)
        with batch_folder.publishing(schema=self.schema, **notes) as attempt:
            flagged_df.to(target_schema).write.partitionBy("settled").parquet(
                attempt.folder.path
            )
            # Carry abandoned attempt IDs forward so that readers only need the latest commit marker.
            abandoned_ids = [
                other.name.partition("=")[2]
                for other in batch_folder.attempts_besides(attempt)
            ]
            attempt.notes[_ABANDONED_ATTEMPTS] = (
                self.notes_before(batch_id).get(_ABANDONED_ATTEMPTS, []) + abandoned_ids
            )
        self._written.append(attempt.folder)
        if len(self._written) > RETAINED_VERSIONS:
            (self._written.popleft() / _PENDING_PARTITION).remove()

    def has_pending_before(self, batch_id: int) -> bool:
        """Return whether the previous batch has pending rows."""
        previous_batch = self._batch(batch_id - 1).published()
        return (
            previous_batch is not None
            and (previous_batch.folder / _PENDING_PARTITION).exists()
        )

    def pending_before(self, batch_id: int) -> DataFrame:
        """Return the pending rows of the previous batch."""
        if not self.has_pending_before(batch_id):
            return empty_dataframe(self.spark, self.schema)
        pending_folder = (
            self._batch(batch_id - 1).published().folder / _PENDING_PARTITION
        )
        return self.spark.read.schema(self.schema).parquet(pending_folder.path)

    def notes_before(self, batch_id: int) -> dict:
        """Return the previous batch's commit metadata, or an empty dict if there is no previous batch."""
        previous_batch = self._batch(batch_id - 1).published()
        return previous_batch.notes if previous_batch else {}

    def read(self) -> DataFrame:
        """Return all finalized rows plus the pending rows of the latest batch."""
        latest_id = self.batch_cnt() - 1
        if latest_id < 0:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, batch bigint, {ATTEMPT} string, settled boolean"
        )
        stored_df = reader.parquet(self.folder.path).filter(
            f"batch = {latest_id} OR (batch < {latest_id} AND settled)"
        )
        is_abandoned = col(ATTEMPT).isin(
            self.notes_before(latest_id + 1)[_ABANDONED_ATTEMPTS]
        )
        return stored_df.filter(~is_abandoned).drop("batch", ATTEMPT, "settled")

    def _last(self) -> Edition | None:
        return self._batch(self.batch_cnt() - 1).published()

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch_id}"
