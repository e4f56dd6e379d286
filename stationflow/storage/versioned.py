"""A versioned table with atomic overwrites: readers see either the old or the new snapshot, never a mix."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from stationflow.sources.tables import empty_dataframe
from stationflow.storage.catalog import ExternalTable
from stationflow.storage.folders import Edition, Folder, OwnFolder

RETAINED_VERSIONS = 5

_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table and the metadata (``notes``) committed with it."""

    number: int
    rows: DataFrame
    notes: dict

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been applied. Spark only ever retries its latest batch."""
        last_applied_id = self.notes.get("batch_id", -1)
        if batch_id < last_applied_id:
            raise RuntimeError(
                f"batch {batch_id} follows batch {last_applied_id}: the stream's checkpoint was lost"
            )
        return batch_id == last_applied_id


class VersionedTable:
    """A table stored as numbered, immutable Parquet folders. The highest committed version is the current one.

    A process deletes the data of a version it wrote once it has written ``kept_versions`` newer ones.
    Versions written by other processes are never deleted, only listed by `reclaimable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        schema: str,
        catalog_table: ExternalTable | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.entry = catalog_table
        self.kept_versions = kept_versions
        self._written: deque[OwnFolder] = deque()

    @classmethod
    def find(
        cls, spark: SparkSession, folder: Folder, kept_versions: int = RETAINED_VERSIONS
    ) -> Self | None:
        """Open the table in ``folder`` with its current version's schema, or return None if it does not exist."""
        for _, version in _iter_versions_newest_first(folder):
            schema = spark.read.parquet(version.folder.path).schema.toDDL()
            return cls(spark, folder, schema, kept_versions=kept_versions)
        return None

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, or an empty version 0 if nothing has been committed."""
        return next(self.kept(), None) or Snapshot(
            0, empty_dataframe(self.spark, self.schema), {}
        )

    def kept(self) -> Iterator[Snapshot]:
        """Yield the latest ``kept_versions`` snapshots, newest first."""
        for version_number, version in islice(
            _iter_versions_newest_first(self.folder), self.kept_versions
        ):
            yield Snapshot(
                version_number,
                self.spark.read.schema(self.schema).parquet(version.folder.path),
                version.notes,
            )

    def reclaimable(self) -> list[Folder]:
        """List the folders of expired versions and of abandoned write attempts in retained versions."""
        stale_folders = []
        for index, (version_number, version) in enumerate(
            _iter_versions_newest_first(self.folder)
        ):
            version_folder = self.folder / _version_name(version_number)
            stale_folders += (
                version_folder.attempts_besides(version)
                if index < self.kept_versions
                else [version_folder]
            )
        return stale_folders

    def read(self) -> DataFrame:
        """Return the rows of the current version."""
        return self.snapshot().rows

    def create(self, initial_df: DataFrame | None = None, **notes: Any) -> None:
        """Create the table, empty or from ``initial_df``, if it does not exist, and register it in the catalog."""
        current = self.snapshot()
        if current.number == 0:
            self.publish(
                current.rows if initial_df is None else initial_df, current, **notes
            )
        else:
            self._register(current.number)

    def publish(self, rows: DataFrame, after: Snapshot, **notes: Any) -> None:
        """Atomically commit ``rows`` as the version following ``after``, with its metadata updated by ``notes``.

        Raises `FileExistsError` if a concurrent writer has already committed that version.
        """
        with (self.folder / _version_name(after.number + 1)).publishing(
            **after.notes | notes
        ) as version:
            rows.to(after.rows.schema).write.parquet(version.folder.path)
        self._register(after.number + 1)
        self._written.append(version.folder)
        if len(self._written) > self.kept_versions:
            self._written.popleft().remove()

    def apply_batch(
        self, batch_id: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the table with ``transform(rows)`` exactly once per micro-batch, even if it is retried."""
        current = self.snapshot()
        if not current.includes_batch(batch_id):
            self.publish(transform(current.rows), current, batch_id=batch_id)

    def _register(self, version_number: int) -> None:
        if self.entry:
            version = (self.folder / _version_name(version_number)).published()
            self.entry.point_to(self.schema, self.folder.path, version.folder.path)


def _iter_versions_newest_first(folder: Folder) -> Iterator[tuple[int, Edition]]:
    for name in reversed(folder.names(_VERSION_PREFIX)):
        if version := (folder / name).published():
            yield int(name.removeprefix(_VERSION_PREFIX)), version


def _version_name(version_number: int) -> str:
    return f"{_VERSION_PREFIX}{version_number:012d}"
