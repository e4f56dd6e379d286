"""Storage layout for a deployment's tables, models and streaming checkpoints."""

import uuid
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.storage.batches import BatchTable
from stationflow.storage.catalog import ExternalTable
from stationflow.storage.folders import Folder
from stationflow.storage.lake import Lake
from stationflow.storage.scratch import create_scratch_folder
from stationflow.storage.versioned import RETAINED_VERSIONS, VersionedTable

DEFAULT_DATABASE = "stationflow"
LAKE_TABLE = "rent_history"
STATISTICS_TABLE = "station_hourly_stats"


class Workspace:
    """A root folder on shared storage and the catalog database that exposes its tables to SQL.

    Each table is a folder under the root. Set ``lake_path`` to use an existing lake at another location.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Folder,
        database: str = DEFAULT_DATABASE,
        lake_path: str | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.root = root if isinstance(root, Folder) else Folder.at(spark, root)
        self.database = database
        self.kept_versions = kept_versions
        self._lake_folder = (
            Folder.at(spark, lake_path) if lake_path else self.root / LAKE_TABLE
        )
        self._tables: dict[tuple[str, str], VersionedTable] = {}

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        lake_path: str | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ) -> Self:
        """Create an empty workspace with its own database for one-off runs."""
        folder = create_scratch_folder(spark)
        return cls(spark, folder, folder.name, lake_path, kept_versions)

    @cached_property
    def identity(self) -> str:
        """A persistent unique ID. A workspace recreated at the same root gets a new one."""
        identity_file = self.root / "_identity.json"
        if not identity_file.exists():
            identity_file.write_json({"identity": uuid.uuid4().hex})
        return identity_file.read_json()["identity"]

    def entry(self, name: str) -> ExternalTable:
        """Return the catalog entry for a table."""
        return ExternalTable(self.spark, self.database, self.root.path, name)

    def lake(self) -> Lake:
        """Return the lake table of rents and returns."""
        return Lake(self.spark, self._lake_folder, self.entry(LAKE_TABLE))

    def statistics(self) -> VersionedTable:
        """Return the cumulative parked-bike statistics table maintained by the daily jobs."""
        return self.table(STATISTICS_TABLE, schemas.HOURLY_STATS)

    def table(self, name: str, schema: str, in_catalog: bool = True) -> VersionedTable:
        """Return a versioned table, which is fully replaced on each write."""
        catalog_entry = self.entry(name) if in_catalog else None
        table = VersionedTable(
            self.spark, self.root / name, schema, catalog_entry, self.kept_versions
        )
        return self._tables.setdefault((name, schema), table)

    def batch_table(self, name: str, schema: str) -> BatchTable:
        """Return a table that a stream appends micro-batches to."""
        return BatchTable(self.spark, self.root / name, schema)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the saved data.

        Schema changes are rejected, so a job given the wrong name cannot overwrite another job's table.
        """
        table = self.table(name, df.schema.toNullable().toDDL())
        snapshot = table.snapshot()
        if snapshot.number > 0 and self.read(name).dtypes != df.dtypes:
            raise ValueError(f"the table {name} exists already, with other columns")
        table.publish(df, snapshot)
        return table.read()

    def table_names(self) -> list[str]:
        """List the candidate table names for `read`."""
        visible_names = {name for name in self.root.names() if not name.startswith("_")}
        return sorted({LAKE_TABLE} | visible_names - {"checkpoints", "replays"})

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table, detecting its type and schema."""
        if name == LAKE_TABLE:
            return self.lake().read()
        folder = self.root / name
        table = VersionedTable.find(self.spark, folder) or BatchTable.find(
            self.spark, folder
        )
        return table.read() if table else self.spark.read.parquet(folder.path)

    def reclaimable(self) -> list[str]:
        """List obsolete paths from earlier runs that the storage owner can safely delete."""
        tables = (
            VersionedTable.find(self.spark, self.root / name, self.kept_versions)
            for name in self.table_names()
        )
        return sorted(
            folder.path
            for table in (self.lake(), *tables)
            if table
            for folder in table.reclaimable()
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return (self.root / "checkpoints" / stream_name).path
