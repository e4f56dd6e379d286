"""Registers Parquet folders as external tables in the Spark catalog."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationflow.storage.folders import Folder


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(values: Mapping[str, str]) -> str:
    return f"PARTITION ({', '.join(f'{column} = {_quote_literal(value)}' for column, value in values.items())})"


@dataclass(frozen=True)
class ExternalTable:
    """An external table in the session catalog. Dropping it does not delete its files."""

    spark: SparkSession
    database: str
    database_path: str
    table: str

    @property
    def name(self) -> str:
        """The quoted, qualified name to use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"

    def exists_in(self, base_path: str) -> bool:
        """Return whether the table is in the catalog. Raises `ValueError` if it is located outside ``base_path``."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        description = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        location = Folder.at(self.spark, description["location"]).path
        if not f"{location}/".startswith(f"{base_path}/"):
            raise ValueError(
                f"{self.name} names the table at {location}; choose another database"
            )
        return True

    def create(
        self, schema: str, path: str, partition_cols: Sequence[str] = ()
    ) -> None:
        """Create the database and the table if they do not exist."""
        if self.exists_in(path):
            return
        database = _quote_identifier(self.database)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(self.database_path)}"
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) "
            f"USING parquet {partition_clause} LOCATION {_quote_literal(path)}"
        )

    def add_partitions(self, partitions: Sequence[Mapping[str, str]]) -> None:
        """Register partitions by their column values, without running partition discovery."""
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, partitions))}"
        )

    def drop_partitions(self, partitions: Sequence[Mapping[str, str]]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(_partition_spec, partitions))}"
        )

    def point_to(self, schema: str, base_path: str, path: str) -> None:
        """Atomically set the table location to ``path`` under ``base_path``, creating the table if needed."""
        if self.exists_in(base_path):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(path)}"
            )
        else:
            self.create(schema, path)

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up files added since the last read."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)
