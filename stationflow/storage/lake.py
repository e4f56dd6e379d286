"""The data lake: rentals and returns stored as plain Parquet in ``ymd=.../hh=...`` partitions."""

import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, regexp_extract
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.sources.tables import empty_dataframe
from stationflow.storage.catalog import ExternalTable
from stationflow.storage.folders import Folder, OwnFolder

PARTITION_COLUMNS = ["ymd", "hh"]

# Spark embeds the same UUID in the name of every file produced by a write.
_WRITE_ID_PATTERN = r"^part-\d+-([0-9a-f-]{36})"
_DELIVERY_PREFIX = "delivery_"
_FINISHED_PREFIX = "finished-"
_FILE_NAME_COLUMN = "file_name"
# The partition value that Spark and Hive use for nulls.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Lake:
    """A partitioned dataset with idempotent writes, compatible with any Parquet reader.

    Each write is first staged in a folder that readers ignore. While its files are moved into place, an
    in-progress marker in ``_moving`` identifies them to `read`, so atomic folder renames are not required.

    * ``_deliveries/<name>`` stages an appended batch (a delivery). It remains, without data, as a commit record.
    * ``_replaced/<id>`` stages new hourly partitions, and afterwards holds the files they replaced.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, catalog_table: ExternalTable
    ):
        self.spark = spark
        self.folder = folder
        self.entry = catalog_table
        self._tickets = folder / "_moving"
        self._rewrite_ticket = self._tickets / "rewrite.json"

    def create(self) -> None:
        """Create the folder, the database and the table if they do not exist."""
        if not (self.folder.exists() and self.entry.exists_in(self.folder.path)):
            self.folder.create()
            self._discover()

    def refresh(self) -> None:
        """Discover partitions written directly to the folder and register them in the catalog."""
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no lake at {self.folder.path}")
        if self._rewrite_ticket.exists():
            raise RuntimeError(
                f"a rewrite of {self.folder.path} is running, or stopped and must be rerun"
            )
        self._discover()

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read every row exactly once, excluding in-progress appends. ``ymd`` and ``hh`` remain strings.

        If ``days`` is given, other partitions are pruned before their files are listed.
        """
        # Check before and after listing files, because an append may start or finish in between.
        in_progress = self._arriving()
        live_df = self._read(self.folder, days)
        if in_progress := in_progress | self._arriving():
            live_df = live_df.filter(~_extract_write_id().isin(list(in_progress)))
        if self._rewrite_ticket.exists():
            live_df = self._as_if_rewritten(live_df, days)
        return live_df.drop(_FILE_NAME_COLUMN)

    def days(self) -> list[str]:
        """Return the sorted ``ymd`` partition values without reading any data."""
        return sorted(_list_partitions(self.folder, "ymd"))

    def files(self) -> DataFrame:
        """Return ``ymd``, ``hh``, ``file_cnt`` and ``byte_cnt`` per partition, using only the file listing.

        ``is_arranged`` is true if all of a partition's files come from a single rewrite with ``arranged=True``.
        """
        files_df = self.spark.read.load(
            self.folder.path, format="binaryFile", recursiveFileLookup=True
        )
        path_pattern = r"/ymd=([^/]*)/hh=([^/]*)/([^/]*)$"
        path_cols = {
            name: regexp_extract("path", path_pattern, i)
            for i, name in enumerate([*PARTITION_COLUMNS, _FILE_NAME_COLUMN], 1)
        }
        min_write_id = F.min(_extract_write_id())
        max_write_id = F.max(_extract_write_id())
        is_arranged = (min_write_id == max_write_id) & min_write_id.isin(
            (self.folder / "_arranged").names()
        )
        files_by_partition = files_df.withColumns(path_cols).groupBy(*PARTITION_COLUMNS)
        return files_by_partition.agg(
            count("*").alias("file_cnt"),
            F.sum("length").alias("byte_cnt"),
            is_arranged.alias("is_arranged"),
        )

    def append(self, df: DataFrame, delivery_id: str) -> None:
        """Append rows exactly once per ``delivery_id``. A retry only completes the unfinished steps."""
        delivery_folder = self.folder / "_deliveries" / delivery_id
        if not delivery_folder.is_published():
            with delivery_folder.publishing() as attempt:
                self._write(rebalance_by_hour(df), attempt.folder)
                attempt.notes.update(_describe_staged_write(attempt.folder))
        staged = delivery_folder.published()
        marker = (
            self._tickets
            / f"{_DELIVERY_PREFIX}{staged.notes['write_id']}_{delivery_id}"
        )
        if staged.notes["write_id"] and not (
            marker.exists() or delivery_folder.names(_FINISHED_PREFIX)
        ):
            marker.write_json({})
        if marker.exists():
            staged.folder.merge_into(self.folder)
            self._announce(staged.notes["hours"])
            marker.move_to(delivery_folder.new_child(_FINISHED_PREFIX))

    def replace_hours(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the hourly partitions present in ``df`` and leave all others untouched.

        Only one rewrite may run at a time, with no concurrent appends to its partitions. With ``arranged``,
        the existing partitioning of ``df`` determines the file layout, which `files` reports as ``is_arranged``.
        """
        self.finish_rewrite()
        staging = (self.folder / "_replaced").new_child("rewrite-")
        try:
            self._write(df if arranged else rebalance_by_hour(df), staging / "new")
            manifest = _describe_staged_write(staging / "new")
            self._refuse_arriving(manifest["hours"])
        except BaseException:
            staging.remove()
            raise
        if arranged and manifest["write_id"]:
            (self.folder / "_arranged" / manifest["write_id"]).write_json({})
        self._rewrite_ticket.write_json({"name": staging.name, **manifest})
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Swap in the partitions of a fully staged rewrite, resuming it if a previous run was interrupted."""
        if not self._rewrite_ticket.exists():
            return
        manifest = self._rewrite_ticket.read_json()
        staging = self.folder / "_replaced" / manifest["name"]
        if not (staging / "displaced.json").exists():
            for day in set(self.folder.names("ymd=")) & set((staging / "new").names()):
                for hour in set((self.folder / day).names("hh=")) & set(
                    (staging / "new" / day).names()
                ):
                    (self.folder / day / hour).move_to(
                        (staging / "old" / day).new_child(f"{hour}-")
                    )
            (staging / "displaced.json").write_json({})
        (staging / "new").merge_into(self.folder)
        self._announce(manifest["hours"])
        self._rewrite_ticket.move_to(staging.new_child(_FINISHED_PREFIX))

    def drop_days(self, days: Collection[str]) -> list[str]:
        """Drop the partitions for ``days`` from the catalog and return the day paths that still need deleting.

        Files are deleted immediately only if this process created the lake. Otherwise that is left to its owner.
        """
        day_folders = {
            ymd: day_folder
            for ymd, day_folder in _list_partitions(self.folder, "ymd").items()
            if ymd in days
        }
        partitions = [
            {"ymd": ymd, "hh": hh}
            for ymd, day_folder in day_folders.items()
            for hh in _list_partitions(day_folder, "hh")
        ]
        if partitions and self.entry.exists_in(self.folder.path):
            self.entry.drop_partitions(partitions)
        for day_folder in day_folders.values():
            if isinstance(day_folder, OwnFolder):
                day_folder.remove()
        return [
            day_folder.path
            for day_folder in day_folders.values()
            if day_folder.exists()
        ]

    def reclaimable(self) -> list[Folder]:
        """List the folders holding files replaced by completed rewrites."""
        replaced = self.folder / "_replaced"
        return [
            replaced / name
            for name in replaced.names()
            if (replaced / name).names(_FINISHED_PREFIX)
        ]

    def _arriving(self) -> dict[str, str]:
        """Map write IDs to delivery IDs for the appends whose files are still being moved."""
        return dict(
            name.removeprefix(_DELIVERY_PREFIX).split("_", 1)
            for name in self._tickets.names(_DELIVERY_PREFIX)
        )

    def _refuse_arriving(self, partitions: list[dict[str, str]]) -> None:
        """Raise if an in-progress append overlaps ``partitions``, as a rewrite would replace its files unread."""
        for delivery_id in self._arriving().values():
            staged = (self.folder / "_deliveries" / delivery_id).published()
            if any(partition in partitions for partition in staged.notes["hours"]):
                raise RuntimeError(
                    f"the delivery {delivery_id} is running, or stopped and must be rerun first"
                )

    def _as_if_rewritten(
        self, live_df: DataFrame, days: Collection[str] | None
    ) -> DataFrame:
        """Return the rows as they will be after the in-progress rewrite. A new file may be staged, live, or both."""
        manifest = self._rewrite_ticket.read_json()
        partition_keys = [
            f"{partition['ymd']} {partition['hh']}" for partition in manifest["hours"]
        ]
        is_new = _extract_write_id().eqNullSafe(manifest["write_id"])
        staging = self.folder / "_replaced" / manifest["name"] / "new"
        staged_df = self._read(
            staging, _list_partitions(staging, "ymd") if days is None else days
        )
        staged_only_df = staged_df.join(
            live_df.filter(is_new), [*PARTITION_COLUMNS, _FILE_NAME_COLUMN], "left_anti"
        )
        return live_df.filter(
            is_new | ~concat_ws(" ", *PARTITION_COLUMNS).isin(partition_keys)
        ).unionByName(staged_only_df)

    def _discover(self) -> None:
        self.entry.create(schemas.RENT_HISTORY, self.folder.path, PARTITION_COLUMNS)
        self.spark.catalog.recoverPartitions(self.entry.name)

    def _announce(self, partitions: list[dict[str, str]]) -> None:
        """Register new partitions so that SQL readers see them immediately, if the lake is in the catalog."""
        if partitions and self.entry.exists_in(self.folder.path):
            self.entry.add_partitions(partitions)

    def _read(self, folder: Folder, days: Collection[str] | None) -> DataFrame:
        """Read a partitioned folder, adding each row's source file name."""
        reader = self.spark.read.schema(schemas.RENT_HISTORY).option(
            "basePath", folder.path
        )
        if days is None:
            paths = [folder.path]
        else:
            paths = [
                day_folder.path
                for ymd, day_folder in _list_partitions(folder, "ymd").items()
                if ymd in days
            ]
        if not paths:
            return empty_dataframe(
                self.spark, f"{schemas.RENT_HISTORY}, {_FILE_NAME_COLUMN} string"
            )
        return reader.parquet(*paths).select("*", f"_metadata.{_FILE_NAME_COLUMN}")

    def _write(self, df: DataFrame, folder: Folder) -> None:
        target_schema = StructType.fromDDL(schemas.RENT_HISTORY)
        df.to(target_schema).write.partitionBy(*PARTITION_COLUMNS).parquet(folder.path)


def rebalance_by_hour(df: DataFrame) -> DataFrame:
    """Rebalance by hour to avoid small files, while letting Spark split skewed partitions across tasks."""
    return df.hint("rebalance", *PARTITION_COLUMNS)


def _list_partitions(folder: Folder, column: str) -> dict[str, Folder]:
    """Map each partition value of ``column`` to its subfolder, excluding the null partition."""
    prefix = f"{column}="
    partition_folders = {
        unquote(name.removeprefix(prefix)): folder / name
        for name in folder.names(prefix)
    }
    partition_folders.pop(_NULL_PARTITION, None)
    return partition_folders


def _describe_staged_write(folder: Folder) -> dict:
    """Return a staged write's partitions (``hours``) and its ``write_id``, which is None if it has no files."""
    day_folders = _list_partitions(folder, "ymd")
    partitions = [
        {"ymd": ymd, "hh": hh}
        for ymd, day_folder in day_folders.items()
        for hh in _list_partitions(day_folder, "hh")
    ]
    hour_folders = (
        folder / day / hour
        for day in folder.names("ymd=")
        for hour in (folder / day).names("hh=")
    )
    write_ids = (
        re.match(_WRITE_ID_PATTERN, name)[1]
        for hour_folder in hour_folders
        for name in hour_folder.names("part-")
    )
    return {"hours": partitions, "write_id": next(write_ids, None)}


def _extract_write_id() -> Column:
    return regexp_extract(_FILE_NAME_COLUMN, _WRITE_ID_PATTERN, 1)
