"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationflow.storage.folders import Folder, OwnFolder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """A fresh folder inside the shared one that ``spark.checkpoint.dir`` names.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder.at(spark, checkpoint_dir).new_child("stationflow_")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so that they are computed only once.

    This truncates the lineage and gives the planner accurate size statistics, so it broadcasts the result only
    if it is small. The files are deleted when the enclosing `scratch_scope`, if any, exits.
    """
    return _store(rows, _create_scoped_folder(rows.sparkSession))


class ScratchTable:
    """Accumulates per-iteration results in one scratch folder that can be read as a single table."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _create_scoped_folder(spark)
        self._schemas: list[StructType] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return their materialized copy. Every append must have the same columns."""
        self._schemas.append(rows.schema)
        return _store(rows, self._folder / f"step-{len(self._schemas)}")

    def read(self) -> DataFrame:
        """Read all appended rows. Requires at least one prior call to `add`."""
        return self._spark.read.schema(self._schemas[0]).parquet(
            self._folder.path, recursiveFileLookup=True
        )


def _create_scoped_folder(spark: SparkSession) -> OwnFolder:
    folder = create_scratch_folder(spark)
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return folder


def _store(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the files `materialize` writes in a ``with`` block on exit. Consume the results inside the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cache_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames, all of which are unpersisted when the ``with`` block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows))
