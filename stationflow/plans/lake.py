"""Plans that backfill, repair and audit the data lake."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.analytics import demand
from stationflow.jobs import lake as upkeep
from stationflow.sources.replay import replay_table
from stationflow.sources.tables import read_messages, read_table
from stationflow.storage.workspace import Workspace
from stationflow.streaming.rent_return import LakeSink, RentReturnStream
from stationflow.streaming.runner import run_replay


def rent_return_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rentals and returns into the lake from the log, including late messages and corrections."""
    lake = Workspace.scratch(spark).lake()
    upkeep.backfill(lake, read_messages(spark, data_dir))
    return lake.read()


def late_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a lake, upsert late and corrected snapshots, and return the changed rows."""
    workspace = Workspace.scratch(spark)
    stream = RentReturnStream(workspace, [LakeSink(workspace)])
    run_replay(stream.writer, replay_table(workspace, data_dir))
    return upkeep.repair(workspace.lake(), read_messages(spark, data_dir))


def dedup_rent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the lake deduplicated by station and poll time."""
    target = Workspace.scratch(spark).root / "clean_rent_history"
    return upkeep.write_deduplicated_copy(
        read_table(spark, data_dir, "rent_history"), target.path
    )


def flow_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake rows whose rental or return counts do not match the change in parked bikes."""
    return demand.inconsistent_flows(read_table(spark, data_dir, "rent_history"))
