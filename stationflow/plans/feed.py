"""Batch plans for the archived message logs."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.analytics import stations
from stationflow.feed import audits, clock, decode, flow
from stationflow.sources.tables import read_messages, read_table
from stationflow.storage.workspace import Workspace


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the binary JSON feed into typed station snapshots."""
    return decode.snapshots(read_messages(spark, data_dir))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages with their raw bytes and failure reason, and list them."""
    malformed_df = decode.faulty_messages(read_messages(spark, data_dir))
    quarantined_df = Workspace.scratch(spark).save(
        "quarantined_messages", malformed_df.hint("rebalance")
    )
    return quarantined_df.select("msg_partition", "msg_offset", "reason", "rejected")


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by station and poll time, keeping the latest arrival."""
    return decode.observations(read_messages(spark, data_dir)).drop("at")


def tick_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed's polls and report the outages between sessions."""
    return clock.sessions(read_messages(spark, data_dir))


def last_known_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each station's latest count from the log and save it as the stream's initial state table."""
    return Workspace.scratch(spark).save(
        "last_known_state", flow.rebuild_state(read_messages(spark, data_dir))
    )


def parked_fleet_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bikes parked across the network at each poll time."""
    return flow.parked_fleet(read_messages(spark, data_dir))


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, rack count and location."""
    return stations.attribute_history(read_messages(spark, data_dir))


def rack_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rack occupancy per station."""
    return stations.rack_occupancy(read_messages(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from offset gaps in both logs."""
    log_names = ("station_messages", "person_messages")
    return audits.offset_gaps(
        {name: read_table(spark, data_dir, name) for name in log_names}
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's JSON fields and types per day to detect schema drift."""
    return audits.field_profile(read_table(spark, data_dir, "station_messages"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles of the ingestion lag from poll to arrival."""
    return audits.ingest_lag(read_messages(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter stations by message volume."""
    return audits.heavy_senders(read_messages(spark, data_dir))
