"""Kafka streaming source. The ``spark-sql-kafka-0-10`` package must be on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Maximum messages per micro-batch for the station feed and for human-readable debug output.
FEED_BATCH_LIMIT = 10_000
TAP_BATCH_LIMIT = 1_000

# Columns that uniquely identify a message and break ties on arrival time.
LOG_POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Spark config keys for the station feed's bootstrap servers and topic.
SERVERS_CONFIG_KEY = "spark.stationflow.broker.servers"
TOPIC_CONFIG_KEY = "spark.stationflow.broker.topic"


@dataclass(frozen=True)
class Subscription:
    """Connection and rate limit settings for a Kafka topic subscription.

    A new stream starts at the earliest retained offsets by default. If offsets expire while a job is down,
    it skips them instead of failing; `streaming.monitoring` reports how many were lost.
    """

    servers: str
    topic: str
    batch_limit: int | None = FEED_BATCH_LIMIT
    starting_offsets: str = "earliest"

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Subscription | None":
        """Build the station feed subscription from `SERVERS_CONFIG_KEY` and `TOPIC_CONFIG_KEY`.

        Returns None if no broker is configured.
        """
        servers = spark.conf.get(SERVERS_CONFIG_KEY, None)
        return cls(servers, spark.conf.get(TOPIC_CONFIG_KEY)) if servers else None

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(self.batch_limit)} if self.batch_limit else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
            **rate_limit_options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame of messages."""
        return as_messages(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


def as_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to `schemas.MESSAGES`, casting arrival time to local time in the session time zone."""
    return records.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
    )
