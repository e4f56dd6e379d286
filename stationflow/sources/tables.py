"""Reads the input tables from a folder that holds one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path: a single Parquet file or an optionally partitioned folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from `schemas.TABLES`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_messages(
    spark: SparkSession, data_dir: str, name: str = "station_messages"
) -> DataFrame:
    """Read a message log, repartitioning if needed to parallelize payload parsing."""
    return repartition_if_underparallelized(
        read_table(spark, data_dir, name), "msg_partition", "msg_offset"
    )


def read_uploads(spark: SparkSession, data_dir: str, data_set: str) -> DataFrame:
    """Read the raw CSV uploads of one data set as ``file_id`` and ``file_text``."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    return repartition_if_underparallelized(
        uploads.filter(uploads["data_set"] == data_set).select("file_id", "file_text"),
        "file_id",
    )


def repartition_if_underparallelized(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Hash-partition by ``partition_cols`` across all cores if the scan would leave at least half of them idle.

    Payloads compress so well that a single input split can take minutes to parse. Large inputs already have
    enough splits and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_cols)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema. The optimizer prunes it from unions and joins."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS blank) LIMIT 0"
    )
