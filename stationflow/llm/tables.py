"""Reads corpus tables with explicit schemas from a directory containing one ``<table>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from stationflow.llm.training import is_held_out
from stationflow.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning for parallelism if needed."""
    return _repartition_if_needed(_read(spark, data_dir, "documents"), "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw web pages, repartitioning for parallelism if needed."""
    return _repartition_if_needed(_read(spark, data_dir, "pages"), "page_id")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return _read(spark, data_dir, "benchmark")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return _read(spark, data_dir, "labels").filter(~is_held_out())


def _repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input has so few row groups that at least half of the cores would be idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) > cores
        or 2 * df.select(spark_partition_id()).distinct().count() > cores
    ):
        return df
    return df.repartition(cores, key)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
