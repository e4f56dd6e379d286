"""CSV readers and writers, and streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace, xxhash64
from pyspark.sql.types import StructType

# RFC 4180: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default Spark also reads "" as null. With a sentinel that never occurs, only unquoted empty fields are null.
_UNUSED_NULL_MARKER = "\u0001null\u0001"


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool | None = None
) -> DataFrame:
    """Read CSV files with a header row, using an explicit schema.

    Large files are split across tasks unless a field spans multiple lines. If ``multiline`` is None, a quick
    parallel scan detects such fields by looking for lines with an odd number of quotes.
    """
    if multiline is None:
        quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
        quoted_lines = spark.read.text(path).filter(col("value").contains('"'))
        multiline = quoted_lines.filter(quote_count % 2 == 1).count() > 0
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, multiLine=multiline, nullValue=_UNUSED_NULL_MARKER)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder as CSV that round-trips through `read_csv`."""
    df.write.options(
        **_CSV_DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def read_whole_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read each file as one row with ``file_id`` (a hash of its path) and the raw ``file_text``."""
    files = (spark.readStream if streaming else spark.read).text(path, wholetext=True)
    return files.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("value").alias("file_text"),
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
