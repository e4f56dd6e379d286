"""Shared operator helpers for keying rows, adding result columns and materializing intermediate DataFrames."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit

from stationflow.storage.scratch import materialize

ROW_KEY = ["rank", "variant"]
LAST_RANK = 2**63 - 1

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> list[Column]:
    """Return the `ROW_KEY` expressions, which need no shuffle and are deterministic across task retries.

    ``rank`` is the ``doc_id``, with nulls sorted last. ``variant`` is a hash that distinguishes texts sharing an ID.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(LAST_RANK)),
        F.hash(text_or_empty()),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` columns and ``text``, with null texts replaced by empty strings."""
    return docs.select(*row_key(), text_or_empty()).toDF(*ROW_KEY, "text")


def annotate(rows: DataFrame, results: Column) -> DataFrame:
    """Add the fields of the ``results`` struct as columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that downstream filters reuse it instead of recomputing it.
    """
    unpacked = inline(array(results))
    result_cols = rows.select(unpacked).columns
    passthrough_cols = [
        name.replace("`", "``")
        for name in rows.columns
        if name.lower() not in result_cols
    ]
    return rows.select(*[f"`{name}`" for name in passthrough_cols], unpacked)


def annotate_from(
    docs: DataFrame, lookup_df: DataFrame, result_fn: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``lookup_df`` and `annotate` documents with ``result_fn(value)``; unmatched rows get a null value.

    ``lookup_df`` must be unique on `ROW_KEY` and contain the key columns followed by one value column.
    """
    unique_prefix = "_" * max(map(len, docs.columns))
    *key_cols, value_col = aliases = [
        unique_prefix + name for name in lookup_df.columns
    ]
    join_cond = [
        key_expr == col(key_col)
        for key_expr, key_col in zip(row_key(), key_cols, strict=True)
    ]
    return annotate(
        docs.join(lookup_df.toDF(*aliases), join_cond, "left"),
        result_fn(col(value_col)),
    ).drop(*aliases)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with shuffle file cleanup enabled (see `freeing_shuffles`)."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, so disk usage does not accumulate across steps."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def num_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
