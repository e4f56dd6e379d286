"""Ranking and quantile operators that reduce each key on the map side before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the greatest ``order_cols`` tuple per key, comparing columns in order. Nulls sort lowest.

    If ``count_as`` is set, add a column of that name with each key's input row count.
    """
    counts = [count("*").alias(count_as)] if count_as else []
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_greatest"), *counts
    )
    return grouped.select(*keys, "_greatest.*", *([count_as] if count_as else []))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies the window group limit in each task before the shuffle, so even a skewed key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the per-key cumulative counts that `quantile` and `median` need to a histogram.

    ``weight_col`` holds the frequency of each value in ``value_col``. Spark's exact percentiles hold all of a
    key's values in memory. A histogram is instead aggregated on the map side, and only its distinct values are
    sorted, which can spill to disk.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "_up_to": F.sum(weight_col).over(cumulative_window),
        "_total": F.sum(weight_col).over(full_window),
    }
    return histogram.withColumns(counts).withColumn(
        "_below", col("_up_to") - col(weight_col)
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate `with_ranks` output to the smallest value whose cumulative fraction is at least ``probability``."""
    return expr(f"min({value_col}) FILTER (WHERE _up_to >= {probability}D * _total)")


def median(value_col: str) -> Column:
    """Aggregate `with_ranks` output to the median, averaging the two middle values if the count is even."""
    return expr(
        f"avg({value_col}) FILTER (WHERE 2 * _up_to >= _total AND 2 * _below <= _total)"
    )
