"""Deduplicates sequences in the same shuffle that partitions them by block.

Aggregating by position would scatter each sequence across all partitions, forcing the next step to shuffle
every row again. Partitioning by block needs only one shuffle, but a block with many duplicates would overload
its task. Block sizes are therefore counted first, and only skewed blocks are pre-aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, pmod, struct, xxhash64

from stationflow.operators.ranking import greatest_per_key
from stationflow.operators.sizing import (
    repartition_for_row_count,
    estimate_num_partitions,
)

# Blocks below this size cannot overload a task, so they are not skewed however small the others are.
MIN_SKEWED_BLOCK_ROWS = 50_000

_BUCKETS_PER_TASK = 8
_MIN_BUCKETS = 4_096
_MAX_BUCKETS = 50_000
# A skewed bucket exceeds both this multiple of the mean bucket size and half the target rows per task.
_SKEW_FACTOR = 4


def greatest_per_position(
    df: DataFrame, block_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by block and position ``at``, keeping the greatest ``order_cols`` tuple. Nulls sort lowest.

    The result is partitioned by block and sorted by position, so windows and aggregations within a block need
    no further shuffle. The partition count scales with the row count to bound task size. ``df`` is read more
    than once and should be a plain scan.
    """
    df = df.select(*block_cols, "at", *order_cols)
    row_cnt, is_skewed = _detect_skewed_blocks(df, block_cols)
    if is_skewed is not None:
        pre_aggregated = greatest_per_key(
            df.filter(is_skewed), ["at", *block_cols], order_cols
        )
        df = df.filter(~is_skewed).unionByName(pre_aggregated)

    block_window = Window.partitionBy(*block_cols).orderBy("at", *order_cols)
    is_duplicate = lead("at").over(block_window).eqNullSafe(col("at"))
    flagged = repartition_for_row_count(df, block_cols, row_cnt).withColumn(
        "_is_outranked", is_duplicate
    )
    return flagged.filter("NOT _is_outranked").drop("_is_outranked")


def greatest_per_key_by_range(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], count_as: str
) -> DataFrame:
    """Deduplicate mostly unique keys like `greatest_per_key`, using range partitions of bounded size.

    Only skewed keys are pre-aggregated: for other rows it would not reduce the shuffle and would sort entire
    input splits. ``df`` is read more than once and should be a plain scan.
    """
    df = df.select(*keys, *order_cols)
    row_cnt, is_skewed = _detect_skewed_blocks(df, keys)
    with_counts = df.withColumn(count_as, lit(1))
    if is_skewed is not None:
        pre_aggregated = greatest_per_key(
            df.filter(is_skewed), keys, order_cols, count_as
        )
        with_counts = with_counts.filter(~is_skewed).unionByName(pre_aggregated)

    num_partitions = estimate_num_partitions(df.sparkSession, row_cnt)
    partitioned = (
        with_counts.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else with_counts.repartitionByRange(*keys)
    )
    grouped = partitioned.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_greatest"), F.sum(count_as).alias(count_as)
    )
    return grouped.select(*keys, "_greatest.*", count_as)


def _detect_skewed_blocks(
    df: DataFrame, block_cols: Sequence[str]
) -> tuple[int, Column | None]:
    """Return the row count and a predicate matching all rows of skewed blocks (None if there is no skew).

    Blocks are hashed into a bounded number of buckets, so the collected counts stay small at any cardinality.
    The predicate may therefore also match a few rows from other blocks.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_cnt = min(
        max(_BUCKETS_PER_TASK * shuffle_partitions, _MIN_BUCKETS), _MAX_BUCKETS
    )
    bucket = pmod(xxhash64(*block_cols), bucket_cnt)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_cnt = sum(bucket_sizes.values())
    num_partitions = (
        estimate_num_partitions(df.sparkSession, row_cnt) or shuffle_partitions
    )
    skew_threshold = max(
        _SKEW_FACTOR * row_cnt / bucket_cnt,
        row_cnt / num_partitions / 2,
        MIN_SKEWED_BLOCK_ROWS,
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    return row_cnt, bucket.isin(skewed_buckets) if skewed_buckets else None
