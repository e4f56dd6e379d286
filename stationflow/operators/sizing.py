"""Sizes shuffles by row count, so that per-task memory does not grow with the input.

Adaptive query execution never exceeds the session's shuffle partition count, and coalesces partitions by
compressed size. A reading compresses to a few bytes, so either way one task can end up sorting many millions.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000

_WIDTH = "spark.sql.shuffle.partitions"


def estimate_num_partitions(spark: SparkSession, row_cnt: int) -> int | None:
    """Return a partition count for at most about `ROWS_PER_TASK` rows each, or None if the default suffices."""
    required = math.ceil(row_cnt / ROWS_PER_TASK)
    configured = int(spark.conf.get(_WIDTH))
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_for_row_count(
    rows: DataFrame, keys: Sequence[str], row_cnt: int
) -> DataFrame:
    """Repartition by ``keys`` for up to ``row_cnt`` rows, if the default partitioning is insufficient.

    This replaces the shuffle of a subsequent window, join or aggregation on the same keys.
    """
    num_partitions = estimate_num_partitions(rows.sparkSession, row_cnt)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


@contextmanager
def bounded_tasks(spark: SparkSession, row_cnt: int) -> Iterator[None]:
    """Size all scans and shuffles that the session runs inside a ``with`` block for ``row_cnt`` rows.

    Use this for an eagerly evaluated step with many shuffles. The original settings are restored on exit.
    """
    num_partitions = estimate_num_partitions(spark, row_cnt)
    if num_partitions is None:
        yield
        return
    conf_overrides = {
        _WIDTH: num_partitions,
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    original_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
