"""Helpers for broadcast joins and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(
    df: DataFrame, row_cnt: int, limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint if ``row_cnt`` is at most ``limit``; otherwise let Spark decide. Assumes narrow rows."""
    return broadcast(df) if row_cnt <= limit else df


def salt_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_lane: int,
    how: str = "inner",
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the skewed keys of a many-to-many join and return both sides and the join keys.

    Adaptive query execution (AQE) detects skew by size in bytes, so it misses small partitions that need many
    comparisons. Each side of a skewed key is split into salt buckets of about ``rows_per_lane`` rows and
    replicated for every salt of the other side. A ``left`` join must not replicate its left rows, so they are
    split into more buckets instead. Other keys are neither split nor replicated.
    """
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    left_cnt = count_if(col("_is_left"))
    right_cnt = count_if(~col("_is_left"))
    left_salt_cnt = ceil(left_cnt / rows_per_lane)
    right_salt_cnt = ceil(right_cnt / rows_per_lane)
    if how == "left":
        left_salt_cnt = least(left_salt_cnt * right_salt_cnt, left_cnt)
        right_salt_cnt = lit(1)
    salt_counts = tagged_keys.groupBy(*keys).agg(
        left_salt_cnt.alias("_left_lanes"), right_salt_cnt.alias("_right_lanes")
    )
    skewed_keys = salt_counts.filter("_left_lanes * _right_lanes > 1")
    skewed_key_cnt = skewed_keys.count()
    if skewed_key_cnt == 0:
        return left, right, list(keys)

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_counts = df.join(
            broadcast_if_small(skewed_keys, skewed_key_cnt), list(keys), "left"
        )
        salt_cnt, other_salt_cnt = (
            coalesce(f"{name}s", lit(1)).cast("int")
            for name in (salt_col, other_salt_col)
        )
        salted = with_counts.withColumn(
            salt_col, pmod(F.hash(struct(*df.columns).cast("string")), salt_cnt)
        )
        return salted.select(
            *df.columns,
            salt_col,
            explode(sequence(lit(0), other_salt_cnt - 1)).alias(other_salt_col),
        )

    salt_cols = ["_left_lane", "_right_lane"]
    # Set an explicit partition count so AQE does not coalesce the small salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = add_salts(left, *salt_cols).repartition(
        num_partitions, *keys, *salt_cols
    )
    return salted_left, add_salts(right, *reversed(salt_cols)), [*keys, *salt_cols]
