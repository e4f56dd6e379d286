"""Allocates amounts across pairs of a ``source`` with a ``supply`` and a ``sink`` with a ``demand``.

The iterative algorithms periodically checkpoint to shared storage to truncate lineage.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from stationflow.storage.scratch import ScratchTable, materialize

_ITERATIONS_PER_CHECKPOINT = 4
_CAPACITIES = {"source": "supply", "sink": "demand"}
_LOWER_BOUND_EXPR = "least(sure_supply, sure_demand)"


def allocate_greedily(pairs_df: DataFrame) -> DataFrame:
    """Allocate to pairs in (``cost``, ``source``, ``sink``) order, up to the remaining supply and demand.

    The result has ``source``, ``sink``, ``cost`` and a positive ``amount``, and exactly matches that of a
    sequential greedy pass.

    To avoid a global sort, each pair tracks a lower and an upper bound on its amount. An endpoint's remaining
    capacity for a pair is at most its capacity minus the lower bounds of its preceding pairs, and at least its
    capacity minus their upper bounds. Bounds are tightened alternately by source and by sink. Converged pairs
    are removed and their amounts subtracted from the capacities, so each pass handles only unresolved pairs.
    """
    bounds_df = pairs_df.withColumns(
        {capacity: col(capacity).cast("bigint") for capacity in _CAPACITIES.values()}
    )
    bounds_df = bounds_df.selectExpr(
        "*", "least(supply, demand) AS at_most", "0 AS sure_supply", "0 AS sure_demand"
    )
    bound_updates = [_tighten_bounds(endpoint) for endpoint in _CAPACITIES]
    checkpoints = ScratchTable(pairs_df.sparkSession)
    has_converged = expr(f"{_LOWER_BOUND_EXPR} >= at_most")
    while True:
        for update in bound_updates * _ITERATIONS_PER_CHECKPOINT:
            bounds_df = bounds_df.withColumns(update).filter("at_most > 0")
        checkpoint_df = checkpoints.add(bounds_df)
        bounds_df = checkpoint_df.filter(~has_converged)
        if bounds_df.isEmpty():
            return (
                checkpoints.read()
                .filter(has_converged)
                .selectExpr("source", "sink", "cost", "at_most AS amount")
            )
        for endpoint, capacity in reversed(_CAPACITIES.items()):
            allocated_df = (
                checkpoint_df.filter(has_converged)
                .groupBy(endpoint)
                .agg(F.sum("at_most").alias("taken"))
            )
            remaining = col(capacity) - zeroifnull("taken")
            bounds_df = (
                bounds_df.join(allocated_df, endpoint, "left")
                .withColumn(capacity, remaining)
                .drop("taken")
            )


def _tighten_bounds(endpoint: str) -> dict[str, Column]:
    capacity = _CAPACITIES[endpoint]
    priority_window = Window.partitionBy(endpoint).orderBy("cost", "source", "sink")
    prev_pairs_window = priority_window.rowsBetween(Window.unboundedPreceding, -1)
    min_remaining = col(capacity) - zeroifnull(F.sum("at_most").over(prev_pairs_window))
    max_remaining = col(capacity) - zeroifnull(
        F.sum(expr(_LOWER_BOUND_EXPR)).over(prev_pairs_window)
    )
    return {
        f"sure_{capacity}": greatest(min_remaining, lit(0)),
        "at_most": least("at_most", max_remaining),
    }


def allocate_in_groups(endpoints_df: DataFrame) -> DataFrame:
    """Compute the `allocate_greedily` result within groups of equal-cost pairs, without generating the pairs.

    ``endpoints_df`` has ``group``, ``id`` and a ``surplus``, positive for a source and negative for a sink.
    Each side's cumulative amounts, ordered by id, define intervals. Every source-sink overlap yields one row of
    ``source``, ``sink`` and ``amount``. Unmatched supply or demand has null for the other endpoint.
    """
    capacities_df = endpoints_df.selectExpr(
        "group", "id", "surplus > 0 AS gives", "abs(bigint(surplus)) AS up_to"
    )
    breakpoints = _with_running_aggregates(
        capacities_df, ["group", "gives"], asc("id"), {"up_to": F.sum}
    ).groupBy("group", "up_to")
    breakpoints = breakpoints.agg(
        expr("min(IF(gives, id, NULL)) AS source"),
        expr("min(IF(gives, NULL, id)) AS sink"),
    )
    assigned_df = _with_running_aggregates(
        breakpoints, ["group"], desc("up_to"), {"source": F.min, "sink": F.min}
    )
    intervals_df = _with_running_aggregates(
        assigned_df.withColumn("since", col("up_to")),
        ["group"],
        asc("up_to"),
        {"since": F.max},
        -1,
    )
    return intervals_df.selectExpr(
        "source", "sink", "up_to - coalesce(since, 0) AS amount"
    ).filter("amount > 0")


def _with_running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: Column,
    aggregates: dict[str, Callable],
    frame_end: int = 0,
) -> DataFrame:
    """Replace columns with their running aggregates per key. ``frame_end=-1`` excludes the current row.

    Rows are range-partitioned into blocks, so the per-key window only processes one summary row per block.
    """
    blocks_df = materialize(
        df.repartitionByRange(*keys, order).withColumn("block", spark_partition_id())
    )
    prev_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = blocks_df.groupBy(*keys, "block").agg(
        *[
            agg_func(agg_func(name)).over(prev_blocks_window).alias(name)
            for name, agg_func in aggregates.items()
        ]
    )
    combined_df = blocks_df.withColumn("is_row", lit(True)).unionByName(
        prefix_df, allowMissingColumns=True
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("is_row", order)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, frame_end)
    running_aggs = {
        name: agg_func(name).over(running_window)
        for name, agg_func in aggregates.items()
    }
    return combined_df.withColumns(running_aggs).filter("is_row").select(*df.columns)


def fit_to_marginals(pairs_df: DataFrame, num_iterations: int) -> DataFrame:
    """Apply iterative proportional fitting to the pairs' ``amount``.

    Each iteration scales each source's pairs to sum to its supply, then each sink's pairs to sum to its
    demand. The pairs are materialized once and never change. An iteration only computes one factor per source
    and one per sink, using map-side partial aggregation, so an endpoint with many pairs causes no skew.
    """
    if num_iterations < 1:
        return pairs_df
    pairs_df = materialize(pairs_df)
    scaled_df = pairs_df.withColumn("sink_factor", lit(1.0))
    for remaining_iterations in reversed(range(num_iterations)):
        source_factors_df = _compute_scaling_factors(
            scaled_df, "source", other_end="sink"
        )
        if remaining_iterations % _ITERATIONS_PER_CHECKPOINT == 0:
            source_factors_df = materialize(source_factors_df)
        sink_factors_df = _compute_scaling_factors(
            pairs_df.join(source_factors_df, "source"), "sink", other_end="source"
        )
        scaled_df = pairs_df.join(sink_factors_df, "sink")
    fitted_amount = expr("amount * source_factor * sink_factor")
    return (
        scaled_df.join(source_factors_df, "source")
        .withColumn("amount", fitted_amount)
        .select(*pairs_df.columns)
    )


def _compute_scaling_factors(
    scaled_df: DataFrame, endpoint: str, other_end: str
) -> DataFrame:
    """Compute the scaling factor for each ``endpoint``, given the factors of ``other_end``."""
    factor = expr(
        f"try_divide(max({_CAPACITIES[endpoint]}), sum(amount * {other_end}_factor))"
    )
    return scaled_df.groupBy(endpoint).agg(factor.alias(f"{endpoint}_factor"))
