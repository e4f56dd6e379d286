"""Ordered operations on sequences that are too long for one task.

A plain window sends every row of a key to the same task. These operators split each key's sequence into
blocks by an integer column ``at``, process each block, and then combine the results using the one or two
boundary rows of each block. With ``at`` in seconds and one-day blocks, a window partition holds at most
86,400 positions or two rows per day, regardless of key skew.

``at`` must be unique within its key, unless the caller sets ``has_copies``. In that case, rows are
deduplicated to the greatest row per position, and only the columns passed to the operator are kept.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from stationflow.functions.times import DAY_S, period_start
from stationflow.operators.copies import greatest_per_position

_BACKWARD, _FORWARD = -1, 1
_PREFIXES = {_BACKWARD: "prev_", _FORWARD: "next_"}


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    within: int | None = None,
    block: int | None = DAY_S,
    has_copies: bool = False,
) -> DataFrame:
    """Add ``prev_at`` and ``prev_<column>`` from the key's previous row.

    The values are null if there is no previous row or if it is more than ``within`` away, when set. Pass
    ``block=None`` to use a plain window if all sequences are known to be short.
    """
    return _with_neighbour(rows, keys, columns, _BACKWARD, within, block, has_copies)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    within: int | None = None,
    block: int | None = DAY_S,
    has_copies: bool = False,
) -> DataFrame:
    """Add ``next_at`` and ``next_<column>`` from the key's next row, like `with_previous`."""
    return _with_neighbour(rows, keys, columns, _FORWARD, within, block, has_copies)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    amount_exprs: Mapping[str, str],
    block: int = DAY_S,
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each named expression in ``amount_exprs``.

    ``rows`` is read twice, so materialize it first if it is expensive to compute.
    """
    key_window = Window.partitionBy(*keys).orderBy("_block")
    prev_blocks_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = _block_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {name: expr(f"sum({amount})") for name, amount in amount_exprs.items()}

    blocks_df = rows.withColumn("_block", period_start("at", block))
    offsets_df = blocks_df.groupBy(*keys, "_block").agg(
        *[
            F.sum(total).over(prev_blocks_window).alias(f"_carried_{name}")
            for name, total in sums.items()
        ]
    )
    totals = {
        name: total.over(running_window) + zeroifnull(f"_carried_{name}")
        for name, total in sums.items()
    }
    return (
        blocks_df.join(offsets_df, [*keys, "_block"], "left")
        .withColumns(totals)
        .select(*rows.columns, *totals)
    )


def runs(
    rows: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    max_step: int | None = None,
    keep: str = "true",
    block: int = DAY_S,
    has_copies: bool = False,
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with equal ``state`` columns (gaps and islands).

    A gap longer than ``max_step`` also ends a run. The result has the keys, the state, ``first_at``,
    ``last_at``, ``row_cnt`` and ``next_at``, the start of the key's next run. ``keep`` is a SQL predicate on
    those columns; runs in the interior of a block are filtered before the next shuffle.
    """
    blocks_df = rows.select(
        *keys, *state, "at", period_start("at", block).alias("_block")
    )
    if has_copies:
        blocks_df = greatest_per_position(blocks_df, [*keys, "_block"], state)
    block_runs_df = _find_runs_within_blocks(blocks_df, keys, state, max_step).filter(
        f"_at_edge OR ({keep})"
    )
    return _merge_boundary_runs(block_runs_df, keys, state, max_step).filter(keep)


def _block_window(keys: Sequence[str], order: str = "at") -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(order)


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    offset: int,
    within: int | None,
    block: int | None,
    has_copies: bool,
) -> DataFrame:
    use_overlap = block is not None and within is not None and within <= block
    row_block = lit(0) if block is None else period_start("at", block)
    blocks_df = rows.withColumn(
        "_block",
        (
            _overlapping_blocks(row_block, -offset * within, block)
            if use_overlap
            else row_block
        ),
    )
    if has_copies:
        blocks_df = greatest_per_position(blocks_df, [*keys, "_block"], columns)

    lookups = {
        _PREFIXES[offset] + name: lead(name, offset) for name in ["at", *columns]
    }
    if use_overlap or block is None:
        result_df = _apply_window_lookups(
            blocks_df, lookups, _block_window(keys)
        ).filter(col("_block") == row_block)
    else:
        result_df = _apply_lookups_across_blocks(blocks_df, keys, lookups, offset)

    if within is not None:
        is_in_range = expr(f"abs({_PREFIXES[offset]}at - at) <= {within}")
        result_df = result_df.withColumns(
            {name: when(is_in_range, col(name)) for name in lookups}
        )
    return result_df.drop("_block")


def _overlapping_blocks(row_block: Column, overlap: int, block: int) -> Column:
    """Assign a row to its own block, and to the adjacent block if it is within ``overlap`` of the boundary.

    Each block then contains all in-range neighbours of its own rows, so no cross-block pass is needed.
    """
    shifted_block = period_start(f"at + {overlap}", block)
    return explode(
        when(row_block == shifted_block, array(row_block)).otherwise(
            array(row_block, shifted_block)
        )
    )


def _apply_window_lookups(
    rows: DataFrame, lookups: Mapping[str, Column], window: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: lookup.over(window) for name, lookup in lookups.items()}
    )


def _apply_lookups_across_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    lookups: Mapping[str, Column],
    offset: int,
) -> DataFrame:
    """Apply the lookups within each block, then across blocks using only each block's first and last row."""
    neighbours = {"_looked_at": lead("at", offset), "_seen_from": lag("at", offset)}
    local_df = _apply_window_lookups(
        blocks_df, lookups | neighbours, _block_window(keys)
    )
    boundary_df = local_df.filter("_looked_at IS NULL OR _seen_from IS NULL")
    resolved_df = _apply_window_lookups(
        boundary_df, lookups, Window.partitionBy(*keys).orderBy("at")
    ).filter("_looked_at IS NULL")
    return (
        local_df.filter("_looked_at IS NOT NULL")
        .unionByName(resolved_df)
        .drop(*neighbours)
    )


def _continues(
    gap: Column, state: Sequence[str], max_step: int | None, window: WindowSpec
) -> Column:
    """Check if a row extends the previous row's run. ``gap`` is the distance to it, null for the first row."""
    is_same_run = (
        gap.isNotNull() if max_step is None else (gap <= max_step).eqNullSafe(True)
    )
    for name in state:
        is_same_run &= col(name).eqNullSafe(lag(name).over(window))
    return is_same_run


def _find_runs_within_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    max_step: int | None,
) -> DataFrame:
    """Find runs, split at block boundaries. Only the first row of each run is kept, with summary columns."""
    block_window = _block_window(keys)
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_at = lag("at").over(block_window)
    flagged_df = blocks_df.withColumns(
        {
            "_continues": _continues(
                col("at") - prev_at, state, max_step, block_window
            ),
            "_before": prev_at,
            "_position": row_number().over(block_window),
            "_end_position": count("*").over(unbounded_window) + 1,
            "_block_end": F.max("at").over(unbounded_window),
        }
    )
    next_position = coalesce(lead("_position").over(block_window), "_end_position")
    block_runs_df = flagged_df.filter("NOT _continues").select(
        *keys,
        *state,
        "_block",
        isnull("_before").alias("_opens_block"),
        col("at").alias("first_at"),
        coalesce(lead("_before").over(block_window), "_block_end").alias("last_at"),
        (next_position - col("_position")).alias("row_cnt"),
        lead("at").over(block_window).alias("next_at"),
    )
    return block_runs_df.withColumn("_at_edge", expr("_opens_block OR next_at IS NULL"))


def _merge_boundary_runs(
    block_runs_df: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    max_step: int | None,
) -> DataFrame:
    """Merge boundary runs in a shared null block. Interior runs are complete and stay in their own block."""
    run_window = _block_window(keys, order="first_at")
    gap = col("first_at") - lag("last_at").over(run_window)
    return (
        block_runs_df.withColumn("_block", expr("IF(_at_edge, NULL, _block)"))
        .withColumns(
            {
                "_continues": col("_opens_block")
                & _continues(gap, state, max_step, run_window),
                "next_at": coalesce("next_at", lead("first_at").over(run_window)),
            }
        )
        .withColumn("_run", count_if(~col("_continues")).over(run_window))
        .groupBy(*keys, "_block", "_run", *state)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_cnt").alias("row_cnt"),
            max_by("next_at", "first_at").alias("next_at"),
        )
        .drop("_block", "_run")
    )
