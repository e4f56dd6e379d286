"""Compare the block-wise operators with plain Python loops, using small blocks so most rows are on a boundary."""

import random
from itertools import accumulate

import pytest

from stationflow.operators.sequences import (
    runs,
    with_next,
    with_previous,
    with_running_totals,
)
from tests.support import assert_same_rows, create_df, group_by_key

BLOCK_SIZE = 10


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    rows_per_key = {"hot": 250, "sparse": 12, "single": 1}
    random_rows = [
        (key, at, rng.choice([1, 1, 1, 1, 2, None]))
        for key, row_count in rows_per_key.items()
        for at in rng.sample(range(-100, 200), row_count)
    ]
    return sorted(random_rows + [("steady", at, 7) for at in range(0, 90, 3)])


@pytest.fixture(scope="module")
def table(spark, rows):
    return create_df(spark, "key string, at bigint, value int", rows)


@pytest.fixture(scope="module", params=[False, True], ids=["unique", "copies"])
def given(spark, request, rows, table):
    """Return operator kwargs for the input, with or without exact and lower-ranked duplicates."""
    if not request.param:
        return {"rows": table}
    duplicates = rows[::2] + [(key, at, None) for key, at, _ in rows[::3]]
    return {
        "rows": table.union(
            create_df(spark, "key string, at bigint, value int", duplicates)
        ),
        "has_copies": True,
    }


@pytest.fixture(scope="module")
def sequences(rows):
    return group_by_key((key, (at, value)) for key, at, value in rows)


@pytest.mark.parametrize("block", [BLOCK_SIZE, None])
@pytest.mark.parametrize("within", [None, 3, BLOCK_SIZE, 25])
@pytest.mark.parametrize("operator, step", [(with_previous, -1), (with_next, 1)])
def test_lag_and_lead(given, sequences, operator, step, within, block):
    expected = []
    for key, sequence in sequences.items():
        for position, (at, value) in enumerate(sequence):
            has_neighbour = 0 <= position + step < len(sequence)
            is_in_range = has_neighbour and (
                within is None or abs(sequence[position + step][0] - at) <= within
            )
            expected.append(
                (
                    key,
                    at,
                    value,
                    *(sequence[position + step] if is_in_range else (None, None)),
                )
            )
    assert_same_rows(
        operator(**given, keys=["key"], columns=["value"], within=within, block=block),
        expected,
    )


def test_running_totals(table, sequences):
    expected = [
        (key, at, value, total, position)
        for key, sequence in sequences.items()
        for position, ((at, value), total) in enumerate(
            zip(sequence, accumulate(at for at, _ in sequence), strict=True), 1
        )
    ]
    assert_same_rows(
        with_running_totals(
            table, ["key"], {"total": "at", "position": "1"}, BLOCK_SIZE
        ),
        expected,
    )


@pytest.mark.parametrize("least_rows", [1, 4])
@pytest.mark.parametrize("max_step", [None, 3])
def test_runs(given, sequences, max_step, least_rows):
    expected = []
    for key, sequence in sequences.items():
        start = 0
        for end, (at, value) in enumerate(sequence, 1):
            next_at, next_value = sequence[end] if end < len(sequence) else (None, None)
            if (
                next_at is None
                or next_value != value
                or (max_step and next_at - at > max_step)
            ):
                if end - start >= least_rows:
                    expected.append(
                        (key, value, sequence[start][0], at, end - start, next_at)
                    )
                start = end
    run_filter = f"row_cnt >= {least_rows}"
    runs_df = runs(
        **given,
        keys=["key"],
        state=["value"],
        max_step=max_step,
        keep=run_filter,
        block=BLOCK_SIZE,
    )
    assert_same_rows(runs_df, expected)
