"""Test the spatial, graph and ranking operators against brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter
from itertools import zip_longest

import pytest

from stationflow.functions.geo import point
from stationflow.operators.graphs import connected_components
from stationflow.operators.joins import broadcast_if_small, salt_skewed_keys
from stationflow.operators.ranking import median, quantile, with_ranks
from stationflow.operators.spatial import join_within
from stationflow.operators.transport import allocate_greedily, allocate_in_groups
from tests.support import assert_same_rows, create_df, group_by_key, great_circle_metres


def _generate_points(rng, count):
    """Generate points around a city, the antimeridian, the equator, and both poles."""
    centres = [
        (41.2, 161.3, 0.02),
        (-60.0, 180.0, 0.03),
        (0.0, 0.0, 0.02),
        (89.995, 0.0, 180),
        (-89.97, 0.0, 180),
    ]
    points = [(90.0, 12.0), (-60.0, -180.0), (-60.0, 180.0)]
    for latitude, longitude, longitude_spread in rng.choices(centres, k=count):
        wrapped_longitude = (
            longitude + rng.uniform(-longitude_spread, longitude_spread) + 180
        ) % 360 - 180
        points.append(
            (min(90.0, latitude + rng.uniform(-0.015, 0.015)), wrapped_longitude)
        )
    return points


@pytest.mark.parametrize(
    "how, points_per_lane", [("inner", 5_000), ("left", 5_000), ("left", 3)]
)
def test_join_within_returns_exactly_the_pairs_within_radius(
    spark, how, points_per_lane
):
    rng = random.Random(5)
    left_points = [*_generate_points(rng, 250), (10.0, 10.0)]
    right_points = _generate_points(rng, 250)

    def create_points_df(points, point_col):
        df = create_df(
            spark,
            "id int, y double, x double",
            [(point_id, *coords) for point_id, coords in enumerate(points)],
        )
        return df.select(
            df["id"].alias(f"{point_col}_id"), point("y", "x").alias(point_col)
        )

    expected = []
    for left_id, left_point in enumerate(left_points):
        matches = [
            (left_id, right_id)
            for right_id, right_point in enumerate(right_points)
            if great_circle_metres(left_point, right_point) <= 800
        ]
        expected += matches or ([(left_id, None)] if how == "left" else [])
    pairs_df = join_within(
        create_points_df(left_points, "here"),
        "here",
        create_points_df(right_points, "there"),
        "there",
        800,
        how=how,
        points_per_lane=points_per_lane,
    )
    actual = pairs_df.select("here_id", "there_id", "distance_m").collect()
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(
        row[1] is None
        or row[2]
        == pytest.approx(
            great_circle_metres(left_points[row[0]], right_points[row[1]]), abs=1e-5
        )
        for row in actual
    )


def test_only_skewed_keys_are_salted(spark):
    left_df = create_df(
        spark, "key string, id int", [("hot", i) for i in range(1_000)] + [("calm", 1)]
    )
    right_df = create_df(spark, "key string", [("hot",), ("calm",)])
    salted_left_df, salted_right_df, join_keys = salt_skewed_keys(
        left_df, right_df, ["key"], rows_per_lane=100
    )
    assert (
        max(
            row["count"] for row in salted_left_df.groupBy(*join_keys).count().collect()
        )
        < 150
    )
    assert_same_rows(salted_right_df.groupBy("key").count(), [("calm", 1), ("hot", 10)])
    assert salted_left_df.join(salted_right_df, join_keys).count() == 1_001


@pytest.mark.parametrize("how", ["inner", "left"])
def test_keys_skewed_on_right_side_are_salted(spark, how):
    left_df = create_df(
        spark, "key string, id int", [("hot", i) for i in range(90)] + [("lonely", 1)]
    )
    right_df = create_df(
        spark, "key string, other int", [("hot", i) for i in range(1_000)]
    )
    salted_left_df, salted_right_df, join_keys = salt_skewed_keys(
        left_df, right_df, ["key"], rows_per_lane=100, how=how
    )
    bucket_sizes = [
        row["count"]
        for row in salted_left_df.join(salted_right_df, join_keys, how)
        .groupBy(*join_keys)
        .count()
        .collect()
    ]
    assert (
        sum(bucket_sizes) == 90_000 + (how == "left")
        and max(bucket_sizes) <= 2 * 100**2
    )


def test_grouped_allocation_works_across_partitions(spark):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = [
        (node_id % 7 // 5, node_id, rng.choice([-3, -1, 1, 2, 4]))
        for node_id in range(200)
    ]
    expected_amounts = Counter()
    for group in (0, 1):
        units_by_side = (
            [
                node_id
                for node_group, node_id, surplus in nodes
                if node_group == group
                for _ in range(sign * surplus)
            ]
            for sign in (1, -1)
        )
        expected_amounts.update(zip_longest(*units_by_side))
    result_df = allocate_in_groups(
        create_df(session, "group int, id int, surplus int", nodes)
    )
    assert_same_rows(
        result_df, [(*pair, amount) for pair, amount in expected_amounts.items()]
    )


def test_dataframe_above_limit_is_not_broadcast(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, 11, limit=10) is df
    assert broadcast_if_small(df, 10, limit=10) is not df


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(2).sample(range(300), 300)
    star = range(1_000, 1_040)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(star[0], leaf) for leaf in star],
        (5_000, 5_000),
    ]
    edges_df = create_df(
        spark, "node int, other int", edges + [edge[::-1] for edge in edges]
    )
    components = group_by_key(
        (row.component, row.node) for row in connected_components(edges_df).collect()
    )
    assert sorted(map(sorted, components.values())) == [
        sorted(chain),
        list(star),
        [5_000],
    ]


@pytest.mark.parametrize("shape", ["random", "chain"])
def test_greedy_allocation_matches_sequential_reference(spark, shape):
    rng = random.Random(4)
    if shape == "random":
        supply, demand = (
            [rng.choice([1, 2, 5, 40]) for _ in range(40)] for _ in range(2)
        )
        pairs = [
            (rng.randrange(30), source, sink)
            for source in range(40)
            for sink in rng.sample(range(40), 8)
        ]
    else:
        supply, demand = [2] * 14, [1] + [2] * 14
        pairs = [
            (2 * source + step, source, source + step)
            for source in range(14)
            for step in (0, 1)
        ]
    pairs_df = create_df(
        spark,
        "cost int, source int, sink int, supply bigint, demand bigint",
        [
            (cost, source, sink, supply[source], demand[sink])
            for cost, source, sink in pairs
        ],
    )
    expected = []
    for cost, source, sink in sorted(pairs):
        if amount := min(supply[source], demand[sink]):
            expected.append((source, sink, cost, amount))
            supply[source] -= amount
            demand[sink] -= amount
    assert_same_rows(allocate_greedily(pairs_df), expected)


def test_grouped_allocation_follows_id_order_and_reports_unmatched_amounts(spark):
    nodes = [
        (1, "a", 3),
        (1, "b", -1),
        (1, "c", -2),
        (1, "d", 4),
        (1, "e", -1),
        (1, "f", 2),
        (2, "g", -5),
    ]
    matched = [("a", "b", 1), ("a", "c", 2), ("d", "e", 1)]
    unmatched = [("d", None, 3), ("f", None, 2), (None, "g", 5)]
    assert_same_rows(
        allocate_in_groups(
            create_df(spark, "group int, id string, surplus int", nodes)
        ),
        matched + unmatched,
    )


def test_weighted_median_and_quantiles(spark):
    rng = random.Random(6)
    rows = [
        (key, value, rng.randint(1, 3))
        for key in range(40)
        for value in rng.sample(range(-9, 50), rng.randint(1, 5))
    ]
    values_by_key = group_by_key(
        (key, value) for key, value, weight in sorted(rows) for _ in range(weight)
    )
    expected = [
        (
            key,
            float(statistics.median(group)),
            group[math.ceil(0.25 * len(group)) - 1],
            group[-1],
        )
        for key, group in values_by_key.items()
    ]
    ranked_df = with_ranks(
        create_df(spark, "key int, value int, weight int", rows),
        ["key"],
        "value",
        "weight",
    )
    agg_exprs = median("value"), quantile("value", 0.25), quantile("value", 1.0)
    assert_same_rows(ranked_df.groupBy("key").agg(*agg_exprs), expected)
