"""Test the iterative plans against brute force on a synthetic network with co-located and outlying stations."""

import math
import random
from statistics import fmean

import pytest

from stationflow.analytics import network
from stationflow.plans import forecasts
from stationflow.plans.forecasts_sql import SERVICE_ZONES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    group_by_key,
    build_lake_row,
    great_circle_metres,
    write_tables,
)

DAY_TYPES = ("WEEKDAY", "HOLIDAY_OR_WEEKEND")


class ReferenceNetwork:
    def __init__(self, folder):
        rng = random.Random(8)
        centre_points = [
            (round(rng.uniform(41.18, 41.21), 6), round(rng.uniform(161.28, 161.32), 6))
            for _ in range(45)
        ]
        road_points = [(round(41.3 + 0.004 * step, 6), 161.3) for step in range(7)]
        # A depot with many stations, and two sites that are less than half a metre apart.
        colocated_points = [(41.19, 161.3)] * 14 + [
            (41.2, 161.29),
            (41.200003, 161.29),
        ] * 5
        locations = (
            centre_points
            + centre_points[:3] * 2
            + road_points
            + [(10.0, 10.0)]
            + colocated_points
        )
        self.places = {f"S{i}": location for i, location in enumerate(locations)}
        self.flows = {
            station: (rng.choice([0, 3, 20]), rng.choice([0, 5, 9]))
            for station in self.places
        }
        self.stock = {
            station: rng.choice([None, -2, 0, 3, 8, 30]) for station in self.places
        }
        road_stations = [
            station
            for station, location in self.places.items()
            if location in road_points[1:]
        ]
        self.prior = {
            (station, hh, "WEEKDAY"): (rng.randint(-20, 99), rng.choice([0, 7, 7, 7]))
            for station in self.places
            for hh, coverage in (("08", 0.9), ("09", 0.2))
            if station not in road_stations and rng.random() < coverage
        }
        self.prior["S51", "09", "WEEKDAY"] = (12, 4)

        history = [
            build_lake_row(
                station,
                0,
                self.stock[station],
                *self.flows[station],
                place=tuple(map(str, location)),
            )
            for station, location in self.places.items()
        ]
        history += history[:5] + [
            build_lake_row("unplaced", 0, 50, 9, 9, place=("0", "0"))
        ]
        prior_rows = [(*key, *stats) for key, stats in self.prior.items()] + [
            ("unplaced", "08", "WEEKDAY", 1, 1)
        ]
        self.data_dir = write_tables(
            folder, rent_history=history, prior_hourly_stats=prior_rows
        )

    def distance(self, origin, destination):
        return great_circle_metres(self.places[origin], self.places[destination])


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    return ReferenceNetwork(tmp_path_factory.mktemp("town"))


def test_service_zones_match_reference_sql(spark, town):
    assert_matches_sql(
        forecasts.service_zones(spark, town.data_dir), town.data_dir, SERVICE_ZONES
    )


def test_forecast_fill_propagates_one_hop_per_iteration(spark, town):
    neighbours = {
        station: [
            other for other in town.places if town.distance(station, other) <= 500
        ]
        for station in town.places
    }
    expected = []
    for slot in [
        (f"{hour:02d}", day_type) for hour in range(24) for day_type in DAY_TYPES
    ]:
        estimates = {
            key[0]: (total / count, 0)
            for key, (total, count) in town.prior.items()
            if key[1:] == slot and count
        }
        for hop in range(1, len(town.places)):
            neighbour_values = {
                station: [
                    estimates[neighbour][0]
                    for neighbour in adjacent
                    if neighbour in estimates
                ]
                for station, adjacent in neighbours.items()
            }
            estimates = {
                station: (fmean(values), hop)
                for station, values in neighbour_values.items()
                if values
            } | estimates
        expected += [
            (station, *slot, *estimates.get(station, (None, None)))
            for station in town.places
        ]
    assert max(row[-1] or 0 for row in expected) >= 6
    assert_same_rows(forecasts.neighbour_forecast_fill(spark, town.data_dir), expected)


@pytest.mark.parametrize("crowded_site", [network.CROWDED_SITE, 1])
def test_rebalancing_allocates_nearest_pairs_first(
    spark, town, monkeypatch, crowded_site
):
    monkeypatch.setattr(network, "CROWDED_SITE", crowded_site)
    surplus = {
        station: max(town.stock[station], 0) - total // count
        for (station, hh, _), (total, count) in town.prior.items()
        if hh == "08" and count and town.stock[station] is not None
    }
    expected = []
    for distance, source, sink in sorted(
        (round(town.distance(origin, destination)), origin, destination)
        for origin in surplus
        for destination in surplus
    ):
        bikes = min(surplus[source], -surplus[sink])
        if distance <= 2_000 and bikes > 0:
            expected.append((source, sink, distance, bikes))
            surplus[source] -= bikes
            surplus[sink] += bikes
    assert len(expected) > 10
    assert_same_rows(forecasts.rebalancing_plan(spark, town.data_dir), expected)


def test_trip_flows_match_iterative_proportional_fitting(spark, town):
    trips = {
        (origin, destination): math.exp(-town.distance(origin, destination) / 1_000)
        for origin in town.places
        for destination in town.places
        if town.flows[origin][0] and town.flows[destination][1]
        if town.distance(origin, destination) <= 2_000
    }
    for axis in [0, 1] * 10:
        marginals = {
            station: sum(values)
            for station, values in group_by_key(
                (pair[axis], value) for pair, value in trips.items()
            ).items()
        }
        trips = {
            pair: value * town.flows[pair[axis]][axis] / marginals[pair[axis]]
            for pair, value in trips.items()
        }
    assert_same_rows(
        forecasts.trip_flow_estimate(spark, town.data_dir),
        [(*pair, value) for pair, value in trips.items()],
    )
