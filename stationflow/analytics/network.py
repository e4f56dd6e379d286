"""Station network analysis: walkable zones, rebalancing moves and estimated trip flows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    radians,
    struct,
)

from stationflow.analytics.forecasts import WALK_M
from stationflow.analytics.readings import flow_totals, latest_ymd
from stationflow.analytics.stations import nearby_sites
from stationflow.functions.calendar import WEEKDAY
from stationflow.functions.geo import EARTH_RADIUS_M
from stationflow.operators.graphs import connected_components
from stationflow.operators.ranking import greatest_per_key
from stationflow.operators.spatial import join_within
from stationflow.operators.transport import (
    allocate_greedily,
    allocate_in_groups,
    fit_to_marginals,
)
from stationflow.storage.scratch import materialize

RIDE_M = 2_000
MORNING_HH = "08"
FITTING_SWEEPS = 10
# Above this many stations per site, generating all station pairs costs more than it saves.
CROWDED_SITE = 30

# Rounding tolerance: moves are ranked by distance rounded to the nearest metre.
_ROUNDED_OFF_M = 0.5


def _grid_cell(site_col: str, radius_m: float) -> Column:
    """Return the site's grid cell, sized so that any two points in a cell are within ``radius_m``."""
    cell_size = 0.7 * radius_m / EARTH_RADIUS_M
    return struct(
        *[
            floor(radians(f"{site_col}.{axis}") / cell_size).alias(axis)
            for axis in ("lttd", "lgtd")
        ]
    )


def zones(sites: DataFrame, radius_m: float = WALK_M) -> DataFrame:
    """Group stations into zones connected by hops of up to ``radius_m``, identified by their smallest station id.

    All stations in a grid cell are connected, so connected components are computed over cells. Each cell has
    only a few neighbours, which keeps the graph linear in size regardless of station density.
    """
    edges = materialize(
        nearby_sites(sites, radius_m)
        .groupBy(
            "site",
            _grid_cell("site", radius_m).alias("node"),
            _grid_cell("near_site", radius_m).alias("other"),
        )
        .agg(F.sum("stations").alias("stations"))
    )
    neighbour_counts = edges.groupBy("site", "node").agg(
        (F.sum("stations") - 1).alias("neighbour_cnt")
    )
    components = connected_components(edges.select("node", "other"))
    members = materialize(
        sites.join(neighbour_counts, "site")
        .join(components, "node")
        .select("stt_id", "component", "neighbour_cnt")
    )
    # Materialize so this side of the join is a plain scan and adaptive query execution can split a skewed zone.
    zone_summary = materialize(
        members.groupBy("component").agg(
            F.min("stt_id").alias("zone_id"), count("*").alias("zone_size")
        )
    )
    return members.join(zone_summary, "component").select(
        "stt_id", "zone_id", "zone_size", "neighbour_cnt"
    )


def _imbalances(history: DataFrame, statistics: DataFrame) -> DataFrame:
    """Compute each station's surplus: its last stock on the lake's latest day minus its weekday morning mean."""
    latest_day = history.filter(
        (col("ymd") == lit(latest_ymd(history))) & isnotnull("lst_prk_cnt")
    )
    latest_stock = greatest_per_key(latest_day, ["stt_id"], ["crt_dttm", "lst_prk_cnt"])
    morning_stats = statistics.filter(
        f"hh = '{MORNING_HH}' AND day_type = '{WEEKDAY}' AND total_data_cnt > 0"
    )
    target = "(sum_prk_cnt - pmod(sum_prk_cnt, total_data_cnt)) DIV total_data_cnt"
    surplus = expr(f"greatest(lst_prk_cnt, 0) - {target}")
    return latest_stock.join(morning_stats, "stt_id").select(
        "stt_id", surplus.alias("surplus")
    )


def rebalancing_plan(
    history: DataFrame, sites: DataFrame, statistics: DataFrame, reach_m: int = RIDE_M
) -> DataFrame:
    """Plan moves from stations above their mean morning stock to those below it, allocating shortest moves first."""
    stations = materialize(
        _imbalances(history, statistics).filter("surplus != 0").join(sites, "stt_id")
    )
    crowded_sites = (
        stations.groupBy("site")
        .count()
        .filter(col("count") > CROWDED_SITE)
        .select("site")
    )
    if crowded_sites.isEmpty():
        moves = _moves_within(stations, reach_m)
    else:
        intra_site_moves, unbalanced = _rebalance_within_sites(stations, crowded_sites)
        moves = _moves_within(unbalanced, reach_m).unionByName(intra_site_moves)
    return moves.toDF("from_stt_id", "to_stt_id", "distance_m", "bike_cnt")


def _moves_within(stations: DataFrame, reach_m: int) -> DataFrame:
    sources = stations.filter("surplus > 0").selectExpr(
        "stt_id AS source", "site", "surplus AS supply"
    )
    sinks = stations.filter("surplus < 0").selectExpr(
        "stt_id AS sink", "site AS goal", "-surplus AS demand"
    )
    pairs = (
        join_within(sources, "site", sinks, "goal", reach_m + _ROUNDED_OFF_M)
        .selectExpr(
            "source", "sink", "supply", "demand", "bigint(round(distance_m)) AS cost"
        )
        .filter(col("cost") <= reach_m)
    )
    return allocate_greedily(pairs)


def _rebalance_within_sites(
    stations: DataFrame, crowded_sites: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the moves within each crowded site, and all still unbalanced stations with their remaining surplus.

    Intra-site moves rank first unless the distance to another site also rounds to zero, so such sites are skipped.
    """
    all_sites = stations.selectExpr("site AS other_site").distinct()
    colocated = join_within(
        crowded_sites, "site", all_sites, "other_site", _ROUNDED_OFF_M
    ).filter("site != other_site")
    isolated = crowded_sites.join(colocated, "site", "left_anti")
    imbalances = stations.join(isolated, "site", "left_semi").selectExpr(
        "site AS group", "stt_id AS id", "surplus"
    )
    allocations = materialize(allocate_in_groups(imbalances))

    unallocated = allocations.filter("source IS NULL OR sink IS NULL").selectExpr(
        "coalesce(source, sink) AS stt_id",
        "IF(sink IS NULL, amount, -amount) AS surplus",
    )
    other_stations = stations.join(isolated, "site", "left_anti")
    unbalanced = other_stations.unionByName(
        unallocated.join(stations.drop("surplus"), "stt_id")
    )
    return allocations.dropna().withColumn("cost", lit(0)), materialize(unbalanced)


def trip_flows(
    history: DataFrame,
    sites: DataFrame,
    reach_m: float = RIDE_M,
    sweeps: int = FITTING_SWEEPS,
) -> DataFrame:
    """Estimate trips between stations from their rentals, returns and distances.

    Uses a gravity model: weights that decay with distance are scaled to the station totals. Stations at the
    same site have identical distances, so the model is fitted to sites and then prorated across their stations.
    """
    stations = materialize(flow_totals(history).join(sites, "stt_id"))
    origins = stations.filter("rent_total > 0").selectExpr(
        "stt_id AS from_stt_id", "site", "rent_total"
    )
    destinations = stations.filter("return_total > 0").selectExpr(
        "stt_id AS to_stt_id", "site AS goal", "return_total"
    )
    sources = origins.groupBy("site").agg(
        F.min("from_stt_id").alias("source"), F.sum("rent_total").alias("supply")
    )
    sinks = destinations.groupBy("goal").agg(
        F.min("to_stt_id").alias("sink"),
        F.sum("return_total").alias("demand"),
        count("*").alias("goals"),
    )
    pairs = join_within(sources, "site", sinks, "goal", reach_m)
    weighted = pairs.withColumn("amount", expr("goals * exp(-distance_m / 1000)")).drop(
        "distance_m"
    )
    trips = expr("amount * (rent_total / supply) * (return_total / demand)")
    station_pairs = (
        fit_to_marginals(weighted, sweeps)
        .join(origins, "site")
        .join(destinations, "goal")
    )
    return station_pairs.select("from_stt_id", "to_stt_id", trips.alias("trips"))
