"""Iterative graph algorithms on edge lists. Each iteration is written to shared storage to truncate lineage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, least, lit

from stationflow.storage.scratch import ScratchTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of a symmetric edge list (``node``, ``other``) with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    neighbour with the lowest hash, shrinking the graph by a constant fraction, so even a long chain takes a
    logarithmic number of iterations. Each label is a node in the component, but not necessarily the smallest.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a representative ``component``: itself or a neighbour, whichever has the lowest hash."""
    candidates = [
        expr(f"struct(xxhash64({endpoint}, {seed}) AS lot, {endpoint} AS id)")
        for endpoint in ("node", "other")
    ]
    return edges.groupBy("node").agg(F.min(least(*candidates))["id"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping, "node")
        .join(mapping.toDF("other", "other_component"), "other")
        .selectExpr("component AS node", "other_component AS other")
        .filter("node != other")
        .distinct()
    )


def propagate_weighted_means(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate values breadth-first, assigning each node the weighted mean of its already visited neighbours.

    ``sources`` has ``node``, ``value`` and ``weight``. ``edges`` has ``from_node``, ``node`` and the destination's
    ``weight``. No edge may point to a source, and edges between other nodes must be symmetric. Returns ``node``,
    ``value`` and ``wave`` (the depth, starting at 1) for every node reached. Edges into visited nodes are pruned,
    so each iteration reads only the previous frontier and the remaining edges.
    """
    visited = ScratchTable(edges.sparkSession)
    frontier = sources
    for depth in count(1):
        messages = frontier.selectExpr(
            "node AS from_node", "value", "weight AS from_weight"
        )
        weighted_mean = expr("sum(value * from_weight) / sum(from_weight) AS value")
        messages_by_node = edges.join(messages, "from_node").groupBy("node", "weight")
        frontier = visited.add(
            messages_by_node.agg(weighted_mean, lit(depth).alias("wave"))
        )
        if frontier.isEmpty():
            return visited.read().drop("weight")
        edges = materialize(edges.join(frontier.select("node"), "node", "left_anti"))
