"""Compute the earliest arrival time at each graph node from a set of source nodes.

Propagating one hop at a time would take one Spark pass per hop, so the graph is contracted first by
raking dead ends and compressing chains into single arcs (Miller and Reif, 1985). Chains, cycles and
trees of any depth are eliminated in a logarithmic number of passes. The remaining arcs are then relaxed
iteratively, and the arrival times of the removed nodes are derived from those of the remaining nodes.
"""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.graph.chains import compute_degrees, compress_chains
from idloom.operators.skew import salted_join
from idloom.sources.workspace import (
    AppendOnlyScratchTable,
    materialize,
    materialize_with_count,
)

_ARC_COLUMNS = "node", "arc", "other", "back", "length", "need"


def compute_arrival_times(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its arrival `time` and the smallest `origin` arriving at that time.

    The `sources` have an `origin` and are reached at time 0. Any other node is reached once `need` of
    its arcs have been traversed, each taking its `length` from the `other` endpoint.
    """
    arcs, n_arcs = materialize_with_count(
        salted_join(
            arcs.select(*_ARC_COLUMNS), sources.select("node"), ["node"], "left_anti"
        )
    )
    levels = []
    # Each level halves the leaves of every tree. Further levels would only trim the boundary of a mesh.
    for _ in range(n_arcs.bit_length()):
        removed_arcs, arcs = _contract_nodes(arcs)
        levels.append(removed_arcs)
        n_before, (arcs, n_arcs) = n_arcs, materialize_with_count(arcs)
        if n_arcs in (0, n_before):
            break

    times = AppendOnlyScratchTable(sources.selectExpr("node", "0L AS time", "origin"))
    while n_arcs and times.n_latest:
        times.add(_relax_arcs(arcs, times))
    for removed_arcs in reversed(levels):
        times.add(_propagate_arrival_times(removed_arcs, times.read()))
    return aggregate(times.read(), ["node"], best="min(struct(time, origin))").select(
        "node", "best.*"
    )


def _contract_nodes(arcs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract one level and return the arcs from removed to remaining nodes, and those between remaining nodes."""
    removable_nodes = materialize(
        compute_degrees(arcs, "need").filter(
            "degree <= need OR (degree = 2 AND need = 1)"
        )
    )
    # A node that requires all its arcs is reached after all its neighbours, so it never propagates to them.
    dead_ends = removable_nodes.filter("degree <= need").selectExpr("node AS other")
    compressed_arcs = (
        compress_chains(arcs, removable_nodes.filter("degree > need"), "need")
        .filter("other <> node")
        .select(*_ARC_COLUMNS)
    )
    active_arcs = salted_join(
        compressed_arcs, dead_ends, ["other"], "left_anti", like=arcs
    )
    active_arcs = materialize(
        salted_join(
            active_arcs,
            removable_nodes.select("node", "degree"),
            ["node"],
            "left",
            like=arcs,
        )
    )
    return active_arcs.filter("degree IS NOT NULL"), _prune_parallel_arcs(
        active_arcs.filter("degree IS NULL").drop("degree")
    )


def _prune_parallel_arcs(arcs: DataFrame) -> DataFrame:
    """Keep only the shortest parallel arc between two nodes that both have a `need` of 1."""
    threshold_arcs = arcs.filter("need > 1").selectExpr(
        "arc AS back", "true AS counted"
    )
    keyed_arcs = with_sql_columns(
        arcs.join(threshold_arcs, "back", "left"),
        lane="if(need > 1 OR counted, arc, NULL)",
    )
    shortest = aggregate(
        keyed_arcs,
        ["node", "other", "need", "lane"],
        best="min(struct(length, least(arc, back), arc, back))",
    )
    return shortest.select(
        "node", "best.arc", "other", "best.back", "best.length", "need"
    )


def _relax_arcs(arcs: DataFrame, times: AppendOnlyScratchTable) -> DataFrame:
    """Return improved arrival times for the neighbours of the most recently updated nodes."""
    frontier = times.latest.selectExpr("node AS other")
    known_times = times.read()
    affected_nodes = (
        salted_join(arcs, frontier, ["other"], "left_semi").select("node").distinct()
    )
    candidate_times = _propagate_arrival_times(
        salted_join(arcs, affected_nodes, ["node"], "left_semi"), known_times, like=arcs
    )
    combined_times = union_by_name(
        with_sql_columns(candidate_times, is_new="true"),
        with_sql_columns(
            known_times.join(affected_nodes, "node", "left_semi"), is_new="false"
        ),
    )
    best_times = aggregate(
        combined_times, ["node"], best="min(struct(time, origin, is_new))"
    )
    return best_times.filter("best.is_new").select("node", "best.time", "best.origin")


def _propagate_arrival_times(
    arcs: DataFrame, times: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return the arrival time of each node with at least `need` arcs to nodes in `times`, which may repeat a node."""
    arrivals = salted_join(
        arcs, times.withColumnRenamed("node", "other"), ["other"], like=like
    )
    earliest = aggregate(
        arrivals,
        ["node", "need", "arc"],
        best="min(struct(time + length AS time, origin))",
    )
    # Aggregating to one row per node and time keeps the window partition small even for a high-degree node.
    arrival_counts = aggregate(
        earliest.select("node", "need", "best.*"),
        ["node", "need", "time"],
        n="count(*)",
        origin="min(origin)",
    )
    cumulative_counts = with_sql_columns(
        arrival_counts, n_so_far="sum(n) OVER (PARTITION BY node ORDER BY time)"
    )
    return cumulative_counts.filter("n_so_far >= need AND n_so_far - n < need").select(
        "node", "time", "origin"
    )
