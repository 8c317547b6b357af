"""Maximum bipartite matching: assign as many IDs as possible to entities, one-to-one.

Two reductions preserve optimality (Karp and Sipser, 1981). An edge with a degree-1 endpoint belongs to
some maximum matching, and a chain of degree-2 nodes can be contracted to one or two edges, because its
edges alternate between matched and unmatched. Applied in turn, they solve chains, cycles and trees of any
length, including placeholders and catch-all entities. The remaining graph is solved with augmenting paths.
"""

from itertools import count

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.graph.chains import (
    to_directed_arcs,
    compute_degrees,
    compress_chains,
    build_numbered_edges,
)
from idloom.graph.components import get_scope_pairs
from idloom.operators.matching import add_match_key
from idloom.operators.skew import salted_join
from idloom.sources.workspace import (
    AppendOnlyScratchTable,
    freeing_scratch,
    materialize,
    materialize_with_count,
)

_EDGE_COLUMNS = "edge", "id_node", "entity_node"


def find_maximum_matching(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Return each feed ID found in `scope` with `n_candidates`, its assigned `entity_key` if any, and `n_assigned`."""
    feed_keys = add_match_key(feed).select("match_key").distinct()
    matched = salted_join(
        scope.select("row_key", "match_key", "entity_key"),
        feed_keys,
        ["match_key"],
        "left_semi",
    )
    pairs = materialize(get_scope_pairs(matched))
    assignments = maximum_matching(pairs)
    proposal = aggregate(pairs, ["id"], n_candidates="count(*)").join(
        assignments, "id", "left"
    )
    return proposal.selectExpr(
        "id AS match_key",
        "n_candidates",
        "entity AS entity_key",
        f"{assignments.count()}L AS n_assigned",
    )


@freeing_scratch
def maximum_matching(pairs: DataFrame) -> DataFrame:
    """Return a maximum subset of the distinct `pairs` in which each `id` and `entity` appears at most once."""
    numbered_edges, n_edges = build_numbered_edges(pairs)
    edges = numbered_edges.select(*_EDGE_COLUMNS)
    levels = []
    while n_edges:
        forced_edges = materialize(_find_forced_edges(edges))
        unmatched_id_edges = salted_join(
            edges, forced_edges.select("id_node"), ["id_node"], "left_anti"
        )
        remaining_edges, n_remaining = materialize_with_count(
            salted_join(
                unmatched_id_edges,
                forced_edges.select("entity_node"),
                ["entity_node"],
                "left_anti",
                like=edges,
            )
        )
        edge_mapping = (
            materialize(_contract_chains(remaining_edges, len(levels)))
            if n_remaining
            else None
        )
        levels.append((forced_edges, edge_mapping))
        contracted_edges = (
            remaining_edges
            if edge_mapping is None
            else edge_mapping.filter("edge = stand_in")
        )
        prev_n_edges = n_edges
        edges, n_edges = materialize_with_count(
            aggregate(contracted_edges, ["id_node", "entity_node"], edge="min(edge)")
        )
        if n_edges == prev_n_edges:
            break

    matched = (_match_by_augmenting_paths(edges) if n_edges else edges).select("edge")
    for forced_edges, edge_mapping in reversed(levels):
        if edge_mapping is not None:
            matched_representatives = matched.selectExpr(
                "edge AS stand_in", "true AS taken"
            )
            flagged_edges = salted_join(
                edge_mapping, matched_representatives, ["stand_in"], "left"
            )
            matched = materialize(
                flagged_edges.filter("agrees = coalesce(taken, false)").select("edge")
            )
        matched = union_by_name(matched, forced_edges.select("edge"))
    return numbered_edges.join(matched, "edge", "left_semi").select("id", "entity")


def _find_forced_edges(edges: DataFrame) -> DataFrame:
    def get_first_edges(rows: DataFrame, node_column: str) -> DataFrame:
        return aggregate(
            rows,
            [node_column],
            first=f"min(struct({', '.join(_EDGE_COLUMNS)}))",
            n="count(*)",
        ).select("first.*", "n")

    leaf_ids, leaf_entities = (
        get_first_edges(edges, node_column).filter("n = 1")
        for node_column in ("id_node", "entity_node")
    )
    # A degree-1 entity is adjacent only to the ID that selects it, so the selection cannot conflict.
    return get_first_edges(
        union_by_name(leaf_ids, get_first_edges(leaf_entities, "id_node")),
        "entity_node",
    ).drop("n")


def _contract_chains(edges: DataFrame, level: int) -> DataFrame:
    """Map each edge to its representative (`stand_in`) in the contracted graph.

    An edge is matched if and only if `agrees` equals whether its representative is matched.

    Edges that represent themselves form the contracted graph, with the endpoints returned here. An
    odd-length chain becomes one edge, and an even-length chain becomes two edges joined by a new node.
    A cycle needs no representative, because every second edge in it is matched.
    """
    arcs = to_directed_arcs(edges)
    compressed_arcs = compress_chains(
        arcs, compute_degrees(arcs).filter("degree = 2"), "edge"
    )
    forward_arcs, backward_arcs = (
        compressed_arcs.filter(f"arc % 2 = {parity}").selectExpr(
            "edge",
            f"struct(other AS node, back div 2 AS edge, length % 2 = 1 AS odd, lowest) AS {direction}",
        )
        for parity, direction in enumerate(["ahead", "behind"])
    )
    # An edge has the same match status as any end edge at an odd distance, counting the edge itself.
    chain_ends = with_sql_columns(
        forward_arcs.join(backward_arcs, "edge"),
        first="least(ahead.edge, behind.edge)",
        last="greatest(ahead.edge, behind.edge)",
        in_step="if(ahead.odd, ahead.edge, behind.edge)",
    )
    rule = """CASE WHEN ahead.node IS NULL THEN struct(NULL AS stand_in, ahead.lowest % 2 = 0 AS agrees)
                   WHEN ahead.odd = behind.odd THEN struct(first AS stand_in, ahead.odd AS agrees)
                   WHEN edge = first THEN struct(first AS stand_in, true AS agrees)
                   ELSE struct(last AS stand_in, in_step = last AS agrees) END"""
    middle_node_sql = f"concat('m{level}:', first)"
    return with_sql_columns(chain_ends, rule=rule).selectExpr(
        "edge",
        "rule.*",
        f"if(behind.odd, behind.node, {middle_node_sql}) AS id_node",
        f"if(ahead.odd, ahead.node, {middle_node_sql}) AS entity_node",
    )


def _match_by_augmenting_paths(edges: DataFrame) -> DataFrame:
    matched = edges.limit(0)
    for seed in count():
        augmenting_edges = _find_augmenting_edges(edges, matched, seed)
        if augmenting_edges.isEmpty():
            break
        matched = materialize(
            union_by_name(
                matched.join(augmenting_edges, "id_node", "left_anti"), augmenting_edges
            )
        )
    return matched


@freeing_scratch
def _find_augmenting_edges(
    edges: DataFrame, matched: DataFrame, seed: int
) -> DataFrame:
    """Return the edges to add along disjoint augmenting paths. The result is empty once `matched` is maximum.

    Runs a breadth-first search from every unmatched ID, alternating between an entity and the ID matched
    to it. Each entity belongs to only one search tree, so all trees that reach an unmatched entity can be
    augmented at once. `vacates`, the entity that a step's ID gives up, is the parent pointer for backtracking.
    """
    current_matches = matched.selectExpr("entity_node", "id_node AS holder")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        candidate_edges = salted_join(edges, frontier, ["id_node"])
        step_sql = (
            f"min_by(struct(edge, id_node, root, vacates), xxhash64({seed}, edge))"
        )
        reached_entities = aggregate(
            candidate_edges, ["entity_node"], step=step_sql
        ).select("entity_node", "step.*")
        return reached_entities.join(current_matches, "entity_node", "left")

    roots = edges.select("id_node").distinct().join(matched, "id_node", "left_anti")
    visited = AppendOnlyScratchTable(
        expand_frontier(
            with_sql_columns(roots, root="id_node", vacates="string(NULL)")
        ),
        "holder",
    )
    while visited.n_latest:
        next_ids = visited.latest.filter("holder IS NOT NULL").selectExpr(
            "holder AS id_node", "root", "entity_node AS vacates"
        )
        completed_roots = (
            visited.latest.filter("holder IS NULL").select("root").distinct()
        )
        frontier = salted_join(next_ids, completed_roots, ["root"], "left_anti")
        visited.add(
            expand_frontier(frontier).join(visited.read(), "entity_node", "left_anti")
        )

    terminal_edges = aggregate(
        visited.read().filter("holder IS NULL"), ["root"], edge="min(edge)"
    )
    path_edges = AppendOnlyScratchTable(
        visited.read().join(terminal_edges, "edge", "left_semi"), "vacates"
    )
    while path_edges.n_latest:
        path_edges.add(
            visited.read().join(
                path_edges.latest.selectExpr("vacates AS entity_node"),
                "entity_node",
                "left_semi",
            )
        )
    return path_edges.read().select(*_EDGE_COLUMNS)
