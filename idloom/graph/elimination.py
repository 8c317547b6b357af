"""Resolve ambiguous IDs by iterative elimination.

In each round, all IDs with exactly one remaining candidate entity claim it simultaneously. An entity is
assigned only if a single ID claims it. Assigned or not, a claimed entity is removed from the candidates
of all other IDs, which may leave those with a single candidate for the next round.

This is modeled as propagation through the ID-entity graph, starting from the IDs with a single entity.
An entity is reached from any one of its IDs, but an ID only once all but one of its entities are reached.
"""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.graph.chains import to_directed_arcs, build_numbered_edges
from idloom.graph.components import get_scope_pairs
from idloom.graph.spreading import compute_arrival_times
from idloom.operators.skew import salted_join
from idloom.sources.workspace import freeing_scratch, materialize


@freeing_scratch
def resolve_by_elimination(scope: DataFrame) -> DataFrame:
    """Return each resolved `match_key` with its assigned `entity_key` and the `round_no` of its claim."""
    pairs = materialize(get_scope_pairs(scope))
    # The first round handles nearly all pairs, including catch-all entities, without building a graph.
    single_candidate_ids = aggregate(
        pairs, ["id"], entity="min(entity)", n_entities="count(*)"
    ).filter("n_entities = 1")
    first_claims = materialize(
        single_candidate_ids.selectExpr("id", "entity", "1 AS round_no")
    )
    remaining_pairs = materialize(
        salted_join(
            pairs, first_claims.select("entity").distinct(), ["entity"], "left_anti"
        )
    )
    claims = union_by_name(
        first_claims,
        with_sql_columns(_compute_claims(remaining_pairs), round_no="round_no + 1"),
    )
    claim_counts = aggregate(
        claims, ["entity", "round_no"], id="min(id)", n_claims="count(*)"
    )
    return claim_counts.filter("n_claims = 1").selectExpr(
        "id AS match_key", "entity AS entity_key", "round_no"
    )


def _compute_claims(pairs: DataFrame) -> DataFrame:
    """Return each `id` that claims an `entity`, with the `round_no` of the claim."""
    edges, _ = build_numbered_edges(
        salted_join(pairs, aggregate(pairs, ["id"], n_entities="count(*)"), ["id"])
    )
    arcs = with_sql_columns(
        to_directed_arcs(edges), need="if(node = id_node, n_entities - 1, 1)"
    )
    sources = edges.filter("n_entities = 1").selectExpr(
        "id_node AS node", "0L AS origin"
    )
    arrival_times = materialize(compute_arrival_times(arcs, sources))

    edges_with_id_time = salted_join(
        edges,
        arrival_times.selectExpr("node AS id_node", "time AS id_time"),
        ["id_node"],
    )
    edges_with_times = salted_join(
        edges_with_id_time,
        arrival_times.selectExpr("node AS entity_node", "time"),
        ["entity_node"],
        like=edges,
    )
    return edges_with_times.filter("time = id_time + 1").selectExpr(
        "id", "entity", "int(time div 2 + 1) AS round_no"
    )
