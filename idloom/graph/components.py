"""Connected components by iterative graph contraction.

Label propagation needs one Spark job per edge of the longest chain. Merging each node into a
randomly ranked neighbour instead shrinks the graph by a constant factor per iteration,
regardless of its topology (Boegeholz et al., "In-database connected component
analysis", 2020).
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns
from idloom.functions.shipping import register_pickle_by_value
from idloom.operators.skew import salted_join
from idloom.sources.workspace import (
    freeing_scratch,
    materialize,
    materialize_with_count,
)

register_pickle_by_value(__name__)

# Batch size for combining edges on the map side before the global leader election.
EDGES_PER_BATCH = 4096
# Scale the task count down as the graph shrinks, or later iterations would write mostly empty files.
_BATCHES_PER_TASK = 4


def get_scope_pairs(scope: DataFrame) -> DataFrame:
    """Return the distinct ID-entity pairs. Within a scope, match keys and entity keys suffice as identifiers."""
    return scope.selectExpr("match_key AS id", "entity_key AS entity").distinct()


def find_entity_components(pairs: DataFrame) -> DataFrame:
    """Label each `entity` that shares an ID with another with its `component`, identified by a member entity.

    Entities that share an ID are each connected to the smallest of them, so an ID with n entities
    produces n edges rather than n squared.
    """
    shared_ids = aggregate(pairs, ["id"], hub="min(entity)", n_pairs="count(*)").where(
        "n_pairs > 1"
    )
    edges = salted_join(pairs, shared_ids, ["id"]).selectExpr("entity AS a", "hub AS b")
    return connected_components(edges).withColumnRenamed("node", "entity")


def with_component(entities: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component` to a DataFrame with one row per `entity`. Unmatched entities form singleton components."""
    return with_sql_columns(
        entities.join(components, "entity", "left"),
        component="coalesce(component, entity)",
    )


@freeing_scratch
def connected_components(
    edges: DataFrame, batch_edges: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return the `component` of each `node` in the (`a`, `b`) edge list, ignoring self-loops."""
    edges, n_edges = materialize_with_count(edges.where("a <> b").distinct())
    leader_mappings: list[DataFrame] = []
    while n_edges:
        n_partitions = ceil(n_edges / (_BATCHES_PER_TASK * batch_edges))
        leader_mappings.append(
            materialize(
                _elect_leaders(edges, len(leader_mappings), batch_edges).coalesce(
                    n_partitions
                )
            )
        )
        edges, n_edges = materialize_with_count(
            _contract_edges(edges, leader_mappings[-1]).coalesce(n_partitions)
        )

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        inherited_labels = salted_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = inherited_labels.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
        if leaders is not leader_mappings[0]:
            labels = materialize(labels)
    return labels


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the `smallest` node in its connected component, ignoring self-loops."""
    components = connected_components(edges)
    min_nodes = aggregate(components, ["component"], smallest="min(node)")
    return salted_join(components, min_nodes, ["component"]).select("node", "smallest")


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with the smallest index in their component. Runs locally within a task."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        unmerged_mask = parent[src] != parent[dst]
        src = parent[src[unmerged_mask]]
        dst = parent[dst[unmerged_mask]]
    return parent


def _elect_leaders(edges: DataFrame, seed: int, batch_edges: int) -> DataFrame:
    """Assign each node a `leader`: the node with the lowest hash reachable within any single batch of edges."""

    def generate_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), batch_edges):
                yield _propose_leaders(batch.iloc[start : start + batch_edges])

    ranked_edges = with_sql_columns(
        edges, rank_a=f"xxhash64({seed}, a)", rank_b=f"xxhash64({seed}, b)"
    )
    candidates = ranked_edges.mapInPandas(
        generate_candidates, edges.toDF("node", "offer").schema
    )
    return aggregate(
        candidates, ["node"], leader=f"min_by(offer, xxhash64({seed}, offer))"
    )


def _propose_leaders(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints = pd.concat([edges["a"], edges["b"]])
    nodes = pd.Index(
        endpoints.iloc[
            np.argsort(np.concatenate([edges["rank_a"], edges["rank_b"]]))
        ].unique()
    )
    src, dst = np.split(nodes.get_indexer(endpoints), 2)
    return pd.DataFrame(
        {"node": nodes, "offer": nodes[label_local_components(len(nodes), src, dst)]}
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leader_a = salted_join(edges, leaders.toDF("a", "leader_a"), ["a"])
    leader_edges = salted_join(
        with_leader_a, leaders.toDF("b", "leader_b"), ["b"], like=edges
    ).where("leader_a <> leader_b")
    return leader_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()
