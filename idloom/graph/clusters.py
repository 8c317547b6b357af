"""Cluster rows and entities that are transitively connected by shared IDs."""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, union_by_name
from idloom.graph.components import (
    connected_components,
    find_entity_components,
    with_component,
)
from idloom.operators.matching import add_match_key, count_spellings_per_id
from idloom.operators.skew import salted_join
from idloom.sources.workspace import materialize


def conflict_clusters(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Count the rows, IDs, entities and blocked feed IDs in each cluster of two or more scope rows.

    Each cluster is identified by its smallest row key.
    """
    rows = materialize(
        scope.selectExpr("row_key", "match_key AS id", "entity_key AS entity")
    )
    # Entities that share an ID are in the same cluster, so the ID's counts can be attributed to any one of them.
    id_stats = aggregate(
        rows, ["id"], entity="min(entity)", first_key="min(row_key)", n_rows="count(*)"
    )
    ids_with_feed_counts = id_stats.join(
        count_spellings_per_id(feed).withColumnRenamed("match_key", "id"), "id", "left"
    )
    entity_stats = aggregate(
        union_by_name(ids_with_feed_counts, rows.select("entity")),
        ["entity"],
        first_key="min(first_key)",
        n_rows="sum(n_rows)",
        n_ids="count(id)",
        n_blocked="sum(n_spellings)",
    )
    clusters = aggregate(
        with_component(entity_stats, find_entity_components(rows)),
        ["component"],
        cluster_id="min(first_key)",
        n_rows="sum(n_rows)",
        n_ids="sum(n_ids)",
        n_entities="count(*)",
        n_blocked="coalesce(sum(n_blocked), 0)",
    )
    return clusters.filter("n_rows > 1").drop("component")


def entity_clusters(registry: DataFrame) -> DataFrame:
    """Return every entity with its cluster ID (the cluster's smallest row key) and cluster size.

    Each entity and each shared ID is represented by its smallest row key, so all graph nodes are row keys.
    """
    id_columns = ["namespace_key", "match_key"]
    entity_columns = ["entity_type_key", "entity_key"]
    rows = add_match_key(registry).select("row_key", *id_columns, *entity_columns)
    entities = materialize(aggregate(rows, entity_columns, entity="min(row_key)"))
    shared_ids = materialize(
        aggregate(rows, id_columns, id="min(row_key)", n_rows="count(*)").filter(
            "n_rows > 1"
        )
    )
    edges = salted_join(
        salted_join(rows, shared_ids, id_columns), entities, entity_columns, like=rows
    )
    components = connected_components(edges.selectExpr("entity AS a", "id AS b"))

    members = materialize(
        with_component(entities, components.withColumnRenamed("node", "entity"))
    )
    clusters = aggregate(
        members, ["component"], cluster_id="min(entity)", n_entities="count(*)"
    )
    return salted_join(members, clusters, ["component"]).select(
        *entity_columns, "cluster_id", "n_entities"
    )
