"""Find each entity's nearest marker with a multi-source shortest-path search from all marker IDs.

The search traverses the bipartite ID-entity graph, so neighbouring entity pairs are never enumerated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from idloom.functions.frames import aggregate, with_sql_columns
from idloom.graph.chains import to_directed_arcs, build_numbered_edges
from idloom.graph.spreading import compute_arrival_times
from idloom.operators.matching import add_match_key
from idloom.operators.skew import salted_join
from idloom.sources.workspace import freeing_scratch, materialize

# Node identifiers that are unique across the whole registry.
_ID_NODE_SQL = "concat(namespace_key, ':', match_key)"
_ENTITY_NODE_SQL = "concat(entity_type_key, ':', entity_key)"


@freeing_scratch
def nearest_markers(registry: DataFrame, marker_types: Sequence[int]) -> DataFrame:
    """Return each non-marker entity with the `hops` to its nearest marker, breaking ties by smallest `marker_key`."""
    rows = with_sql_columns(
        add_match_key(registry), id=_ID_NODE_SQL, entity=_ENTITY_NODE_SQL
    )
    rows = rows.withColumn("is_marker", col("entity_type_key").isin(list(marker_types)))
    id_stats = aggregate(
        rows,
        ["id"],
        origin="min(if(is_marker, entity_key, NULL))",
        n_rows="count(*)",
        n_markers="count_if(is_marker)",
    )
    shared_ids = materialize(
        id_stats.filter("n_rows > greatest(n_markers, 1)").select("id", "origin")
    )
    non_markers = rows.filter("NOT is_marker")
    shared_id_rows = salted_join(
        non_markers.select("row_key", "id", "entity"), shared_ids, ["id"]
    )
    edges, _ = build_numbered_edges(shared_id_rows.drop("row_key").distinct())

    sources = materialize(
        edges.filter("origin IS NOT NULL")
        .selectExpr("id_node AS node", "origin")
        .distinct()
    )
    arrival_times = compute_arrival_times(
        with_sql_columns(to_directed_arcs(edges), need="1"), sources
    )
    reached = (
        edges.selectExpr("entity", "entity_node AS node")
        .distinct()
        .join(arrival_times, "node")
    )
    entities = (
        non_markers.select("entity_type_key", "entity_key", "entity")
        .distinct()
        .join(reached, "entity", "left")
    )
    return entities.selectExpr(
        "entity_type_key",
        "entity_key",
        "int(time div 2 + 1) AS hops",
        "origin AS marker_key",
    )
